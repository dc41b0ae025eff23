"""A catalogue of common licences, including their texts, file headers and one-sentence notices."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.llm.licence_digests import LONG_LICENCE_DIGESTS
from tickmark.llm.licences import build_catalogue
from tickmark.plans.frames import constant_rows

SCHEMA = "licence string, category string, text string"

# Terms of the short permissive licences, verbatim as published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

# Licence texts by SPDX identifier.
LICENCE_TEXTS = {
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_NO_ENDORSEMENT_CLAUSE),
    "ISC": _ISC,
    "MIT": _MIT,
}

# Opening text of the standard file headers recommended by each licence's steward.
_APACHE_HEADER_BODY = """(the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_HEADERS = (
    (
        "Apache-2.0",
        f"Licensed under the Apache License, Version 2.0 {_APACHE_HEADER_BODY}",
    ),
    (
        "Apache-2.0",
        f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements. See the NOTICE file distributed with this work for additional information
        regarding copyright ownership. The ASF licenses this file to You under the Apache License,
        Version 2.0 {_APACHE_HEADER_BODY}""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ),
)
_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the
terms of the {full} License as published by the Free Software Foundation; either version {version}
of the License, or (at your option) any later version."""

# Versioned licence families as (short name, full name, versions, category).
_VERSIONED_LICENCES = (
    ("Apache", "Apache", ("2.0",), "permissive"),
    ("MPL", "Mozilla Public", ("2.0",), "copyleft"),
    ("GPL", "GNU General Public", ("2.0", "3.0"), "copyleft"),
    ("LGPL", "GNU Lesser General Public", ("2.1", "3.0"), "copyleft"),
    ("AGPL", "GNU Affero General Public", ("3.0",), "copyleft"),
    ("CC0", "Creative Commons Zero", ("1.0",), "public_domain"),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0"), "permissive"),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0"), "copyleft"),
    (
        "CC-BY-NC",
        "Creative Commons Attribution-NonCommercial",
        ("3.0", "4.0"),
        "restricted",
    ),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",), "restricted"),
)

# Common licence file titles and notice prefixes.
_TITLE_TEMPLATES = (
    "",
    "{0} License",
    "The {0} License",
    "{0} License ({0})",
    "The {0} License ({0})",
)
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue."""
    short_licences_df = build_catalogue(constant_rows(spark, _rows(), SCHEMA))
    long_licence_rows = (
        (licence, category, digest, int(length), prefix, suffix)
        for (licence, category), entries in LONG_LICENCE_DIGESTS.items()
        for digest, length, prefix, suffix in map(
            str.split, entries.strip().splitlines()
        )
    )
    return short_licences_df.union(
        constant_rows(spark, long_licence_rows, short_licences_df.schema)
    )


def read_licence_folder(
    spark: SparkSession, folder: str, category: str | None = None
) -> DataFrame:
    """Build a catalogue from a folder of files named `<licence>` or `<licence>.txt`."""
    return build_catalogue(
        spark.read.text(folder, wholetext=True).select(
            F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence"),
            F.lit(category).cast("string").alias("category"),
            F.col("value").alias("text"),
        )
    )


def _rows() -> Iterator[tuple[str, str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    for licence, text in LICENCE_TEXTS.items():
        for title in _TITLE_TEMPLATES:
            yield licence, "permissive", f"{title.format(licence)}\n{text}"
    for short_name, full_name, versions, category in (
        row for row in _VERSIONED_LICENCES if "GNU" in row[1]
    ):
        for version, work_type in product(versions, ("file", "library", "program")):
            header = _GNU_HEADER.format(
                work=work_type, full=full_name, version=version.rstrip(".0")
            )
            yield f"{short_name}-{version}", category, header
    for licence, category, names in _names():
        yield from (
            (licence, category, text) for name, text in _HEADERS if name == licence
        )
        yield licence, category, f"SPDX-License-Identifier: {licence}"
        for prefix in _NOTICE_PREFIXES:
            yield from ((licence, category, f"{prefix} {name}.") for name in names)


def _names() -> Iterator[tuple[str, str, list[str]]]:
    for licence in LICENCE_TEXTS:
        yield licence, "permissive", [licence, f"the {licence} License"]
    for short_name, full_name, versions, category in _VERSIONED_LICENCES:
        for version in versions:
            names = [f"{short_name} {version}", f"the {short_name} {version} License"]
            names += [
                f"the {full_name} License, version {v}"
                for v in (version, version.rstrip(".0"))
            ]
            if short_name.startswith("CC"):
                names.append(f"a {full_name} {version} International License")
            yield f"{short_name}-{version}", category, names
