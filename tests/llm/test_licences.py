"""Tests for licence lookup by canonical digest. The copyright holders are fictitious."""

import hashlib
import inspect
import re
import textwrap
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import storagelevel

from tests.llm.corpus import documents, prose, with_clashing_columns
from tickmark.llm.known_licences import (
    SCHEMA,
    LICENCE_TEXTS,
    known_licences,
    read_licence_folder,
)
from tickmark.llm.licences import EQUIVALENT_SPELLINGS, build_catalogue, scan_licences
from tickmark.llm.queries import document_licences
from tickmark.llm.tables import read_table

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
SAMPLE_CODE = "\n\nint main(void) {\n    return 0;\n}\n"


def collect_licence_scan(spark, texts: list, catalogue=None) -> list:
    docs = with_clashing_columns(documents(spark, texts), "digest", "licence")
    return (
        scan_licences(docs, catalogue or known_licences(spark))
        .orderBy("doc_id")
        .collect()
    )


def test_detects_licence_despite_formatting_and_spelling_differences(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    as_comment = textwrap.indent(textwrap.fill(mit, 30), " * ")
    uppercased = mit.upper().replace('"', "”").replace(" AND ", " & ")
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)")
    notice = "Copyright (c) 2020, A. Nobody\nAll rights reserved.\n\n"
    cases = {
        f"BSD 3-Clause License\n\n{notice}{bsd}": "BSD-3-Clause",
        f"{notice}{notice}{bsd}": "BSD-3-Clause",
        f"The MIT License\n\n{notice}{mit}": "MIT",
        f"MIT License\r\n\r\nCopyright (c) 2019-2024 A. Nobody\r\n\r\n{mit}": "MIT",
        f"/*\n * © Nobody Ltd\n{as_comment}\n */": "MIT",
        uppercased.replace("SUBLICENSE", "sub-licence"): "MIT",
        f"Copyright <YEAR> <OWNER>\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        bulleted.replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        LICENCE_TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
    }
    actual = [
        (row.licences, row.is_licence_text)
        for row in collect_licence_scan(spark, list(cases))
    ]
    assert actual == [([licence], True) for licence in cases.values()]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_long_licences_verbatim_on_one_line_and_embedded(spark):
    names = (
        "Apache-2.0 CC0-1.0 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    )
    texts, expected = [], []
    for name in names:
        text = (
            SYSTEM_LICENCES_DIR / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        texts += [
            text,
            " ".join(text.split()),
            f"Bundled with this:\n{text}{SAMPLE_CODE}",
        ]
        texts.append(
            text.replace(" any ", " some ")
            .replace("may", "must")
            .replace("Form", "Kind")
        )
        expected += [([name], True), ([name], True), ([name], False), ([], False)]
    assert [
        (row.licences, row.is_licence_text)
        for row in collect_licence_scan(spark, texts)
    ] == expected


def build_licensed_files() -> dict[str, list[str]]:
    notice = "Copyright (c) 2021 A. Nobody, Inc."
    lgpl_name = "GNU Lesser General Public License"
    lgpl_header = f"""This library is free software: you can redistribute it and/or modify it under the
        terms of the {lgpl_name} as published by the Free Software Foundation,
        either version 2.1 of the License, or (at your option) any later version."""
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    return {
        " ".join(f"{notice} {LICENCE_TEXTS['MIT']}".split()): ["MIT"],
        " ".join(f"MIT License {notice} {LICENCE_TEXTS['MIT']}".split()): ["MIT"],
        " ".join(f"{notice} All rights reserved. {bsd}".split()): ["BSD-3-Clause"],
        textwrap.indent(f"tool.c\n{notice}\n\n{LICENCE_TEXTS['MIT']}", "// ")
        + SAMPLE_CODE: ["MIT"],
        f"/* {notice}\n{textwrap.indent(lgpl_header, ' * ')} */{SAMPLE_CODE}": [
            "LGPL-2.1"
        ],
        f"{LICENCE_TEXTS['ISC']}\n\nand for the fonts:\n{LICENCE_TEXTS['BSD-2-Clause']}": [
            "BSD-2-Clause",
            "ISC",
        ],
        inspect.getsource(storagelevel): ["Apache-2.0"],
    }


def test_detects_single_line_licences_and_source_file_headers(spark):
    cases = build_licensed_files()
    assert [row.licences for row in collect_licence_scan(spark, list(cases))] == list(
        cases.values()
    )


def reference_normalise_lines(text: str) -> list[str]:
    """Normalise each line, stripping copyright notices up to the line end or the licence terms."""
    lines = []
    for line in text.lower().split("\n"):
        for part in re.split(
            r"copyright \(c\).*?(?=$| permission| redistribution)", line
        ):
            without_bullet = re.sub(
                r"^\W*(\d\d?|[a-z]|[ivx]{2,4})[.)] +(?=\S)", "", part
            )
            lines.append(
                "".join(filter(str.isalnum, without_bullet.replace("&", "and")))
            )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = [line.replace(variant, canonical) for line in lines]
    return lines


def test_scan_matches_brute_force_search_of_line_ranges(spark, sample_dir):
    texts = [row.text for row in read_table(spark, sample_dir, "documents").collect()]
    texts += build_licensed_files()
    catalogue = known_licences(spark).collect()
    licences_by_digest = defaultdict(set)
    for row in catalogue:
        licences_by_digest[row.digest].add(row.licence)
    lengths = {row.length for row in catalogue}
    for text, row in zip(texts, collect_licence_scan(spark, texts), strict=True):
        lines = reference_normalise_lines(text)
        terms = [line.replace("allrightsreserved", "") for line in lines]
        full_text, offsets = "".join(terms), set(accumulate(map(len, terms), initial=0))
        candidates = (
            full_text[i : i + size]
            for i in offsets
            for size in lengths
            if i + size in offsets
        )
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (full_text, *lines, *candidates)
        ]
        expected = licences_by_digest[digests[0]] or set().union(
            *(licences_by_digest.get(d, ()) for d in digests)
        )
        assert (row.digest, row.licences) == (
            digests[0] if full_text else None,
            sorted(expected),
        )


def test_changed_or_added_words_prevent_exact_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        LICENCE_TEXTS["MIT"] + " Copyright holders may revoke this.",
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.0.",
        LICENCE_TEXTS["MIT"] + "\nCopyright holders may revoke this.",
    ]
    actual = [
        (row.licences, row.is_licence_text)
        for row in collect_licence_scan(spark, texts)
    ]
    assert actual == [([], False)] * 4 + [(["MIT"], False)]


def test_copyright_notice_does_not_mark_unknown_licence_as_restricted(spark):
    variant = LICENCE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Nobody Ltd"
    )
    notices = [
        f"Copyright 2020 Nobody Ltd.{sep}All rights reserved."
        for sep in (" ", "\r\n\n# ")
    ]
    rows = collect_licence_scan(
        spark, [f"{notice}\n\n{variant}" for notice in notices] + ["©\n" * 200_000]
    )
    assert [row.licences for row in rows] == [[]] * 3


def test_detects_notices_in_lines_and_wrapped_paragraphs(spark):
    wrapped = "Licenced under the GNU General\nPublic Licence, version 3"
    text = f"{prose(1, 200_000)}\nAll rights reserved\nMore.\n \n{wrapped}\n\nEnd."
    [row] = collect_licence_scan(spark, [text])
    assert row.licences == ["GPL-3.0", "LicenseRef-All-Rights-Reserved"]
    assert (row.categories, row.is_licence_text) == (["copyleft", "restricted"], False)


def test_handles_edge_case_rows_and_catalogues(stressed):
    entries = [*[("A", None, "Do as you like")] * 2, ("B", "free", "do AS you like!")]
    entries += [(None, "x", "other"), ("C", "x", None)]
    catalogue = build_catalogue(stressed.createDataFrame(entries, SCHEMA))
    rows = [(None, "other"), (1, None), (2, "..."), *[(3, "Do as\nyou like.")] * 2]
    actual = [
        (row.doc_id, row.digest is None, *row[2:])
        for row in collect_licence_scan(stressed, rows, catalogue)
    ]
    assert actual == [
        (None, False, [], [], False),
        (1, True, [], [], False),
        (2, True, [], [], False),
        (3, False, ["A", "B"], ["free"], True),
    ]
    assert collect_licence_scan(stressed, [], catalogue) == []
    assert [
        row.licences
        for row in collect_licence_scan(stressed, ["text"], catalogue.limit(0))
    ] == [[]]


def test_reads_catalogue_from_licence_folder(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nkindly.\n")
    [row] = collect_licence_scan(
        spark, ["USE IT KINDLY"], read_licence_folder(spark, str(tmp_path), "own")
    )
    assert (row.licences, row.categories) == (["Own-1.0"], ["own"])


def test_query_detects_notices_on_their_own_line(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = document_licences(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for licence, notice in {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }.items():
        expected = {
            doc_id for doc_id, text in texts.items() if notice in text.split("\n")
        }
        assert (
            expected
            and {row.doc_id for row in rows if licence in row.licences} == expected
        )
