"""Detect licences by the digest of their normalized text.

Texts that differ only in case, punctuation, spacing, list markers, copyright notices or equivalent
spellings normalize to the same form, in the spirit of the SPDX matching guidelines. Each document
is looked up as a whole, which matches licence files. Every span of lines with the length, prefix
and suffix of a known text is also looked up, which matches source headers and files with several
licences. Matching is exact: changing one word prevents a match. Only built-in expressions are used,
and only digests are shuffled.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm.rows import document_key, let, text_or_empty
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

MAX_CATALOGUE_SIGNATURES = 100_000

# Spelling variants found in licence texts, mapped to their normalized spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_COPYRIGHT_SIGN = r"(?:\(c\)|©)"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
# Words that mark the start of the licence terms after a copyright notice on the same line.
_TERMS_START = "(?:distributed|everyone|licen[cs]ed|permission|redistribution|released|spdx|this|use)"
# Require a sign or year after "copyright", since the word also appears in the licence terms.
_COPYRIGHT_NOTICE = (
    rf"(?:copyright[ :]*+(?:{_COPYRIGHT_SIGN}|{_YEAR})|\(c\) *+{_YEAR}|©)[^\n]{{0,300}}?(?=\n|\z| {_TERMS_START}\b)"
    r"(?:[^\p{L}\p{N}(©]*+all rights reserved)?"
)
_LIST_MARKER = r"\n[^\p{L}\p{N}\n(]*+\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= ++\S)"
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# A signature is a normalized text's length plus a prefix and a suffix of this many characters.
_AFFIX_LENGTH = 12
_SIGNATURE_TYPE = "struct<length: int, opening: string, ending: string>"
_AFFIX_FIELDS = ("opening", "ending")
_NUM_SLOTS = 4096


def build_catalogue(licence_texts: DataFrame) -> DataFrame:
    """Build a catalogue from `licence`, `category`, `text` rows.

    Each text is hashed both as is and collapsed to a single line. Returns `licence`, `category`,
    and the `digest`, `length`, `opening` (prefix) and `ending` (suffix) of the normalized text.
    Rows with a null licence name or an empty normalized text are dropped.
    """
    variants = F.array(text_or_empty(), F.regexp_replace(text_or_empty(), r"\s++", " "))
    return (
        licence_texts.select(
            "licence", "category", F.explode(F.transform(variants, _normalize_lines))
        )
        .withColumn("form", _join_lines(F.col("col")))
        .filter(F.isnotnull("licence") & (F.col("form") != ""))
        .selectExpr(
            *(
                "licence",
                "category",
                "sha2(form, 256) AS digest",
                "length(form) AS length",
            ),
            *(
                f"left(form, {_AFFIX_LENGTH}) AS opening",
                f"right(form, {_AFFIX_LENGTH}) AS ending",
            ),
        )
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document against a licence catalogue created by `build_catalogue`.

    Returns `doc_id`, the `digest` of the whole text, the sorted `licences` and `categories` found,
    and `is_licence_text`, which is true if the whole document matches a known text. In that case,
    matches on parts of the document are not reported.

    A null or empty text has a null digest and matches nothing, and long texts are not truncated.
    Duplicate rows are deduplicated, empty input gives empty output, and other columns are ignored.
    A text catalogued under several names is reported under all of them. The catalogue's signatures
    are sent to every task, so having more than `MAX_CATALOGUE_SIGNATURES` raises `ValueError`.
    """
    catalogue = materialize(
        catalogue.withColumn("digest", F.unhex("digest")).distinct()
    )
    signature_table = _build_shape_table(catalogue)
    digests = let(
        _normalize_lines(text_or_empty()),
        lambda lines: _candidate_digests(lines, signature_table),
    )
    candidates = docs.select(
        document_key().alias("key"), digests.alias("digests")
    ).select("key", F.posexplode_outer("digests").alias("place", "digest"))
    is_full_text = F.col("place") == 0
    match = F.when(F.isnotnull("licence"), F.struct("licence", "category"))
    has_full_match = F.size("as_whole") > 0
    matches = F.when(has_full_match, F.col("as_whole")).otherwise(F.col("in_parts"))
    return (
        skew_aware_join(candidates, catalogue, ["digest"], spread_by="key")
        .filter(is_full_text | match.isNotNull())
        .groupBy("key")
        .agg(
            F.max(F.when(is_full_text, F.lower(F.hex("digest")))).alias("digest"),
            F.collect_set(F.when(is_full_text, match)).alias("as_whole"),
            F.collect_set(match).alias("in_parts"),
        )
        .select(
            "key.doc_id",
            "digest",
            _sorted_distinct(matches["licence"]).alias("licences"),
            _sorted_distinct(matches["category"]).alias("categories"),
            has_full_match.alias("is_licence_text"),
        )
    )


def _sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(values)))


def _build_shape_table(catalogue: DataFrame) -> Column:
    """Build a literal hash table of the catalogue's signatures, keyed by prefix."""
    signatures = catalogue.select(
        _slot(F.col("opening")), F.struct("length", "opening", "ending")
    )
    rows = signatures.distinct().take(MAX_CATALOGUE_SIGNATURES + 1)
    slots = [[] for _ in range(_NUM_SLOTS)]
    if len(rows) > MAX_CATALOGUE_SIGNATURES:
        raise ValueError(
            f"scan for at most {MAX_CATALOGUE_SIGNATURES} licence texts at a time"
        )
    for slot, signature in rows:
        slots[slot].append(signature.asDict())
    return F.from_json(F.lit(json.dumps(slots)), f"array<array<{_SIGNATURE_TYPE}>>")


def _slot(prefix: Column) -> Column:
    return F.pmod(F.hash(prefix), _NUM_SLOTS)


def _normalize_lines(text: Column) -> Column:
    """Normalize a text to lowercase letters and digits, with a newline before and after each line."""

    def strip_copyright_notices(lowercased: Column) -> Column:
        has_marker = (
            lowercased.contains("copyright")
            | lowercased.contains("(c)")
            | lowercased.contains("©")
        )
        stripped = F.regexp_replace(lowercased, _COPYRIGHT_NOTICE, "\n")
        return F.when(has_marker, stripped).otherwise(lowercased)

    lines = let(
        F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), strip_copyright_notices
    )
    cleaned = F.replace(
        F.regexp_replace(lines, _LIST_MARKER, "\n"), F.lit("&"), F.lit("and")
    )
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]++", ""),
    )


def _join_lines(lines: Column) -> Column:
    """Concatenate normalized lines, removing "all rights reserved" unless it is the only content."""

    def strip_rights_reserved(text: Column) -> Column:
        return F.coalesce(
            F.nullif(F.replace(text, F.lit(_ALL_RIGHTS_RESERVED)), F.lit("")), text
        )

    return let(F.replace(lines, F.lit("\n")), strip_rights_reserved)


def _candidate_digests(lines: Column, signature_table: Column) -> Column:
    """Hash the whole text, the line spans matching a signature, and lines too short to have one."""
    short_lines = F.regexp_extract_all(
        lines, F.lit(rf"\n([^\n]{{1,{_AFFIX_LENGTH}}}|{_ALL_RIGHTS_RESERVED})(?=\n)")
    )
    spans = let(
        F.replace(lines, F.lit(_ALL_RIGHTS_RESERVED)),
        lambda terms: _matching_line_spans(terms, signature_table),
    )
    candidates = F.array_prepend(F.array_union(spans, short_lines), _join_lines(lines))
    return F.transform(
        candidates,
        lambda candidate: F.when(candidate != "", F.unhex(F.sha2(candidate, 256))),
    )


def _matching_line_spans(lines: Column, signature_table: Column) -> Column:
    def join_and_deduplicate(spans: Column) -> Column:
        return F.array_distinct(
            F.transform(spans, lambda span: F.replace(span, F.lit("\n")))
        )

    def lookup_signatures(prefix: Column) -> Column:
        return F.filter(
            signature_table[_slot(prefix)],
            lambda signature: signature["opening"] == prefix,
        )

    def extract_spans(signature: Column) -> Column:
        prefix, suffix = (
            F.regexp_replace(signature[field], ".", "\n*+$0") for field in _AFFIX_FIELDS
        )
        suffix_offset = signature["length"] - _AFFIX_LENGTH
        pattern = F.format_string(
            r"\n(?!\n)(?=%s)(?:\n*+.){%d}+%s(?=\n)", prefix, suffix_offset, suffix
        )
        return F.regexp_extract_all(lines, pattern, 0)

    prefixes = F.regexp_extract_all(
        lines, F.lit(rf"\n(?!\n)(?=((?:\n*+.){{{_AFFIX_LENGTH}}}+))")
    )
    candidate_signatures = F.flatten(
        F.transform(join_and_deduplicate(prefixes), lookup_signatures)
    )
    return join_and_deduplicate(
        F.flatten(F.transform(candidate_signatures, extract_spans))
    )
