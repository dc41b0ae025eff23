"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import random
import re

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm import sql
from tickmark.llm.decontamination import (
    BROADCAST_BYTES,
    benchmark_overlap,
    drop_contaminated,
)
from tickmark.llm.queries import benchmark_contamination

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 60], ids=["broadcast", "shuffle"]
)


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_overlap_matches_brute_force(
    spark, rows: list, items: list[tuple], limit: int
) -> None:
    docs = documents(spark, rows)
    actual = benchmark_overlap(
        docs, benchmark(spark, items), broadcast_bytes=limit
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_overlap(
            row.text, items
        )


@parametrize_join_strategy
def test_overlap_matches_brute_force_on_two_word_vocabulary(spark, limit):
    rng = random.Random(0)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    items = [(item_id, random_text(6, 24)) for item_id in range(12)]
    assert_overlap_matches_brute_force(
        spark, [random_text(0, 50) for _ in range(300)], items, limit
    )


def test_common_phrase_in_all_items_and_documents_does_not_cause_matches(spark):
    def build_texts(name: str):
        text_expr = f"'which of the following is the best answer to {name}' || id || ' and why not'"
        return spark.range(30_000).selectExpr(
            f"id AS {name}_id", f"{text_expr} AS text"
        )

    docs = build_texts("doc").union(build_texts("item").filter("item_id = 7"))
    overlap_df = benchmark_overlap(docs, build_texts("item"), broadcast_bytes=1 << 20)
    assert [
        row.item_ids for row in overlap_df.filter("size(hit_spans) > 0").collect()
    ] == [["7"]]


@parametrize_join_strategy
def test_handles_edge_case_rows(spark, limit):
    words = prose(1, 30).split()
    items = [
        (10, " ".join(words)),
        *[(9, " ".join(words[5:20]))] * 2,
        (9, "Solo"),
        (None, "nameless item"),
        (1, None),
        (2, "?!"),
        (3, "Été_2024"),
        (4, "la " * 3000),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        *[(5, "--".join(words[4:16]).upper())] * 2,
        (None, "a nameless item, SOLO"),
        (None, "solos"),
        (6, "ÉTé 2024 but not été 2024"),
        (7, f"{prose(2, 60_000)} {' '.join(words[20:])}"),
        (8, "la " * 30_000),
    ]
    assert_overlap_matches_brute_force(spark, rows, items, limit)


@parametrize_join_strategy
def test_drops_only_contaminated_documents(spark, limit):
    docs = with_clashing_columns(
        documents(spark, ["what is the answer", "what is new", None])
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "The answer")]), broadcast_bytes=limit
    )
    assert clean_df.columns == docs.columns and preserves_clashing_columns(clean_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2]


@parametrize_join_strategy
def test_empty_tables(spark, limit):
    assert_overlap_matches_brute_force(spark, [], [(1, "an item")], limit)
    assert_overlap_matches_brute_force(spark, ["a document"], [], limit)
    assert_overlap_matches_brute_force(spark, ["a document", ""], [(1, None)], limit)


def test_query_matches_reference_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert result.filter("contaminated").count() > 0
    assert_matches_sql(result, sql.BENCHMARK_CONTAMINATION, sample_dir)
