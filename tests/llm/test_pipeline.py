"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm.pieces import decode
from tickmark.llm.tables import read_table

BENCHMARK_QUESTION = prose(900, 15)
CLEAN_DOCS = [(doc_id, prose(doc_id, 40)) for doc_id in range(70)]
LONG_TEXT = prose(901, 30_000)
SEEDED_BAD_DOCS = [
    (100, "too short"),
    (101, " | ".join(prose(902, 40).split())),
    (102, CLEAN_DOCS[5][1].upper()),
    (103, LONG_TEXT),
    (104, f"{LONG_TEXT} edited"),
    (105, f"{prose(903, 40)} {BENCHMARK_QUESTION}"),
    # Dummy password, not a real credential.
    (106, f"{prose(904, 40)} password=opensesame"),
    (107, None),
    (108, ""),
    (None, prose(905, 40)),
    CLEAN_DOCS[6],
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [(101, 0)]
    for name, df in {
        "documents": documents(spark, CLEAN_DOCS + SEEDED_BAD_DOCS).withColumns(
            metadata_columns
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    actual = decode(corpus_pipeline.run(spark, corpus_dir)).orderBy("doc_id").collect()
    redacted = (106, f"{prose(904, 40)} password=[REDACTED]")
    expected = [(None, prose(905, 40)), *CLEAN_DOCS, (103, LONG_TEXT), redacted]
    assert [(row.doc_id, row.decoded) for row in actual] == expected
    assert all(
        (row.n_chars, row.n_pieces) == (len(row.decoded), len(row.ids))
        for row in actual
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    docs = with_clashing_columns(
        read_table(spark, corpus_dir, "documents"), "kept", "secrets"
    )
    result = stage(spark, docs, corpus_dir)
    assert preserves_clashing_columns(result)
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
