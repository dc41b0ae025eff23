"""Tests for materialized intermediate results, table sinks and keyed tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import tuples
from tests.recording import recorded_plans
from tickmark import storage
from tickmark.plans.frames import constant_rows
from tickmark.plans.sieve import split_by_bloom_filter
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    materialize_bucketed,
    release,
    run_concurrently,
    staging_scope,
)
from tickmark.sources.keyed_table import KeyedTable
from tickmark.sources.sinks import FORMATS, write_dated, write_table

SCHEMA = "key string, serial long"


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_dir = Path(urlparse(storage.get_shared_folder(spark)).path)
    assert first_input_file(materialize(spark.range(3))).is_relative_to(shared_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,512]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={storage.CHECKPOINT_SETTING: "hdfs:///x/"}, sparkContext=context
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///x"


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with staging_scope(spark):
        [inner_file] = run_concurrently(
            spark, [lambda: first_input_file(materialize(spark.range(3)))]
        )
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert (
        materialize_with_cleanup(spark, build).count() == 2
        and not first_input_file(intermediate_dfs[0]).exists()
    )


def test_release_deletes_only_staged_tables(spark, tmp_path):
    staged_df = materialize(spark.range(3))
    written_df = write_table(staged_df, str(tmp_path / "t")).read()
    staged_file = first_input_file(staged_df)
    written_file = first_input_file(written_df)
    release(staged_df, staged_df, written_df)
    assert written_file.exists() and not staged_file.exists()


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_table_round_trips_values(spark, tmp_path, file_format):
    values = [None, "", " padded\t", '"quoted", twice ""', "g\\", "#h", "é😀"]
    values += ["a\nb", "c\r\nd", "e\rf"]
    rows = {(value, i) for i, value in enumerate(values)}
    written_table = write_table(
        constant_rows(spark, rows, SCHEMA), str(tmp_path / "t"), file_format
    )
    assert tuples(written_table.read()) == rows


def test_empty_csv_table_keeps_header(spark, tmp_path):
    write_table(constant_rows(spark, [], SCHEMA), str(tmp_path / "t"), "csv")
    assert [part_file.read_text() for part_file in tmp_path.glob("t/*.csv")] == [
        "key,serial\n"
    ]


def test_write_dated_overwrites_only_its_date_partition_even_when_empty(
    spark, tmp_path
):
    for as_of, rows in [
        ("2026-03-31", [("a", 1)]),
        ("2026-06-30", [("b", 2)]),
        ("2026-06-30", []),
    ]:
        write_dated(
            constant_rows(spark, rows, SCHEMA),
            str(tmp_path),
            as_of,
            partition_by=["key"],
        )
    stored_df = spark.read.parquet(str(tmp_path))
    assert tuples(stored_df.select(F.col("as_of").cast("string"), "key")) == {
        ("2026-03-31", "a")
    }


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], spread_by="serial", snapshot_every=2
    )


def test_commit_replaces_all_rows_per_key_and_old_versions_stay_readable(
    spark, table, tmp_path
):
    commits = [
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4)],
        [("a", 5)],
        [],
        [(None, 6)],
        [("b", 7)],
    ]
    expected_states = [set()]
    for rows in commits:
        table.commit(constant_rows(spark, rows, SCHEMA))
        expected_states.append(
            {row for row in expected_states[-1] if row[0] not in dict(rows)} | set(rows)
        )
    assert [
        tuples(table.read(before=version)) for version in range(7)
    ] == expected_states
    assert not any("commits/0000000003" in path for path in table.read().inputFiles())

    (tmp_path / "snapshots" / "0000000000-0000000003" / "_SUCCESS").unlink()
    assert tuples(table.read()) == expected_states[-1]


def test_keyed_table_path_may_contain_glob_characters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "audit [2026] {q2}"), SCHEMA, ["key"])
    for serial in (1, 2):
        table.commit(constant_rows(spark, [("a", serial)], SCHEMA))
    assert (table.next_version(), tuples(table.read())) == (2, {("a", 2)})


def test_merge_ignores_rows_that_are_not_newer(spark, table):
    table.merge(
        constant_rows(spark, [("a", 5), ("b", 5), ("c", 5)], SCHEMA), ["serial"]
    )
    updates_df = constant_rows(spark, [("a", 4), ("b", 5), ("c", 6), ("d", 1)], SCHEMA)
    assert tuples(table.merge(updates_df, ["serial"])) == {("c", 6), ("d", 1)}
    assert tuples(table.read()) == {("a", 5), ("b", 5), ("c", 6), ("d", 1)}


def test_incomplete_commit_is_ignored_and_overwritten(spark, table, tmp_path):
    table.commit(constant_rows(spark, [("a", 1)], SCHEMA))
    table.commit(constant_rows(spark, [("a", 2)], SCHEMA))
    (tmp_path / "commits" / "0000000001" / "_SUCCESS").unlink()
    assert tuples(table.read()) == {("a", 1)}
    table.commit(constant_rows(spark, [("b", 3)], SCHEMA))
    assert tuples(table.read()) == {("a", 1), ("b", 3)}


def test_deleting_expired_folders_preserves_retained_versions(spark, table):
    for serial in range(7):
        table.commit(constant_rows(spark, [("a", serial), (str(serial), 0)], SCHEMA))
    expected_states = [tuples(table.read(before=version)) for version in (6, 7)]
    expired = table.expired_folders(keep_versions=1)
    assert len(expired) == 7
    for folder in expired:
        shutil.rmtree(folder)
    assert [tuples(table.read(before=version)) for version in (6, 7)] == expected_states
    table.commit(constant_rows(spark, [("z", 1)], SCHEMA))
    assert tuples(table.read()) == expected_states[-1] | {("z", 1)}


def test_small_merge_reads_only_files_with_matching_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    table = KeyedTable(session, str(tmp_path), "key bigint, turn int", ["key"])
    table.commit(session.range(8_000).selectExpr("id AS key", "1 AS turn"))
    all_files = set(tmp_path.glob("**/*.parquet"))
    matching_files = {
        file
        for file in tmp_path.glob("snapshots/**/*.parquet")
        if min(pq.ParquetFile(file).read()["key"].to_pylist()) < 10
    }
    assert len(matching_files) <= 10 < len(all_files) / 3
    for file in all_files - matching_files:
        file.write_text("Spoilt on purpose, so that reading it would fail.")
    updates_df = session.range(10).selectExpr("id AS key", "int(id % 3) AS turn")
    assert tuples(table.merge(updates_df, ["turn"])) == {(2, 2), (5, 2), (8, 2)}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(stressed):
    df = stressed.range(20_000).selectExpr(
        "nullif(string(id), '0') AS key", "id AS serial"
    )
    candidates, non_matches = map(
        tuples, split_by_bloom_filter(df, df.filter("serial % 10 = 0"), ["key"])
    )
    assert len(candidates) + len(
        non_matches
    ) == 20_000 and candidates | non_matches == tuples(df)
    assert all(serial % 10 for _, serial in non_matches) and len(candidates) < 2_500


def test_read_does_not_shuffle_unchanged_keys(spark, tmp_path):
    def count_shuffled_rows(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_shuffled_rows, children)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, str(tmp_path), "key bigint, turn int", ["key"])
    table.commit(session.range(20_000).selectExpr("id AS key", "1 AS turn"))
    table.commit(session.range(0, 20_000, 40).selectExpr("id AS key", "2 AS turn"))
    df = table.read()
    assert sorted(df.collect()) == [
        (key, 1 if key % 40 else 2) for key in range(20_000)
    ]
    assert 0 < count_shuffled_rows(df._jdf.queryExecution().executedPlan()) < 4_000


@pytest.mark.parametrize("keys", [[], [None, None, 1, 1, *range(2, 20)]])
def test_join_does_not_shuffle_bucketed_table(spark, tmp_path, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "audit [2026] 100%"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = constant_rows(session, enumerate(keys), "number long, key long")
    with staging_scope(session):
        bucketed_df = materialize_bucketed(df, "key")
        with recorded_plans() as plans:
            joined_rows = tuples(
                bucketed_df.join(session.range(9).toDF("key"), "key", "left")
            )
        assert joined_rows == {(key, number) for number, key in enumerate(keys)}
        assert plans[0].count(") Exchange") == 1
        assert not session.catalog.listTables(pattern="tickmark_*")
        release(bucketed_df)
        assert not list(tmp_path.rglob("*.parquet"))
