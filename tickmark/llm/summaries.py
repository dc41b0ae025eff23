"""Flat summary reports, with counts and digests, for the prefix trie and periodic runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm.periodic_runs import collapse_runs, most_repeated_run
from tickmark.llm.prefix_trie import compute_terminal_digests, build_prefix_trie


def summarize_prefix_savings(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize each node of the conversation prefix trie, counting each byte as one token."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(compute_terminal_digests(trie), "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Count each document's periodic runs and report the one with the most repetitions."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    collapsed_docs = collapse_runs(docs.select("doc_id", "text"))
    return collapsed_docs.withColumn("top", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *("top.start", "top.length", "top.period"),
        F.expr("1000 * top.length div top.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
