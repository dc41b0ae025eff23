"""Corpus operators exposed as queries that take a Spark session and a data directory.

Where an operator returns texts or spans, these queries report counts and digests so that two runs
are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.llm import (
    decontamination,
    licences,
    main_text,
    pieces,
    quality,
    repeats,
    simhash,
)
from tickmark.llm.known_licences import known_licences
from tickmark.llm.minhash import MinHashSettings, cluster_similar_documents
from tickmark.llm.page_layouts import generate_labelled_pages
from tickmark.llm.repeat_groups import shared_passages
from tickmark.llm.rows import document_key, text_or_empty
from tickmark.llm.secret_scan import (
    LEARNED_KIND,
    PATTERN_KINDS,
    find_secrets,
    learn_formats,
)
from tickmark.llm.tables import read_table
from tickmark.plans.staging import materialize


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeats of 400 bytes or more.

    Fifty words often take fewer bytes than that, so the result also lists the maximal `passages` of
    fifty words or more shared with other documents, with their repeat groups and byte coverage.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages_df = shared_passages(docs)
    removed_bytes = _total_span_length("removed")
    removal_stats = repeats.remove_repeats(docs).select(
        document_key().alias("key"),
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    shared_bytes_sql = """aggregate(passages, struct(0L AS bytes, 0L AS reach), (seen, next) -> struct(
        seen.bytes + greatest(next.stop - greatest(next.start, seen.reach), 0) AS bytes,
        greatest(next.stop, seen.reach) AS reach)).bytes"""
    return (
        removal_stats.join(passages_df, "key", "left")
        .withColumn("passages", F.ifnull("passages", F.array()))
        .select(
            *removal_stats.drop("key").columns,
            (F.size("passages") > 0).alias("shares_passage"),
            F.expr(shared_bytes_sql).alias("n_shared"),
            _count(F.array_distinct("passages.repeat_id")).alias("n_groups"),
            "passages",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap_df = decontamination.benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, either as full licence texts or as notices."""
    return licences.scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality cutoffs calibrated on the labels for its language."""
    docs = read_table(spark, data_dir, "documents", "lang").select(
        "doc_id", "text", "lang"
    )
    metrics_df = materialize(quality.add_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        metrics_df, read_table(spark, data_dir, "labels")
    )
    return quality.apply_cutoffs(metrics_df, cutoffs).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "severity", "worst_rule", "cutoff"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labelled pages of many layouts."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages, main_text.fit_content_model(generate_labelled_pages(spark))
    ).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document. The base columns cover only the fixed patterns.

    Each span covers the full match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        return F.struct(
            start.alias("start"),
            F.array_position(F.lit([*PATTERN_KINDS, LEARNED_KIND]), kind).alias("rank"),
            F.concat_ws(":", kind, start, secret["stop"]).alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return find_secrets(docs, learn_formats(docs)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into its best segmentations and check that decoding round-trips."""
    encoded = pieces.encode(read_table(spark, data_dir, "documents"))
    return pieces.decode(encoded).select(
        "doc_id",
        _count("ids").alias("n_pieces"),
        *("ids", "score", "alternatives"),
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams and keep one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(docs, MinHashSettings(shingle_words=2))


def _count(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )
