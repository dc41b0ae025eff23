"""Detect near-duplicate customer names, where a typo splits one customer's exposure in two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.text import folded, all_non_empty
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize


def find_near_duplicate_names(raw_ledger: DataFrame) -> DataFrame:
    """Find all pairs of normalized customer names with a Levenshtein distance of 1.

    Such names share the prefix before the edit and the suffix after it. A blocking step first
    checks this per name segment, which prunes most names cheaply. It is then checked for each
    position in the remaining segments. Names that share a deletion key are a match, so the
    self-join produces no false candidates other than hash collisions.
    """
    names = materialize(
        raw_ledger.groupBy(folded("customer").alias("name"))
        .agg(F.count("*").alias("rows"))
        .filter(all_non_empty("name"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    deletion_keys = _build_deletion_keys(_build_candidate_segments(names))
    full_length_keys = deletion_keys.filter(~F.col("is_shorter")).select(
        "spot", F.col("id").alias("other")
    )
    pairs = (
        deletion_keys.join(full_length_keys, "spot")
        .filter(F.col("is_shorter") | (F.col("id") < F.col("other")))
        .select("id", "other")
        .distinct()
    )
    for id_column in ("id", "other"):
        name_lookup = names.select("id", F.struct("name", "rows")).toDF(
            id_column, f"{id_column}_entry"
        )
        pairs = pairs.join(name_lookup, id_column)
    first = F.least("id_entry", "other_entry")
    second = F.greatest("id_entry", "other_entry")
    # Deletion keys are hashes, so verify the edit distance to rule out collisions.
    return pairs.filter(F.levenshtein(first["name"], second["name"], 1) == 1).select(
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        first["rows"].alias("rows_a"),
        second["rows"].alias("rows_b"),
    )


def _build_candidate_segments(names: DataFrame) -> DataFrame:
    """Split names into segments and keep those whose prefix and suffix match another name's.

    Each name is split twice: as is, and as if one character were missing from the segment. The
    segment width is the square root of the name length, which limits the cost of very long names.
    """
    size = F.col("size")
    start = F.col("start")
    width = F.col("width")
    suffix_length = F.greatest(size - start - width, F.lit(0))
    missing_chars = F.col("is_shorter").cast("int")
    segments = (
        names.withColumn("is_shorter", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("size", F.length("name") + missing_chars)
        .withColumn("width", F.ceil(F.sqrt(size)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, width)))
        .select(
            "id",
            "is_shorter",
            F.xxhash64(
                size, start, F.left("name", start), F.right("name", suffix_length)
            ).alias("around"),
            F.substr(
                "name", start + 1, size - start - suffix_length - missing_chars
            ).alias("piece"),
        )
    )
    candidate_blocks = (
        segments.groupBy("around")
        .agg(F.count("*").alias("names"), F.bool_and("is_shorter").alias("all_shorter"))
        .filter((F.col("names") > 1) & ~F.col("all_shorter"))
    )
    blocking_keys = materialize(candidate_blocks.select("around"))
    return skew_aware_join(segments, blocking_keys, ["around"], "semi", spread_by="id")


def _build_deletion_keys(segments: DataFrame) -> DataFrame:
    """Build a hash key per segment position that identifies the name without that character."""
    position = F.col("at")
    is_shorter = F.col("is_shorter")
    last_position = F.length("piece") + is_shorter.cast("int")
    remainder = F.when(is_shorter, F.col("piece")).otherwise(
        F.overlay("piece", F.lit(""), position, 1)
    )
    return segments.withColumn(
        "at", F.explode(F.sequence(F.lit(1), last_position))
    ).select("id", is_shorter, F.xxhash64("around", position, remainder).alias("spot"))
