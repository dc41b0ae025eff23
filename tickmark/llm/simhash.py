"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated first, so exact duplicates add no further cost. The bits are then
split into `max_distance` + 1 blocks; two fingerprints within that Hamming distance match in at
least one block and so share a bucket. Buckets larger than `bucket_limit` are split recursively on
their remaining bits, without losing any matches. Tasks search their buckets with a `GrayIndex` and
emit only a spanning forest of the matches, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickmark.llm.arrays import union_sets
from tickmark.llm.gray_index import GrayIndex, gray_rank
from tickmark.llm.rows import (
    document_key,
    deduplicate_by_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tickmark.llm.tasks import map_partitions, apply_scalar_udf
from tickmark.plans.frames import constant_rows, union_all
from tickmark.plans.graphs import connected_components
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 2048

_BITS = 64
_SEED = 42
_SHINGLES_PER_BLOCK = 1 << 15
_FINGERPRINTS_PER_INDEX = 1 << 16
_PATHS_PER_SEARCH = 1 << 20


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. A null text or one without words has
    fingerprint 0, and tied bits are 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_scalar_udf(
        partial(_compute_fingerprint, shingle_words), "long", text.cast("binary")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (signed) and `component_id`, the smallest
    id in the cluster, which is null only if all its ids are null. Texts without words form one
    cluster, and long texts are not truncated. Empty input produces empty output, and other input
    columns are ignored.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, bucket_limit)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the smallest id.

    Null ids sort last, and ties on id are broken by a content hash. Retained rows are returned
    unchanged, regardless of their column names.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, bucket_limit)
    representatives = clusters.filter(F.col("key") == F.col("leader")).select("key")
    deduplicated = deduplicate_by_key(
        pack_row(docs, key=document_key()), "key", _tiebreak_hash(docs)
    )
    return unpack_row(deduplicated.join(representatives, "key", "semi"))


def _tiebreak_hash(docs: DataFrame) -> Column:
    non_text_columns = (
        F.col("row")[name].cast("string") for name in docs.columns if name != "text"
    )
    return F.xxhash64(F.isnull("row.text"), *non_text_columns)


def _compute_fingerprint(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (its cluster representative's key)."""
    if not 0 <= max_distance < _BITS or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and bucket_limit 2 to that or more"
        )
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("key"), fingerprint))
    representatives = materialize_with_cleanup(
        docs.sparkSession,
        partial(_find_representatives, fingerprints, max_distance, bucket_limit),
    )
    return skew_aware_join(
        fingerprints, representatives, ["fingerprint"], spread_by="key"
    )


def _find_representatives(
    prints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest key in its cluster."""
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    distinct_fingerprints = materialize(
        prints.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    buckets = _assign_buckets(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_limit
    )
    edges = map_partitions(
        buckets.repartition("mask", "bits").sortWithinPartitions("mask", "bits"),
        partial(_generate_spanning_edges, max_distance),
        "src long, dst long",
    )
    components = connected_components(
        edges.selectExpr("string(src) src", "string(dst) dst")
    )
    component_lookup = components.selectExpr(
        "bigint(node) fingerprint", "bigint(component) component"
    )
    members = materialize(
        distinct_fingerprints.join(component_lookup, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(min_key.alias("leader"))
    )
    return skew_aware_join(
        members, representatives, ["component"], spread_by="key"
    ).select("fingerprint", "leader")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to buckets keyed by a `mask` and the `bits` that it selects."""
    bucket_keys = ["mask", "bits"]
    finalized = []
    num_blocks = max_distance + 1
    masked = fingerprints.withColumn(
        "mask", F.explode(F.lit(_extend_mask(0, num_blocks)))
    )
    while True:
        bucketed = masked.selectExpr(
            "mask", "fingerprint & mask AS bits", "fingerprint"
        )
        bucket_sizes = bucketed.groupBy(*bucket_keys).count()
        oversized_buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(F.col("count") > bucket_limit),
            masks=F.collect_set("mask"),
        )
        if not (masks := list(metrics["masks"])):
            return union_all([*finalized, bucketed]).select(*bucket_keys, "fingerprint")
        finalized.append(
            skew_aware_join(
                bucketed,
                oversized_buckets,
                bucket_keys,
                "anti",
                spread_by="fingerprint",
            )
        )
        oversized_members = skew_aware_join(
            bucketed, oversized_buckets, bucket_keys, "semi", spread_by="fingerprint"
        )
        to_split = materialize(
            oversized_members.selectExpr("mask AS parent", "fingerprint").distinct()
        )
        # The number of masks is bounded by the settings alone: at most 4 ** 7 with the defaults.
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, num_blocks)
        ]
        mask_lookup = constant_rows(
            to_split.sparkSession, mask_pairs, "parent long, mask long"
        )
        masked = to_split.join(mask_lookup, "parent")


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unmasked bits round-robin into blocks and return the mask extended by each."""
    signed_bits = [*(1 << position for position in range(_BITS - 1)), -1 << _BITS - 1]
    unmasked_bits = [bit for bit in signed_bits if not mask & bit]
    return [mask + sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _generate_spanning_edges(
    max_distance: int, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    fingerprints, bucket_sizes = [], []
    for _, bucket in groupby(rows, itemgetter(0, 1)):
        members = [fingerprint for _, _, fingerprint in bucket]
        if len(members) > 1:
            fingerprints += members
            bucket_sizes.append(len(members))
        if len(fingerprints) >= _FINGERPRINTS_PER_INDEX:
            yield from _build_spanning_forest(fingerprints, bucket_sizes, max_distance)
            fingerprints, bucket_sizes = [], []
    if bucket_sizes:
        yield from _build_spanning_forest(fingerprints, bucket_sizes, max_distance)


def _build_spanning_forest(
    fingerprints: list[int], bucket_sizes: list[int], max_distance: int
) -> Iterator[tuple]:
    """Link each fingerprint in consecutive buckets to its component's root within that bucket."""
    codes = np.array(fingerprints, np.int64).view(np.uint64)
    bucket_stops = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    codes = codes[np.lexsort((gray_rank(codes), bucket_stops))]
    index = GrayIndex(codes)
    positions = np.arange(len(codes))
    roots = positions.copy()
    batch_size = max(1, _PATHS_PER_SEARCH // max(bucket_sizes))
    for start in range(0, len(codes), batch_size):
        union_sets(
            roots,
            *index.later_neighbours(
                positions[start : start + batch_size], bucket_stops, max_distance
            ),
        )
    signed_codes = codes.view(np.int64)
    is_non_root = roots != positions
    return zip(
        signed_codes[is_non_root].tolist(), signed_codes[roots[is_non_root]].tolist()
    )
