"""Detect benchmark passages in training documents by winnowing.

Documents and benchmark items are reduced to winnowed fingerprints and joined on them, and each
match is extended word by word. Every shared run of `window` words is guaranteed to be found.

If the benchmark's measured size is within `broadcast_bytes`, it is broadcast and the corpus is
scanned once without a shuffle. A larger benchmark uses a shuffle join on fingerprints, which pairs
each document with only the items it overlaps. Both strategies give the same result.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm.arrays import SPANS_TYPE, merge_spans
from tickmark.llm.rows import (
    document_key,
    deduplicate_by_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tickmark.llm.tasks import map_batches, apply_batch_udf, apply_scalar_udf
from tickmark.llm.winnowing import (
    ItemIndex,
    WordHashes,
    winnow_with_windows,
    tokenize_and_hash,
)
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

WINDOW = 10
BROADCAST_BYTES = 32 << 20

_OVERLAP_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
_BYTES_PER_ITEM = 64


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are part of a `window`-word run from a benchmark item.

    An item (`item_id`, `text`) shorter than `window` must match in full, and one with no words
    never matches. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Adds `n_words`, `hit_spans` (maximal runs of matched words, zero-based) and `item_ids` (the
    matched items, as sorted distinct strings). An item with a null id matches but is not listed.
    Null or empty text has no words, long text is never truncated, and duplicate rows each get the
    same result. Empty `docs` gives no rows, and an empty benchmark matches nothing. Input columns
    with the same names as the added ones are overwritten.
    """
    return unpack_row(
        _with_overlap(docs, benchmark, window, broadcast_bytes),
        n_words=F.col("overlap.n_words"),
        hit_spans=F.col("overlap.spans"),
        item_ids=F.col("overlap.item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which `benchmark_overlap` finds no match, unchanged."""
    annotated = _with_overlap(docs, benchmark, window, broadcast_bytes)
    return unpack_row(annotated.filter(F.size("overlap.spans") == 0))


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    if window < 1 or broadcast_bytes < 1:
        raise ValueError("window and broadcast_bytes must be positive")
    items = benchmark.select(
        text_or_empty().cast("binary").alias("data"),
        F.col("item_id").cast("string").alias("item_id"),
    )
    item_bytes = (
        F.length("data") + F.zeroifnull(F.octet_length("item_id")) + _BYTES_PER_ITEM
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes > broadcast_bytes:
        return _overlap_via_shuffle(
            docs, items, window, shares=ceil(total_bytes / broadcast_bytes)
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_item_index(items.collect(), window)
    )
    data = text_or_empty().cast("binary")
    overlap = apply_batch_udf(
        lambda texts: _compute_overlaps(texts, *broadcast_index.value),
        _OVERLAP_SCHEMA,
        data,
    )
    return pack_row(docs, overlap=overlap)


def _build_item_index(
    items: Sequence, window: int
) -> tuple[ItemIndex, list[str | None]]:
    texts = pa.array([item["data"] for item in items], pa.binary())
    return ItemIndex(texts, window), [item["item_id"] for item in items]


def _compute_overlaps(
    texts: pa.Array, index: ItemIndex, item_ids: Sequence[str | None]
) -> list[tuple]:
    words = tokenize_and_hash(texts)
    max_stops = np.zeros(len(words.hashes), np.int64)
    ids_by_text = {}
    for matches in index.shared_spans(words):
        np.maximum.at(max_stops, matches[:, 2], matches[:, 3])
        for text_index, item_index in np.unique(matches[:, :2], axis=0).tolist():
            ids_by_text.setdefault(text_index, set()).add(item_ids[item_index])
    results = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
    for text_index, ids in ids_by_text.items():
        offset, stop = words.bounds[text_index : text_index + 2].tolist()
        starts = np.flatnonzero(max_stops[offset:stop])
        spans = merge_spans(
            zip(starts.tolist(), (max_stops[offset + starts] - offset).tolist())
        )
        results[text_index] = stop - offset, spans, sorted(ids - {None})
    return results


def _overlap_via_shuffle(
    docs: DataFrame, items: DataFrame, window: int, shares: int
) -> DataFrame:
    """Join documents to their candidate items, hashed into `shares` buckets that fit in a task."""
    items = materialize(
        items.distinct().withColumn("item", F.xxhash64("data", "item_id"))
    )
    texts = docs.select(
        text_or_empty().cast("binary").alias("data"), document_key().alias("key")
    )
    candidates = (
        skew_aware_join(
            _candidate_pairs(texts, items, window),
            items,
            ["item"],
            "inner",
            spread_by="key",
        )
        .groupBy("key", F.pmod("item", F.lit(shares)))
        .agg(F.collect_list(F.struct("data", "item_id")).alias("items"))
    )
    overlap = apply_scalar_udf(
        partial(_compute_document_overlap, window),
        _OVERLAP_SCHEMA,
        F.col("data"),
        F.col("items"),
    )
    partial_overlaps = materialize(
        deduplicate_by_key(texts, "key", F.lit(0))
        .join(candidates, "key")
        .select("key", overlap.alias("part"))
        .groupBy("key")
        .agg(F.collect_list("part").alias("parts"))
    )
    merged_overlap = apply_batch_udf(
        _combined,
        _OVERLAP_SCHEMA,
        text_or_empty("row.text").cast("binary"),
        F.col("parts"),
    )
    return (
        pack_row(docs, key=document_key())
        .join(partial_overlaps, "key", "left")
        .withColumn("overlap", merged_overlap)
    )


def _candidate_pairs(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the (`key`, `item`) pairs that share a fingerprint and a full window around it.

    Documents are first semi-joined to the distinct fingerprints, so a phrase common to many items
    does not cause join fan-out.
    """

    def fingerprint_items(data: pa.Array, keys: pa.Array) -> list:
        words = tokenize_and_hash(data)
        item_sizes = np.minimum(np.diff(words.bounds), window)
        return _fingerprint_columns(
            words,
            keys,
            {size: item_sizes == size for size in set(item_sizes.tolist()) - {0}},
        )

    def fingerprint_docs(data: pa.Array, keys: pa.Array) -> list:
        return _fingerprint_columns(
            tokenize_and_hash(data),
            keys,
            dict.fromkeys(window_sizes, np.ones(len(keys), bool)),
        )

    def explode_windows(df: DataFrame, id_col: str) -> DataFrame:
        return materialize(
            df.selectExpr("size", "explode(windows) AS hash", id_col).distinct()
        )

    schema = "size long, fingerprint long, windows array<long>"
    item_fingerprints = materialize(
        map_batches(
            items.select("data", "item"), fingerprint_items, f"{schema}, item long"
        )
    )
    distinct_fingerprints = materialize(
        item_fingerprints.select("size", "fingerprint").distinct()
    )
    window_sizes = [
        row.size for row in distinct_fingerprints.select("size").distinct().take(window)
    ]
    doc_fingerprints = map_batches(
        texts, fingerprint_docs, f"{schema}, key {dict(texts.dtypes)['key']}"
    )
    hits = explode_windows(
        skew_aware_join(
            doc_fingerprints,
            distinct_fingerprints,
            distinct_fingerprints.columns,
            "semi",
            spread_by="key",
        ),
        "key",
    )
    pairs = skew_aware_join(
        hits,
        explode_windows(item_fingerprints, "item"),
        ["size", "hash"],
        "inner",
        spread_by="key",
    )
    return materialize(pairs.select("key", "item").distinct())


def _fingerprint_columns(
    words: WordHashes, keys: pa.Array, masks_by_size: dict[int, np.ndarray]
) -> list:
    """Return the fingerprints and windows of the texts selected by each window size's mask."""
    chunks = []
    for size, mask in (masks_by_size or {1: np.zeros(len(keys), bool)}).items():
        (fingerprints, text_indices, _), windows = winnow_with_windows(words, size)
        columns = (
            np.full_like(text_indices, size),
            fingerprints.view(np.int64),
            windows,
            keys.take(text_indices),
        )
        chunks.append(
            [pa.array(column).filter(mask[text_indices]) for column in columns]
        )
    return [pa.concat_arrays(column) for column in zip(*chunks)]


def _compute_document_overlap(window: int, data: bytes, items: list[dict]) -> tuple:
    return _compute_overlaps(
        pa.array([data], pa.binary()), *_build_item_index(items, window)
    )[0]


def _combined(texts: pa.Array, all_parts: pa.Array) -> list[tuple]:
    return [
        (
            n_words,
            merge_spans(
                tuple(span.values()) for part in parts or () for span in part["spans"]
            ),
            sorted({item_id for part in parts or () for item_id in part["item_ids"]}),
        )
        for n_words, parts in zip(
            np.diff(tokenize_and_hash(texts).bounds).tolist(), all_parts.to_pylist()
        )
    ]
