"""Find and remove long repeated passages using a bucketed suffix array.

A corpus-wide suffix array does not fit on one machine, and is unnecessary: suffixes only need to be
compared if they share their first `min_length` symbols, their *window*. Symbols are bytes or hashed
words.

1. Each window selects an *anchor*, a long content-defined substring, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *fragment*.
2. Only hashes are shuffled to find recurring anchors. The text of each distinct fragment with such
   an anchor is then fetched once, regardless of how many copies it has.
3. Fragments with the same anchor form a bucket, whose enhanced suffix array is scanned for maximal
   repeats. These are joined back to every occurrence of the fragment. A fragment that is alone in
   its bucket needs no comparison, so its text is not fetched.

The texts are shuffled once and stored by id. Each step that needs them joins its requests on id.

A bucket with more than `bucket_limit` distinct fragments is split again using longer anchors, and
ultimately whole windows, which leaves one fragment per bucket. This does not affect which bytes are
removed.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tickmark.llm.arrays import (
    SPANS_TYPE,
    group_windows_by_anchor,
    concatenated,
    split_at_offsets,
    merge_spans,
    outside,
    wrapping_powers,
)
from tickmark.llm.rows import (
    document_key,
    deduplicate_by_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tickmark.llm.shingles import hash_words
from tickmark.llm.suffix_array import Fragment, defining_repeats, maximal_repeats
from tickmark.llm.tasks import map_partitions, map_batches, apply_scalar_udf
from tickmark.plans.frames import union_all
from tickmark.plans.skew import find_hot_keys, get_hot_key_threshold, skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    materialize_bucketed,
    materialize_with_count,
    release,
    eager_shuffle_cleanup,
)

MIN_LENGTH = 400
BUCKET_LIMIT = 256
HASH_BASE = 0x9E3779B97F4A7C15

_MAX_WINDOWS_PER_FRAGMENT = 256
_NARROWING_FACTOR = 16
_PROBED_SHARE = 0.01
_SEGMENT_SCHEMA = "struct<layout: long, n_places: long, is_open_before: boolean, is_open_after: boolean>"


class TextUnit(NamedTuple):
    """The unit in which repeats are measured: symbols of `step` bytes each.

    `encode` converts binary texts to one concatenated symbol buffer and the texts' boundary offsets.
    """

    encode: Callable[[pa.Array], tuple[bytes, np.ndarray]]
    step: int


def _encode_word_hashes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    hashes, bounds = hash_words(*concatenated(texts))
    return hashes.tobytes(), bounds * hashes.itemsize


BYTES = TextUnit(concatenated, 1)
WORDS = TextUnit(_encode_word_hashes, 8)


class SearchConfig(NamedTuple):
    """Repeat search settings. If `names_repeats` is false, only the covered spans are reported."""

    min_length: int
    bucket_limit: int
    unit: TextUnit
    names_repeats: bool

    @property
    def window_bytes(self) -> int:
        """The size of `min_length` symbols in bytes."""
        return self.min_length * self.unit.step

    @property
    def width(self) -> int:
        """The number of candidate anchor start positions in a window."""
        if self.min_length < 1 or self.bucket_limit < 1:
            raise ValueError("min_length and bucket_limit must be positive")
        return min(_MAX_WINDOWS_PER_FRAGMENT, ceil(self.min_length * 2 / 3))


class _RepeatSegment(NamedTuple):
    """The part of a repeat within one bucket. An end is open if it may extend beyond the bucket."""

    layout: int
    n_places: int
    is_open_before: bool
    is_open_after: bool


def shift_layout_hash(layout: int, distance: int) -> int:
    """Return the layout hash after shifting every occurrence forward by `distance` bytes.

    A *layout* is a 64-bit hash of a set of occurrences: the sum of each one's text hash times
    `HASH_BASE` to the power of its offset. Layouts can therefore be added without knowing the
    individual occurrences.
    """
    return (layout * pow(HASH_BASE, distance, 2**64) + 2**63) % 2**64 - 2**63


def find_repeated_segments(
    docs: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of every bucket's `defining_repeats`, and the candidate texts.

    The first DataFrame has the text `id`, `start` and `stop` in the encoded text, the repeat's
    `layout` hash and occurrence count (`n_places`), and the `is_open_before` and `is_open_after`
    flags. The second has one row per text that may contain a repeat, with its `id` (a hash of the
    document key), `key` and `data`.
    """
    texts = _prepare_texts(docs).selectExpr(
        "data",
        "xxhash64(id) AS id",
        "copies",
        "xxhash64(id) | 1 AS layout",
        "id AS key",
    )
    occurrences = _find_recurring_fragments(texts.drop("key"), search.width, search)
    distinct_texts = deduplicate_by_key(
        texts.select("id", "key", "data"), "id", F.lit(0)
    )
    candidate_texts = materialize_bucketed(
        distinct_texts.join(occurrences.select("id").distinct(), "id", "semi"), "id"
    )
    return (
        _find_repeats(occurrences, candidate_texts, search).select(
            "id", "start", "stop", "repeat.*"
        ),
        candidate_texts,
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove every byte that belongs to a substring of `min_length` bytes occurring more than once.

    All occurrences are removed, including those within one document, and a duplicate row counts as
    a repeat. Adds `removed`, the maximal removed byte spans, and `kept`, the remaining bytes. `kept`
    is binary because a span boundary can fall inside a character. Existing columns with those names
    are replaced. A null or empty text has no kept or removed bytes, very long texts are searched in
    full, and empty input produces empty output.
    """
    search = SearchConfig(min_length, bucket_limit, BYTES, names_repeats=False)
    width = search.width
    data = text_or_empty("row.text").cast("binary")
    rows = pack_row(docs, id=document_key())

    def build_spans() -> DataFrame:
        distinct_texts = deduplicate_by_key(
            rows.select("id", data.alias("data")), "id", F.lit(0)
        )
        repeats_df = _find_repeats(
            _find_recurring_fragments(_prepare_texts(docs), width, search),
            distinct_texts,
            search,
        )
        return repeats_df.groupBy("id").agg(
            F.collect_set(F.array("start", "stop")).alias("spans")
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        # Duplicate rows would land in one stored bucket, which cannot be split like a shuffle partition.
        if find_hot_keys(docs, ["doc_id"]) is None:
            rows = materialize_bucketed(rows, "id")
        spans_df = materialize_with_cleanup(docs.sparkSession, build_spans)
    rows_with_spans = rows.join(spans_df, "id", "left")
    udf_input = F.nvl2("spans", data, F.lit(b""))
    result = apply_scalar_udf(
        _remove_spans, f"removed {SPANS_TYPE}, kept binary", udf_input, F.col("spans")
    )
    return unpack_row(
        rows_with_spans,
        removed=result["removed"],
        kept=F.nvl2("spans", result["kept"], data),
    )


def _remove_spans(data: bytes, spans: list[list[int]] | None) -> tuple[list, bytes]:
    removed = merge_spans(spans or ())
    return removed, b"".join(outside(data, removed))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        text_or_empty().cast("binary").alias("data"),
        document_key().alias("id"),
        F.expr("1L AS copies"),
        F.expr("0L AS layout"),
    )


def _find_repeats(
    occurrences: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find the repeats in all occurrences returned by `_find_recurring_fragments`."""
    whole_repeats = occurrences.filter("is_whole").selectExpr(
        "*", "0L AS start", "size AS stop"
    )
    unresolved = occurrences.filter("NOT is_whole").drop("repeat")
    return _find_repeats_at(unresolved, texts, search.width, search).union(
        _to_text_offsets(whole_repeats, search)
    )


def _find_repeats_at(
    occurrences: DataFrame, texts: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    """Return `id`, `repeat`, `start` and `stop` for repeats at the given occurrences in distinct texts."""
    repeats_df = (
        _find_bucket_repeats(occurrences, texts, width, search)
        if width > 1
        else _find_single_window_repeats(occurrences, search)
    )
    return _to_text_offsets(
        skew_aware_join(occurrences, repeats_df, ["fragment"], "inner", spread_by="id"),
        search,
    )


def _to_text_offsets(repeats_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Convert `start` and `stop` from fragment-relative to text-relative offsets."""
    period = F.col("size") - search.window_bytes + search.unit.step
    last_offset = F.col("offset") + (F.col("times") - 1) * period
    if search.names_repeats:
        repeats_df = repeats_df.withColumn(
            "offset", F.explode(F.sequence("offset", last_offset, period))
        )
        last_offset = F.col("offset")
    stop = (last_offset + F.col("stop")).alias("stop")
    return repeats_df.select("id", "repeat", F.expr("offset + start AS start"), stop)


def _find_bucket_repeats(
    occurrences: DataFrame, texts: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    fragments = _distinct_fragments(texts, occurrences, search.unit)
    bucket_sizes = fragments.groupBy("anchor").count()
    oversized_buckets, n_oversized = materialize_with_count(
        bucket_sizes.filter(F.col("count") > search.bucket_limit)
    )
    if n_oversized:
        regular_fragments, hot_fragments = (
            skew_aware_join(
                fragments, oversized_buckets, ["anchor"], how, spread_by="fragment"
            )
            for how in ("anti", "semi")
        )
        hot_texts = hot_fragments.select(
            "data", F.col("fragment").alias("id"), "copies", "layout"
        )
        sub_width = ceil(width / _NARROWING_FACTOR / search.unit.step)
        sub_search = search._replace(unit=TextUnit(concatenated, search.unit.step))
        # All windows of a fragment overlap in its anchor, so their union is a single span.
        hot_repeats = (
            _find_repeats_at(
                materialize(_split_into_fragments(hot_texts, sub_width, sub_search)),
                hot_texts,
                sub_width,
                sub_search,
            )
            .groupBy("id", "repeat")
            .agg(F.min("start"), F.max("stop"))
        )
        repeats_df = materialize(
            _scan_fragments(regular_fragments, search).union(hot_repeats)
        )
    else:
        repeats_df = materialize(_scan_fragments(fragments, search))
    release(fragments, oversized_buckets)
    return repeats_df


def _find_single_window_repeats(
    occurrences: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find repeats in single-window buckets, where the window is a repeat if it has duplicates."""
    repeat = _whole_fragment_repeat(F.col("copies"), F.col("layout"), search)
    return (
        occurrences.groupBy("fragment", "size")
        .agg(*_occurrence_totals())
        .filter(F.col("copies") > 1)
        .select("fragment", repeat, F.expr("0L AS start"), F.col("size").alias("stop"))
    )


def _whole_fragment_repeat(
    copies: Column, layout: Column, search: SearchConfig
) -> Column:
    segment = F.struct(layout, copies, F.lit(True), F.lit(True)).cast(_SEGMENT_SCHEMA)
    return F.when(F.lit(search.names_repeats), segment).alias("repeat")


def _occurrence_totals(over_clause: str = "") -> tuple[Column, Column]:
    wrapping_sum_sql = f"pmod(sum(CAST(layout AS decimal(27))) {over_clause} + {2**63}, {2**64}) - {2**63}"
    return F.expr(f"sum(copies) {over_clause} AS copies"), F.expr(
        f"bigint({wrapping_sum_sql}) AS layout"
    )


def _find_recurring_fragments(
    texts: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    """Return the occurrences of fragments whose anchor appears more than once.

    If all occurrences of an anchor have the same fragment, `is_whole` is true and that fragment is
    their only `repeat`. Occurrences of a hot anchor are always kept, so they can be salted across
    partitions instead of being colocated.
    """
    fragments = _split_into_fragments(texts, width, search)
    hot_anchors = _detect_hot_anchors(texts, width, search)
    is_hot = F.col("anchor").isin(hot_anchors)
    partition_key = "dealt" if hot_anchors else "anchor"
    salted_key = F.when(is_hot, F.xxhash64("id", "offset")).otherwise(F.col("anchor"))
    bucket_window = Window.partitionBy(partition_key)
    is_whole = ~is_hot & (
        F.min("fragment").over(bucket_window) == F.max("fragment").over(bucket_window)
    )
    repeat = _whole_fragment_repeat(
        *_occurrence_totals(f"OVER (PARTITION BY {partition_key})"), search
    )
    return materialize(
        fragments.withColumn("dealt", salted_key)
        .withColumn("recurs", is_hot | (F.sum("copies").over(bucket_window) > 1))
        .filter("recurs")
        .select(*fragments.columns, is_whole.alias("is_whole"), repeat)
    )


def _detect_hot_anchors(
    texts: DataFrame, width: int, search: SearchConfig
) -> list[int]:
    """Detect hot anchors in a sample of the texts. This affects partitioning, not the result."""
    spark = texts.sparkSession
    counts = (
        _split_into_fragments(texts.sample(_PROBED_SHARE, seed=0), width, search)
        .groupBy("anchor")
        .count()
    )
    hot_counts = counts.filter(
        F.col("count") > get_hot_key_threshold(spark) * _PROBED_SHARE
    )
    # At most this many anchors can each fill half a shuffle partition.
    max_hot_anchors = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return [
        row.anchor for row in hot_counts.orderBy(F.desc("count")).take(max_hot_anchors)
    ]


def _split_into_fragments(
    texts: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    """Split rows of `data`, `id`, `copies` and `layout` into fragments.

    Consecutive identical fragments in periodic text are run-length encoded as one row, with the run
    length in `times`.
    """
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, copies long, layout long, times long, "
        "offset long, size long, lead long, anchor long, fragment binary"
    )
    return map_batches(texts, partial(_fragment_batch, width, search), schema)


def _fragment_batch(
    width: int, search: SearchConfig, texts: pa.Array, *columns: pa.Array
) -> tuple:
    (ids, copies, layouts), (encode, step) = columns, search.unit
    data, bounds = encode(texts)
    anchor_size = (search.min_length - width + 1) * step
    # Anchors are selected by their first eight bytes, which can be read as a single integer.
    prefixes = np.ndarray(len(data) // step, "<u8", data + bytes(8), strides=step)
    if anchor_size < 8:
        prefixes = prefixes & np.uint64(256**anchor_size - 1)
    text_indices, *symbol_offsets = group_windows_by_anchor(
        prefixes, bounds // step, search.min_length, width
    )
    starts, stops, anchors = (offsets * step for offsets in symbol_offsets)
    fragments = map(data.__getitem__, map(slice, starts.data, stops.data))
    digests = np.fromiter(map(xxh3_128_digest, fragments), "V16")
    is_run_start = np.ones(len(digests), bool)
    is_run_start[1:] = (digests[1:] != digests[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(digests))
    layouts = layouts.to_numpy()[text_indices] * wrapping_powers(
        HASH_BASE, starts - bounds[text_indices]
    )
    text_indices, starts, stops, anchors = (
        array[is_run_start] for array in (text_indices, starts, stops, anchors)
    )
    anchor_hashes = (
        xxh3_64_intdigest(data[offset : offset + anchor_size])
        for offset in anchors.data
    )
    return (
        ids.take(text_indices),
        copies.to_numpy()[text_indices] * run_lengths,
        np.add.reduceat(layouts, np.flatnonzero(is_run_start)),
        run_lengths,
        starts - bounds[text_indices],
        stops - starts,
        anchors - starts,
        np.fromiter(anchor_hashes, np.uint64).view(np.int64),
        split_at_offsets(
            digests[is_run_start].tobytes(),
            np.arange(len(text_indices) + 1) * digests.itemsize,
        ),
    )


def _distinct_fragments(
    texts: DataFrame, occurrences: DataFrame, unit: TextUnit
) -> DataFrame:
    """Fetch the bytes of each distinct fragment from the lowest-id text that contains it."""
    requests = (
        occurrences.groupBy("anchor", "fragment", "lead", "size")
        .agg(
            *_occurrence_totals(),
            F.min("id").alias("id"),
            F.min_by("offset", "id").alias("offset"),
        )
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct(
                    "offset", "size", "anchor", "fragment", "copies", "layout", "lead"
                )
            ).alias("wanted")
        )
    )
    sources = texts.select("id", "data").join(requests, "id").select("data", "wanted")
    schema = (
        "anchor long, fragment binary, copies long, layout long, lead long, data binary"
    )
    return materialize(map_batches(sources, partial(_fetch_fragments, unit), schema))


def _fetch_fragments(unit: TextUnit, texts: pa.Array, wanted: pa.ListArray) -> tuple:
    data, bounds = unit.encode(texts)
    offsets, sizes, *metadata = wanted.flatten().flatten()
    starts = np.repeat(bounds[:-1], wanted.value_lengths()) + offsets
    return *metadata, list(
        map(data.__getitem__, map(slice, starts.data, (starts + sizes).data))
    )


def _scan_fragments(fragments: DataFrame, search: SearchConfig) -> DataFrame:
    buckets = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        buckets.select("anchor", "fragment", "copies", "layout", "data", "lead"),
        partial(_scan_buckets, search),
        f"fragment binary, repeat {_SEGMENT_SCHEMA}, start long, stop long",
    )


def _scan_buckets(search: SearchConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each fragment's repeat segments, or their merged span if `names_repeats` is false."""
    find_repeats = defining_repeats if search.names_repeats else maximal_repeats
    step = search.unit.step
    for _, bucket in groupby(rows, itemgetter(0)):
        # Two copies of a fragment are enough to represent any number of duplicates.
        bucket_rows = [row for row in bucket for _ in range(min(row[2], 2))]
        fragments, spans = [Fragment(*row[4:]) for row in bucket_rows], {}
        for text, occurrences in find_repeats(fragments, search.window_bytes, step):
            matches_by_digest = {
                bucket_rows[index][1]: (start, bucket_rows[index])
                for index, start in occurrences
            }
            segment = (
                _build_segment(matches_by_digest.values(), len(text), step)
                if search.names_repeats
                else None
            )
            for digest, (start, _) in matches_by_digest.items():
                key, stop = (digest, segment), start + len(text)
                min_start, max_stop = spans.get(key, (start, stop))
                spans[key] = min(min_start, start), max(max_stop, stop)
        yield from (key + span for key, span in spans.items())


def _build_segment(
    occurrences: Iterable[tuple[int, tuple]], size: int, step: int
) -> _RepeatSegment:
    layouts = Counter()
    n_occurrences = 0
    prev_symbols = set()
    next_symbols = set()
    for start, (_, _, copies, layout, data, _) in occurrences:
        layouts[start] += layout
        n_occurrences += copies
        prev_symbols.add(data[start - step : start])
        next_symbols.add(data[start + size : start + size + step])
    layout = shift_layout_hash(
        sum(shift_layout_hash(total, start) for start, total in layouts.items()), 0
    )
    return _RepeatSegment(
        layout,
        n_occurrences,
        len(prev_symbols - {b""}) < 2,
        len(next_symbols - {b""}) < 2,
    )
