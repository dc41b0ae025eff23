"""Find complete maximal repeats and all their occurrences, to show what a corpus repeats and where.

The suffix arrays in `repeats` report a long repeat as overlapping segments, one per bucket. This
module merges segments with the same occurrence layout into chains within each document. Most chains
end where their occurrences are known to differ. The rest are extended for as long as all
occurrences match, which carries them across any more frequent repeat nested inside them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm.arrays import concatenated, wrapping_powers
from tickmark.llm.repeats import (
    BUCKET_LIMIT,
    BYTES,
    MIN_LENGTH,
    HASH_BASE,
    WORDS,
    SearchConfig,
    TextUnit,
    find_repeated_segments,
    shift_layout_hash,
)
from tickmark.llm.shingles import find_word_boundaries
from tickmark.llm.suffix_array import common_prefix
from tickmark.llm.tasks import (
    flat_map_batches,
    map_groups,
    apply_batch_udf,
    apply_scalar_udf,
)
from tickmark.plans.frames import union_all
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)
from tickmark.plans.workers import BATCH_BYTES

PASSAGE_WORDS = 50

_INITIAL_FLANK_BYTES = 128
_FLANK_GROWTH_FACTOR = 64
_EXTENSION_SCHEMA = "back long, on long, repeat_id long"
_PASSAGE_FIELDS = ("start", "stop", "n_words", "repeat_id", "n_places")


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_limit: int = BUCKET_LIMIT,
    unit: TextUnit = BYTES,
) -> DataFrame:
    """Return the maximal repeats of at least `min_length` units, each with all its occurrences.

    Units are UTF-8 bytes or, with `WORDS`, words delimited by ASCII whitespace. The result has
    `repeat_id` (a 64-bit hash), `doc_id`, and `start` and `stop` in units. For every repeated
    window of `min_length` units, it includes the longest enclosing repeat with the same
    occurrences, so the groups cover exactly what `remove_repeats` removes. A maximal repeat is
    omitted if and only if each of its windows also occurs outside it, in which case it consists of
    overlapping reported repeats.

    A duplicate row counts as a repeat, and its occurrences are listed once. Null, empty and short
    texts produce no rows, very long texts are searched in full, and other columns are ignored.
    """

    def build_groups() -> DataFrame:
        search = SearchConfig(min_length, bucket_limit, unit, names_repeats=True)
        doc_repeats = _find_repeats_by_document(docs, search)
        offset_exprs = (
            f"{name} div {unit.step} AS {name}" for name in ("start", "stop")
        )
        return doc_repeats.select("key", F.inline("places")).selectExpr(
            "repeat_id", "key.doc_id", *offset_exprs
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_groups)


def shared_passages(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return the word-level repeats (see `find_repeat_groups`) each document shares with others.

    Documents with no shared passages are omitted. The result has `key` (the `document_key`) and
    `passages` in text order, each with the UTF-8 byte offsets `start` and `stop`, `n_words`,
    `repeat_id` and `n_places` (the occurrence count). A duplicate row is listed once and counts as
    sharing its text with its copy.
    """

    def build_passages() -> DataFrame:
        search = SearchConfig(min_words, bucket_limit, WORDS, names_repeats=True)
        fields = ", ".join(f"{name}: long" for name in _PASSAGE_FIELDS)
        byte_passages = apply_batch_udf(
            _to_byte_passages,
            f"array<struct<{fields}>>",
            F.col("data"),
            F.col("places"),
        )
        doc_repeats = _find_repeats_by_document(docs, search, only_shared=True)
        return doc_repeats.select("key", byte_passages.alias("passages"))

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_passages)


def _find_repeats_by_document(
    docs: DataFrame, search: SearchConfig, only_shared: bool = False
) -> DataFrame:
    """Return `key`, `data` and the sorted occurrences (`places`) of each document with repeats."""
    segments, texts = find_repeated_segments(docs, search)
    schema = (
        "id long, start long, stop long, repeat_id long, n_places long, is_open boolean"
    )
    chains = materialize(
        map_groups(
            segments, "id", partial(_merge_adjacent_segments, only_shared), schema
        )
    )
    occurrences = _extend_repeats(chains, texts, search.unit)
    sorted_occurrences = F.sort_array(
        F.collect_set(F.struct("start", "stop", "repeat_id", "n_places"))
    )
    return (
        occurrences.groupBy("id")
        .agg(sorted_occurrences.alias("places"))
        .join(texts, "id")
    )


def _merge_adjacent_segments(
    only_shared: bool, stretches: pa.Table
) -> Iterator[np.ndarray]:
    """Merge adjacent or overlapping segments whose layout hashes match when shifted to offset 0."""
    columns = [column.to_numpy() for column in stretches.columns]
    ids, starts, _, layouts, *_ = columns
    base_layouts = layouts * wrapping_powers(pow(HASH_BASE, -1, 2**64), starts)
    order = np.lexsort((starts, base_layouts, ids))
    ids, starts, stops, layouts, total_counts, open_before, open_after = (
        column[order] for column in columns
    )
    is_boundary = (
        (np.diff(ids) != 0)
        | (np.diff(base_layouts[order]) != 0)
        | (starts[1:] > stops[:-1])
    )
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    ids = ids[is_first]
    layouts = layouts[is_first]
    total_counts = total_counts[is_first]

    _, group_indices, local_counts = np.unique(
        layouts + ids, return_inverse=True, return_counts=True
    )
    selection = (
        local_counts[group_indices] < total_counts if only_shared else slice(None)
    )
    chains = (
        ids,
        starts[is_first],
        stops[is_last],
        layouts,
        total_counts,
        open_before[is_first] | open_after[is_last],
    )
    return (column[selection] for column in chains)


def _extend_repeats(places: DataFrame, texts: DataFrame, unit: TextUnit) -> DataFrame:
    """Extend open repeats in both directions for as long as all their occurrences match.

    The common prefix of all flanks equals that of the lexicographic minimum and maximum. Once a
    mismatch is found at one end, that end is final and its flanks are not fetched again.
    """
    finished_dfs, reach, any_open = [], _INITIAL_FLANK_BYTES, True
    min_max_flanks = [
        agg_fn(side) for side in ("back", "on") for agg_fn in (F.min, F.max)
    ]
    places = places.withColumns({"goes_back": F.lit(True), "goes_on": F.lit(True)})
    open_ends = F.expr("if(goes_back, start, NULL) AS start"), F.expr(
        "if(goes_on, stop, NULL) AS stop"
    )
    while any_open:
        finished_dfs.append(places.filter("NOT is_open"))
        places = places.filter("is_open")
        requests = places.groupBy("id").agg(
            F.collect_list(F.struct("repeat_id", *open_ends))
        )
        sources = texts.select("id", "data").join(requests, "id").drop("id")
        schema = "repeat_id long, back binary, on binary"
        flanks = flat_map_batches(
            sources, partial(_extract_flanks, reach, unit), schema
        )
        extension = apply_scalar_udf(
            partial(_compute_extension, unit),
            _EXTENSION_SCHEMA,
            *min_max_flanks,
            F.col("repeat_id"),
        )
        extensions = materialize(
            flanks.groupBy("repeat_id").agg(extension.alias("gain"))
        )
        places, metrics = materialize_with_metrics(
            skew_aware_join(
                places, extensions, ["repeat_id"], spread_by="id"
            ).selectExpr(
                *(
                    "id",
                    "start - gain.back AS start",
                    "stop + gain.on AS stop",
                    "gain.repeat_id",
                ),
                *("n_places", f"greatest(gain.back, gain.on) = {reach} AS is_open"),
                *(f"gain.{side} = {reach} AS goes_{side}" for side in ("back", "on")),
            ),
            any_open=F.bool_or("is_open"),
        )
        reach, any_open = reach * _FLANK_GROWTH_FACTOR, metrics["any_open"]
    return union_all([*finished_dfs, places])


def _extract_flanks(
    reach: int, unit: TextUnit, texts: pa.Array, places: pa.ListArray
) -> Iterator[tuple]:
    """Yield each occurrence's left flank (reversed) and right flank, up to `reach` bytes each.

    A null start or stop produces an empty flank on that side.
    """
    data, bounds = unit.encode(texts)
    text_starts, text_stops = (
        np.repeat(offsets, places.value_lengths())
        for offsets in (bounds[:-1], bounds[1:])
    )
    repeat_ids, starts, stops = places.flatten().flatten()
    starts, stops = text_starts + starts.fill_null(0), text_starts + stops.fill_null(
        len(data)
    )
    left_starts = np.maximum(starts - reach, text_starts)
    right_stops = np.minimum(stops + reach, text_stops)
    batch_size = BATCH_BYTES // reach + 1
    for batch in (
        slice(offset, offset + batch_size)
        for offset in range(0, len(starts), batch_size)
    ):
        left_flanks = [
            data[a:b][::-1] for a, b in zip(left_starts[batch].data, starts[batch].data)
        ]
        right_flanks = [
            data[a:b] for a, b in zip(stops[batch].data, right_stops[batch].data)
        ]
        yield repeat_ids[batch], left_flanks, right_flanks


def _compute_extension(unit: TextUnit, *row) -> tuple[int, int, int]:
    *flanks, repeat_id = row
    left_bytes = common_prefix(unit.step, *flanks[:2])
    right_bytes = common_prefix(unit.step, *flanks[2:])
    return left_bytes, right_bytes, shift_layout_hash(repeat_id, -left_bytes)


def _to_byte_passages(texts: pa.Array, places: pa.ListArray) -> pa.ListArray:
    """Convert occurrences in the word-hash encoding to passages with byte offsets in the texts."""
    data, bounds = concatenated(texts)
    word_starts, word_stops = find_word_boundaries(data, bounds)
    counts, (starts, stops, *other_fields) = (
        places.value_lengths().to_numpy(),
        places.flatten().flatten(),
    )
    text_starts = np.repeat(bounds[:-1], counts)
    words_before = word_starts.searchsorted(text_starts)
    start_idx, stop_idx = (
        words_before + offsets.to_numpy() // WORDS.step for offsets in (starts, stops)
    )
    fields = (
        word_starts[start_idx] - text_starts,
        word_stops[stop_idx - 1] - text_starts,
        stop_idx - start_idx,
        *other_fields,
    )
    passages = pa.StructArray.from_arrays(fields, _PASSAGE_FIELDS)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), passages)
