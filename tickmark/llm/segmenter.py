"""Task-side SentencePiece tokenizer that encodes texts to token ids and decodes them back."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickmark.llm.arrays import concatenated, split_at_offsets, iter_batch_slices
from tickmark.llm.lattice import CHUNK_SIZE, NO_PIECE, Lattice, Trie

_SPACE_MARKER = "▁"
# Placeholder for a literal space marker in the input. Valid text never contains a lone surrogate.
_LITERAL_MARKER = "\ud800"
_UNKNOWN_SURFACE = " ⁇ "
_UNITS_PER_NAT = 1 << 20
_FALLBACK_PENALTY = 10 * _UNITS_PER_NAT
_CODE_POINT_DTYPE = np.dtype("<u4")
_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_LATTICE = 1 << 20


class Segmenter:
    """Tokenizer based on the pieces of a SentencePiece model and their log-probabilities.

    Unigram models store log-probabilities. BPE models store only ranks, so their log-probabilities
    are estimated with Zipf's law.
    """

    def __init__(self, model: bytes, chunk_size: int = CHUNK_SIZE):
        self._chunk_size = chunk_size
        self._model = processor = SentencePieceProcessor(model_proto=model)
        vocab = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(vocab))
            if not any(check(i) for check in special_checks)
        ]
        scores = _quantize_scores([processor.get_score(i) for i in normal_ids])
        pieces = {vocab[i]: (i, score) for i, score in zip(normal_ids, scores)}
        self._trie = Trie(pieces, min(scores) - _FALLBACK_PENALTY)
        self._byte_ids = [i for i in range(len(vocab)) if processor.is_byte(i)]
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARKER) else ""
        # If no piece spans two words, every path passes through each word boundary.
        self._splits_words = len(_split_words(list(pieces), True)[0]) == len(pieces)

        surfaces = {processor.unk_id(): _UNKNOWN_SURFACE.encode()}
        surfaces |= {
            i: vocab[i].replace(_SPACE_MARKER, " ").encode() for i in normal_ids
        }
        surfaces |= {i: bytes([value]) for value, i in enumerate(self._byte_ids)}
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(len(vocab))])

    def segment(
        self, texts: list[str], n_best: int
    ) -> list[tuple[np.ndarray, float, list]]:
        """Return each text's best-path ids and score, and its alternatives as (score, edits)."""
        words, text_bounds = _split_words(
            list(map(self._normalized, texts)), self._splits_words
        )
        encoded = words.dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices
        ids, scores, margins = self._best_paths(words).take(word_indices).flatten()
        offsets = ids.offsets.to_numpy()
        all_ids = ids.values.to_numpy()
        scores, margins = scores.to_numpy(), margins.to_numpy()

        # Search only the words with the smallest margins: a path that deviates in any other word
        # is no better than n_best paths that deviate only in these.
        spans = list(pairwise(text_bounds.tolist()))
        candidates = [
            first + _smallest_indices(margins[first:stop], n_best - 1)
            for first, stop in spans
        ]
        candidate_words = words.take(word_indices.take(np.concatenate(candidates)))
        detours = self._detours(candidate_words, list(map(len, candidates)), n_best)
        results = []
        for (first, stop), positions, next_best_paths in zip(
            spans, candidates, detours
        ):
            total_score = int(scores[first:stop].sum())
            word_offsets, alternatives = (
                offsets[positions] - offsets[first]
            ).tolist(), []
            for loss, edits in next_best_paths:
                text_edits = [
                    (word_offsets[i] + a, word_offsets[i] + b, new_ids)
                    for i, a, b, new_ids in edits
                ]
                alternatives.append(((total_score - loss) / _UNITS_PER_NAT, text_edits))
            best_ids = all_ids[offsets[first] : offsets[stop]]
            results.append((best_ids, total_score / _UNITS_PER_NAT, alternatives))
        return results

    def spell(self, ids: pa.ListArray) -> list[str | None]:
        """Decode ids. Control ids are skipped; a null or out-of-range id makes the text null."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        parts = pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null())
        return [
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self._prefix)
            )
            for data in pc.binary_join(parts, b"").to_pylist()
        ]

    def _normalized(self, text: str) -> str:
        first, *rest = map(self._model.normalize, text.split(_SPACE_MARKER))
        if not rest:
            return first
        prefix = self._prefix.replace(" ", _SPACE_MARKER)
        return prefix + _LITERAL_MARKER.join(
            part.removeprefix(prefix) for part in (first, *rest)
        )

    def _lattice(self, words: pa.Array) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """Return the words' lattice, and the ids and last-character positions of the best paths."""
        data, bounds = concatenated(words)
        characters = np.frombuffer(data, _CODE_POINT_DTYPE)
        lattice = Lattice(
            characters,
            bounds // _CODE_POINT_DTYPE.itemsize,
            self._trie,
            self._chunk_size,
        )
        last_positions = np.flatnonzero(lattice.on_path)
        return lattice, *self._spelt_out(
            characters, last_positions, lattice.ids[last_positions]
        )

    def _best_paths(self, words: pa.Array) -> pa.StructArray:
        """Return each word's best-path ids and score, and its margin over the second-best path."""
        results = []
        for batch_slice in list(iter_batch_slices(words, _BYTES_PER_LATTICE)) or [
            slice(0)
        ]:
            lattice, ids, last_positions = self._lattice(words[batch_slice])
            paths = pa.ListArray.from_arrays(
                np.searchsorted(last_positions, lattice.bounds), ids
            )
            columns = [paths, lattice.word_scores, lattice.leads()]
            results.append(
                pa.StructArray.from_arrays(columns, ["ids", "score", "lead"])
            )
        return pa.concat_arrays(results)

    def _detours(
        self, words: pa.Array, word_counts: list[int], n_best: int
    ) -> Iterator[list[tuple]]:
        """Yield the next-best paths of each group of consecutive words as (loss, edits) pairs.

        An edit holds the word's index in the group, the start and stop of the ids to replace
        within that word, and the replacement ids.
        """
        lattice, _, best_last_positions = self._lattice(words)
        word_bounds, best_last_positions = (
            lattice.bounds.tolist(),
            best_last_positions.data,
        )

        def iter_edits(first_word: int, detours: tuple) -> Iterator[tuple]:
            for start, last_positions, ids in lattice.departures(detours):
                word_index = bisect_right(word_bounds, start) - 1
                positions = word_bounds[word_index], start, int(last_positions[-1]) + 1
                word_offset, start, stop = (
                    bisect_left(best_last_positions, pos) for pos in positions
                )
                new_ids, _ = self._spelt_out(lattice.characters, last_positions, ids)
                yield word_index - first_word, start - word_offset, stop - word_offset, new_ids

        for first, stop in pairwise([0, *accumulate(word_counts)]):
            paths = lattice.next_best(word_bounds[first], word_bounds[stop], n_best - 1)
            yield [
                (loss, list(iter_edits(first, detours))[::-1])
                for loss, detours in paths
            ]

    def _spelt_out(
        self, characters: np.ndarray, last_positions: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edge ids and last-character positions, with byte fallback for unknown pieces."""
        is_unknown = ids == NO_PIECE
        if not is_unknown.any():
            return ids, last_positions
        unknown_chars = pa.array(
            characters[last_positions[is_unknown]]
        ).dictionary_encode()
        fallback_lookup = pa.array(
            map(self._fallback_ids, unknown_chars.dictionary.to_pylist()), _IDS_TYPE
        )
        fallback_ids = fallback_lookup.take(unknown_chars.indices)
        id_counts = np.ones(len(ids), np.uint8)
        id_counts[is_unknown] = fallback_ids.value_lengths()
        ids = np.repeat(ids, id_counts)
        last_positions = np.repeat(last_positions, id_counts)
        ids[ids == NO_PIECE] = fallback_ids.flatten()
        return ids, last_positions

    def _fallback_ids(self, code_point: int) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        data = chr(code_point).replace(_LITERAL_MARKER, _SPACE_MARKER).encode()
        return [self._byte_ids[value] for value in data]


@lru_cache(maxsize=1)
def segmenter_of(model: bytes) -> Segmenter:
    """Load a model once per worker process."""
    return Segmenter(model)


def _quantize_scores(scores: list[float]) -> list[int]:
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(scores) + 1)]
    return [round(score * _UNITS_PER_NAT) for score in scores]


def _split_words(texts: list[str], should_split: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers and around newlines, if `should_split` is set.

    Returns the UTF-32 encoded words and the word offsets that delimit each text.
    """
    data = "".join(texts).encode("utf-32-le", "surrogatepass")
    characters = np.frombuffer(data, _CODE_POINT_DTYPE)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(characters) + 1, bool)
    if should_split:
        is_marker = characters == ord(_SPACE_MARKER)
        is_newline = characters == ord("\n")
        is_boundary[1:-1] = (
            (is_marker[1:] & ~is_marker[:-1]) | is_newline[1:] | is_newline[:-1]
        )
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return split_at_offsets(
        data, word_bounds * _CODE_POINT_DTYPE.itemsize
    ), np.searchsorted(word_bounds, text_bounds)


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values, breaking ties by lowest index."""
    return np.sort(np.argsort(values, kind="stable")[:count])
