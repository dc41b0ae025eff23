"""Tests for n-best segmentation against exhaustive enumeration, and for lossless round trips."""

import os
import random
import struct
import subprocess
import sys
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm.pieces import DEFAULT_MODEL, decode, encode, explode_segmentations
from tickmark.llm.queries import document_pieces
from tickmark.llm.segmenter import Segmenter

# Synthetic unigram vocabulary in which several segmentations have the same score.
SCORES = {
    "▁": -2.5,
    "a": -1.5,
    "b": -2.0,
    "aa": -3.0,
    "ab": -2.75,
    "▁a": -3.25,
    "bab": -4.5,
}


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with `<unk>` and the given pieces, preserving extra whitespace."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        data = piece.encode()
        body = bytes(
            [0x0A, len(data), *data, 0x15, *struct.pack("<f", score), 0x18, piece_type]
        )
        return bytes([0x0A, len(body), *body])

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(piece, score, 1) for piece, score in scores.items()),
    ]
    return b"".join(pieces) + bytes([0x1A, 2, 0x20, 0])


def enumerate_segmentations(
    text: str, scores: dict[str, float]
) -> dict[tuple[int, ...], float]:
    @cache
    def enumerate_paths(suffix: str) -> dict:
        path_scores = {
            (piece_id, *path): scores[piece] + score
            for piece_id, piece in enumerate(scores, start=1)
            if suffix.startswith(piece)
            for path, score in enumerate_paths(suffix[len(piece) :]).items()
        }
        return path_scores if suffix else {(): 0.0}

    return enumerate_paths("▁" + text.replace(" ", "▁"))


def decode_n_best_paths(
    segmenter: Segmenter, text: str, n_best: int
) -> list[tuple[tuple, float]]:
    _, (ids, score, alternatives), _ = segmenter.segment(["ab a", text, ""], n_best)
    paths = []
    for score, edits in [(score, []), *alternatives]:
        path = ids.tolist()
        for start, stop, replacement in reversed(edits):
            path[start:stop] = replacement
        paths.append((tuple(path), score))
    return paths


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("ab ", min_size=1, max_size=14),
    st.integers(1, 7),
    st.booleans(),
    st.integers(1, 9),
)
def test_n_best_search_matches_exhaustive_enumeration(
    text, n_best, pieces_span_words, chunk_size
):
    scores = SCORES | {"b▁a": -4.25} if pieces_span_words else SCORES
    all_paths = enumerate_segmentations(text, scores)
    actual = decode_n_best_paths(
        Segmenter(build_unigram_model(scores), chunk_size), text, n_best
    )
    assert [score for _, score in actual] == sorted(all_paths.values(), reverse=True)[
        :n_best
    ]
    assert len(set(actual)) == len(actual) and set(actual) <= all_paths.items()


def reference_top_scores(text: str, n_best: int) -> list[float]:
    """Return the `n_best` highest segmentation scores, using dynamic programming over prefixes."""
    text, top_scores = "▁" + text, [[0.0]]
    for stop in range(1, len(text) + 1):
        matching_pieces = (piece for piece in SCORES if text.endswith(piece, 0, stop))
        scores = (
            score + SCORES[piece]
            for piece in matching_pieces
            for score in top_scores[stop - len(piece)]
        )
        top_scores.append(sorted(scores, reverse=True)[:n_best])
    return top_scores[-1]


@pytest.mark.parametrize("letters", ["a", "ab"])
def test_long_word_paths_are_exact_and_independent_of_chunk_size(letters):
    text = "".join(random.Random(0).choices(letters, k=3_000))
    vocabulary = ["", *SCORES]
    model = build_unigram_model(SCORES)
    unchunked, *chunked = (
        decode_n_best_paths(Segmenter(model, size), text, 9)
        for size in (10_000, 7, 100)
    )
    assert chunked == [unchunked, unchunked] and len(set(unchunked)) == 9
    assert [score for _, score in unchunked] == reference_top_scores(text, 9)
    for path, score in unchunked:
        assert "".join(vocabulary[piece_id] for piece_id in path) == "▁" + text
        assert sum(SCORES[vocabulary[piece_id]] for piece_id in path) == score


LARGE_INPUT_SCRIPT = """
import base64, random, resource, sys
import pyarrow as pa
from tickmark.llm.segmenter import Segmenter
segmenter = Segmenter(open(sys.argv[1], "rb").read())
text = base64.b64encode(random.Random(0).randbytes(7_500_000)).decode()
[(ids, _, alternatives)] = segmenter.segment([text], 4)
assert len(alternatives) == 3 and segmenter.spell(pa.array([ids])) == [text]
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)
"""


@pytest.mark.skipif(
    sys.platform != "linux", reason="other systems measure memory in other units"
)
def test_10mb_text_without_spaces_round_trips_in_under_1gb_of_memory():
    model_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    command = [sys.executable, "-c", LARGE_INPUT_SCRIPT, model_path]
    assert int(subprocess.check_output(command, cwd=Path(__file__).parents[2])) < 1_000


def test_missing_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        encode(documents(spark, []))


def test_unigram_segmentations_match_sentencepiece():
    scores = {
        piece: score - 0.01 * 1.7**i for i, (piece, score) in enumerate(SCORES.items())
    }
    model, text = build_unigram_model(scores), "abab"
    expected = SentencePieceProcessor(model_proto=model).nbest_encode_as_ids(text, 4)
    assert [
        list(path) for path, _ in decode_n_best_paths(Segmenter(model), text, 4)
    ] == expected


def test_every_segmentation_of_edge_case_rows_round_trips(spark):
    texts = [
        "",
        " ",
        "  two  spaces ",
        "tab\tand\r\nbreak\0",
        "▁a ▁ b▁",
        "<s>梦𝒳😀</s>",
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(8, "twice")] * 2, (9, None)]
    rows += [(10, prose(1, 40_000)), (11, "a" * 30_000)]
    paths = decode(
        explode_segmentations(encode(documents(spark, rows), n_best=3))
    ).collect()
    assert all(row.decoded == (row.text or "") for row in paths)
    assert sum(row["rank"] == 1 for row in paths) == len(rows)
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    assert all(processor.decode(row.ids) == (row.text or "") for row in paths)
    long_doc_paths = [row for row in paths if row.doc_id == 10]
    assert len({tuple(row.ids) for row in long_doc_paths}) == 3
    assert long_doc_paths[0].score >= long_doc_paths[1].score >= long_doc_paths[2].score


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [
        (None,),
        ([],),
        ([1, 264, 2],),
        ([264, None],),
        ([-1],),
        ([32_000],),
        ([258],),
    ]
    decoded = decode(spark.createDataFrame(rows, "ids array<int>")).collect()
    assert [row.decoded for row in decoded] == [None, "", "a", None, None, None, "�"]


def test_empty_input_and_clashing_columns(spark):
    assert encode(documents(spark, [])).collect() == []
    assert decode(encode(documents(spark, [None]))).first()[2:] == ([], 0.0, [], "")
    docs = with_clashing_columns(
        documents(spark, ["some text"]), "ids", "score", "rank", "choice"
    )
    assert preserves_clashing_columns(decode(explode_segmentations(encode(docs))))


def test_every_document_round_trips(spark, sample_dir):
    result = document_pieces(spark, sample_dir).groupBy("round_trips").count().collect()
    assert [row.round_trips for row in result] == [True]
