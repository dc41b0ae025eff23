"""SentencePiece n-best encoding and decoding.

Alternative segmentations are used for subword regularisation. They differ from the best one by only
a word or two, so they are stored as edits to it; `explode_segmentations` expands them on demand.

For a unigram model, the best segmentation matches the model's standard output. For a BPE model, it
is the most likely one given the piece ranks: the ids are valid for that model, but may differ from
those its merge rules would produce. No shuffle is required.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm.rows import pack_row, text_or_empty, unpack_row
from tickmark.llm.segmenter import segmenter_of
from tickmark.llm.tasks import apply_batch_udf

N_BEST = 4
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_ENCODING_SCHEMA = """ids array<int>, score double, alternatives
    array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>"""


def encode(
    docs: DataFrame, model_path: str | None = None, n_best: int = N_BEST
) -> DataFrame:
    """Add the best segmentation's `ids` and `score` (a log-probability), and its `alternatives`.

    Alternatives are the next best segmentations, up to `n_best` including the best. Each has a
    `score` and `edits` that replace the ids in [`start`, `stop`). Ties are broken deterministically,
    so duplicate rows get identical results. Null or empty text has no ids. The model's normalisation
    is applied, and out-of-vocabulary characters use byte fallback if the model has byte pieces. Very
    long text, even without spaces, gets its exact best paths using memory proportional to its
    length. Empty input gives empty output, and existing columns with these names are overwritten.

    `model_path` is a file on the driver, and defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    model = _broadcast_model(docs, model_path)

    def segment_batch(texts: pa.Array) -> list[tuple]:
        return segmenter_of(model.value).segment(texts.to_pylist(), n_best)

    encoding = apply_batch_udf(
        segment_batch, _ENCODING_SCHEMA, F.make_valid_utf8(text_or_empty())
    )
    return docs.withColumns(
        {name: encoding[name] for name in ("ids", "score", "alternatives")}
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace `decoded`, the text of `ids`; null if `ids` is null or has an invalid id."""
    model = _broadcast_model(encoded_df, model_path)
    decoded = apply_batch_udf(
        lambda ids: segmenter_of(model.value).spell(ids), "string", F.col("ids")
    )
    return encoded_df.withColumn("decoded", decoded)


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode `encode` output to one row per segmentation, with 1-based `rank`, `ids` and `score`."""
    best_segmentation = F.struct("score", F.array().alias("edits"))
    packed_df = pack_row(
        encoded_df, choices=F.array_prepend("alternatives", best_segmentation)
    )
    return unpack_row(
        packed_df.select("row", F.posexplode("choices").alias("place", "choice")),
        rank=F.col("place") + 1,
        ids=_apply_edits(F.col("row.ids"), F.col("choice.edits")),
        score=F.col("choice.score"),
    ).drop("alternatives")


def _apply_edits(ids: Column, edits: Column) -> Column:
    def slice_unedited(prev_edit_index: Column, stop: Column) -> Column:
        start = F.zeroifnull(F.get(edits, prev_edit_index)["stop"])
        return F.slice(ids, start + 1, stop - start)

    parts = F.transform(
        edits, lambda e, i: F.concat(slice_unedited(i - 1, e["start"]), e["ids"])
    )
    return F.concat(F.flatten(parts), slice_unedited(F.size(edits) - 1, F.size(ids)))


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    if not (model_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give a model_path, or a TOKENIZER_DIR that holds {DEFAULT_MODEL}"
        )
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())
