"""SentencePiece encoding and decoding for DataFrames, verified against the reference library."""

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.piece_model import PieceModel
from tallyworks.llm.shards import Columns, append_shard_columns

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, verify: bool = True
) -> DataFrame:
    """Tokenize each full text, adding its piece ``ids`` and the round-tripped ``decoded`` text.

    No BOS or EOS ids are added, so empty text yields an empty list. ``model_path`` is a local file
    and defaults to :data:`DEFAULT_MODEL_NAME` under ``TOKENIZER_DIR``. With ``verify``, every shard
    is also run through the sentencepiece library and any mismatch fails the job; this takes about
    three times as long as encoding alone.
    """
    model_bytes = _read_model(model_path)
    reference = SentencePieceProcessor(model_proto=model_bytes) if verify else None
    encode = partial(_encode, PieceModel(model_bytes), reference)
    return append_shard_columns(
        docs, encode, "ids array<int>, decoded string", text_or_empty()
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null lists, null ids and control ids produce no text. Invalid UTF-8 bytes decode to U+FFFD.
    """
    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array())).alias(
        "ids"
    )
    model = PieceModel(_read_model(model_path))
    return append_shard_columns(
        df, lambda shard: {"decoded": model.decode(shard[0])}, "decoded string", ids
    )


def _read_model(path: str | None) -> bytes:
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    ).read_bytes()


def _encode(
    model: PieceModel, reference: SentencePieceProcessor | None, shard: pa.RecordBatch
) -> Columns:
    ids = model.encode(shard["text"])
    decoded = model.decode(ids)
    if reference is not None:
        expected = reference.encode(shard["text"].to_pylist(), num_threads=1)
        if not ids.equals(pa.array(expected, ids.type)):
            raise RuntimeError("the ids differ from those of the sentencepiece library")
        if decoded.to_pylist() != [
            reference.decode(row) if row else "" for row in expected
        ]:
            raise RuntimeError(
                "the decoded texts differ from those of the sentencepiece library"
            )
    return {"ids": ids, "decoded": decoded}
