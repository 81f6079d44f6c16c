"""SentencePiece encoding and decoding of whole documents.

The ids are exactly those that the model's own library gives.  Pieces of a
byte-pair model never reach across the space between two words, so a cut
there leaves nothing open on either side: giant documents are encoded in
chunks that end between words, and the chunks' ids are joined in order.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm.wordpieces import encode_column

DECODED_AT_ONCE = 2**18  # ids held as Python numbers, which take many times their size


@functools.lru_cache(maxsize=2)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def encoded(text: Column, model_file: str) -> Column:
    """Piece ids of a text; null counts as empty and an empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = _model(model_file)
        ids, sizes = encode_column(texts, lambda words: model.encode(words, num_threads=1), space="", edges=True)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that piece ids stand for; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = _model(model_file)
        ends = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists).fill_null(0)), dtype=np.int64)])
        texts, first = [pa.array([], pa.string())], 0
        while first < len(lists):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_AT_ONCE, "right")) - 1)
            some = [ids or [] for ids in lists.slice(first, last - first).to_pylist()]
            texts.append(pa.array(model.decode(some, num_threads=1), pa.string()))
            first = last
        return pa.concat_arrays(texts)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_pieces, pieces, restored`` for every row; ``restored`` tells whether decoding gives the text back.

    Every text is restored that the model's normalisation leaves as it is.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("pieces", encoded(F.col("text"), model_file))
    return rows.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (decoded(F.col("pieces"), model_file) == F.col("text")).alias("restored"))
