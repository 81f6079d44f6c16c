"""Token-id files: documents as compressed ids, in order of their ids.

A file set is a folder of Parquet files.  Each row is a segment: some whole
documents, their number of ids, and those ids in blocks of ``id_coder``,
which reset and carry a checksum each.  Spark writes the rows, so a lost
executor leaves no half-written file, and any file system that Spark reaches
will do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import id_coder
from courtline.llm.wordpieces import encode_column

SEGMENT_IDS = id_coder.BLOCK * id_coder.LANES  # a segment is closed once it holds this many
SEGMENT = "part int, segment int, doc_ids array<long>, sizes array<long>, blocks array<binary>"


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenises every text, appends ``end_id`` and writes the ids to ``folder`` in ascending order of document ids.

    A null text counts as empty, and rows without an id come first.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = _tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        encode = lambda words: [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = encode_column(batch.column(1), encode, space=" ", edges=False)
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                start = int(ends[first] - sizes[first])
                last = max(first + 1, int(np.searchsorted(ends, start + SEGMENT_IDS, "right")))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([number], pa.int32()),
                        pa.array([batch.column(0)[first:last].to_pylist()], pa.list_(pa.int64())),
                        pa.array([sizes[first:last]], pa.list_(pa.int64())),
                        pa.array([id_coder.encode(ids[start : int(ends[last - 1])])], pa.list_(pa.binary())),
                    ],
                    names=["part", "segment", "doc_ids", "sizes", "blocks"],
                )
                first, number = last, number + 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a file set: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers and ``ids_crc32`` their checksum.
    """
    stored = spark.read.schema(SEGMENT).parquet(folder)
    totals = stored.select("part", "segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))  # one row per written file
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("base"))
    starts = totals.join(offsets, "part").select("part", "segment", (F.col("base") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, doc_ids, sizes, blocks in zip(*(batch.column(i) for i in range(5)), strict=True):
                ids = id_coder.decode(blocks.as_py())
                ends = np.cumsum(np.asarray(sizes.values))
                each = [piece.tobytes() for piece in np.split(ids, ends[:-1])]
                n = len(each)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(part, n),
                        pa.repeat(segment, n),
                        doc_ids.values,
                        pa.array(ends - np.asarray(sizes.values)),
                        sizes.values,
                        pa.array([crc32(piece) for piece in each], pa.int64()),
                        pa.array(each, pa.binary()),
                    ],
                    names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32", "ids"],
                )

    rows = stored.mapInArrow(documents, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(F.broadcast(starts) if starts.count() <= 200_000 else starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
