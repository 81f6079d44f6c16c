"""Exact ranks in a large table by parallel sorting by regular sampling.

Each task sorts its own rows into a run.  Rows at regular distances within
the runs give the splitters, which cut the order into segments of nearly
equal size whatever the values are.  Segments are exchanged between tasks
and sorted there, and the sizes of the segments before it turn a row's place
within its segment into its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 50_000  # rows that a segment should hold, until there are MAX_SEGMENTS of them
MAX_SEGMENTS = 1_000  # its square bounds the sampled rows that reach the driver
LAST = np.iinfo(np.int64).max


def _keys(columns: list[pa.Array]) -> np.ndarray:
    return np.stack([np.asarray(c.fill_null(LAST)).astype(np.int64) for c in columns])


def segments_of(splitters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many splitters are not above each key; both hold one column per key, most significant value first."""
    count = splitters.shape[1]
    order = np.lexsort(np.concatenate([splitters, keys], axis=1)[::-1])
    splits = order < count
    found = np.empty(keys.shape[1], np.int32)
    found[order[~splits] - count] = np.cumsum(splits)[~splits]
    return found


def _splitters(rows: DataFrame, order: list[str], total: int, segments: int) -> np.ndarray:
    """The ``segments - 1`` keys that divide the regular samples of all runs evenly."""
    distance = max(1, total // segments**2)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-(seen + 1) % distance, batch.num_rows, distance)))
            seen += batch.num_rows

    runs = rows.select(*order).coalesce(segments).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order])
    sampled = runs.mapInArrow(regular, runs.schema).toArrow().combine_chunks()
    keys = _keys([sampled.column(c).combine_chunks() for c in order])
    keys = keys[:, np.lexsort(keys[::-1])]
    return keys[:, np.arange(1, segments) * keys.shape[1] // segments]


def with_rank(rows: DataFrame, order: list[str], first: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... for the ``first`` rows in ascending ``order``, null for all others.

    ``order`` names BIGINT columns, nulls last, that together tell all rows
    apart.  ``rows`` is read several times and must give the same each time,
    as a stored table does.  Segments that lie wholly behind the last rank
    are neither exchanged nor sorted.
    """
    total = rows.count()
    segments = int(min(MAX_SEGMENTS, max(1, -(-total // segment_rows))))
    splitters = _splitters(rows, order, total, segments) if segments > 1 else np.zeros((len(order), 0), np.int64)

    @F.arrow_udf("int")
    def segment(*columns: pa.Array) -> pa.Array:
        return pa.array(segments_of(splitters, _keys(list(columns))))

    placed = rows.withColumn("_segment", segment(*[F.col(c) for c in order]))
    sizes = np.zeros(segments, np.int64)
    for row in placed.groupBy("_segment").count().collect():  # one row for each segment
        sizes[row["_segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    ranked = int(np.searchsorted(before, first))
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    place = F.get(F.lit(before.tolist()).cast("array<long>"), F.col("_segment")) + within
    head = placed.filter(F.col("_segment") < ranked).withColumn("rank", place)
    head = head.withColumn("rank", F.when(F.col("rank") <= first, F.col("rank")))
    rest = placed.filter(F.col("_segment") >= ranked).withColumn("rank", F.lit(None).cast("long"))
    return head.unionByName(rest).drop("_segment")
