"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import ensure_checkpoint_folder

# A lookup table is broadcast only up to this many rows; beyond it the join is shuffled.
BROADCAST_ROWS = 200_000

# Parts that the rows of one group are spread over when they are joined with their group's values.
GROUP_PARTS = 64

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    Cuts the lineage: a lost executor re-reads the copy instead of repeating the work above it.
    """
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / F.lit(float(2**52))


def small_or_shuffled(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcasting if it has at most ``rows`` rows, else unchanged."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def with_first_and_size(rows: DataFrame, key: str, order: str, spread_by: list[str]) -> DataFrame:
    """``rows`` with ``first_id`` (smallest ``order`` value) and ``group_size`` of their ``key`` group.

    Each group is split into up to ``GROUP_PARTS`` parts by a hash of
    ``spread_by``.  Parts are counted first and their group's totals are
    joined back part by part, so a group holding a third of all rows is
    spread over many tasks in the aggregate and in the join.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(GROUP_PARTS)).cast("int"))
    parts = parted.groupBy(key, "_part").agg(F.min(order).alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    totals = (
        parts.groupBy(key)
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("group_size").alias("group_size"),
            F.collect_list("_part").alias("_parts"),
        )
        .select(key, "first_id", "group_size", F.explode("_parts").alias("_part"))
    )
    return parted.join(totals, [key, "_part"]).drop("_part")
