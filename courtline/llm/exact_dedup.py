"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text into a Bloom filter of 64-bit words and
keeps the bits that more than one row sets.  The second pass reads the rows
again: a row whose bits are not all among them has no copy and passes
straight through; only the other rows are shuffled and compared by digest.
A false positive costs one shuffled row and never changes the result.

The filter has a fixed upper size.  Past it, more rows are compared by
digest than need to be, and the result stays the same.

Texts are equal when they are identical after each run of white space is
replaced by one space.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import WHITE_SPACE, with_first_and_size

BITS_PER_ROW = 16
MAX_FILTER_WORDS = 2**20  # at most this many (word, bits) rows of 16 bytes are broadcast
PROBES = 3


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def _filter_words(rows: int) -> int:
    wanted = max(64, rows * BITS_PER_ROW // 64)
    return min(MAX_FILTER_WORDS, 1 << (wanted - 1).bit_length())


def _probe_bits(digest: Column) -> Column:
    """Bit numbers (0 to 63) that a text sets in its filter word."""
    return F.array_distinct(
        F.array(*[F.shiftrightunsigned(digest, 64 - 6 * (i + 1)).bitwiseAND(F.lit(63)).cast("int") for i in range(PROBES)])
    )


def _mask(bits: Column) -> Column:
    return F.aggregate(bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def _with_suspicion(docs: DataFrame, text: str) -> DataFrame:
    """``(row, text, suspect)``: the whole row, its normalised text, and whether the text may have a copy."""
    words = _filter_words(docs.count())
    digest = F.xxhash64(normalised(F.col(text)))
    repeated = (
        docs.select(digest.alias("digest"))
        .select(F.pmod("digest", F.lit(words)).alias("word"), F.explode(_probe_bits(F.col("digest"))).alias("bit"))
        .groupBy("word", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("repeated"))
    )
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col(text)).alias("text")).withColumn("digest", F.xxhash64("text"))
    probed = rows.withColumn("word", F.pmod("digest", F.lit(words))).join(F.broadcast(repeated), "word", "left")
    mask = _mask(_probe_bits(F.col("digest")))
    return probed.select("row", "text", (F.coalesce("repeated", F.lit(0)).bitwiseAND(mask) == mask).alias("suspect"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id stays.  Rows that repeat
    both id and text share one fate and each count in ``group_size``.  A row
    without an id stays only if no copy has one.  An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    rows = _with_suspicion(docs, text_col).select(F.col(f"row.`{id_col}`").alias("doc_id"), F.sha2("text", 256).alias("text_sha256"), "suspect")
    alone = rows.filter(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    grouped = with_first_and_size(rows.filter("suspect").drop("suspect"), "text_sha256", "doc_id", ["doc_id"])
    shared = grouped.select(
        "doc_id", F.col("first_id").alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(shared)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest id, a missing id last.

    Copies are reduced within each task before the shuffle, so a text
    repeated in a third of all rows moves one row per task.
    """
    rows = _with_suspicion(docs, text_col)
    order = F.struct(F.col(f"row.`{id_col}`").isNull(), F.col(f"row.`{id_col}`"))
    first = rows.filter("suspect").groupBy(F.sha2("text", 256).alias("digest")).agg(F.min_by("row", order).alias("row")).select("row.*")
    return rows.filter(~F.col("suspect")).select("row.*").union(first)
