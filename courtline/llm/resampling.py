"""Importance resampling: draws the documents that look most like a target text collection.

Words are counted in hashed buckets, over all documents and over all target
texts.  A bucket's gain is how much more common it is in the target; a
document's weight is the sum of its words' gains.  Random noise that depends
only on the document's id is added (the Gumbel trick), so the highest scores
are a sample without replacement in which a weight acts as a log-probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import saved
from courtline.llm.sample_sort import with_rank
from courtline.llm.words import byte_table, text_parts, words_of

BUCKETS = 10_000
SHARE = 10  # percentage of the eligible documents that is drawn
LEAST_WORDS = 20
SEED = 2024

# Words consist of ASCII letters, digits and all characters beyond ASCII.
WORD_BYTES = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, each word's text number and bucket: the CRC-32 of its UTF-8 bytes, modulo ``buckets``."""
    for first, text, ends in text_parts(texts):
        words, owners = words_of(text, ends, WORD_BYTES)
        coded = words.dictionary_encode()
        checksums = np.array([zlib.crc32(w) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], np.int64)
        yield first + owners, (checksums % buckets)[np.asarray(coded.indices)]


def bucket_counts(rows: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hit in word_buckets(batch.column(0), buckets):
                found += np.bincount(hit, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    counted = rows.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        totals[row.bucket] = row.n
    return totals


def gains(common: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in all documents, one word added to each bucket."""
    size = float(len(common))
    above = (target + 1.0) * (common.sum() + size)
    below = (common + 1.0) * (target.sum() + size)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from the first 32 bits of a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    share: int = SHARE,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` words or more, ``share`` percent
    (rounded down) are drawn, highest scores first, ties to the smaller id
    and then in table order.  A null text has no words and weighs 0, and a
    row without an id comes last among equal scores.  With an empty target
    the weights favour rare words; an empty ``docs`` gives an empty result.
    """
    gain = gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))

    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weighed(texts: pa.Array) -> pa.Array:
        sizes, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for owners, hit in word_buckets(texts, buckets):
            sizes += np.bincount(owners, minlength=len(texts))
            weights += np.bincount(owners, gain[hit], minlength=len(texts))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(weights.astype(np.int64))], names=["n_features", "weight"])

    doc_id = F.col(id_col).cast("long")
    rows = docs.select(doc_id.alias("doc_id"), weighed(F.col(text_col).cast("string")).alias("found"), _noise(doc_id, seed).alias("noise"))
    scored = saved(
        rows.select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"), F.monotonically_increasing_id().alias("_row"))
    )
    scored = scored.withColumn("_falling", -F.col("score"))
    eligible = scored.filter(F.col("n_features") >= least_words)
    ranked = with_rank(eligible, ["_falling", "doc_id", "_row"], eligible.count() * share // 100)
    others = scored.filter(F.col("n_features") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
