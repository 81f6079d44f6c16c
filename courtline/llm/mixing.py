"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a share of the mix by weight, at most ``max_epochs`` times
its own size; what a full source cannot take is shared among the others by
weight.  A source first gives as many complete epochs as fit its target.
The rest comes from a weighted sample without replacement: every document
draws the key ``u ** (1 / quality)`` from a hash of its id, and the largest
keys are taken until their words reach the target.  Reruns draw the same
keys.

The running sum over a source's keys is made in two steps.  Keys are cut
into about ``sqrt(documents)`` ranges per source, range totals are summed
up, and only the range in which the target falls is sorted row by row.  No
task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import WORD, saved, small_or_shuffled, uniform

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)  # given to the sources in code-point order, repeating


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 1 (no letters) to 2 (only letters and white space): texts of words come before tables and junk."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    others = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(1 + letters / F.nullif(letters + others, F.lit(0)), F.lit(1.0))


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``(row, doc_id, source, size, key)``; a larger key is taken earlier."""
    text = F.col(text_col).cast("string")
    return docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(text).alias("size"),
        F.pow(uniform(F.col(id_col), F.lit(seed)), 1 / quality_weight(text)).alias("key"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (one row per source: ``source, source_size``) with each source's ``target``.

    Targets add up to all sizes.  Sources are filled in the order in which
    they would reach their limit, so one pass finds those that stay at it.
    The window has one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * max_epochs
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(filling), F.lit(0.0))
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("total", F.sum(F.col("source_size").cast("double")).over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("full", F.col("limit") * (F.col("weights") - before("weight")) <= (F.col("total") - before("limit")) * F.col("weight"))
    )
    full = lambda column: F.sum(F.when(F.col("full"), F.col(column)).otherwise(0.0)).over(everything)
    rest = (F.col("total") - full("limit")) * F.col("weight") / F.nullif(F.col("weights") - full("weight"), F.lit(0.0))
    return ranked.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.least(rest, F.col("limit")))).select("source", "source_size", "target")


def _range(key: Column, ranges: Column) -> Column:
    return F.floor((1 - key) * ranges)


def _place() -> Column:
    """Sorts documents in the order in which a source's sample takes them."""
    return F.struct((-F.col("key")).alias("key"), F.col("doc_id").alias("id"))


def _cuts(measured: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source: ``source_size, target, epochs`` and where its sample ends.

    The sample holds all documents in ranges before ``last_range`` and, in
    that range, those up to ``last_place``.  It ends with the document whose
    end comes closest to the target.
    """
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = saved(
        targets.withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .join(totals.select(F.col("source").alias("_source"), F.ceil(F.sqrt("n")).alias("ranges")), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
    )
    lookup = small_or_shuffled(plan.select(F.col("source").alias("_source"), "rest", "ranges"))
    ranged = measured.join(lookup, F.col("source").eqNullSafe(F.col("_source"))).withColumn("range", _range(F.col("key"), F.col("ranges")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last_range = saved(
        ranged.groupBy("source", "range", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select(F.col("source").alias("_s"), F.col("range").alias("last_range"), "before")
    )
    same_source = F.col("source").eqNullSafe(F.col("_s"))
    ahead = Window.partitionBy("source").orderBy(_place()).rowsBetween(Window.unboundedPreceding, -1)
    last_place = (
        ranged.join(small_or_shuffled(last_range), same_source & (F.col("range") == F.col("last_range")))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .filter(F.col("start") + F.col("size") / 2 <= F.col("rest"))
        .groupBy(F.col("source").alias("_p"))
        .agg(F.max(_place()).alias("last_place"))
    )
    return saved(
        plan.join(last_range.drop("before"), same_source, "left")
        .join(last_place, F.col("source").eqNullSafe(F.col("_p")), "left")
        .select(F.col("source").alias("_source"), "source_size", "target", "epochs", "ranges", "last_range", "last_place")
    )


def _with_copies(measured: DataFrame, cuts: DataFrame) -> DataFrame:
    at = _range(F.col("key"), F.col("ranges"))
    sampled = (at < F.col("last_range")) | ((at == F.col("last_range")) & (_place() <= F.col("last_place")))
    joined = measured.join(small_or_shuffled(cuts), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix holds each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words; a null or empty text has none.  A null source is
    a source of its own, last in order.  Rows with equal ids and keys are
    taken or left together.  An empty table gives an empty result.
    """
    measured = saved(_measured(docs, id_col, text_col, source_col, seed).drop("row"))
    return _with_copies(measured, _cuts(measured, weights, max_epochs)).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as many times as the mix takes it.

    Only ids, sizes and keys are shuffled to find where each source's
    sample ends; the texts stay where they are read.
    """
    measured = _measured(docs, id_col, text_col, source_col, seed)
    cuts = _cuts(saved(measured.drop("row")), weights, max_epochs)
    copies = _with_copies(measured, cuts).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
