"""N-gram Jaccard self-join: which texts share at least 80% of their word shingles.

The join is a prefix-filtered set similarity join:

* **Rare first.**  Shingles of all documents are counted in a table of
  fixed size, and every set is ordered by those counts.  Two sets that are
  similar enough share a shingle within the first fifth or so of each, so
  only these prefixes are joined.
* **Length and positional filters** drop pairs whose sizes, or whose places
  of the shared shingle, leave too little to have in common.  Where all pairs
  of a shingle are made, they are joined by ranges of sizes too, so that sets
  of unlike size never meet.
* **Suffix filter.**  Each set carries how many of its hashes fall into each
  of 64 ranges.  The differences add up to a lower bound on what two sets
  do not share.
* Each pair that remains is **verified once** on the whole sets.

Copies and near copies come in groups of any size, so the join does not
list all pairs of a group.  Equal sets are one node.  Each shingle names one
partner for all sets that hold it, and every set is compared with the partner
that most of its shingles name.  At first the smallest set is the partner;
while many sets share a shingle without being connected, others are drawn,
which joins large groups quickly.  Last, all pairs that share a shingle and are still not connected are
compared.  So no link between different groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import small_or_shuffled, with_first_and_size
from courtline.llm.shingles import shingle_lists, shingle_sets
from courtline.operators.graph import connected_components
from courtline.session import discard, stored

SHARE = (80, 100)  # intersection over union, as a fraction
COUNTERS = 2**24  # counters of shingles; many more than this many rare shingles make rare and common ones look alike
COUNTER_BLOCK = 2**16  # counters moved and added up together
SIZE_RANGE = 1.26  # a range of sizes ends at this many times its start; linked sets lie in one range or in two that adjoin
RANGES = 64
PAIRS_PER_ROW = 4  # the last step follows once no more pairs than this are open for each row of shared shingles,
PAIRS_PER_LINK = 10  # or once fewer than one in so many pairs with a drawn partner is a link


def _least_shared(sizes: Column) -> Column:
    """Smallest intersection of two linked sets whose sizes add up to ``sizes``."""
    part, whole = SHARE
    return F.ceil(F.lit(part) * sizes / F.lit(part + whole))


def shingle_ranks(texts: DataFrame) -> np.ndarray:
    """For each of ``COUNTERS`` hash classes, a number that grows with how often its shingles occur in all documents.

    It is an eighth of a power of two in one byte, so the table has the same few megabytes for any input.
    Each task sends on only the counters that it used, and each block of counters is added up batch by batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for lists in shingle_lists(batch.column(0)):
                np.add.at(total, np.concatenate(lists) % COUNTERS, np.uint32(1))
        for block, counts in enumerate(total.reshape(-1, COUNTER_BLOCK)):
            used = np.flatnonzero(counts)
            if len(used):
                columns = [pa.array([block]), pa.array([used.astype(np.uint16).tobytes()]), pa.array([counts[used].tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "used", "counts"])

    def rank(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTER_BLOCK, np.int64)
        for batch in batches:
            for used, counts in zip(batch.column("used"), batch.column("counts"), strict=True):
                total[np.frombuffer(used.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint32)
        ranks = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([ranks.tobytes()])], names=["block", "ranks"])

    found = texts.mapInArrow(count, "block long, used binary, counts binary").groupBy("block").applyInArrow(rank, "block long, ranks binary")
    ranks = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), np.uint8)
    for row in found.collect():  # one row per block
        ranks[row["block"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.reshape(-1)


def _node(found: np.ndarray) -> int:
    """Identifies a set by its content."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def described_sets(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``(doc_id, n, node, ranges, prefix)`` per document; the prefix is in rare-first order.

    Copies have the same node, and only the first of each task that has an id carries the prefix.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)  # COUNTERS small numbers
    part, whole = SHARE

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for has_id, found in zip(batch.column(0).is_valid().to_pylist(), shingle_sets(batch.column(1)), strict=True):
                n, node, prefix = len(found), _node(found), np.zeros(0, np.int64)
                if n and has_id and node not in seen:
                    order = np.lexsort((found, ranks.value[(found % COUNTERS).astype(np.int64)]))
                    prefix = found[order[: n - -(-part * n // whole) + 1]].view(np.int64)
                    seen.add(node)
                spread = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=RANGES)
                rows.append((n, node, np.minimum(spread, 255).astype(np.int16), prefix))
            n, node, spread, prefix = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(node, pa.int64()),
                    pa.array(spread, pa.list_(pa.int16())),
                    pa.array(prefix, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "node", "ranges", "prefix"],
            )

    return docs.mapInArrow(describe, "doc_id long, n long, node long, ranges array<smallint>, prefix array<long>")


def _may_link() -> Column:
    """Length and positional filters on two entries ``x`` and ``y`` of one shingle."""
    part, whole = SHARE
    after = F.least(F.col("xn") - F.col("xat"), F.col("yn") - F.col("yat"))
    return (F.least("xn", "yn") * whole >= F.greatest("xn", "yn") * part) & (after >= _least_shared(F.col("xn") + F.col("yn")))


def _size_range(place: str) -> Column:
    """Number of the range that the size kept in ``place`` lies in."""
    return F.floor(F.log(F.shiftright(place, 32).cast("double")) / math.log(SIZE_RANGE))


def _likeliest(named: DataFrame) -> DataFrame:
    """One pair ``(a, b)`` for each ``y``: with the ``x`` that most of its rows name."""
    counted = named.groupBy("y", "x").agg(F.count(F.lit(1)).alias("times"))
    best = counted.groupBy("y").agg(F.max_by("x", F.struct("times", "x")).alias("x"))
    return best.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _verified(pairs: DataFrame, profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose whole sets are similar enough.

    The suffix filter comes first, and only sets of pairs that pass it are made and moved.
    """
    left = profiles.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("ranges").alias("ra"))
    right = profiles.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("ranges").alias("rb"))
    apart = F.aggregate(F.zip_with("ra", "rb", lambda x, y: F.abs(x - y).cast("long")), F.lit(0).cast("long"), lambda s, x: s + x)
    both = F.col("na") + F.col("nb")
    near = pairs.join(left, "a").join(right, "b").filter(apart <= both - 2 * _least_shared(both)).select("a", "b")
    near = stored(near)
    part, whole = SHARE

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("ha"), batch.column("hb"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(whole * shared >= part * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ends = F.array(*[F.struct(F.col(c).alias("node"), F.lit(c == "a").alias("is_a"), F.lit(c == "b").alias("is_b")) for c in "ab"])
    sides = near.select(F.inline(ends)).groupBy("node").agg(F.max("is_a").alias("is_a"), F.max("is_b").alias("is_b"))
    wanted = stored(profiles.join(sides, "node").select("doc_id", "node", "is_a", "is_b"))
    sets = stored(_whole_sets(texts, wanted))
    ha, hb = (sets.filter(side).select("node", "hashes") for side in ("is_a", "is_b"))
    whole_sets = near.join(hb.toDF("b", "hb"), "b").join(ha.toDF("a", "ha"), "a")
    found = stored(whole_sets.select("a", "b", "ha", "hb").mapInArrow(verify, "a long, b long"))
    discard(near, wanted, sets)
    return found


def _whole_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, is_a, is_b, hashes)`` of the documents in ``wanted`` (``doc_id, node, is_a, is_b``)."""
    kept = ["node", "is_a", "is_b"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([found.tobytes() for found in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], packed], names=[*kept, "hashes"])

    rows = texts.join(small_or_shuffled(wanted), "doc_id").select(*kept, "text")
    return rows.mapInArrow(pack, "node long, is_a boolean, is_b boolean, hashes binary")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  Texts without words have no shingles and link
    with nothing; those with fewer than five words link with equal ones.
    Rows without an id link with nothing.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = stored(described_sets(texts, shingle_ranks(texts.select("text"))))
    linkable = described.filter("n > 0 and doc_id is not null")

    # One row for each set and shingle of its prefix; size and place share a number to keep the shuffle small.
    size_and_place = F.call_function("shiftleft", F.col("n"), F.lit(32)) + F.col("at")
    entries = linkable.select("node", "n", F.posexplode("prefix").alias("at", "shingle")).select("shingle", "node", size_and_place.alias("place"))
    by_node = Window.partitionBy("shingle").orderBy("node")
    with_first = entries.withColumn("x", F.first("node").over(by_node)).withColumn("x_place", F.first("place").over(by_node))
    shared = stored(with_first.filter("x != node").withColumnRenamed("node", "y").withColumnRenamed("place", "y_place"))
    sized = lambda df: df.select(
        "*", *[e for c in "xy" for e in (F.shiftright(f"{c}_place", 32).alias(f"{c}n"), F.col(f"{c}_place").bitwiseAND(F.lit(2**32 - 1)).alias(f"{c}at"))]
    )

    nodes = shared.select(F.col("y").alias("node")).union(shared.select("x")).distinct()
    profile = F.struct("doc_id", "n", "ranges")
    profiles = stored(linkable.join(nodes, "node").groupBy("node").agg(F.min_by(profile, "doc_id").alias("p")).select("node", "p.*"))
    numbered = stored(described.select("doc_id", "n", "node"))
    discard(described)  # the prefixes take most of it and are not needed again
    pairs = stored(_likeliest(sized(shared).filter(_may_link())))

    members = stored(shared.select("shingle", F.col("y").alias("node"), F.col("y_place").alias("place")).union(shared.select("shingle", "x", "x_place")).distinct())
    discard(shared)
    labels, step, few_links = _labels(_verified(pairs, profiles, texts)), 0, False
    while True:
        # What shares a shingle but is not connected yet.
        labelled = stored(members.select("shingle", "node", "place").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        sizes = labelled.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("own"))
        divided = stored(sizes.filter(F.col("n") * F.col("n") > F.col("own")))
        discard(members)
        members = stored(labelled.join(divided.select("shingle"), "shingle").select("shingle", "node", "place", "label"))
        rows, open_pairs = divided.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("own")) / 2), F.lit(0))).first()
        discard(labelled, divided)
        last = few_links or open_pairs <= PAIRS_PER_ROW * rows
        if last:
            x, y = (members.select("shingle", F.col("node").alias(c), F.col("place").alias(f"{c}_place"), F.col("label").alias(f"{c}_label")) for c in "xy")
            x, y = x.withColumn("range", _size_range("x_place")), y.withColumn("range", F.explode(F.array(_size_range("y_place"), _size_range("y_place") - 1)))
            smaller_first = F.struct(F.shiftright("x_place", 32), "x") < F.struct(F.shiftright("y_place", 32), "y")
            open_rows = x.join(y, ["shingle", "range"]).filter(smaller_first & (F.col("x_label") != F.col("y_label"))).drop("range")
        else:
            drawn = Window.partitionBy("shingle").orderBy(F.xxhash64("node", "shingle", F.lit(step)))
            open_rows = members.select(
                "shingle", F.col("node").alias("y"), F.col("place").alias("y_place"), F.col("label").alias("y_label"),
                *[F.first(c).over(drawn).alias(name) for c, name in (("node", "x"), ("place", "x_place"), ("label", "x_label"))],
            ).filter("x_label != y_label")
        named = sized(open_rows).filter(_may_link())
        tried = named.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct() if last else _likeliest(named)
        more = stored(tried.join(pairs, ["a", "b"], "left_anti"))
        late = _verified(more, profiles, texts)
        found = late.count()
        if found:
            labels = _merged(labels, late)
        if last:
            break
        few_links = found * PAIRS_PER_LINK < more.count()
        pairs, members, step = pairs.union(more), members, step + 1

    grouped = numbered.filter("n > 0 and doc_id is not null").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    found = with_first_and_size(grouped, "label", "doc_id", ["doc_id"])
    alone = numbered.filter("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.col("first_id").alias("component_id")).union(alone)


def _labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` of all nodes with links; connected nodes share a label."""
    return stored(connected_components(links, "a", "b").select("node", F.col("component").alias("label")))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after new ``links``: only the groups that these connect are looked at again, each as one node."""
    groups = links
    for end in "ab":
        groups = groups.join(labels.toDF(end, f"{end}_label"), end, "left").withColumn(f"{end}_label", F.coalesce(f"{end}_label", end))
    groups = groups.select("a_label", "b_label").distinct()
    joined = _labels(groups.toDF("a", "b"))
    old = labels.join(joined.toDF("label", "joined"), "label", "left").select("node", F.coalesce("joined", "label").alias("label"))
    return stored(old.union(joined.join(labels, "node", "left_anti").select("node", "label")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that link, directly or not, to a row with a smaller id."""
    dropped = similar_groups(docs, id_col, text_col).filter("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
