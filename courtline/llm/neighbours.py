"""Approximate nearest neighbours with robust-pruned proximity graphs.

Vectors are dealt to shards by hash, and each shard is one directed graph.
Vectors are inserted in batches: a greedy search from the shard's centre
proposes neighbours for each, and robust pruning keeps an edge only if no
kept neighbour is much closer to its end, so the edges point in different
directions.  A query runs a beam search in every shard, and the nearest of
all shards are its result, ranked by exact distances.

Equal vectors are one node with the ids that can appear in a result, so
thousands of copies neither crowd a graph nor a beam.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import saved

SHARD_ROWS = 8192
DEGREE, MOST_EDGES = 20, 32  # edges kept by pruning, and held before the next pruning
RELAX = 1.2  # an edge goes if a kept neighbour is this many times closer to its end
BUILD_BEAM, SEARCH_BEAM = 40, 200
BATCH = 512


def usable(vector: Column) -> Column:
    """Not null, only finite components, and not all of them zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, with squared distances; -1 fills up."""
    ids = np.full((len(queries), width), -1)
    far = np.full((len(queries), width), np.inf)
    ids[:, 0], far[:, 0] = start, ((queries - vectors[start]) ** 2).sum(axis=1)
    done = np.zeros(ids.shape, bool)
    while True:
        waiting = np.where(done | (ids < 0), np.inf, far)
        rows = np.flatnonzero(np.isfinite(waiting.min(axis=1)))
        if not len(rows):
            return ids, far
        best = waiting[rows].argmin(axis=1)
        done[rows, best] = True
        reached = graph[ids[rows, best]]
        known = (reached < 0) | (reached[:, :, None] == ids[rows][:, None, :]).any(axis=2)
        apart = ((vectors[reached] - queries[rows][:, None, :]) ** 2).sum(axis=2)
        apart[known] = np.inf
        all_far = np.concatenate([far[rows], apart], axis=1)
        order = all_far.argsort(axis=1, kind="stable")[:, :width]
        all_ids = np.concatenate([ids[rows], np.where(known, -1, reached)], axis=1)
        all_done = np.concatenate([done[rows], np.zeros(apart.shape, bool)], axis=1)
        far[rows], ids[rows], done[rows] = (np.take_along_axis(a, order, 1) for a in (all_far, all_ids, all_done))


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each node, up to ``degree`` of its candidates that lie in different directions; -1 fills up."""
    kept = np.full((len(nodes), degree), -1)
    for first in range(0, len(nodes), BATCH):
        own, some = nodes[first : first + BATCH], candidates[first : first + BATCH]
        points = vectors[some]
        far = ((points - vectors[own][:, None, :]) ** 2).sum(axis=2)
        far[(some < 0) | (some == own[:, None])] = np.inf
        squares = (points**2).sum(axis=2)
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        row = np.arange(len(own))
        left = far.copy()
        for slot in range(degree):
            best = left.argmin(axis=1)
            found = np.isfinite(left[row, best])
            if not found.any():
                break
            kept[first + row[found], slot] = some[row[found], best[found]]
            left[RELAX**2 * between[row, best] <= far] = np.inf
            left[row, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """``(edges, start)``: one row of node numbers per node, -1 where there is no edge."""
    n = len(vectors)
    graph = np.full((n, MOST_EDGES), -1)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    for _ in range(2):  # the second pass sees the whole graph
        first = 1
        while first < n:
            nodes = order[first : first + min(BATCH, first)]
            first += len(nodes)
            found, _ = beam_search(vectors, graph, start, vectors[nodes], BUILD_BEAM)
            edges = robust_prune(vectors, nodes, np.concatenate([found, graph[nodes]], axis=1))
            graph[nodes] = -1
            graph[nodes, :DEGREE] = edges
            _add_back_edges(vectors, graph, nodes, edges)
    return graph, start


def _add_back_edges(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, edges: np.ndarray) -> None:
    to, back = edges.ravel(), np.repeat(nodes, edges.shape[1])
    to, back = to[to >= 0], back[to >= 0]
    new = ~(graph[to] == back[:, None]).any(axis=1)
    to, back = to[new], back[new]
    order = np.lexsort((((vectors[to] - vectors[back]) ** 2).sum(axis=1), to))
    to, back = to[order], back[order]
    targets, begins, counts = np.unique(to, return_index=True, return_counts=True)
    rank = np.arange(len(to)) - np.repeat(begins, counts)
    near = rank < MOST_EDGES  # a node that is popular in one batch weighs its nearest callers
    offered = np.full((len(targets), MOST_EDGES), -1)
    offered[np.repeat(np.arange(len(targets)), counts)[near], rank[near]] = back[near]
    both = np.concatenate([graph[targets], offered], axis=1)
    both = np.take_along_axis(both, (both < 0).argsort(axis=1, kind="stable"), 1)
    full = both[:, MOST_EDGES] >= 0
    graph[targets[~full]] = both[~full, :MOST_EDGES]
    graph[targets[full]] = -1
    graph[targets[full], :DEGREE] = robust_prune(vectors, targets[full], both[full])


NODES = "dims int, shard int, node int, ids array<long>, vector array<double>, edges array<int>, start int"


def build_index(vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each distinct usable vector: its shard, ids, place and edges in the shard's graph.

    Of equal vectors, the ``k + 1`` smallest ids are kept; no other can be
    among the ``k`` nearest of any query.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = distinct.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "ids", "vector")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        graph, start = build_graph(np.stack(shard["vector"].to_numpy()))
        return shard.assign(node=np.arange(len(shard)), edges=list(graph), start=start)[[c.split()[0] for c in NODES.split(", ")]]

    return dealt.groupBy("dims", "shard").applyInPandas(build, NODES)


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each usable query, its own id left out.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Queries meet only vectors of their own length.
    """
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("query")).filter(usable(F.col("query")) & F.col("query_id").isNotNull())
    index = saved(index)
    shards = index.select(F.col("dims").alias("length"), F.col("shard").alias("to_shard")).distinct()  # one row for 8192 vectors
    sent = asked.withColumn("length", F.size("query")).join(F.broadcast(shards), "length")

    def nearest(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(asked):
            shard = shard.sort_values("node")
            vectors, graph, ids = np.stack(shard["vector"]), np.stack(shard["edges"]), shard["ids"].to_numpy()
            for first in range(0, len(asked), BATCH):
                some = asked.iloc[first : first + BATCH]
                points = np.stack(some["query"])
                found, _ = beam_search(vectors, graph, int(shard["start"].iloc[0]), points, max(SEARCH_BEAM, 2 * k))
                for query_id, point, nodes in zip(some["query_id"], points, found, strict=True):
                    nodes = nodes[nodes >= 0]
                    near = np.repeat(np.sqrt(((vectors[nodes] - point) ** 2).sum(axis=1)), [len(i) for i in ids[nodes]])
                    known = np.concatenate(ids[nodes])
                    near, known = near[known != query_id], known[known != query_id]
                    best = np.lexsort((known, near))[:k]
                    out["query_id"] += [query_id] * len(best)
                    out["vec_id"] += known[best].tolist()
                    out["score"] += near[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = index.groupBy("dims", "shard").cogroup(sent.groupBy("length", "to_shard")).applyInPandas(nearest, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
