"""Approximate nearest neighbours over robust-pruned graphs.

Distinct vectors are dealt over shards, and each shard gets a directed graph:
a greedy search through the graph built so far proposes neighbours for the next
vectors, and relaxed distance pruning keeps a neighbour only if no kept one is
clearly nearer to it, which leaves short and long edges. Queries walk every
shard's graph with a beam, and the shards' best are merged with exact cosines
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arremate.llm.common import stage, table, usable_vector
from arremate.llm.near_vectors import unit_rows

SHARD_ROWS = 4096
QUERY_ROWS = 16384
DEGREE, BUILD_BEAM, QUERY_BEAM, RELAXED = 24, 40, 128, 1.2
STARTS = 16
AT_ONCE = 512


def beam_search(queries: np.ndarray, unit: np.ndarray, graph: np.ndarray, starts: np.ndarray,
                beam: int = QUERY_BEAM, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the ``beam`` best vectors found for each query, best first; -1 pads."""
    n = len(queries)
    row = np.arange(n)[:, None]
    seen = np.zeros((n, len(unit) + 1), bool)  # the last column takes the padding
    seen[:, -1] = True
    found = np.full((n, beam + len(starts)), -1)
    score = np.full(found.shape, -np.inf, np.float32)
    found[:, :len(starts)], score[:, :len(starts)] = starts, queries @ unit[starts].T
    seen[row, starts] = True
    walked = np.zeros(found.shape, bool)
    while True:
        order = np.argsort(-score, 1, kind="stable")[:, :beam]
        found, score, walked = (np.take_along_axis(a, order, 1) for a in (found, score, walked))
        open_score = np.where(walked | (found < 0), -np.inf, score)
        pick = np.argsort(-open_score, 1, kind="stable")[:, :step]
        valid = np.isfinite(np.take_along_axis(open_score, pick, 1))
        active = valid.any(1)
        if not active.any():
            return found, score
        np.put_along_axis(walked, pick, np.take_along_axis(walked, pick, 1) | valid, 1)
        near = graph[np.where(valid, np.take_along_axis(found, pick, 1), -1)].reshape(n, -1)
        near[np.repeat(~valid, graph.shape[1], 1)] = -1
        # Each new vector once per query, however many of the walked ones point to it.
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[row, near]] = -1
        seen[row, near] = True
        near = near[:, (near >= 0).any(0)]
        fresh = np.where(near >= 0, np.einsum("qd,qnd->qn", queries, unit[near]), -np.inf).astype(np.float32)
        found, score = np.hstack([found, near]), np.hstack([score, fresh])
        walked = np.hstack([walked, np.zeros(near.shape, bool)])


def robust_prune(at: np.ndarray, near: np.ndarray, unit: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Out-edges for the vectors ``at`` from candidates ``near`` (-1 pads), nearest and most diverse."""
    near = np.sort(near, 1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == at[:, None]] = -1
    vectors = unit[near]
    gap = np.where(near >= 0, 2 - 2 * np.einsum("qd,qnd->qn", unit[at], vectors), np.inf)
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept, row = np.full((len(at), degree), -1), np.arange(len(at))
    for k in range(degree):
        best = gap.argmin(1)
        some = np.isfinite(gap[row, best])
        if not some.any():
            break
        kept[some, k] = near[row, best][some]
        # Squared distances, so the relaxation is squared as well.
        gap[RELAXED ** 2 * between[row, best] <= gap] = np.inf
        gap[row, best] = np.inf
    return kept


def build_graph(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(out-edges, start positions) of one shard of unit vectors."""
    n = len(unit)
    graph = np.full((n + 1, DEGREE), -1)  # the last row stands for the padding
    order = np.random.default_rng(7).permutation(n)
    starts = np.sort(order[:STARTS])
    for a in range(0, n, AT_ONCE):
        now = order[a:a + AT_ONCE]
        # Vectors that arrive together find each other directly.
        together = unit[now] @ unit[now].T
        nearest = now[np.argsort(-together, 1, kind="stable")[:, :DEGREE + 1]]
        near = np.hstack([beam_search(unit[now], unit, graph, starts, BUILD_BEAM)[0], nearest]) if a else nearest
        graph[now] = robust_prune(now, near, unit)
        # Edges back: every chosen neighbour considers the newcomers beside its own neighbours.
        source, target = np.repeat(now, DEGREE), graph[now].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.lexsort((-np.einsum("nd,nd->n", unit[source], unit[target]), target))
        source, target = source[by], target[by]
        ends, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
        back = np.full((len(ends), 2 * DEGREE), -1)
        fits = place < back.shape[1]
        back[np.searchsorted(ends, target[fits]), place[fits]] = source[fits]
        for b in range(0, len(ends), AT_ONCE):
            some = ends[b:b + AT_ONCE]
            graph[some] = robust_prune(some, np.hstack([graph[some], back[b:b + AT_ONCE]]), unit)
    return graph, starts


def _search(k: int):
    def run(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "ids": pd.Series(dtype=object), "score": pd.Series(dtype=float)})
        if not len(index) or not len(queries):
            return out
        exact = unit_rows(np.stack(index["embedding"].to_numpy()))
        unit = exact.astype(np.float32)
        graph = np.vstack([np.stack(index["edges"].to_numpy()), np.full((1, DEGREE), -1)])
        starts = np.flatnonzero(index["start"].to_numpy())
        ids, parts = index["ids"].to_numpy(), []
        asked = unit_rows(np.stack(queries["embedding"].to_numpy()))
        for a in range(0, len(asked), AT_ONCE):
            found = beam_search(asked[a:a + AT_ONCE].astype(np.float32), unit, graph, starts)[0][:, :k + 8]
            score = np.where(found >= 0, np.einsum("qd,qnd->qn", asked[a:a + AT_ONCE], exact[found]), -np.inf)
            best = np.argsort(-score, 1, kind="stable")[:, :k + 1]  # one may be the query itself
            q = np.repeat(queries["query_id"].to_numpy()[a:a + AT_ONCE], best.shape[1])
            found, score = (np.take_along_axis(x, best, 1).ravel() for x in (found, score))
            real = found >= 0
            parts.append(pd.DataFrame({"query_id": q[real], "ids": ids[found[real]], "score": score[real]}))
        return pd.concat(parts, ignore_index=True)

    return run


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first").reset_index(drop=True)
    graph, starts = build_graph(unit_rows(np.stack(shard["embedding"].to_numpy())).astype(np.float32))
    return shard.assign(node=np.arange(len(shard)), edges=list(graph[:-1]),
                        start=np.isin(np.arange(len(shard)), starts))[["shard", "dims", "node", "ids", "embedding", "edges", "start"]]


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Graph of every shard over ``vec_id``, ``embedding``: one row per distinct usable vector.

    A vector keeps its ``k`` + 1 smallest ids, enough to answer any query.
    """
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stage(vectors.where(usable_vector("embedding") & F.col("vec_id").isNotNull())
                     .withColumn("place", smallest).where(F.col("place") <= k + 1)
                     .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vector-search")
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = (distinct.withColumn("first", F.col("ids")[0]).withColumn("dims", F.size("embedding"))
             .withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")))
    element = dealt.schema["embedding"].dataType.simpleString()
    return stage(dealt.groupBy("shard", "dims").applyInPandas(
        _build, f"shard int, dims int, node int, ids array<long>, embedding {element}, edges array<int>, start boolean"),
        "vector-search")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` by cosine.

    Both have ``vec_id`` and ``embedding``. A query never finds its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id. Vectors that are null, empty, zero or hold null or non-finite
    components neither ask nor answer, and vectors of another length do not
    answer; without any candidate a query has no rows.
    """
    index = build_index(vectors.select(F.col("vec_id").cast("long"), "embedding"), k)
    asked = (queries.where(usable_vector("embedding") & F.col("vec_id").isNotNull())
             .select(F.col("vec_id").cast("long").alias("query_id"), "embedding").withColumn("dims", F.size("embedding")))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    shards = [r[0] for r in index.select("shard").distinct().collect()] or [0]
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.lit(shards).cast("array<int>"))))
    key = ["shard", "dims", "block"]
    found = (index.withColumn("block", every_block).groupBy(*key)
             .cogroup(asked.groupBy(*key))
             .applyInPandas(_search(k), "query_id long, ids array<long>, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score")
            .where("vec_id <> query_id").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
