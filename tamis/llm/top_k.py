"""Exact top-k search by inner product, with branch and bound over dimension blocks.

Queries and candidates are dealt into a grid of cells of bounded size. In a cell the candidates
lie in vertical layout, one row per dimension. Scores are accumulated block of dimensions by
block; the mass a vector has left bounds what the remaining blocks can add, and candidates that
can no longer reach the k-th best score are compacted away before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.session import stage

BLOCK = 16  # dimensions added between two compactions
CELL_BYTES = 32 << 20  # vectors of one side of a cell, as 64-bit numbers
# Sums of products below this are exact in double precision.
EXACT = float(1 << 53)


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); NULL where a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                      & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _vertical(vectors: pd.Series, dims: int) -> np.ndarray:
    """One row per dimension; missing trailing components count as zero."""
    out = np.zeros((dims, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[:len(v), i] = v
    return out


def search_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query, itself left out, ties to smaller ids.

    ``queries`` and ``vectors`` have one row per dimension. Returns positions of the queries,
    candidate ids and scores.
    """
    order = np.argsort(-np.abs(vectors).sum(axis=1, dtype=np.float64), kind="stable")
    vectors, queries = vectors[order], queries[order]
    dims = len(order)
    norms = np.linalg.norm(vectors.astype(float), axis=0), np.linalg.norm(queries.astype(float),
                                                                          axis=0)
    largest = float(norms[0].max(initial=0)) * float(norms[1].max(initial=0))
    kind = np.float64 if largest < EXACT else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = range(0, dims, BLOCK)

    def left(x: np.ndarray) -> np.ndarray:  # norm of what follows each block, rounded up
        rest = [np.linalg.norm(x[s + BLOCK:].astype(float), axis=0) for s in starts]
        return np.array(rest).reshape(len(starts), x.shape[1]) * (1 + 1e-9)
    candidates_left, queries_left = left(vectors), left(queries)

    found: tuple[list, list, list] = ([], [], [])
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != query_ids[q])
        score = np.zeros(len(alive), kind)
        for b, start in enumerate(starts):
            block = vectors[start:start + BLOCK]
            part = block if len(alive) == block.shape[1] else block[:, alive]
            score = score + queries[start:start + BLOCK, q] @ part
            if len(alive) > k and start + BLOCK < dims:
                slack = candidates_left[b][alive] * queries_left[b, q]
                floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= floor - 1e-6 * abs(floor)
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        found[0].append(np.full(len(best), q))
        found[1].append(ids[alive[best]])
        found[2].append(score[best].astype(np.int64))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in found)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
          vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest products.

    Components are taken as floor(``scale`` * x), so scores are exact integers. Returns
    ``query_id, rank, vec_id, score``; fewer than ``k`` rows where there are fewer candidates,
    ties to the smaller id. Vectors that are NULL or hold NULL or non-finite components, and
    rows without a key, take no part. A shorter vector counts as padded with zeros. Integer
    components are expected to keep their products within 64 bits.
    """
    table = stage(vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        quantised(F.col(vector), scale).alias("v")).where(F.col("v").isNotNull()), "vectors")
    n, asking, dims = table.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    rows = max(1, CELL_BYTES // (8 * max(1, dims or 1)))
    across, down = math.ceil(n / rows) or 1, math.ceil(asking / rows) or 1
    # At least a few cells for each task slot, so that a small table is spread too.
    across = max(across, min(math.ceil(n / 1024),
                             2 * table.sparkSession.sparkContext.defaultParallelism)) or 1

    def dealt(parts: int) -> Column:  # repeated ids are spread as well
        return F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(parts)).cast("int")

    def copies(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    candidates = (table.select("id", "v", dealt(across).alias("x"))
                  .select("id", "v", "x", copies(down).alias("y")))
    queries = (table.where("asks").select("id", "v", dealt(down).alias("y"))
               .select("id", "v", "y", copies(across).alias("x")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        asked = left["id"].to_numpy(np.int64)
        q, ids, scores = search_cell(asked, _vertical(left["v"], dims),
                                     right["id"].to_numpy(np.int64), _vertical(right["v"], dims), k)
        return pd.DataFrame({"query_id": asked[q], "vec_id": ids, "score": scores})

    parts = (queries.groupBy("x", "y").cogroup(candidates.groupBy("x", "y"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    # k rows of each cell remain for a query; its k best are the largest of these structs.
    ranked = F.struct((-F.col("score")).alias("loss"), F.col("vec_id").alias("vec_id"))
    best = parts.groupBy("query_id").agg(F.array_sort(F.collect_list(ranked)).alias("found"))
    return (best.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id"),
                    (-F.col("hit.loss")).alias("score")))
