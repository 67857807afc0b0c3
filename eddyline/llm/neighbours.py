"""Nearest neighbours by cosine, with one vantage-point tree per shard.

On unit vectors the cosine orders as the Euclidean distance does, and for that the
triangle inequality holds: a branch whose shell lies further from a query than
its k-th best distance cannot hold a nearer vector. ``factor`` scales that
distance in the test. One is an exact search; less prunes more and may miss some.

Every shard answers every block of queries, and the best answers of all shards
are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.session import ship_library

NEAREST = 5
FACTOR = 1.0
SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
LEAF = 256
QUERY_STRIDE = 50
# Cosines that differ by less are rounding, not order.
DIGITS = 12


class VantageTree:
    """A tree over unit vectors; each inner node splits the rest by the median distance from one of them."""

    def __init__(self, ids: np.ndarray, units: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.units = ids[order], units[order]
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        # The vector furthest from the first one spreads distances better than a random one.
        point = rows[np.argmin(self.units[rows] @ self.units[rows[0]])]
        away = _distance(self.units[rows] @ self.units[point])
        # Halves by rank: where many vectors are equally far, a split by distance could leave one side nearly whole.
        half = len(rows) // 2
        order = np.argpartition(away, half - 1)
        return point, float(away[order[:half]].max()), self._node(rows[order[:half]]), self._node(rows[order[half:]])

    def search(self, ids: np.ndarray, units: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query its ``k`` nearest ids and cosines, without itself; -1 and -inf where there are fewer."""
        best_ids, best = np.full((len(ids), k), -1), np.full((len(ids), k), -np.inf)

        def visit(node, queries: np.ndarray) -> None:
            if not len(queries):
                return
            if isinstance(node, np.ndarray):
                near = np.round(units[queries] @ self.units[node].T, DIGITS)
                near[ids[queries][:, None] == self.ids[node][None, :]] = -np.inf
                found = np.concatenate([best[queries], near], axis=1)
                named = np.concatenate([best_ids[queries], np.broadcast_to(self.ids[node], near.shape)], axis=1)
                order = np.lexsort((named, -found), axis=1)[:, :k]
                best[queries], best_ids[queries] = np.take_along_axis(found, order, 1), np.take_along_axis(named, order, 1)
                return
            point, radius, inner, outer = node
            away = _distance(units[queries] @ self.units[point])
            closer = away <= radius
            for branch, other, some in ((inner, outer, closer), (outer, inner, ~closer)):
                visit(branch, queries[some])
                reach = _distance(np.maximum(best[queries[some], -1], -1.0)) * factor + 1e-6
                visit(other, queries[some][np.abs(away[some] - radius) <= reach])

        visit(self.root, np.arange(len(ids)))
        return best_ids, best


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _vectors(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, factor: float = FACTOR) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest ``vectors`` to each of the ``queries``.

    Both have vec_id and embedding. A row takes no part if its id or its vector is
    null, or the vector is all zeros or has a null or non-finite component. Equal
    scores are ordered by vec_id. All vectors must have one length.
    """
    ship_library(vectors.sparkSession)
    wide = F.transform("embedding", lambda x: x.cast("double"))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", wide.alias("vector")).where("vec_id IS NOT NULL")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    shards, blocks = (max(1, -(-x.count() // n)) for x, n in ((rows, SHARD_ROWS), (asked, QUERY_ROWS)))
    # Every shard meets every block of queries in a task of its own.
    def parts(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sharded = rows.select("vec_id", "vector", F.lit(False).alias("asked"),
                          F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int").alias("shard"), parts(blocks).alias("block"))
    blocked = asked.select("vec_id", "vector", F.lit(True).alias("asked"), parts(shards).alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def answer(both: pd.DataFrame) -> pd.DataFrame:
        shard, queries = both[~both["asked"]], both[both["asked"]]
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, sought = _vectors(shard), _vectors(queries)
        ids, asked_ids = shard["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        tree = VantageTree(ids, _unit(own))
        found = np.concatenate([tree.search(asked_ids[a:a + 256], _unit(sought[a:a + 256]), k, factor)[0]
                                for a in range(0, len(asked_ids), 256)])
        query, place = np.nonzero(found >= 0)
        named = found[query, place]
        order = np.argsort(ids, kind="stable")
        a, b = sought[query], own[order[np.searchsorted(ids[order], named)]]
        score = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
        return pd.DataFrame({"query_id": asked_ids[query], "vec_id": named, "score": score})

    answers = sharded.union(blocked).groupBy("shard", "block").applyInPandas(
        answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors to every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))
