"""Exact search for the largest inner products by dual-tree traversal.

Queries and candidates are both kept in cover trees: the children of a node are
taken farthest first, so their centres lie at least as far apart as they reach.
Two nodes are compared only if their centres and covering radii allow an inner
product as large as the worst k-th score found so far in the query node.

Spark deals queries and candidates into blocks of bounded size, searches each
pair of blocks in a task and merges the best ones.

Defined results for odd rows: null vectors and vectors with null components take
no part; vectors are compared only with those of their length; equal scores go to
the smaller id; a query with fewer than k candidates gets all of them; repeated
query ids count once, a candidate id once for each of its rows; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
CHILDREN = 16
SLICE = 1_024  # most rows of either side compared at once; only leaves of equal vectors are larger
QUERY_BLOCK = 4_096
DATA_BLOCK = 32_768


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over ``points``; each node covers its ``rows`` within ``radius``."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(centre, float(away.max()), rows)
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, owner, count = away, np.zeros(len(rows), dtype=int), 1
    while count < CHILDREN and nearest.max() > node.radius / 2:
        other = np.linalg.norm(points[rows] - points[rows[np.argmax(nearest)]], axis=1)
        owner[other < nearest] = count
        nearest, count = np.minimum(nearest, other), count + 1
    node.children = [cover_tree(points, rows[owner == c]) for c in range(count) if (owner == c).any()]
    return node


class Search:
    """The ``k`` best candidates of every query; vectors hold integers, so scores are exact."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(cover_tree(queries), cover_tree(data))

    @staticmethod
    def bound(q: Node, d: Node) -> float:
        """No inner product of a query in ``q`` and a candidate in ``d`` is larger."""
        most = float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        return most + 1e-9 * abs(most) + 1e-6

    def visit(self, q: Node, d: Node) -> None:
        if self.bound(q, d) < self.scores[q.rows, -1].min():
            return
        if not q.children and not d.children:
            for i in range(0, len(q.rows), SLICE):
                for j in range(0, len(d.rows), SLICE):
                    self.compare(q.rows[i:i + SLICE], d.rows[j:j + SLICE])
            return
        split_data = d.children and (not q.children or d.radius >= q.radius)
        pairs = [(q, child) for child in d.children] if split_data else [(child, d) for child in q.children]
        for one, two in sorted(pairs, key=lambda pair: -self.bound(*pair)):
            self.visit(one, two)

    def compare(self, q: np.ndarray, d: np.ndarray) -> None:
        score = self.queries[q] @ self.data[d].T
        score[self.query_ids[q][:, None] == self.ids[d][None, :]] = -np.inf
        scores = np.concatenate([self.scores[q], score], axis=1)
        found = np.concatenate([self.found[q], np.broadcast_to(self.ids[d], score.shape)], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[q] = np.take_along_axis(scores, best, axis=1)
        self.found[q] = np.take_along_axis(found, best, axis=1)


def top_inner_products(queries: DataFrame, data: DataFrame, k: int, id: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best candidates.

    Vectors are arrays of whole numbers; a candidate with the query's own id is left out.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).alias("id"), F.col(vector).alias("v"))
        return rows.where(F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())).withColumn("dim", F.size("v"))

    queries, data = usable(queries).dropDuplicates(["id"]), usable(data)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    data_blocks = -(-data.count() // DATA_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def search(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = Search(np.stack(q["v"]).astype(float), q["id"].to_numpy(), np.stack(d["v"]).astype(float), d["id"].to_numpy(), k)
        real = np.isfinite(found.scores)
        return pd.DataFrame({"query_id": np.repeat(q["id"].to_numpy(), k)[real.ravel()],
                             "vec_id": found.found[real], "score": found.scores[real].astype(np.int64)})

    best = (dealt(queries, "qb", query_blocks, "db", data_blocks).groupBy("dim", "qb", "db")
            .cogroup(dealt(data, "db", data_blocks, "qb", query_blocks).groupBy("dim", "qb", "db"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
