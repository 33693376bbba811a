"""Hard negatives: rows of another label that score almost as high as a positive.

Every anchor's positives are its best rows of the same label.  For each of them the
negatives are the best rows of other labels whose score lies in a window just below
the positive's: nearer ones are likely mislabelled, farther ones teach little.

Scores are inner products of whole numbers, computed exactly: Strassen's recursion
multiplies a tile of anchors by a tile of candidates with seven half-size products
instead of eight, padding odd sides with zeros.  Each tile keeps a bounded list of
the best rows per anchor (a heap), and lists of different tiles are merged.  The
first pass multiplies only rows of equal label, the second compares the rest with
the windows that the first pass has found.

Defined results for odd rows: rows with a null id, label or vector, or a null
component, take no part; vectors are compared only with those of their length; equal scores
go to the smaller id; repeated rows count once; an anchor without another row
of its label has no positives and no result, and a positive without rows in its window
has none; other columns are ignored; empty tables give no rows.  Sums beyond 64 bits wrap around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32                     # sides up to this length are multiplied directly
ANCHOR_NUMBERS = 1 << 20      # components in a block of anchors
CANDIDATE_NUMBERS = 1 << 19   # components in a block of candidates
SLICE = 512                   # anchors whose scores are held at once


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    if inner % 2 or columns % 2:
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    out = np.empty((2 * r, 2 * c), dtype=np.int64)
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[:r, :c] = m1 + m4 - m5 + strassen(a12 - a22, b21 + b22)
    out[r:, c:] = m1 - m2 + m3 + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores in each row, equal ones by id."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _same_label(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The best rows of each anchor's own label."""
    groups = {label: group for label, group in rows.groupby("label")}
    for label, own in anchors.groupby("label"):
        if label not in groups:
            continue
        ids, vectors = groups[label]["id"].to_numpy(), _matrix(groups[label]["v"])
        for first in range(0, len(own), SLICE):
            part = own.iloc[first:first + SLICE]
            names = part["id"].to_numpy()
            scores = strassen(_matrix(part["v"]), vectors.T)
            row, column = best(scores, names[:, None] != ids, ids, k)
            yield pd.DataFrame({"anchor_id": names[row], "positive_id": ids[column],
                                "positive_score": scores[row, column]})


def _in_window(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: int) -> Iterator[pd.DataFrame]:
    """The best rows of other labels in the window below each positive."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"])
    codes = pd.factorize(pd.concat([anchors["label"], rows["label"]]))[0]
    anchor_label, row_label = codes[:len(anchors)], codes[len(anchors):]
    for first in range(0, len(anchors), SLICE):
        part = anchors.iloc[first:first + SLICE]
        names = part["id"].to_numpy()
        scores = strassen(_matrix(part["v"]), vectors.T)
        other = anchor_label[first:first + SLICE, None] != row_label
        count = part["positives"].map(len).to_numpy()
        for n in range(count.max()):
            has = np.flatnonzero(count > n)
            positive = np.array([part["positives"].iloc[a][n] for a in has])
            upper = np.array([part["positive_scores"].iloc[a][n] for a in has])
            lower = -(-upper * percent // 100)  # rounded up
            own = scores[has]
            row, column = best(own, other[has] & (own <= upper[:, None]) & (own >= lower[:, None]), ids, k)
            yield pd.DataFrame({"anchor_id": names[has][row], "positive_id": positive[row], "negative_id": ids[column],
                                "positive_score": upper[row], "negative_score": own[row, column]})


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    A negative scores at most as high as its positive, and at least ``percent``
    of that.  Vectors are arrays of whole numbers and ids are whole numbers.
    """
    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"),
                             F.col(vector).cast("array<long>").alias("v"))
        return table.dropna().where(F.forall("v", lambda x: x.isNotNull())).withColumn("dim", F.size("v"))

    def blocks(table: DataFrame, numbers: int) -> int:
        return -(-(table.agg(F.sum("dim")).first()[0] or 0) // numbers) or 1

    anchors, rows = usable(anchors), usable(rows)
    across, down = blocks(anchors, ANCHOR_NUMBERS), blocks(rows, CANDIDATE_NUMBERS)

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int):
        """Every row in its own block, once for each block of the other side."""
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))
                .groupBy("dim", "across", "down"))

    def tiles(left: DataFrame, search, schema: str) -> DataFrame:
        names = [part.split()[0] for part in schema.split(", ")]

        def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(a) and len(b):
                found = list(search(a.drop_duplicates("id"), b.drop_duplicates("id")))
            return pd.concat(found) if found else pd.DataFrame(columns=names)

        return (dealt(left, "across", across, "down", down).cogroup(dealt(rows, "down", down, "across", across))
                .applyInPandas(run, schema))

    def merged(lists: DataFrame, keys: list[str], other: str, score: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return lists.withColumn("rank", place).where(F.col("rank") <= k)

    found = merged(tiles(anchors, lambda a, b: _same_label(a, b, positives),
                         "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive_id", "positive_score", positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(  # at most ``positives`` for each anchor
        F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    found = anchors.join(found.select("id", F.col("p.positive_id").alias("positives"),
                                      F.col("p.positive_score").alias("positive_scores")), "id")
    lists = tiles(found, lambda a, b: _in_window(a, b, negatives, percent),
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return merged(lists, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
