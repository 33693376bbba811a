"""Exact order statistics and exact-size hash splits without a global sort.

A global ``ORDER BY`` or an unpartitioned window sends every row through one
task.  Both helpers here instead narrow the search with one bounded
aggregate, then rank only a small remainder:

* :func:`kth_smallest` brackets the k-th value between two approximate
  quantiles, verifies the bracket with exact counts, and ranks only the values
  inside it, repeating while the bracket is still large.
* :func:`hash_split` orders keys by a seeded hash, counts keys per hash-prefix
  bucket (at most 65,536 buckets), finds the bucket holding the cut, and ranks
  only that bucket's keys.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows ranked inside a single task.
SINGLE_TASK_ROWS = 1_000_000


def kth_smallest(df: DataFrame, column: str, k: int, *, accuracy: int = 10_000,
                 single_task_rows: int = SINGLE_TASK_ROWS):
    """The k-th smallest non-null value of ``column`` (1-based, ties counted
    separately), as a Python value of the column's type; None if out of range."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    lo = hi = None
    below = 0
    for _ in range(64):
        sub = values
        if lo is not None:
            sub = sub.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        n = sub.count()
        if k - below < 1 or k - below > n:
            return None
        if n <= single_task_rows:
            ranked = sub.withColumn("_r", F.row_number().over(Window.orderBy("v")))
            return ranked.where(F.col("_r") == k - below).first()["v"]
        q = (k - below) / n
        width = 4.0 / accuracy
        bounds = sub.agg(F.percentile_approx("v", [max(0.0, q - width), min(1.0, q + width)], accuracy)
                         .alias("b")).first()["b"]
        new_lo, new_hi = bounds[0], bounds[1]
        counts = sub.agg(F.count_if(F.col("v") < F.lit(new_lo)).alias("lt"),
                         F.count_if((F.col("v") >= F.lit(new_lo)) & (F.col("v") <= F.lit(new_hi))).alias("mid")
                         ).first()
        if not (counts["lt"] < k - below <= counts["lt"] + counts["mid"]):
            accuracy = max(accuracy // 4, 10)
            continue
        if new_lo == new_hi:
            return new_lo
        if counts["mid"] >= n:
            accuracy *= 4
        below += counts["lt"]
        lo, hi = new_lo, new_hi
    raise RuntimeError("order statistic did not converge")


def exact_quantile(df: DataFrame, column: str, p: float, **kwargs):
    """The observed value at rank ``ceil(p * n)`` among the n non-null values."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    k = max(1, math.ceil(Fraction(str(p)) * n))
    return kth_smallest(df, column, k, **kwargs)


def seeded_hash(key: Column, seed: int) -> Column:
    """Hex MD5 of ``"<seed>:<key>"``: a stable, portable ordering of keys."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_split(keys: DataFrame, key: str, fraction: float = 0.8, seed: int = 42,
               first: str = "train", rest: str = "test", out: str = "split") -> DataFrame:
    """Assign exactly ``floor(fraction * n)`` of the n distinct ``keys`` to ``first``.

    Keys are ordered by their seeded hash (then by key), so the choice depends
    only on the seed and the key: the same on every run, under any
    partitioning or row order.  ``keys`` must hold each key once.
    """
    h = seeded_hash(F.col(key), seed)
    keyed = keys.select(key, h.alias("_h"), F.conv(F.substring(h, 1, 4), 16, 10).cast("int").alias("_b"))
    hist = sorted((r["_b"], r["n"]) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in hist)
    take = math.floor(Fraction(str(fraction)) * n)
    cut, need, seen = -1, 0, 0
    for b, c in hist:
        if seen + c >= take:
            cut, need = b, take - seen
            break
        seen += c
    if take == 0:
        cut, need = -1, 0
    label = F.when(F.col("_b") < cut, F.lit(first)).otherwise(F.lit(rest))
    others = keyed.where(F.col("_b") != cut).select(key, label.alias(out))
    border = (keyed.where(F.col("_b") == cut)
                   .withColumn("_r", F.row_number().over(Window.orderBy("_h", key)))
                   .select(key, F.when(F.col("_r") <= need, F.lit(first)).otherwise(F.lit(rest)).alias(out)))
    return others.unionByName(border)
