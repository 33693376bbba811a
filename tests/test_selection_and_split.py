"""Exact order statistics, thresholds and the customer split against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators.labels import label_high_value, revenue_threshold
from salescope.operators.selection import exact_quantile, hash_split, kth_smallest


def test_threshold_of_one_to_ten_is_seven(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 11)], "CustomerKey int, total_customer_revenue double")
    t = revenue_threshold(df, 0.7, 0.0)
    assert t == 7.0
    labels = label_high_value(df, t).where("label = 1").count()
    assert labels == 4


@pytest.mark.parametrize("single_task_rows", [10, 1_000_000])
def test_kth_smallest_matches_sorting(spark, single_task_rows):
    rng = random.Random(5)
    values = [rng.choice([1.0, 2.5, 2.5, 3.0]) if i % 4 == 0 else rng.random() * 100 for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    ordered = sorted(values)
    for k in (1, 17, 700, 1400, 2000):
        assert kth_smallest(df, "v", k, single_task_rows=single_task_rows, accuracy=100) == ordered[k - 1]
    assert kth_smallest(df, "v", 2001) is None
    assert exact_quantile(df, "v", 0.7, single_task_rows=single_task_rows) == ordered[math.ceil(0.7 * 2000) - 1]


def test_approx_threshold_is_within_one_percent_rank(spark, data_dir):
    from salescope.plans.labels import revenue_threshold_approx
    from salescope.plans.labels import customer_revenue
    base = f"{data_dir}/sf0.01"
    t = revenue_threshold_approx(spark, base).first()["threshold"]
    revenues = sorted(float(r[0]) for r in customer_revenue(spark, base).select("total_customer_revenue").collect())
    n = len(revenues)
    ranks = [i + 1 for i, v in enumerate(revenues) if abs(v - t) < 1e-6]
    assert ranks and any(abs(r - 0.7 * n) <= 0.01 * n + 1 for r in ranks)


def test_split_of_eleven_customers_is_eight_and_three(spark):
    keys = spark.createDataFrame([(k,) for k in range(100, 111)], "CustomerKey long")
    out = {r.CustomerKey: r.split for r in hash_split(keys, "CustomerKey", 0.8, 42).collect()}
    assert len(out) == 11 and sum(v == "train" for v in out.values()) == 8


def test_split_is_stable_under_repartitioning(spark):
    keys = spark.range(5000).select(F.col("id").alias("CustomerKey"))
    a = {r.CustomerKey: r.split for r in hash_split(keys, "CustomerKey").collect()}
    b = {r.CustomerKey: r.split for r in hash_split(keys.repartition(7).orderBy(F.rand(3)), "CustomerKey").collect()}
    assert a == b
    assert sum(v == "train" for v in a.values()) == 4000
