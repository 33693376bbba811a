"""Reports, class weights and the fact conformance on small rows built here."""

import pytest
from pyspark.sql import functions as F

from salescope.functions.regions import region_of
from salescope.operators import reports as R
from salescope.operators.joins import remaining_keys, rows_for_keys
from salescope.operators.star import conform_fact


def test_top_product_ties_go_to_the_first_name(spark):
    rows = [("x", "b", 1.0), ("x", "a", 1.0), ("y", "b", 2.0), (None, "a", 5.0)]
    df = spark.createDataFrame(rows, "Region string, EnglishProductName string, SalesAmount double")
    summed = R.sum_by(df, ["EnglishProductName", "Region"])
    top = R.top_per_group(summed, "Region", "SalesAmount", "EnglishProductName", 1).collect()
    assert sorted((r.Region, r.EnglishProductName) for r in top) == [("x", "a"), ("y", "b")]


def test_class_weights_are_total_over_class(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    got = {r.label: r.weight for r in R.class_weights(df).collect()}
    assert got == {0: pytest.approx(4 / 3), 1: pytest.approx(4.0)}


def test_regions_match_exactly(spark):
    names = ["France", "France ", "germany", "Canada", "Australia", "Japan", None]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r.r for r in df.select(region_of(F.col("c")).alias("r")).collect()]
    assert got == ["Europe", None, None, "Americas", "Oceania", None, None]


def test_conform_fact_keeps_or_drops_orphans(spark):
    fact = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (2, "c", "z"), (None, "d", "w")],
                                 "k int, CustomerPONumber string, CarrierTrackingNumber string")
    dim = spark.createDataFrame([(1,)], "dk int")
    kept = conform_fact(fact, {"k": (dim, "dk")}, "keep")
    assert kept.count() == 4 and kept.columns == ["k"]
    dropped = conform_fact(fact, {"k": (dim, "dk")}, "drop")
    assert [r.k for r in dropped.collect()] == [1]


def test_train_and_test_keys_are_disjoint_and_complete(spark):
    keys = spark.createDataFrame([(k,) for k in range(10)], "CustomerKey int")
    taken = keys.where("CustomerKey < 8")
    rest = sorted(r.CustomerKey for r in remaining_keys(keys, taken, "CustomerKey").collect())
    assert rest == [8, 9]
    lines = spark.createDataFrame([(k % 10, i) for i, k in enumerate(range(40))], "CustomerKey int, line int")
    assert rows_for_keys(lines, taken, "CustomerKey").count() == 32
