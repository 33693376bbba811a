"""Cleaning steps on small rows built here, under ANSI mode on and off."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from salescope.operators import cleaning as C


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_nullify_token_changes_only_exact_text(spark, ansi):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), "NULL"), (2, None, "null"), (3, dt.date(2020, 1, 2), "x"), (4, None, " NULL")],
        "k int, d date, s string")
    out = sorted(C.nullify_token(df).collect())
    assert [r.s for r in out] == [None, "null", "x", " NULL"]
    assert [r.k for r in out] == [1, 2, 3, 4]
    assert out[0].d == dt.date(2020, 1, 1)


def test_nullify_zero_uses_each_columns_own_zero(spark, ansi):
    df = spark.createDataFrame([(0, "0", dt.date(2020, 1, 1)), (7, "00", None), (None, " 0", None)],
                               "n int, s string, d date")
    out = C.nullify_zero(df).collect()
    assert [(r.n, r.s) for r in out] == [(None, None), (7, "00"), (None, " 0")]
    assert out[0].d == dt.date(2020, 1, 1)


def test_drop_sentinel_keys_drops_zero_and_null(spark):
    df = spark.createDataFrame([(0,), (None,), (3,)], "k int")
    assert [r.k for r in C.drop_sentinel_keys(df, "k").collect()] == [3]


def test_fill_numeric_casts_text(spark, ansi):
    df = spark.createDataFrame([(None, None), ("3.5", 2), ("abc", None)], "s string, i int")
    out = C.fill_numeric(df, ["s", "i"]).collect()
    assert [(r.s, r.i) for r in out] == [(0.0, 0), (3.5, 2), (0.0, 0)]
    assert dict(C.fill_numeric(df, ["s", "i"]).dtypes) == {"s": "double", "i": "int"}
    unchanged = C.fill_numeric(df, ["s"], cast=False).collect()
    assert [r.s for r in unchanged] == [None, "3.5", "abc"]


def test_dedupe_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k int, v int, w int").toDF("k", "v", "v")
    assert C.dedupe_columns(df).collect()[0] == (1, 2)
    assert C.dedupe_columns(df).columns == ["k", "v"]
    assert C.dedupe_columns(df, keep="none").columns == ["k"]


def test_clean_customers_parses_dates_and_gender(spark, ansi):
    # Made-up customer rows for the test.
    rows = [(1, "2020-01-02", "M"), (2, "2020-01-02 10:00:00", "F"), (3, "1/2/2020", "f"),
            (4, "n/a", "NULL"), (0, "2020-01-01", "M"), (5, None, None), (6, "2020-13-45", "X")]
    df = spark.createDataFrame(rows, "CustomerKey bigint, BirthDate string, Gender string").withColumn(
        "DateFirstPurchase", __import__("pyspark.sql.functions", fromlist=["col"]).col("BirthDate"))
    out = {r.CustomerKey: r for r in C.clean_customers(df).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1].BirthDate == dt.date(2020, 1, 2) and out[2].BirthDate == dt.date(2020, 1, 2)
    assert out[3].BirthDate is None and out[4].BirthDate is None and out[6].BirthDate is None
    assert [out[k].Gender for k in (1, 2, 3, 4, 5, 6)] == ["Male", "Female", "f", None, None, "X"]


def test_missing_text_is_filled_by_type(spark):
    df = spark.createDataFrame([(None, None, dt.date(2020, 1, 1)), (2, "a", None)], "k int, v string, d date")
    assert C.fill_by_type(df, number=0, text="Unknown").collect() == [(0, "Unknown", dt.date(2020, 1, 1)), (2, "a", None)]
