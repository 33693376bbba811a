"""The forecast of repeat purchases: what it may know, and how well it ranks customers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from salescope.plans import repeat
from salescope.sources.warehouse import read_table


def test_histories_end_with_their_day(spark):
    day = dt.date(2024, 1, 31)
    rows = [(1, day, 5), (1, day - dt.timedelta(100), 5), (1, day + dt.timedelta(90), 1), (2, day, -3),
            (2, day + dt.timedelta(91), 1), (3, day + dt.timedelta(1), 1)]
    got = {r.CustomerKey: r for r in repeat.histories(spark.createDataFrame(rows, "CustomerKey bigint, day date, amount int"), day).collect()}
    assert set(got) == {1, 2} and (got[1].bought_again, got[2].bought_again) == (1, 0)
    plain = {n: round(2.718281828459045 ** got[1][n] - 1) for n in repeat.HISTORY}
    assert plain == {"orders": 2, "spent": 10, "since_first": 100, "since_last": 0, "orders_90": 1, "orders_365": 2}
    assert got[2].spent == 0


@pytest.fixture(scope="module")
def forecast(spark, data_dir):
    return repeat.repeat_purchase_forecast(spark, f"{data_dir}/sf0.01").persist()


def test_every_customer_has_one_row(spark, data_dir, forecast):
    sales = read_table(spark, f"{data_dir}/sf0.01", "internet_sales")
    latest = sales.agg(F.max(F.to_date("OrderDate"))).first()[0]
    day = F.to_date("OrderDate") > F.lit(latest - dt.timedelta(90))
    want = sales.groupBy("CustomerKey").agg(F.when(F.count_if(~day) > 0, (F.count_if(day) > 0).cast("int")).alias("bought_again"))
    assert sorted(map(tuple, forecast.select("CustomerKey", "bought_again").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert forecast.where("next_probability IS NULL OR next_probability NOT BETWEEN 0 AND 1").count() == 0
    assert forecast.where("(probability IS NULL) <> (bought_again IS NULL)").count() == 0
