"""Join strategies: checked broadcasts and salted joins agree with plain joins."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.joins import (
    fits_broadcast,
    heavy_keys,
    key_join,
    matched_flag,
    orphan_rows,
    salted_join,
)


@pytest.fixture
def skewed(spark):
    # One hot key holding a third of the rows, null keys, orphans and cold keys.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50), float(i)) for i in range(600)]
    left = spark.createDataFrame(rows, "id int, k int, v double")
    right = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)], "k int, name string")
    return left, right


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    left, right = skewed
    heavy = heavy_keys(left, "k", min_rows=20)
    assert {r.k for r in heavy.collect()} == {7}
    salted = salted_join(left, right, "k", how, heavy=heavy, rows_per_task=20)
    plain = left.join(right, "k", how).select(*salted.columns)
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.columns[: len(left.columns)] == left.columns


def test_salted_join_shuffles_on_key_and_salt(skewed, capsys):
    left, right = skewed
    salted = salted_join(left, right, "k", "left", heavy=heavy_keys(left, "k", 20), rows_per_task=20)
    salted.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(k#" in plan and "_salt#" in plan


def test_key_join_broadcast_keeps_left_columns_in_order(skewed):
    left, right = skewed
    out = key_join(left, right, "k", "left", broadcast_right=True)
    assert out.columns == ["id", "k", "v", "name"]
    assert out.count() == left.count()


def test_orphans_keep_nulls_and_copies(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    assert sorted(r.k or 0 for r in orphan_rows(fact, dim, "k").collect()) == [0, 2, 2]
    flagged = matched_flag(fact, dim.union(dim), "k", "missing")
    assert flagged.count() == 4
    assert sorted((r.k or 0, r.missing) for r in flagged.collect()) == [(0, True), (1, False), (2, True), (2, True)]


def test_fits_broadcast_reads_a_bounded_prefix(spark):
    df = spark.range(1000)
    assert fits_broadcast(df, 1000) and not fits_broadcast(df, 999)


def test_every_heavy_key_is_found(spark):
    df = spark.range(1000).select((F.col("id") % 10).alias("k"))
    assert heavy_keys(df, "k", min_rows=100).count() == 10
    assert heavy_keys(df, "k", min_rows=101).count() == 0


def test_labels_attach_the_same_with_salting(spark, data_dir):
    from salescope.operators.labels import attach_customers, customer_activity, label_high_value
    from salescope.sources.warehouse import load_warehouse
    sales = load_warehouse(spark, f"{data_dir}/odd").sales
    customers = label_high_value(customer_activity(sales), 1000)
    broadcast = attach_customers(sales, customers, ["label"])
    salted = attach_customers(sales, customers, ["label"], broadcast_rows=1, rows_per_task=20)
    assert salted.count() == sales.count()
    assert sorted(salted.collect(), key=str) == sorted(broadcast.collect(), key=str)


def test_products_are_joined_after_the_shuffle_by_customer(spark, data_dir, capsys):
    from salescope.operators import star
    from salescope.sources.warehouse import load_warehouse
    w = load_warehouse(spark, f"{data_dir}/odd")
    wide = star.wide_sales(w, star.WidePlan(customer_broadcast_rows=0))
    wide.explain()
    above, below = capsys.readouterr().out.split("Join [CustomerKey", 1)
    assert "Join [ProductKey" in above and "Join [ProductKey" not in below
    assert wide.columns == star.wide_sales(w).columns


def test_rows_are_not_shuffled_to_flag_few_lacking_keys(spark, capsys):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "k int, text string")
    flagged = matched_flag(fact, spark.createDataFrame([(1,), (1,)], "k int"), "k", "missing", broadcast_dim=False)
    flagged.explain()
    assert "_salt" not in capsys.readouterr().out
    assert sorted((r.text, r.missing) for r in flagged.collect()) == [("a", False), ("b", True), ("b", True), ("c", True)]


def test_customer_traits_come_with_the_customers(spark):
    from salescope.operators import star
    from salescope.operators.labels import attach_customers, customer_activity, label_high_value
    from salescope.sources import schemas as S
    from salescope.sources.warehouse import Warehouse

    def table(name, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in S.schema(name).names) for r in rows], S.schema(name))

    lines = [{"SalesOrderNumber": f"SO{i}", "SalesOrderLineNumber": 1, "ProductKey": 5, "OrderDateKey": 7,
              "CustomerKey": [1, 1, 2, 3, None][i % 5], "SalesAmount": Decimal(i)} for i in range(40)]
    people = [{"CustomerKey": k, "GeographyKey": 9, "FirstName": f"Made up {k}"} for k in (1, 1, 2, 0)]
    w = Warehouse(table(S.SALES_FACT, *lines), table(S.PRODUCT, {"ProductKey": 5, "ProductSubcategoryKey": 4}),
                  table(S.SUBCATEGORY, {"ProductSubcategoryKey": 4, "ProductCategoryKey": 3}),
                  table(S.CATEGORY, {"ProductCategoryKey": 3}), table(S.CUSTOMER, *people),
                  table(S.GEOGRAPHY, {"GeographyKey": 9, "City": "Made up"}), table(S.DATE, {"DateKey": 7, "CalendarYear": 2020}))
    traits = label_high_value(customer_activity(w.sales), 170).select("CustomerKey", "lines", "label")
    want = attach_customers(star.wide_sales(w), traits, ["label"])
    assert {r.label for r in want.collect()} == {0, 1}
    shuffled = star.wide_sales(w, star.WidePlan(customer_broadcast_rows=0, rows_per_task=5), traits=traits)
    for got in (star.wide_sales(w, traits=traits), shuffled):
        assert got.columns == want.columns
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_rows_stay_in_place_with_many_unknown_keys(spark, capsys):
    fact = spark.range(120_000).withColumnRenamed("id", "k")
    flagged = matched_flag(fact, spark.createDataFrame([(1,), (2,)], "k long"), "k", "missing", broadcast_dim=False)
    flagged.explain()
    assert "_salt" not in capsys.readouterr().out
    assert flagged.where("missing").count() == 119_998
