"""Feature encoding, scaling and the two classifiers."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from salescope.operators import features as FE


def test_index_table_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "Gender string")
    got = {(r.value, r.idx) for r in FE.category_index_table(df, ["Gender"]).collect()}
    assert got == {("c", 0), ("a", 1), ("b", 2), (None, 3)}
    hot = {r.value: (r.width, r.slot) for r in FE.one_hot_table(FE.category_index_table(df, ["Gender"])).collect()}
    assert hot == {"c": (3, 0), "a": (3, 1), "b": (3, 2), None: (3, None)}


def test_fitted_encoder_matches_the_index_table(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "Gender string")
    enc = FE.fit_encoders(df, ["Gender"]).transform(df)
    rows = {r.Gender: (r.Gender_idx, r.Gender_vec.toArray().tolist()) for r in enc.collect()}
    assert rows["c"] == (0.0, [1.0, 0.0, 0.0])
    assert rows["a"] == (1.0, [0.0, 1.0, 0.0])
    assert rows[None] == (3.0, [0.0, 0.0, 0.0])


def test_standardize_uses_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([2.0, 5.0]),),
                                (Vectors.dense([3.0, 5.0]),)], ["features"])
    out = FE.scaler().fit(df).transform(df).select(vector_to_array("scaled_features").alias("v")).collect()
    assert [r.v for r in out] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_features_exclude_target_keys_and_indexes(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4, 5.0, 6.0, 7.0)],
                               "label int, CustomerKey bigint, SalesAmount double, OrderQuantity int, "
                               "UnitPrice double, Gender_idx double, weight double")
    assert FE.numeric_feature_columns(df) == ["UnitPrice"]


@pytest.fixture(scope="module")
def planted(spark):
    # Generated customers whose spend rises with income, for the test.
    rng = random.Random(7)
    rows = []
    for c in range(400):
        income = rng.choice(range(10_000, 170_000, 10_000))
        label = int(income + rng.gauss(0, 25_000) > 100_000)
        for _ in range(rng.randint(1, 4)):
            rows.append((c, float(income), rng.random(), label, "train" if c < 320 else "test"))
    df = spark.createDataFrame(rows, "CustomerKey long, YearlyIncome double, noise double, label int, split string")
    data = FE.assembler(["YearlyIncome", "noise"]).transform(df)
    return FE.scaler().fit(data.where("split = 'train'")).transform(data)
