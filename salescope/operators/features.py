"""Feature preparation for the high-value customer models.

Categorical columns are indexed by frequency (most frequent value 0, ties in
code-point order, null and unseen values in a shared last bucket) and one-hot
encoded with that last bucket dropped, so a null becomes the all-zero vector.
Numeric columns join the one-hot blocks in one assembled vector.  Encoders and
scalers are fitted on training rows only and then applied to all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salescope.functions.dates import date_parts
from salescope.operators.cleaning import drop_columns, fill_by_type

# Free-text columns dropped before modelling: names, addresses and contact details.
FREE_TEXT_COLUMNS = (
    "EnglishProductName", "FrenchProductName", "SpanishProductName", "FirstName", "LastName",
    "AddressLine1", "AddressLine2", "Phone", "EmailAddress", "MiddleName",
)
# Categorical columns encoded as one-hot blocks.
CATEGORICAL_COLUMNS = (
    "EnglishProductSubcategoryName", "EnglishProductCategoryName", "City", "StateProvinceName",
    "CountryRegionCode", "Gender", "EnglishEducation", "EnglishOccupation", "MaritalStatus",
)
# Lines of average label that are added to each category value, so that rare values don't stand out by chance.
RATE_SMOOTHING = 100.0
# Columns never used as features: the target, the quantities it is summed
# from, row weights, and the part of a cross-validation to which a line belongs.
NEVER_FEATURES = ("label", "OrderQuantity", "SalesAmount", "weight", "fold")


def prepare_lines(wide: DataFrame) -> DataFrame:
    """Wide rows for modelling: free text dropped, order date parts added,
    missing numbers filled with 0 (text and dates stay null)."""
    return fill_by_type(date_parts(drop_columns(wide, FREE_TEXT_COLUMNS)), number=0, text=None)


def _present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    names = set(df.columns)
    return [c for c in columns if c in names]


def category_index_table(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``(column_name, value, lines, idx)`` of every categorical column.

    Values are ranked by line count, descending, ties by value; the null
    value, when present, gets index k (the number of non-null values), the
    bucket it shares with values unseen when fitting.  Only the distinct
    values of each column are ranked, never the rows.
    """
    cols = _present(df, columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    rank = F.row_number().over(Window.partitionBy("column_name", F.col("value").isNull())
                               .orderBy(F.desc("lines"), F.asc("value"))) - 1
    known = F.count("value").over(Window.partitionBy("column_name"))
    return counts.withColumn("idx", F.when(F.col("value").isNull(), known).otherwise(rank).cast("int"))


def one_hot_table(index_table: DataFrame) -> DataFrame:
    """``(column_name, value, idx, width, slot)``: width k per column, slot = idx
    for known values and null for the dropped unknown bucket."""
    width = F.count("value").over(Window.partitionBy("column_name")).cast("int")
    out = index_table.withColumn("width", width)
    return out.select("column_name", "value", "idx", "width",
                      F.when(F.col("idx") < F.col("width"), F.col("idx")).cast("int").alias("slot"))


def encoder_pipeline(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> Pipeline:
    """Frequency-ordered indexers, then one-hot encoders, for the present columns."""
    cols = _present(df, columns)
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                            dropLast=True)
    return Pipeline(stages=[indexer, encoder])


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = NEVER_FEATURES) -> list[str]:
    """Numeric columns usable as features, in table order.

    Keys (names ending in ``Key``) and category indexes are identifiers, not
    measurements, so they are left out along with ``exclude``.
    """
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType)
            and f.name not in skip and not f.name.endswith("Key") and not f.name.endswith("_idx")]


def source_columns(df: DataFrame) -> list[str]:
    """The columns of prepared lines from which features are made."""
    return numeric_feature_columns(df) + _present(df, CATEGORICAL_COLUMNS)


def feature_columns(df: DataFrame, exclude: Sequence[str] = NEVER_FEATURES) -> list[str]:
    """Numeric feature columns followed by every one-hot block."""
    return numeric_feature_columns(df, exclude) + [c for c in df.columns if c.endswith("_vec")]


def category_rates(train: DataFrame, label: str = "label") -> dict[str, np.ndarray]:
    """For each category index of ``train``, the share of label 1 by index, as ``<column>_rate``.

    Trees can so split a category's values into two groups by one column, where other models
    need a position for each value.  An index without lines gets the share of all lines.
    """
    cols = [c for c in train.columns if c.endswith("_idx")]
    pairs = train.select(label, F.posexplode(F.array(*cols)).alias("column", "idx"))
    counts = pairs.groupBy("column", "idx").agg(F.count(label).alias("lines"), F.sum(label).alias("ones")).toPandas()
    rates = {}
    for i, c in enumerate(cols):
        own = counts[counts["column"] == i]
        average = own["ones"].sum() / max(own["lines"].sum(), 1)
        values = np.full(int(own["idx"].max()) + 2 if len(own) else 1, average)
        values[own["idx"].astype(int)] = (own["ones"] + RATE_SMOOTHING * average) / (own["lines"] + RATE_SMOOTHING)
        rates[f"{c.removesuffix('_idx')}_rate"] = values
    return rates


def with_rates(encoded: DataFrame, rates: dict[str, np.ndarray]) -> DataFrame:
    """``encoded`` with the columns of :func:`category_rates`."""
    return encoded.withColumns({
        name: F.get(F.lit(values), F.least(F.col(f"{name.removesuffix('_rate')}_idx").cast("int"), F.lit(len(values) - 1)))
        for name, values in rates.items()})


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep")


def scaler(input_col: str = "features", output: str = "scaled_features", with_mean: bool = True) -> StandardScaler:
    """Scale by the sample standard deviation (and centre unless ``with_mean`` is
    false, which keeps sparse vectors sparse); constant features become 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=with_mean, withStd=True)


def fit_encoders(train: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> PipelineModel:
    """Indexers and encoders fitted on ``train`` only."""
    return encoder_pipeline(train, columns).fit(train)
