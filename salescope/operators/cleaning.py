"""Cleaning the raw warehouse tables.

Generic steps (token and zero markers to null, sentinel keys, numeric fills,
column drops and de-duplication of column names) plus the cleaning of each
warehouse table built from them.  Every step is one projection or filter, so
Catalyst folds a whole cleaning chain into the table scan: filters on key
columns, which the steps never rewrite, reach the Parquet reader as pushed
filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from salescope.functions import values as V

# Product measures stored as numeric text, turned into numbers with 0 for missing.
PRODUCT_TEXT_MEASURES = ("StandardCost", "ListPrice", "Weight", "DealerPrice")
# Product counts whose nulls become 0.
PRODUCT_COUNT_MEASURES = ("SafetyStockLevel", "ReorderPoint")
# Customer date columns stored as text.
CUSTOMER_DATE_COLUMNS = ("BirthDate", "DateFirstPurchase")
# Gender codes spelled out.
GENDER_NAMES = {"M": "Male", "F": "Female"}
# Fact columns never used downstream.
UNUSED_FACT_COLUMNS = ("CustomerPONumber", "CarrierTrackingNumber")


def nullify_token(df: DataFrame, token: str = "NULL") -> DataFrame:
    """In every string column the exact text ``token`` becomes null.

    Only string columns are compared, so no value is ever cast and the step
    cannot fail under ANSI mode; other columns pass through untouched.
    """
    return df.selectExpr(*[
        f"nullif({V.quoted(f.name)}, {V.sql_string(token)}) AS {V.quoted(f.name)}"
        if isinstance(f.dataType, StringType) else V.quoted(f.name)
        for f in df.schema.fields
    ])


def nullify_zero(df: DataFrame) -> DataFrame:
    """The value zero of each column's own type becomes null.

    Text ``0`` (not ``00`` or `` 0``), numeric 0 and boolean false become null;
    dates and timestamps are left alone.
    """
    exprs = []
    for f in df.schema.fields:
        name = V.quoted(f.name)
        if isinstance(f.dataType, StringType):
            exprs.append(f"nullif({name}, '0') AS {name}")
        elif isinstance(f.dataType, NumericType):
            exprs.append(f"nullif({name}, CAST(0 AS {f.dataType.simpleString()})) AS {name}")
        elif isinstance(f.dataType, BooleanType):
            exprs.append(f"nullif({name}, false) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def drop_sentinel_keys(df: DataFrame, key: str, sentinel: int = 0) -> DataFrame:
    """Keep rows whose ``key`` is neither null nor the unknown-member ``sentinel``."""
    return df.where(F.col(key) != F.lit(sentinel))


# Numbers as people write them; a cast alone would also take NaN, Infinity and 1d.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def fill_numeric(df: DataFrame, columns: Iterable[str], value: float = 0, cast: bool = True) -> DataFrame:
    """Fill nulls in ``columns`` (those present) with ``value``.

    With ``cast`` a text column becomes double first, non-numeric text
    counting as missing; without it text columns are left as they are.
    """
    present = [c for c in columns if c in df.columns]
    types = dict(df.dtypes)
    replace = {}
    for c in present:
        if types[c] == "string":
            if cast:
                replace[c] = F.coalesce(
                    F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c)).try_cast("double"), F.lit(float(value)))
        else:
            replace[c] = F.coalesce(F.col(c), F.lit(value).cast(types[c]))
    return df.withColumns(replace) if replace else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present."""
    return df.drop(*[c for c in columns if c in df.columns])


def dedupe_columns(df: DataFrame, keep: str = "first") -> DataFrame:
    """Remove repeated column names.

    ``keep="first"`` keeps the first column of each name; ``keep="none"``
    removes every copy of a repeated name.
    """
    names = df.columns
    if len(set(names)) == len(names):
        return df
    positional = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*positional)
    seen: set[str] = set()
    keep_cols = []
    for i, n in enumerate(names):
        repeated = names.count(n) > 1
        if (keep == "none" and repeated) or n in seen:
            continue
        seen.add(n)
        keep_cols.append(F.col(positional[i]).alias(n))
    return renamed.select(*keep_cols)


def fill_by_type(df: DataFrame, number: float = 0, text: str | None = "Unknown",
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Fill nulls of numeric columns with ``number`` and of strings with ``text``.

    Dates, timestamps and booleans stay null.  ``text=None`` fills numbers only.
    """
    allowed = set(df.columns if columns is None else columns)
    exprs, changed = [], False
    for f in df.schema.fields:
        name = V.quoted(f.name)
        if f.name in allowed and isinstance(f.dataType, NumericType):
            exprs.append(f"coalesce({name}, CAST({number!r} AS {f.dataType.simpleString()})) AS {name}")
            changed = True
        elif f.name in allowed and isinstance(f.dataType, StringType) and text is not None:
            exprs.append(f"coalesce({name}, {V.sql_string(text)}) AS {name}")
            changed = True
        else:
            exprs.append(name)
    return df.selectExpr(*exprs) if changed else df


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Text columns (those present) to dates: text starting with an ISO
    ``yyyy-mm-dd`` date gives that date, anything else null, never an error."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: V.iso_date(F.col(c)) for c in present}) if present else df


def clean_products(product: DataFrame) -> DataFrame:
    """Product dimension: ``NULL`` text to null, products without a valid
    subcategory dropped, numeric text to double with 0.0 for missing, and
    missing stock levels to 0."""
    df = drop_sentinel_keys(nullify_token(product), "ProductSubcategoryKey")
    df = fill_numeric(df, PRODUCT_TEXT_MEASURES, 0, cast=True)
    return fill_numeric(df, PRODUCT_COUNT_MEASURES, 0)


def clean_subcategories(subcategory: DataFrame) -> DataFrame:
    """Subcategory dimension without its unknown member (key 0 or null)."""
    return drop_sentinel_keys(subcategory, "ProductSubcategoryKey")


def clean_categories(category: DataFrame) -> DataFrame:
    """Category dimension without its unknown member (key 0 or null)."""
    return drop_sentinel_keys(category, "ProductCategoryKey")


def clean_dates(date: DataFrame) -> DataFrame:
    """Calendar dimension without its unknown member (key 0 or null)."""
    return drop_sentinel_keys(date, "DateKey")


def clean_customers(customer: DataFrame) -> DataFrame:
    """Customer dimension: ``NULL`` text to null, unknown member dropped, ISO date
    text to dates (anything else null, never an error) and gender spelled out.
    Exact copies of rows stay."""
    df = parse_dates(drop_sentinel_keys(nullify_token(customer), "CustomerKey"), CUSTOMER_DATE_COLUMNS)
    return df.withColumn("Gender", V.recode(F.col("Gender"), GENDER_NAMES))


def clean_geographies(geography: DataFrame) -> DataFrame:
    """Geography dimension: the missing marker 0 to null in every column, then
    the unknown member (key formerly 0) dropped."""
    # Dropping key 0 before the rewrite is the same filter and reaches the scan.
    return nullify_zero(drop_sentinel_keys(geography, "GeographyKey"))


def conform_sales_facts(sales: DataFrame) -> DataFrame:
    """Fact lines ready for flattening: every line kept, orphans included, and
    the two unused reference-number columns dropped."""
    return drop_columns(sales, UNUSED_FACT_COLUMNS)
