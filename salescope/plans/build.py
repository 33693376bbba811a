"""Queries over the cleaned dimensions and the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.dates import date_parts
from salescope.operators import cleaning as C
from salescope.operators import quality as Q
from salescope.operators import star
from salescope.operators.reports import COUNTRY, REGION, SALES, with_region
from salescope.plans.common import warehouse
from salescope.sources import schemas as S


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned products: NULL text to null, invalid subcategories dropped, numeric text to numbers."""
    return C.clean_products(warehouse(spark, base_dir).product)


def clean_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategories without the unknown member."""
    return C.clean_subcategories(warehouse(spark, base_dir).subcategory)


def clean_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories without the unknown member."""
    return C.clean_categories(warehouse(spark, base_dir).category)


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar without the unknown member."""
    return C.clean_dates(warehouse(spark, base_dir).date)


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customers: NULL text to null, unknown member dropped, dates parsed, gender spelled out."""
    return C.clean_customers(warehouse(spark, base_dir).customer)


def clean_geographies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned geographies: the marker 0 to null everywhere, unknown member dropped."""
    return C.clean_geographies(warehouse(spark, base_dir).geography)


def conform_sales_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact line, orphans included, without the two unused reference columns."""
    return C.conform_sales_facts(warehouse(spark, base_dir).sales)


def product_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned product with its subcategory and category."""
    w = warehouse(spark, base_dir)
    dims = star.clean_dimensions(w)
    small = w.within(S.SUBCATEGORY, star.BROADCAST_ROWS) and w.within(S.CATEGORY, star.BROADCAST_ROWS)
    return star.product_hierarchy(dims["product"], dims["subcategory"], dims["category"], broadcast=small)


def customer_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned customer with its cleaned geography."""
    w = warehouse(spark, base_dir)
    dims = star.clean_dimensions(w)
    return star.customer_geography(dims["customer"], dims["geography"],
                                   broadcast=w.within(S.GEOGRAPHY, star.BROADCAST_ROWS))


def wide_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per fact line with product, customer, geography and calendar attributes."""
    return star.wide_sales(warehouse(spark, base_dir))


def wide_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of the wide sales table."""
    return Q.table_shape(star.wide_sales(warehouse(spark, base_dir)))


def wide_missing_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows without a country after all joins."""
    return Q.missing_values(star.wide_sales(warehouse(spark, base_dir)), COUNTRY, "missing_country")


def wide_missing_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows whose country maps to no sales region."""
    return Q.missing_values(with_region(star.wide_sales(warehouse(spark, base_dir))), REGION, "unmapped")


def wide_table_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and sales totals of the fact table and the wide table, side by side."""
    w = warehouse(spark, base_dir)
    wide = star.wide_sales(w)
    both = (w.sales.select(F.lit(True).alias("_fact"), SALES)
            .unionByName(wide.select(F.lit(False).alias("_fact"), SALES)))
    totals = both.agg(
        F.count_if("_fact").cast("bigint").alias("fact_rows"),
        F.count_if(~F.col("_fact")).cast("bigint").alias("wide_rows"),
        F.coalesce(F.sum(F.when(F.col("_fact"), F.col(SALES))), F.lit(0)).cast("decimal(29,4)").alias("fact_sales"),
        F.coalesce(F.sum(F.when(~F.col("_fact"), F.col(SALES))), F.lit(0)).cast("decimal(29,4)").alias("wide_sales"),
    )
    return totals.withColumns({
        "rows_match": F.col("fact_rows") == F.col("wide_rows"),
        "sales_match": F.col("fact_sales") == F.col("wide_sales"),
    })


def cleaning_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each table before and after its cleaning step."""
    w = warehouse(spark, base_dir)
    return Q.row_counts({
        S.SALES_FACT: (w.sales, C.conform_sales_facts(w.sales)),
        S.PRODUCT: (w.product, C.clean_products(w.product)),
        S.SUBCATEGORY: (w.subcategory, C.clean_subcategories(w.subcategory)),
        S.CATEGORY: (w.category, C.clean_categories(w.category)),
        S.CUSTOMER: (w.customer, C.clean_customers(w.customer)),
        S.GEOGRAPHY: (w.geography, C.clean_geographies(w.geography)),
        S.DATE: (w.date, C.clean_dates(w.date)),
    })


def table_preview(spark: SparkSession, base_dir: str, table: str = S.SALES_FACT, n: int = 5,
                  cleaned: bool = False) -> DataFrame:
    """``n`` sample rows of a raw or cleaned table, to confirm it loaded."""
    w = warehouse(spark, base_dir)
    return Q.preview((star.cleaned_tables(w) if cleaned else w.tables())[table], n)


def sales_with_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wide row's order line, customer, country and amount with its sales region."""
    wide = with_region(star.wide_sales(warehouse(spark, base_dir)))
    return wide.select("SalesOrderNumber", "SalesOrderLineNumber", "CustomerKey", COUNTRY, SALES, REGION)


def order_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and day of each fact line's order date."""
    sales = warehouse(spark, base_dir).sales
    return date_parts(sales.select("SalesOrderNumber", "SalesOrderLineNumber", "OrderDate"))
