"""Sales reports over the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.operators import reports as R
from salescope.operators import star
from salescope.operators.customers import bought_together, retention_by_cohort
from salescope.operators.joins import BROADCAST_ROWS
from salescope.operators.summaries import monthly_summaries, period_figures
from salescope.operators.versions import valid_versions
from salescope.plans.common import log, output_path, warehouse
from salescope.sources import schemas as S
from salescope.sources.sinks import write_parquet


def _lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """These columns of the wide sales table."""
    return star.wide_sales(warehouse(spark, base_dir), columns=columns)


def sales_by_income_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per customer yearly income and region, largest first."""
    return R.sales_by_income_region(_lines(spark, base_dir, "YearlyIncome", R.COUNTRY, R.SALES))


def sales_by_product_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per product name and region."""
    return R.sales_by_product_region(_lines(spark, base_dir, "EnglishProductName", R.COUNTRY, R.SALES))


def top_product_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-selling product name per region."""
    return R.top_product_per_region(_lines(spark, base_dir, "EnglishProductName", R.COUNTRY, R.SALES))


def top_products_per_region_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling product names per region, ranked."""
    return R.top_products_per_region(_lines(spark, base_dir, "EnglishProductName", R.COUNTRY, R.SALES), k)


def sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct customers and sales per region, unmapped rows as the null region."""
    return R.sales_by_region(_lines(spark, base_dir, "CustomerKey", R.COUNTRY, R.SALES))


def approx_customers_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers and exact lines per region."""
    return R.approx_customers_per_region(_lines(spark, base_dir, "CustomerKey", R.COUNTRY))


def sales_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, quantity and sales per product category and calendar year."""
    return R.sales_by_category_year(_lines(spark, base_dir, "EnglishProductCategoryName", "CalendarYear", "OrderQuantity", R.SALES))


def sales_by_calendar_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and sales per calendar month; lines outside the calendar in one null row."""
    w = warehouse(spark, base_dir)
    return R.sales_by_calendar_month(w.sales, C.clean_dates(w.date), w.within("date_dim", BROADCAST_ROWS))


def regional_reports(wide: DataFrame) -> DataFrame:
    """Both regional reports in one frame, each ordered by sales, largest first.

    ``report`` is ``income_region`` (sales per yearly income and region) or
    ``top_product`` (best-selling product name per region).
    """
    income = R.sales_by_income_region(wide).select(
        F.lit("income_region").alias("report"), R.REGION, "YearlyIncome",
        F.lit(None).cast("string").alias("EnglishProductName"), R.SALES)
    top = R.top_product_per_region(wide).select(
        F.lit("top_product").alias("report"), R.REGION,
        F.lit(None).cast("decimal(19,4)").alias("YearlyIncome"), "EnglishProductName", R.SALES)
    both = income.unionByName(top)
    return both.orderBy("report", F.desc(R.SALES), R.REGION, "YearlyIncome", "EnglishProductName")


def regional_sales_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by yearly income and region, and the top product per region.

    Both come from one sum per country, income and product name, so the sales
    lines are read once.  Logs how many of them get no region.
    """
    groups = ("YearlyIncome", "EnglishProductName", R.COUNTRY)
    sums = _lines(spark, base_dir, *groups, R.SALES).groupBy(*groups).agg(
        F.sum(R.SALES).alias(R.SALES), F.count(F.lit(1)).alias("lines"))
    sums = spark.read.parquet(write_parquet(sums, output_path(spark, "regional_sales_reports", base_dir)))
    unmapped = R.with_region(sums).where(F.col(R.REGION).isNull()).agg(F.sum("lines")).first()[0]
    log.info("wide rows without a region: %d", unmapped or 0)
    return regional_reports(sums).withColumn(R.SALES, F.col(R.SALES).cast("decimal(29,4)"))


def customer_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month still buy in later months, and for how much."""
    return retention_by_cohort(warehouse(spark, base_dir).sales)


def sales_figures_for_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, returning customers and the 70th percentile of monthly spend for every range of months.

    Only the monthly summaries read the sales lines; they are written as a table and
    every range is answered from it.
    """
    summaries = write_parquet(monthly_summaries(warehouse(spark, base_dir).sales),
                              output_path(spark, "monthly_summaries", base_dir))
    return period_figures(spark.read.parquet(summaries)).withColumnRenamed("spend", "spend_p70")


def sales_at_valid_product_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sales line with the price and cost of the product version valid on its order date."""
    w = warehouse(spark, base_dir)
    lines = w.sales.select("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber", "ProductKey", "OrderDate", R.SALES)
    return valid_versions(lines, C.clean_products(w.product), w.within(S.PRODUCT, BROADCAST_ROWS))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    w = warehouse(spark, base_dir)
    return bought_together(w.sales, C.clean_products(w.product), w.within("product_dim", BROADCAST_ROWS))
