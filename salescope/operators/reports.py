"""Sales aggregates and ranked reports.

Group keys are filtered before aggregation where a report leaves null groups
out, so partial aggregation on the map side does the bulk of the work and the
shuffle carries one row per group and task.  Money is summed as decimal, so
every total is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.regions import region_of
from salescope.operators.joins import fits_broadcast, key_join

REGION = "Region"
COUNTRY = "EnglishCountryRegionName"
SALES = "SalesAmount"


def with_region(df: DataFrame, country: str = COUNTRY, out: str = REGION) -> DataFrame:
    """Add the sales region of ``country`` (null when unmapped)."""
    return df.withColumn(out, region_of(F.col(country)))


def exact_sum(measure: str = SALES, alias: str = SALES) -> Column:
    """Sum that gives 0 rather than null for a group whose values are all null."""
    return F.coalesce(F.sum(measure), F.lit(0)).alias(alias)


def sum_by(df: DataFrame, keys: Sequence[str], measure: str = SALES, drop_null_keys: bool = True) -> DataFrame:
    """Exact sum of ``measure`` per distinct ``keys``; groups with a null key are
    left out unless ``drop_null_keys`` is false."""
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(exact_sum(measure, measure))


def sort_by_measure(df: DataFrame, measure: str = SALES, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Order by ``measure`` descending, then by ``tiebreak`` ascending."""
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in tiebreak])


def sales_by_income_region(wide: DataFrame) -> DataFrame:
    """``(YearlyIncome, Region, SalesAmount)`` per income value and region, largest first."""
    out = sum_by(with_region(wide), ["YearlyIncome", REGION])
    return sort_by_measure(out, SALES, ["YearlyIncome", REGION])


def sales_by_product_region(wide: DataFrame) -> DataFrame:
    """``(EnglishProductName, Region, SalesAmount)``: versions sharing a name are summed."""
    return sum_by(with_region(wide), ["EnglishProductName", REGION])


def top_per_group(df: DataFrame, group: str, measure: str, tiebreak: str, k: int = 1,
                  rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` in each ``group``.

    Ties go to the smaller ``tiebreak`` (code-point order for text), so ranks
    are 1..m without gaps or repeats.  Spark plans the rank filter as a
    per-group limit that runs before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(tiebreak))
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")


def top_product_per_region(wide: DataFrame) -> DataFrame:
    """Best-selling product name per region, largest first."""
    top = top_per_group(sales_by_product_region(wide), REGION, SALES, "EnglishProductName", 1)
    return sort_by_measure(top.select(REGION, "EnglishProductName", SALES), SALES, [REGION])


def top_products_per_region(wide: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product names per region with their rank."""
    top = top_per_group(sales_by_product_region(wide), REGION, SALES, "EnglishProductName", k, "rank")
    return top.select(REGION, F.col("rank").cast("int"), "EnglishProductName", SALES)


def sales_by_region(wide: DataFrame) -> DataFrame:
    """``(Region, lines, customers, SalesAmount)``; unmapped rows form the null region."""
    return with_region(wide).groupBy(REGION).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("CustomerKey").cast("bigint").alias("customers"),
        exact_sum(SALES, SALES),
    )


def approx_customers_per_region(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(Region, approx_customers, exact_lines)`` from a HyperLogLog++ sketch per region.

    ``rsd`` is the sketch's relative standard deviation; memory per group is
    fixed, so the pass needs no shuffle of customer keys.
    """
    return with_region(wide).groupBy(REGION).agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).cast("bigint").alias("exact_lines"),
    )


def sales_by_category_year(wide: DataFrame) -> DataFrame:
    """``(EnglishProductCategoryName, CalendarYear, lines, OrderQuantity, SalesAmount)``;
    a null category or year is a group of its own."""
    return wide.groupBy("EnglishProductCategoryName", "CalendarYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("OrderQuantity"), F.lit(0)).cast("bigint").alias("OrderQuantity"),
        exact_sum(SALES, SALES),
    )


def sales_by_calendar_month(sales: DataFrame, dates: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Monthly totals through the calendar; lines without a calendar day form
    one group with null year, month and month name.

    ``dates`` is the cleaned calendar, broadcast when ``broadcast`` says so or
    a size check passes, else joined with a salted shuffle join.
    """
    cal = (dates.select(F.col("DateKey").alias("OrderDateKey"), "CalendarYear", "MonthNumberOfYear",
                        "EnglishMonthName", F.lit(True).alias("found")).dropDuplicates(["OrderDateKey"]))
    lines = sales.select("OrderDateKey", SALES)
    if broadcast is None:
        broadcast = fits_broadcast(cal)
    joined = key_join(lines, cal, "OrderDateKey", "left", broadcast_right=broadcast)
    # A calendar day without a year or month is still a match, kept apart from lines without a day.
    return joined.groupBy("CalendarYear", "MonthNumberOfYear", F.col("found").isNotNull().alias("found")).agg(
        F.min("EnglishMonthName").alias("EnglishMonthName"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        exact_sum(SALES, SALES),
    ).select("CalendarYear", "MonthNumberOfYear", "EnglishMonthName", "lines", SALES)


def customer_key(key: str = "CustomerKey") -> Column:
    """The customer key with null read as 0, the unknown member."""
    return F.coalesce(F.col(key), F.lit(0).cast("bigint"))


def customer_revenue(sales: DataFrame, key: str = "CustomerKey", measure: str = SALES) -> DataFrame:
    """``(CustomerKey, total_customer_revenue)``: exact revenue of each customer
    with sales lines; a null key counts as customer 0."""
    return (sales.groupBy(customer_key(key).alias(key))
                 .agg(exact_sum(measure, "total_customer_revenue")))


def distinct_keys(sales: DataFrame, key: str = "CustomerKey") -> DataFrame:
    """``(CustomerKey, lines)``: each customer with sales lines and its line count."""
    return sales.groupBy(customer_key(key).alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def class_counts(rows: DataFrame, label: str = "label") -> DataFrame:
    """``(label, lines)``: rows per label value."""
    return rows.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def class_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """``(label, lines, weight)`` with ``weight`` = all rows / rows of that label.

    The total comes from a window over the per-label counts, a table of one
    row per class.
    """
    counts = class_counts(rows, label)
    total = F.sum("lines").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("weight", (total / F.col("lines")).cast("double"))
