"""How customers keep buying, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_start
from salescope.operators.joins import key_join
from salescope.operators.reports import SALES, customer_key, exact_sum

PRODUCT_NAME = "EnglishProductName"


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Active customers and sales per cohort and month since the cohort's first.

    A customer's cohort is the month of their earliest order; a null customer
    key counts as customer 0.  Lines are summed up per customer and month before
    the shuffle, so the window sees at most one row per customer and month.
    """
    months = sales.groupBy(customer_key().alias("CustomerKey"), month_start(F.col("OrderDate")).alias("month")).agg(
        exact_sum(SALES, SALES))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerKey")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"), exact_sum(SALES, SALES))
    # Everyone is active in the first month of their cohort.
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", everyone.alias("cohort_customers"), "active_customers",
                         F.col(SALES).cast("decimal(29,4)").alias(SALES))


def bought_together(sales: DataFrame, products: DataFrame, broadcast_products: bool) -> DataFrame:
    """Pairs of product names that share an order, with their lift.

    ``products`` are cleaned products; lines of other products, or of products
    without a name, are left out.  Each order holds a name once, so an order
    joins at most as many rows as there are names, however many lines it has.
    """
    names = products.select("ProductKey", PRODUCT_NAME).where(F.col(PRODUCT_NAME).isNotNull()).dropDuplicates(
        ["ProductKey"])
    held = (key_join(sales.select("SalesOrderNumber", "SalesOrderLineNumber", "ProductKey"), names, "ProductKey",
                     "inner", broadcast_right=broadcast_products)
            .select("SalesOrderNumber", PRODUCT_NAME).distinct())
    a = held.withColumnRenamed(PRODUCT_NAME, "product_a")
    b = held.withColumnRenamed(PRODUCT_NAME, "product_b")
    pairs = (a.join(b, "SalesOrderNumber").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders_together")))
    orders = held.groupBy(PRODUCT_NAME).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    n = held.select("SalesOrderNumber").distinct().count()
    return (pairs.join(orders.select(F.col(PRODUCT_NAME).alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col(PRODUCT_NAME).alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * n
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
