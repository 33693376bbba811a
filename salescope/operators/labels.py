"""High-value customer labels and their attachment to sales lines.

Customers are labelled 1 when their revenue reaches the 70th-percentile
revenue.  The per-customer table (revenue, line count, label, split) is small
next to the fact table but grows with it, so it is checkpointed once and then
joined back to the lines: broadcast while its row count is under a bound,
otherwise with a salted join whose heavy customers come straight from the
table's own line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.joins import BROADCAST_ROWS, ROWS, ROWS_PER_TASK, fits_broadcast, key_join
from salescope.operators.reports import SALES, customer_key
from salescope.operators.selection import exact_quantile, hash_split

KEY = "CustomerKey"
REVENUE = "total_customer_revenue"


def customer_activity(sales: DataFrame, key: str = KEY, measure: str = SALES) -> DataFrame:
    """``(CustomerKey, total_customer_revenue, lines)`` per customer with sales
    lines; a null key counts as customer 0."""
    return sales.groupBy(customer_key(key).alias(key)).agg(
        F.coalesce(F.sum(measure), F.lit(0)).alias(REVENUE),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def revenue_threshold(revenue: DataFrame, p: float = 0.7, rel_error: float = 0.0, column: str = REVENUE):
    """The ``p``-quantile revenue as a Python value; None without customers.

    ``rel_error=0`` gives the exact observed value at rank ``ceil(p * n)``;
    otherwise a one-pass estimate within ``rel_error * n`` ranks.
    """
    if rel_error == 0:
        return exact_quantile(revenue, column, p)
    row = revenue.agg(F.percentile_approx(column, p, int(round(1 / rel_error))).alias("t")).first()
    return None if row is None else row["t"]


def label_high_value(revenue: DataFrame, threshold, column: str = REVENUE, label: str = "label") -> DataFrame:
    """Add ``label``: 1 when ``column`` >= ``threshold`` (ties positive), else 0."""
    t = F.lit(threshold).cast(revenue.schema[column].dataType) if threshold is not None else F.lit(None)
    return revenue.withColumn(label, F.when(F.col(column) >= t, 1).otherwise(0).cast("int"))


def split_customers(customers: DataFrame, fraction: float = 0.8, seed: int = 42, key: str = KEY) -> DataFrame:
    """``(CustomerKey, split)``: exactly ``floor(fraction * n)`` customers in ``train``."""
    return hash_split(customers.select(key), key, fraction, seed)


def attach_customers(rows: DataFrame, customers: DataFrame, columns: list[str], key: str = KEY, *,
                     broadcast_rows: int = BROADCAST_ROWS, rows_per_task: int = ROWS_PER_TASK,
                     lines: str = "lines") -> DataFrame:
    """Copy ``columns`` of each customer onto its lines (null key read as 0).

    ``customers`` holds one row per key and a ``lines`` count per key.
    Lines without a customer row are dropped (an inner join).
    """
    table = customers.select(key, *columns, *([lines] if lines in customers.columns else []))
    small = fits_broadcast(table, broadcast_rows)
    heavy = None
    if not small and lines in table.columns:
        heavy = (table.where(F.col(lines) >= rows_per_task)
                      .select(F.col(key).alias("_ck"), F.col(lines).alias(ROWS)))
    keyed = rows.withColumn("_ck", customer_key(key))
    right = table.drop(lines).withColumnRenamed(key, "_ck")
    joined = key_join(keyed, right, "_ck", "inner", broadcast_right=small, heavy=heavy,
                      rows_per_task=rows_per_task)
    return joined.drop("_ck")
