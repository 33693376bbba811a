"""Queries over re-sent, revised and late fact lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import revisions as RV
from salescope.operators.partitioning import dealt
from salescope.plans.common import output_path, warehouse
from salescope.sources import schemas as S
from salescope.sources.sinks import write_parquet
from salescope.sources.warehouse import read_table


def latest_line_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line once, in its highest revision."""
    return RV.latest_revisions(dealt(warehouse(spark, base_dir).sales, RV.LINE_KEY))


def resent_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact lines loaded more than once as identical copies."""
    return RV.resent_lines(warehouse(spark, base_dir).sales)


def line_revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revised order lines with their first and latest quantity and amount."""
    return RV.revision_changes(warehouse(spark, base_dir).sales)


def sales_restatement_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far copies and superseded revisions overstate each month's sales."""
    return RV.restatement_by_month(warehouse(spark, base_dir).sales)


def sales_as_known_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's sales as they were known at every later month end.

    Sales lines that the load log doesn't know are written to a table of their own.
    """
    sales, loads = warehouse(spark, base_dir).sales, read_table(spark, base_dir, "sales_loads")
    unlogged = sales.join(RV.first_loads(loads), [*RV.LINE_KEY, RV.REVISION], "left_anti")
    write_parquet(unlogged, output_path(spark, "lines_without_a_load", base_dir))
    return RV.known_by_month(sales, loads)


def late_arriving_lines(spark: SparkSession, base_dir: str, min_days_late: int = 1) -> DataFrame:
    """Fact lines that arrived after lines with later order dates, and how late.

    Arrival order is the order of the rows in the fact table's files.
    """
    sales = RV.with_arrival(read_table(spark, base_dir, S.SALES_FACT))
    late = RV.late_lines(sales, "OrderDate", min_days_late)
    return late.select("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber",
                       F.col("_row").alias("arrival_position"), "OrderDate", "arrival_max", "days_late")
