"""Reading the warehouse tables.

Each table is one Parquet dataset named after the table inside a base folder
(``<base>/<table>.parquet``).  Tables are read with their declared schemas, so
Catalyst sees exact types and pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salescope.sources import schemas as S


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str, declared: bool = True) -> DataFrame:
    """Read one warehouse table, with its declared schema unless told otherwise."""
    reader = spark.read
    if declared and table in S.DDL:
        reader = reader.schema(S.ddl(table))
    return reader.parquet(table_path(base_dir, table))


@dataclass(frozen=True)
class Warehouse:
    """The raw fact table and its six dimensions, as loaded."""

    sales: DataFrame
    product: DataFrame
    subcategory: DataFrame
    category: DataFrame
    customer: DataFrame
    geography: DataFrame
    date: DataFrame
    _rows: dict = field(default_factory=dict, compare=False, repr=False)

    def within(self, table: str, max_rows: int) -> bool:
        """True when raw ``table`` holds at most ``max_rows`` rows.

        The row count comes from the Parquet footers; it is kept.
        """
        if table not in self._rows:
            self._rows[table] = self.tables()[table].count()
        return self._rows[table] <= max_rows

    def tables(self) -> dict[str, DataFrame]:
        """The seven tables by their warehouse names, fact first."""
        return {
            S.SALES_FACT: self.sales,
            S.PRODUCT: self.product,
            S.SUBCATEGORY: self.subcategory,
            S.CATEGORY: self.category,
            S.CUSTOMER: self.customer,
            S.GEOGRAPHY: self.geography,
            S.DATE: self.date,
        }


def load_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """Read all seven tables under ``base_dir`` with their declared schemas."""
    t = {name: read_table(spark, base_dir, name) for name in S.TABLES}
    return Warehouse(
        sales=t[S.SALES_FACT],
        product=t[S.PRODUCT],
        subcategory=t[S.SUBCATEGORY],
        category=t[S.CATEGORY],
        customer=t[S.CUSTOMER],
        geography=t[S.GEOGRAPHY],
        date=t[S.DATE],
    )
