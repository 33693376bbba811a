"""Calendar parts of order timestamps.

Timestamps are ``timestamp_ntz``, so parts are taken as stored, never shifted
by a session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_parts(df: DataFrame, column: str = "OrderDate", prefix: str = "Order") -> DataFrame:
    """Add ``<prefix>Year``, ``<prefix>Month`` and ``<prefix>Day`` if ``column`` exists."""
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.withColumns({
        f"{prefix}Year": F.year(c),
        f"{prefix}Month": F.month(c),
        f"{prefix}Day": F.dayofmonth(c),
    })


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")
