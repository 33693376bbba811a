"""Column expressions for missing-value markers and text parsing.

Warehouse exports spell "missing" three ways: a real null, the text ``NULL``
and, in the geography table, the value ``0``.  These helpers turn the markers
into real nulls and parse text into typed values without ever raising, so the
results are the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Leading ISO calendar date of a text value, e.g. the 2020-01-02 of "2020-01-02 10:00:00".
ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def iso_date(c: Column) -> Column:
    """Date of text that starts with an ISO ``yyyy-mm-dd`` date; null otherwise."""
    return F.try_to_date(F.regexp_extract(c, ISO_DATE_PREFIX, 1), "yyyy-MM-dd")


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace exact matches by their mapped value; other values and null pass through."""
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == F.lit(src), F.lit(dst)) if out is None
               else out.when(c == F.lit(src), F.lit(dst)))
    return c if out is None else out.otherwise(c)


def quoted(name: str) -> str:
    """``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
