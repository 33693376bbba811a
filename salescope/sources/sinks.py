"""Writing tables.

Jobs write Parquet tables and CSV exports into folders they own, replacing
their own earlier output there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from salescope.config import work_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table at ``path``; returns ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and return it reread.

    Later jobs read its files, so a lost executor never makes them repeat the work before it.
    """
    path = write_parquet(df, work_path(df.sparkSession, "staged", f"{name}-{uuid.uuid4().hex}"), mode="error")
    return df.sparkSession.read.schema(df.schema).parquet(path)
