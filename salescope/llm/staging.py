"""Intermediate tables in the shared checkpoint folder.

A staged table cuts the lineage: later jobs read its files, so a lost executor
never makes them repeat the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salescope.config import checkpoint_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of its own and return it reread."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/salescope/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staging_folder(spark, name: str) -> str:
    """A new folder name under the shared checkpoint folder, for a job's own files."""
    return f"{checkpoint_root(spark)}/salescope/llm/{name}-{uuid.uuid4().hex}"
