"""Numbers of partitions that suit the input: enough for all cores, and none too large for a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows that a task sorts or groups at once.
ROWS_PER_PART = 500_000


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` (default: the cluster's
    parallelism) when it has fewer partitions than that.

    A large input already has at least that many partitions and passes
    through untouched; a small one (a single file read as one or two splits)
    would otherwise leave most cores idle in the stages after the scan.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n)


def dealt(df: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``rows_per_part`` rows.

    Shuffled rows take little room while they are compressed, so parts of a given
    size in bytes can hold millions of rows, and a task that groups them needs memory for each.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-df.count() // rows_per_part)), *keys)
