"""Revised, re-sent and late lines against straightforward recomputation."""

import datetime as dt

from pyspark.sql import functions as F

from salescope.operators.partitioning import dealt


def test_parts_do_not_grow_with_the_table(spark):
    rows = spark.range(5_000).withColumn("line", F.lit(1))
    sizes = dealt(rows, ["id", "line"], rows_per_part=100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 5_000 and max(r["count"] for r in sizes) < 200
