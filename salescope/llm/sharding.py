"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a score from the hash of the key and its own number; the
record goes to the shard with the highest score.  The key and the list of
weights alone decide, so one more shard takes records only into itself, and a
change of one weight moves records only to or from that shard.

Defined results for odd rows: null keys count as one key of their own; rows that
share a key share a shard but get slots of their own; a shard of weight 0 stays
empty.  Other columns pass through, and a column that has the name of a result
is replaced by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.staging import staged

RANGES = 64  # parts in which the rows of one shard are numbered


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The score of one shard for a key: -weight / ln(u), u uniform in (0, 1)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins ``key``."""
    draws = [_draw(key, shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not draws:
        raise ValueError("at least one shard needs a positive weight")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``: the row's place in its shard, from 0 without gaps.

    The rows are staged once with a number of their own, which spreads each
    shard over ``RANGES`` parts however often a key repeats; the parts are
    counted and numbered on their own, and a table of at most shards x RANGES
    rows says where each part starts.
    """
    spread = staged(rows.withColumn("__row", F.monotonically_increasing_id()), "shard-rows")
    spread = spread.withColumn("__part", F.pmod(F.xxhash64("__row"), F.lit(RANGES)))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy(shard, "__part").agg(F.count("*").alias("__n"))
              .select(shard, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(shard, "__part").orderBy("__row"))
    return (spread.withColumn("__place", place).join(F.broadcast(starts), [shard, "__part"])
            .withColumn("slot", F.col("__start") + F.col("__place") - 1)
            .drop("__row", "__part", "__place", "__start"))


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (if one more shard of mean weight joined) and ``slot``."""
    grown = [*weights, sum(weights) / len(weights)]
    return number_slots(rows.withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), grown),
    }))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard."""
    sharded.write.partitionBy("shard").parquet(path)
