"""Join strategies that stay safe as the fact table grows.

Two rules drive every join between the sales fact table and a dimension:

* A side is broadcast only after a check proves it holds at most a given
  number of rows (:func:`fits_broadcast`).  Beyond that bound the join falls
  back to a shuffle join.
* A shuffle join on a key that a few values dominate (one customer may hold a
  third of all lines) would send each of those values to a single task.
  :func:`salted_join` finds the heavy keys exactly, spreads each of their
  rows over several salt buckets, and copies the matching right-side rows
  into every bucket, so no task receives more than about ``rows_per_task``
  rows of one key.  Null keys, which never match, are spread the same way.

Salts are hashes of row values rather than random numbers, so a retried task
after an executor loss routes every row exactly as the first attempt did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"
ROWS = "_rows"

# Default row bound under which a dimension is broadcast instead of shuffled.
BROADCAST_ROWS = 100_000
# The same for a single column of distinct keys, a row of which takes a tenth of a dimension's.
BROADCAST_KEYS = 1_000_000
# Default number of rows of one key that a single join task may receive.
ROWS_PER_TASK = 1_000_000
# Columns that tell sales lines apart; salts come from them where they exist, so that
# a join reads no column for the salt that it wouldn't read anyway.
LINE_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber")
# Upper bound on salt buckets per key (a key of 2**16 tasks' worth of rows).
MAX_SALTS = 1 << 16
# Salt buckets for rows whose key is null.
NULL_SALTS = 64


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Counting reads no columns and is summed up in every task, so no rows move.
    """
    return df.count() <= max_rows


def heavy_keys(df: DataFrame, key: str, min_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` held by at least ``min_rows`` rows, with their row counts.

    There is at most one such key for every ``min_rows`` rows, so the result is
    small enough to broadcast.  The count is a map-side combined
    aggregate, so the hot keys themselves cause no skew here.
    """
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias(ROWS))
              .where(F.col(ROWS) >= min_rows))


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", *,
                heavy: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK,
                salt_columns: list[str] | None = None, drop_copies: bool = False) -> DataFrame:
    """Equi-join on ``key`` with heavy keys of ``left`` spread over salt buckets.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  ``right``
    should hold one row per key for ``left``/``inner`` joins, as a dimension
    does; with ``drop_copies`` one row of each key is taken, in the shuffle that
    the join needs anyway.  ``heavy`` are the heavy keys of ``left`` (see :func:`heavy_keys`);
    they are computed here when not given.  The output has the columns of a
    plain ``left.join(right, key, how)`` with the left columns in their order.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if heavy is None:
        heavy = heavy_keys(left, key, rows_per_task)
    salts = heavy.select(
        F.col(key),
        F.least(F.lit(MAX_SALTS), F.greatest(F.lit(1), F.ceil(F.col(ROWS) / F.lit(rows_per_task))))
         .cast("int").alias(SALTS))
    # A row for every rows_per_task lines at most.  Both sides need them, so they are counted once.
    salts = F.broadcast(left.sparkSession.createDataFrame(salts.collect(), salts.schema))
    hash_cols = [F.col(c) for c in (salt_columns or [c for c in LINE_COLUMNS if c in left.columns] or left.columns)]
    row_hash = F.xxhash64(*hash_cols)
    left_salted = (left.join(salts, key, "left")
                   .withColumn(SALT, F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_SALTS)))
                                      .when(F.col(SALTS).isNull(), F.lit(0))
                                      .otherwise(F.pmod(row_hash, F.col(SALTS))).cast("int"))
                   .drop(SALTS))
    right_salted = (right.join(salts, key, "left")
                    .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
                    .drop(SALTS))
    if how in ("left_semi", "left_anti"):
        right_salted = right_salted.select(key, SALT)
    if drop_copies:
        right_salted = right_salted.dropDuplicates([key, SALT])
    joined = left_salted.join(right_salted, [key, SALT], how).drop(SALT)
    right_rest = [c for c in right.columns if c != key] if how in ("left", "inner") else []
    return joined.select(*left.columns, *right_rest)


def key_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", *,
             broadcast_right: bool, heavy: DataFrame | None = None,
             rows_per_task: int = ROWS_PER_TASK, drop_copies: bool = False) -> DataFrame:
    """Join on ``key``: broadcast ``right`` when proven small, else a salted shuffle join.

    With ``drop_copies`` only one row of each key of ``right`` is joined.
    """
    if broadcast_right:
        right = right.dropDuplicates([key]) if drop_copies else right
        # A join on a renamed key keeps the left columns first and in order.
        r = F.broadcast(right.withColumnRenamed(key, "_rkey"))
        joined = left.join(r, F.col(key) == F.col("_rkey"), how)
        return joined if how in ("left_semi", "left_anti") else joined.drop("_rkey")
    return salted_join(left, right, key, how, heavy=heavy, rows_per_task=rows_per_task, drop_copies=drop_copies)


def orphan_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None, *,
                broadcast_dim: bool | None = None, heavy: DataFrame | None = None,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Fact rows whose ``fact_key`` matches no ``dim_key`` of ``dim``.

    A null key is an orphan, and repeated fact rows stay repeated.  The key
    set is broadcast when proven small (checked here unless ``broadcast_dim``
    says), else the anti-join is salted against heavy fact keys.
    """
    keys = dim.select(F.col(dim_key or fact_key).alias(fact_key)).where(F.col(fact_key).isNotNull())
    if broadcast_dim is None:
        broadcast_dim = fits_broadcast(keys)
    return key_join(fact, keys, fact_key, "left_anti", broadcast_right=broadcast_dim,
                    heavy=heavy, rows_per_task=rows_per_task)


def matched_flag(fact: DataFrame, dim: DataFrame, fact_key: str, flag: str, dim_key: str | None = None, *,
                 broadcast_dim: bool | None = None, heavy: DataFrame | None = None,
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add boolean ``flag``: true when the row's ``fact_key`` matches no key of ``dim``.

    Unlike :func:`orphan_rows` this keeps every fact row, so several checks can
    be stacked in one pass.  The dimension keys are de-duplicated first, so no
    fact row is multiplied.  With a large dimension, the few keys that it lacks are
    found first and broadcast, so that the rows themselves aren't shuffled; only if these keys are
    many too, the rows are joined with the dimension.
    """
    keys = (dim.select(F.col(dim_key or fact_key).alias(fact_key))
               .where(F.col(fact_key).isNotNull()).distinct()
               .withColumn("_found", F.lit(True)))
    if broadcast_dim is None:
        broadcast_dim = fits_broadcast(keys)
    if not broadcast_dim:
        lacking = (fact.select(F.col(fact_key).alias("_lacking")).where("_lacking IS NOT NULL").distinct()
                   .join(keys.select(F.col(fact_key).alias("_lacking")), "_lacking", "left_anti"))
        if fits_broadcast(lacking, BROADCAST_KEYS):
            found = fact.join(F.broadcast(lacking), F.col(fact_key) == F.col("_lacking"), "left")
            return found.withColumn(flag, F.col(fact_key).isNull() | F.col("_lacking").isNotNull()).drop("_lacking")
    joined = key_join(fact, keys, fact_key, "left", broadcast_right=broadcast_dim,
                      heavy=heavy, rows_per_task=rows_per_task)
    return joined.withColumn(flag, F.col("_found").isNull()).drop("_found")


def rows_for_keys(rows: DataFrame, keys: DataFrame, key: str, *, broadcast_keys: bool | None = None,
                  heavy: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is among ``keys`` (a semi-join; rows are never multiplied)."""
    k = keys.select(key).where(F.col(key).isNotNull())
    if broadcast_keys is None:
        broadcast_keys = fits_broadcast(k)
    return key_join(rows, k, key, "left_semi", broadcast_right=broadcast_keys, heavy=heavy,
                    rows_per_task=rows_per_task)


def remaining_keys(keys: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    """Distinct ``keys`` not in ``taken``."""
    distinct = keys.select(key).distinct()
    return distinct.join(taken.select(key), key, "left_anti")
