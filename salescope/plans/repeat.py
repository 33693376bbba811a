"""Which customers are likely to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.operators import features as FE
from salescope.operators.labels import KEY
from salescope.plans.common import output_path, warehouse

HORIZON = 90           # days in which another order counts
RECENT = (90, 365)     # spans, in days, whose orders are counted on their own
NUMBERS = ("YearlyIncome", "TotalChildren", "NumberChildrenAtHome", "NumberCarsOwned")
CATEGORIES = ("MaritalStatus", "Gender", "EnglishEducation", "EnglishOccupation", "HouseOwnerFlag", "CommuteDistance")
HISTORY = ("orders", "spent", "since_first", "since_last", *[f"orders_{days}" for days in RECENT])


def histories(orders: DataFrame, day: dt.date) -> DataFrame:
    """What each customer had done by the end of ``day``, and whether an order followed within the horizon.

    ``orders`` holds ``CustomerKey``, ``day`` and ``amount`` of every order.  Counts, sums and days are
    on a logarithmic scale.  Customers without an order by then are left out.
    """
    now, past = F.lit(day), F.col("day") <= F.lit(day)
    ago = F.datediff(now, F.col("day"))
    facts = {
        "orders": F.count_if(past),
        "spent": F.greatest(F.coalesce(F.sum(F.when(past, F.col("amount"))), F.lit(0)), F.lit(0)),
        "since_first": F.max(F.when(past, ago)),
        "since_last": F.min(F.when(past, ago)),
    } | {f"orders_{days}": F.count_if(past & (ago < days)) for days in RECENT}
    again = F.count_if(~past & (F.col("day") <= F.date_add(now, HORIZON))) > 0
    return (orders.groupBy(KEY).agg(*[F.log1p(c.cast("double")).alias(n) for n, c in facts.items()],
                                    again.cast("int").alias("bought_again")).where("orders > 0"))


def repeat_purchase_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance of ordering again within 90 days, at the latest order date and 90 days before it.

    Both chances come from models that look back from 90 days earlier still and learn who ordered
    again since.  The earlier one, ``probability``, uses nothing of the latest 90 days, so
    ``bought_again`` tells how good it was.
    """
    w = warehouse(spark, base_dir)
    orders = (w.sales.groupBy(KEY, "SalesOrderNumber", F.to_date("OrderDate").alias("day"))
              .agg(F.sum("SalesAmount").alias("amount")).persist(StorageLevel.MEMORY_AND_DISK))
    people = C.clean_customers(w.customer).dropDuplicates([KEY]).select(
        KEY, *CATEGORIES, *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in NUMBERS])
    everyone = w.sales.select(KEY).distinct()
    latest = orders.agg(F.max("day")).first()[0]
    if latest is None:
        return everyone.select(KEY, F.lit(0).alias("bought_again"), F.lit(0.0).alias("probability"),
                               F.lit(0.0).alias("next_probability"))

    def known(day: dt.date) -> DataFrame:
        return histories(orders, day).join(people, KEY, "left").fillna(0.0, NUMBERS)

    def chances(learn_from: dt.date, name: str) -> DataFrame:
        """Scores ``HORIZON`` days after ``learn_from``, by a model of what followed that day."""
        now = known(learn_from + dt.timedelta(HORIZON))
        taught = known(learn_from)
        if taught.isEmpty():  # too short a history to learn from
            return now.select(KEY, "bought_again", F.lit(0.5).alias(name))
        model = Pipeline(stages=[
            FE.encoder_pipeline(taught, CATEGORIES),
            FE.assembler([*HISTORY, *NUMBERS, *[f"{c}_vec" for c in CATEGORIES]]),
            LogisticRegression(labelCol="bought_again", regParam=0.001, family="binomial"),
        ]).fit(taught)
        model.write().overwrite().save(output_path(spark, "models", base_dir, f"repeat_{name}"))
        return model.transform(now).select(KEY, "bought_again", vector_to_array("probability")[1].alias(name))

    cutoff = latest - dt.timedelta(HORIZON)
    before = chances(cutoff - dt.timedelta(HORIZON), "probability")
    after = chances(cutoff, "next_probability").drop("bought_again")
    path = output_path(spark, "repeat_purchase_forecast", base_dir)
    try:
        after.join(before, KEY, "left").select(KEY, "bought_again", "probability", "next_probability").write.mode(
            "overwrite").parquet(path)
    finally:
        orders.unpersist()
    return spark.read.parquet(path)
