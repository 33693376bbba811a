"""Tying sales lines to the product version that was valid when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.joins import key_join


def valid_versions(sales: DataFrame, products: DataFrame, broadcast: bool) -> DataFrame:
    """``sales`` with ``valid_product_key`` and that version's ``ListPrice`` and ``StandardCost``.

    The cleaned ``products`` that share a ``ProductAlternateKey`` are versions of one product, each valid from
    its ``StartDate`` until before its ``EndDate``.  Of several valid ones the line's own wins, else
    the latest.  Every product carries the few versions it has, so one join on the product key is
    enough and no line is multiplied.
    """
    version = F.struct("StartDate", "EndDate", "ProductKey", "ListPrice", "StandardCost")
    versions = products.groupBy("ProductAlternateKey").agg(F.collect_list(version).alias("_versions"))
    own = (products.select("ProductKey", "ProductAlternateKey").dropDuplicates(["ProductKey"])
           .join(versions, "ProductAlternateKey").select("ProductKey", "_versions"))
    day = F.col("OrderDate")
    valid = F.filter("_versions", lambda v: (v["StartDate"] <= day) & (v["EndDate"].isNull() | (day < v["EndDate"])))
    best = F.array_max(F.transform(valid, lambda v: F.struct(
        (v["ProductKey"] == F.col("ProductKey")).alias("own"), v["StartDate"].alias("start"), v["ProductKey"].alias("key"),
        v["ListPrice"].alias("price"), v["StandardCost"].alias("cost"))))
    return (key_join(sales, own, "ProductKey", "left", broadcast_right=broadcast).withColumn("_best", best)
            .select(*sales.columns, F.col("_best.key").alias("valid_product_key"),
                    F.col("_best.price").alias("ListPrice"), F.col("_best.cost").alias("StandardCost")))
