"""Which customers without a purchase are likely to become high-value ones."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import features as FE
from salescope.operators import star
from salescope.operators.labels import KEY
from salescope.plans.common import output_path, warehouse
from salescope.plans.labels import customer_table

NUMBERS = ("YearlyIncome", "TotalChildren", "NumberChildrenAtHome", "NumberCarsOwned")
CATEGORIES = ("MaritalStatus", "Gender", "EnglishEducation", "EnglishOccupation", "HouseOwnerFlag",
              "CommuteDistance", "EnglishCountryRegionName")


def prospect_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance of being high-value, learnt from buyers' own attributes.

    One row per customer: ``role`` is ``prospect`` without sales lines, else the
    customer's side of the split.  Every buyer weighs the same; nothing derived
    from sales is an input.  A missing number counts as 0 and sets a mark of its own.
    """
    w = warehouse(spark, base_dir)
    dims = star.clean_dimensions(w)
    people = star.customer_geography(dims["customer"], dims["geography"],
                                     broadcast=w.within("geography_dim", star.BROADCAST_ROWS)).dropDuplicates([KEY])
    buyers = customer_table(w).table.select(KEY, "label", "split")
    inputs = {}
    for name in NUMBERS:
        inputs[name] = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        inputs[f"{name}Missing"] = F.col(name).isNull().cast("double")
    rows = people.select(KEY, *CATEGORIES, *[column.alias(name) for name, column in inputs.items()]).join(
        buyers, KEY, "left")
    model = Pipeline(stages=[
        FE.encoder_pipeline(rows, CATEGORIES),
        FE.assembler([*inputs, *[f"{c}_vec" for c in CATEGORIES]]),
        LogisticRegression(regParam=0.01, family="binomial"),
    ]).fit(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(output_path(spark, "models", base_dir, "prospects"))
    return model.transform(rows).select(KEY, F.coalesce("split", F.lit("prospect")).alias("role"), "label",
                                        vector_to_array("probability")[1].alias("probability"))
