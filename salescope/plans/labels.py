"""Customer revenue, high-value labels, the customer split and the stand-in score metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.config import checkpoint_root
from salescope.functions.dates import month_start
from salescope.operators import labels as L
from salescope.operators import metrics as M
from salescope.operators import reports as R
from salescope.operators import star
from salescope.operators.joins import key_join
from salescope.plans.common import warehouse
from salescope.sources.warehouse import Warehouse

# Share of customers below the high-value cut, and the split's seed and train share.
HIGH_VALUE_QUANTILE = 0.7
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
# Stand-in score: yearly income over this amount, predicted positive above the cut.
STAND_IN_INCOME_SCALE = 200_000
STAND_IN_CUT = 0.45


@dataclass(frozen=True)
class Customers:
    """Per-customer revenue, line count, label and split, checkpointed once."""

    table: DataFrame
    threshold: object

    def labels(self) -> DataFrame:
        return self.table.select(L.KEY, L.REVENUE, "label")


def customer_table(w: Warehouse, *, exact: bool = True, with_split: bool = True) -> Customers:
    """Label and split every customer with sales lines.

    The aggregate is checkpointed to the session's checkpoint folder, which
    cuts its lineage before the threshold search runs several small jobs over it.
    """
    checkpoint_root(w.sales.sparkSession)  # sets a folder where a local session has none
    activity = L.customer_activity(w.sales).checkpoint(eager=True)
    threshold = L.revenue_threshold(activity, HIGH_VALUE_QUANTILE, 0.0 if exact else 0.01)
    table = L.label_high_value(activity, threshold)
    if with_split:
        table = table.join(L.split_customers(activity, TRAIN_FRACTION, SPLIT_SEED), L.KEY, "inner")
    return Customers(table, threshold)


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's exact revenue over all its sales lines."""
    return R.customer_revenue(warehouse(spark, base_dir).sales)


def distinct_sales_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with sales lines and its number of lines."""
    return R.distinct_keys(warehouse(spark, base_dir).sales)


def revenue_threshold_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact 70th-percentile customer revenue (an observed value)."""
    checkpoint_root(spark)
    activity = L.customer_activity(warehouse(spark, base_dir).sales).checkpoint(eager=True)
    t = L.revenue_threshold(activity, HIGH_VALUE_QUANTILE, 0.0)
    out = spark.range(1).select(F.lit(t).cast("decimal(29,4)").alias("threshold"))
    return out.where(F.col("threshold").isNotNull())


def revenue_threshold_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-pass estimate of the 70th-percentile customer revenue within 1% rank error."""
    revenue = R.customer_revenue(warehouse(spark, base_dir).sales)
    est = revenue.agg(F.percentile_approx(L.REVENUE, HIGH_VALUE_QUANTILE, 100).cast("double").alias("threshold"))
    return est.where(F.col("threshold").isNotNull())


def high_value_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's revenue and label: 1 at or above the exact threshold."""
    return customer_table(warehouse(spark, base_dir), with_split=False).labels()


def customer_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers split 80/20 into train and test by a seeded hash of the key."""
    checkpoint_root(spark)
    activity = R.distinct_keys(warehouse(spark, base_dir).sales).checkpoint(eager=True)
    return L.split_customers(activity, TRAIN_FRACTION, SPLIT_SEED)


def labelled_lines(w: Warehouse, customers: Customers, columns: tuple[str, ...] = ("label",)) -> DataFrame:
    """Wide sales rows with their customer's label (and other customer columns)."""
    return L.attach_customers(star.wide_sales(w), customers.table, list(columns))


def labelled_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wide sales row's order line, customer, amount and its customer's label."""
    w = warehouse(spark, base_dir)
    rows = labelled_lines(w, customer_table(w, with_split=False))
    return rows.select("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber", "CustomerKey",
                       "SalesAmount", "label")


def label_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled sales lines per class."""
    w = warehouse(spark, base_dir)
    return R.class_counts(labelled_lines(w, customer_table(w, with_split=False)))


def label_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse-frequency weight of each class of labelled sales lines."""
    w = warehouse(spark, base_dir)
    return R.class_weights(labelled_lines(w, customer_table(w, with_split=False)))


def stand_in_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled wide rows with a score that needs no model: yearly income / 200,000.

    Missing income scores 0; the prediction is 1 above 0.45.
    """
    w = warehouse(spark, base_dir)
    rows = labelled_lines(w, customer_table(w, with_split=False))
    score = F.coalesce(F.col("YearlyIncome").cast("double"), F.lit(0.0)) / F.lit(float(STAND_IN_INCOME_SCALE))
    return rows.select("label", score.alias("score")).withColumn(
        "prediction", (F.col("score") > F.lit(STAND_IN_CUT)).cast("int"))


def roc_auc_fixed_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per sales line of the stand-in income score."""
    return M.roc_auc(stand_in_scores(spark, base_dir), "label", "score")


def weighted_precision_recall_fixed_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted precision and recall per sales line of the stand-in prediction."""
    return M.weighted_precision_recall(stand_in_scores(spark, base_dir), "label", "prediction")


def confusion_matrix_fixed_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-cell actual-by-predicted line counts of the stand-in prediction."""
    return M.confusion_matrix(stand_in_scores(spark, base_dir), "label", "prediction")


def customer_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and lines per customer (null key as 0) and order month, to see
    when customers grow into high-value buyers."""
    sales = warehouse(spark, base_dir).sales
    return sales.groupBy(R.customer_key("CustomerKey").alias("CustomerKey"),
                         month_start(F.col("OrderDate")).alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        R.exact_sum("SalesAmount", "revenue").cast("decimal(29,4)"))


def high_value_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with sales, high-value customers and their share per sales region.

    Each labelled customer takes the region of its cleaned geography (null
    when unmapped or unknown); the share is high-value customers over all
    customers of the region.
    """
    w = warehouse(spark, base_dir)
    customers = customer_table(w, with_split=False).labels()
    dims = star.clean_dimensions(w)
    geo = star.customer_geography(dims["customer"], dims["geography"],
                                  broadcast=w.within("geography_dim", star.BROADCAST_ROWS))
    regions = R.with_region(geo.dropDuplicates([L.KEY])).select(L.KEY, R.REGION)
    joined = key_join(customers, regions, L.KEY, "left",
                      broadcast_right=w.within("customer_dim", star.BROADCAST_ROWS))
    return joined.groupBy(R.REGION).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("high_value_customers"),
    ).withColumn("high_value_share", F.col("high_value_customers") / F.col("customers"))
