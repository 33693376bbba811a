"""salescope: sales-warehouse analytics on Spark.

Loads a star-schema sales warehouse (one fact table of order lines and six
dimensions), audits and cleans it, flattens it into a wide sales table,
reports sales by region, income, product, category and month, and trains
classifiers that identify high-value customers.  Every step is a lazy
DataFrame, MLlib or Structured Streaming operation, so the same code runs on
a laptop and on a cluster.
"""

__version__ = "0.1.0"
