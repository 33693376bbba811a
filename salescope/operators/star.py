"""Flattening the star schema into the wide sales table.

The wide table holds one row per fact line: the conformed fact columns, the
product hierarchy (product, subcategory, category), the customer with its
geography, and the calendar attributes of the order date.  All joins are left
joins, so orphan lines stay with null attributes, and every dimension side is
de-duplicated on its key first, so copies in a dimension never multiply fact
lines.

Fixed-size dimensions (products, calendar, geography) are broadcast after a
row-count check.  The customer side grows with the data: it is broadcast only
while the raw customer table is under a row bound, and otherwise joined with a
salted shuffle join that spreads heavy customers over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.operators.partitioning import spread
from salescope.operators.joins import (
    BROADCAST_ROWS,
    ROWS,
    ROWS_PER_TASK,
    fits_broadcast,
    heavy_keys,
    key_join,
    rows_for_keys,
    salted_join,
)
from salescope.operators.reports import customer_key
from salescope.sources import schemas as S
from salescope.sources.warehouse import Warehouse


def _attach(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *, max_rows: int,
            broadcast: bool | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Left join of ``right`` de-duplicated on ``right_key``, which is not repeated.

    ``right`` is broadcast when ``broadcast`` says so, or, when that is None,
    after a check that it has at most ``max_rows`` rows.  Otherwise the join
    is a salted shuffle join, so a key that dominates ``left`` (such as one
    product on a tenth of all lines) is spread over many tasks.
    """
    r = right.dropDuplicates([right_key])
    if broadcast is None:
        broadcast = fits_broadcast(r, max_rows)
    if not broadcast:
        return salted_join(left, r.withColumnRenamed(right_key, left_key), left_key, "left",
                           rows_per_task=rows_per_task)
    # A join on a renamed key keeps the left columns first and in order.
    r = F.broadcast(r.withColumnRenamed(right_key, "_rkey"))
    return left.join(r, F.col(left_key) == F.col("_rkey"), "left").drop("_rkey")


def product_hierarchy(product: DataFrame, subcategory: DataFrame, category: DataFrame, *,
                      max_broadcast_rows: int = BROADCAST_ROWS, broadcast: bool | None = None) -> DataFrame:
    """One row per cleaned product with its subcategory and category columns.

    Inputs are the cleaned dimensions.  Missing matches give nulls; no product
    is dropped or repeated, and join keys appear once.  ``broadcast`` tells
    whether subcategories and categories are known to be small (None: check).
    """
    with_sub = _attach(product, subcategory, "ProductSubcategoryKey", "ProductSubcategoryKey",
                       max_rows=max_broadcast_rows, broadcast=broadcast)
    return _attach(with_sub, category, "ProductCategoryKey", "ProductCategoryKey",
                   max_rows=max_broadcast_rows, broadcast=broadcast)


def customer_geography(customer: DataFrame, geography: DataFrame, *,
                       max_broadcast_rows: int = BROADCAST_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Every cleaned customer (copies stay copies) with its cleaned geography.

    A null, 0 or unknown ``GeographyKey`` gives null geography columns.
    """
    return _attach(customer, geography, "GeographyKey", "GeographyKey", max_rows=max_broadcast_rows,
                   broadcast=broadcast)


@dataclass(frozen=True)
class WidePlan:
    """Tuning of the wide-table joins.

    ``customer_broadcast_rows`` bounds the raw customer table under which the
    customer side is broadcast; ``rows_per_task`` is the most rows of one
    customer a join task may receive before that customer is salted;
    ``spread_small_inputs`` spreads a fact input with fewer partitions than
    the cluster's parallelism before the joins, unless a shuffle join does so anyway.
    """

    dimension_broadcast_rows: int = BROADCAST_ROWS
    customer_broadcast_rows: int = BROADCAST_ROWS
    rows_per_task: int = ROWS_PER_TASK
    spread_small_inputs: bool = True


def conform_fact(fact: DataFrame, keys: dict[str, tuple[DataFrame, str]], orphans: str = "keep", *,
                 broadcast: dict[str, bool] | None = None) -> DataFrame:
    """Fact lines ready for flattening, without the unused reference columns.

    ``keys`` maps a fact key column to (cleaned dimension, its key).  With
    ``orphans="keep"`` every line stays exactly once (no join runs); with
    ``"drop"`` only lines whose every key finds a dimension row remain.
    """
    out = C.conform_sales_facts(fact)
    if orphans == "keep":
        return out
    if orphans != "drop":
        raise ValueError("orphans must be 'keep' or 'drop'")
    for fact_key, (dim, dim_key) in keys.items():
        out = rows_for_keys(out, dim.select(F.col(dim_key).alias(fact_key)), fact_key,
                            broadcast_keys=(broadcast or {}).get(fact_key))
    return out


def clean_dimensions(w: Warehouse) -> dict[str, DataFrame]:
    """The six cleaned dimensions by role."""
    return {
        "product": C.clean_products(w.product),
        "subcategory": C.clean_subcategories(w.subcategory),
        "category": C.clean_categories(w.category),
        "customer": C.clean_customers(w.customer),
        "geography": C.clean_geographies(w.geography),
        "date": C.clean_dates(w.date),
    }


def cleaned_tables(w: Warehouse) -> dict[str, DataFrame]:
    """The seven cleaned tables by their warehouse names, fact first."""
    dims = clean_dimensions(w)
    return {S.SALES_FACT: C.conform_sales_facts(w.sales), S.PRODUCT: dims["product"],
            S.SUBCATEGORY: dims["subcategory"], S.CATEGORY: dims["category"], S.CUSTOMER: dims["customer"],
            S.GEOGRAPHY: dims["geography"], S.DATE: dims["date"]}


def wide_sales(w: Warehouse, plan: WidePlan = WidePlan(), sales: DataFrame | None = None,
               columns: Sequence[str] | None = None, traits: DataFrame | None = None) -> DataFrame:
    """The wide sales table: one row per fact line, 110 columns.

    With ``columns`` it has only these, and only the dimensions that supply
    them are joined.

    ``sales`` replaces the raw fact table of ``w`` (for example a micro-batch
    of a stream); the dimensions always come from ``w``.  Broadcast decisions
    use the raw table sizes, which bound their cleaned forms.

    ``traits`` adds columns at the end.  It has one row for every customer with lines, whose
    number is in ``lines``; lines without a key belong to customer 0.  Traits
    and customers are joined first, so that the lines are shuffled once for both.
    """
    dims = clean_dimensions(w)
    fact = C.conform_sales_facts(w.sales if sales is None else sales)
    small = plan.dimension_broadcast_rows
    products = product_hierarchy(
        dims["product"], dims["subcategory"], dims["category"], max_broadcast_rows=small,
        broadcast=w.within(S.SUBCATEGORY, small) and w.within(S.CATEGORY, small))
    customers = customer_geography(dims["customer"], dims["geography"], max_broadcast_rows=small,
                                   broadcast=w.within(S.GEOGRAPHY, small))
    small_customers = w.within(S.CUSTOMER, plan.customer_broadcast_rows)
    heavy, added = None, []
    if traits is not None:
        small_customers = small_customers and fits_broadcast(traits, plan.customer_broadcast_rows)
        heavy = traits.where(F.col("lines") >= plan.rows_per_task).select("CustomerKey", F.col("lines").alias(ROWS))
        added = [c for c in traits.columns if c not in ("CustomerKey", "lines")]
        customers = traits.drop("lines").join(customers.dropDuplicates(["CustomerKey"]), "CustomerKey", "left")
        fact = fact.withColumns({"_keyless": F.isnull("CustomerKey"), "CustomerKey": customer_key("CustomerKey")})
        columns = columns and [*columns, "_keyless", *added]
    elif not small_customers:
        heavy = heavy_keys(fact, "CustomerKey", plan.rows_per_task)
    if plan.spread_small_inputs and small_customers:
        fact = spread(fact)
    wide = denormalize(fact, products, customers, dims["date"], broadcast_customers=small_customers,
                       heavy=heavy, broadcast_products=w.within(S.PRODUCT, small),
                       broadcast_dates=w.within(S.DATE, small), rows_per_task=plan.rows_per_task,
                       columns=columns)
    if traits is None:
        return wide
    wide = wide.withColumn("CustomerKey", F.when(~F.col("_keyless"), F.col("CustomerKey")))
    return wide.select(*[c for c in wide.columns if c != "_keyless" and c not in added], *added)


def denormalize(fact: DataFrame, products: DataFrame, customers: DataFrame, dates: DataFrame, *,
                broadcast_customers: bool, heavy: DataFrame | None = None,
                broadcast_products: bool | None = None, broadcast_dates: bool | None = None,
                max_broadcast_rows: int = BROADCAST_ROWS,
                rows_per_task: int = ROWS_PER_TASK, columns: Sequence[str] | None = None) -> DataFrame:
    """Flatten a conformed fact table with prepared dimension tables.

    ``products`` is a product hierarchy, ``customers`` a customer geography
    and ``dates`` a cleaned calendar; each is de-duplicated on its key.  Where
    a dimension repeats a column name already present (the geography's
    ``SalesTerritoryKey``), the first column is kept.  ``DateKey`` is dropped,
    as it equals ``OrderDateKey``.  Unknown broadcast decisions (None) are
    checked against ``max_broadcast_rows``.  With ``columns`` the result has
    only these, and a dimension that supplies none of them isn't joined.
    """
    products = _supplied(products, fact.columns, "ProductKey", columns)
    present = fact.columns + (products.columns if products is not None else [])
    customers = _supplied(customers, present, "CustomerKey", columns)
    present += customers.columns if customers is not None else []
    dates = _supplied(dates, present, "DateKey", columns)
    order = list(dict.fromkeys([*present, *(dates.columns if dates is not None else [])]))

    def attach_people(wide: DataFrame) -> DataFrame:
        return wide if customers is None else key_join(
            wide, customers, "CustomerKey", "left", broadcast_right=broadcast_customers, heavy=heavy,
            rows_per_task=rows_per_task, drop_copies=True)

    # A shuffle join comes first, while the lines are narrow: the long texts of the products,
    # which are the same on many lines, are never shuffled.
    wide = fact if broadcast_customers else attach_people(fact)
    if products is not None:
        wide = _attach(wide, products, "ProductKey", "ProductKey", max_rows=max_broadcast_rows,
                       broadcast=broadcast_products, rows_per_task=rows_per_task)
    if broadcast_customers:
        wide = attach_people(wide)
    if dates is not None:
        wide = _attach(wide, dates, "OrderDateKey", "DateKey", max_rows=max_broadcast_rows,
                       broadcast=broadcast_dates, rows_per_task=rows_per_task)
    return wide.select(*(columns or [c for c in order if c in wide.columns]))


def _supplied(dim: DataFrame, present: list[str], key: str, columns: Sequence[str] | None) -> DataFrame | None:
    """``key`` and the columns that ``dim`` adds to those ``present``; None if it adds none of ``columns``."""
    new = [c for c in dim.columns if c not in present and c != key and (columns is None or c in columns)]
    return dim.select(key, *new) if new else None
