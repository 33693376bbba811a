"""Every query by name, for the command line and for job runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import build, identities, labels, landing, model, prospects, quality, repeat, reports, revisions, streams, tuning

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "warehouse_build": landing.warehouse_build,
    "csv_landing_load": landing.csv_landing_load,
    "regional_sales_reports": reports.regional_sales_reports,
    "raw_data_quality_report": quality.raw_data_quality_report,
    "column_null_counts": quality.column_null_counts,
    "orphan_sales_quarantine": quality.orphan_sales_quarantine,
    "clean_orphan_counts": quality.clean_orphan_counts,
    "wide_missing_country": build.wide_missing_country,
    "wide_missing_region": build.wide_missing_region,
    "wide_table_shape": build.wide_table_shape,
    "dimension_key_repeats": quality.dimension_key_repeats,
    "table_preview": build.table_preview,
    "wide_table_reconciliation": build.wide_table_reconciliation,
    "cleaning_row_counts": build.cleaning_row_counts,
    "clean_products": build.clean_products,
    "clean_subcategories": build.clean_subcategories,
    "clean_categories": build.clean_categories,
    "clean_dates": build.clean_dates,
    "clean_customers": build.clean_customers,
    "clean_geographies": build.clean_geographies,
    "conform_sales_facts": build.conform_sales_facts,
    "sales_with_region": build.sales_with_region,
    "order_date_parts": build.order_date_parts,
    "product_hierarchy": build.product_hierarchy,
    "customer_geography": build.customer_geography,
    "wide_sales_table": build.wide_sales_table,
    "sales_by_income_region": reports.sales_by_income_region,
    "sales_by_product_region": reports.sales_by_product_region,
    "top_product_per_region": reports.top_product_per_region,
    "top_products_per_region_k": reports.top_products_per_region_k,
    "sales_by_region": reports.sales_by_region,
    "sales_by_calendar_month": reports.sales_by_calendar_month,
    "sales_by_category_year": reports.sales_by_category_year,
    "approx_customers_per_region": reports.approx_customers_per_region,
    "latest_line_revisions": revisions.latest_line_revisions,
    "resent_fact_lines": revisions.resent_fact_lines,
    "line_revision_changes": revisions.line_revision_changes,
    "late_arriving_lines": revisions.late_arriving_lines,
    "customer_revenue": labels.customer_revenue,
    "revenue_threshold_exact": labels.revenue_threshold_exact,
    "revenue_threshold_approx": labels.revenue_threshold_approx,
    "high_value_labels": labels.high_value_labels,
    "labelled_sales_lines": labels.labelled_sales_lines,
    "distinct_sales_customers": labels.distinct_sales_customers,
    "label_class_counts": labels.label_class_counts,
    "label_class_weights": labels.label_class_weights,
    "customer_split": labels.customer_split,
    "roc_auc_fixed_score": labels.roc_auc_fixed_score,
    "weighted_precision_recall_fixed_score": labels.weighted_precision_recall_fixed_score,
    "confusion_matrix_fixed_score": labels.confusion_matrix_fixed_score,
    "ml_prepared_lines": model.ml_prepared_lines,
    "category_indexes": model.category_indexes,
    "one_hot_categories": model.one_hot_categories,
    "ml_feature_table": model.ml_feature_table,
    "standardized_features": model.standardized_features,
    "train_logistic_model": model.train_logistic_model,
    "train_boosted_trees_model": model.train_boosted_trees_model,
    "train_weighted_logistic_model": model.train_weighted_logistic_model,
    "compare_models": model.compare_models,
    "confusion_matrices_by_model": model.confusion_matrices_by_model,
    "high_value_customer_model": model.high_value_customer_model,
    "streaming_wide_sales": streams.streaming_wide_sales,
    "streaming_region_month_sales": streams.streaming_region_month_sales,
    "streaming_customer_revenue": streams.streaming_customer_revenue,
    "streaming_orphan_quarantine": streams.streaming_orphan_quarantine,
    "wide_sales_merge": streams.wide_sales_merge,
    "customer_revenue_by_month": labels.customer_revenue_by_month,
    "high_value_share_by_region": labels.high_value_share_by_region,
    "customer_retention_by_cohort": reports.customer_retention_by_cohort,
    "products_bought_together": reports.products_bought_together,
    "sales_restatement_by_month": revisions.sales_restatement_by_month,
    "repeat_purchase_forecast": repeat.repeat_purchase_forecast,
    "tune_logistic_model": tuning.tune_logistic_model,
    "model_feature_importance": tuning.model_feature_importance,
    "calibrated_high_value_scores": tuning.calibrated_high_value_scores,
    "sales_as_known_by_month": revisions.sales_as_known_by_month,
    "sales_figures_for_any_period": reports.sales_figures_for_any_period,
    "sales_at_valid_product_version": reports.sales_at_valid_product_version,
    "build_from_csv": landing.build_from_csv,
    "prospect_scores": prospects.prospect_scores,
    "unify_customers": identities.unify_customers,
}


def describe(name: str) -> str:
    """First line of a query's description."""
    return (QUERIES[name].__doc__ or "").strip().splitlines()[0]
