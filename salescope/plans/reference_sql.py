"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete query over the seven raw tables registered as
views under their warehouse names.  The tests run them in DuckDB and compare
the results with the Spark queries; the SQL is a specification, written for
clarity, not a second implementation to run at scale.
"""

from __future__ import annotations

# Cleaned dimensions, the product hierarchy, customer geography and the wide
# table, as common table expressions shared by the queries below.
WAREHOUSE_CTES = """
WITH clean_products AS (
  SELECT ProductKey, nullif(ProductAlternateKey, 'NULL') AS ProductAlternateKey, ProductSubcategoryKey,
         nullif(WeightUnitMeasureCode, 'NULL') AS WeightUnitMeasureCode,
         nullif(SizeUnitMeasureCode, 'NULL') AS SizeUnitMeasureCode,
         nullif(EnglishProductName, 'NULL') AS EnglishProductName,
         nullif(SpanishProductName, 'NULL') AS SpanishProductName,
         nullif(FrenchProductName, 'NULL') AS FrenchProductName,
         coalesce(try_cast(nullif(StandardCost, 'NULL') AS DOUBLE), 0.0) AS StandardCost,
         FinishedGoodsFlag, nullif(Color, 'NULL') AS Color,
         coalesce(SafetyStockLevel, 0) AS SafetyStockLevel, coalesce(ReorderPoint, 0) AS ReorderPoint,
         coalesce(try_cast(nullif(ListPrice, 'NULL') AS DOUBLE), 0.0) AS ListPrice,
         nullif(Size, 'NULL') AS Size, nullif(SizeRange, 'NULL') AS SizeRange,
         coalesce(try_cast(nullif(Weight, 'NULL') AS DOUBLE), 0.0) AS Weight,
         DaysToManufacture, nullif(ProductLine, 'NULL') AS ProductLine,
         coalesce(try_cast(nullif(DealerPrice, 'NULL') AS DOUBLE), 0.0) AS DealerPrice,
         nullif(Class, 'NULL') AS Class, nullif(Style, 'NULL') AS Style, nullif(ModelName, 'NULL') AS ModelName,
         nullif(EnglishDescription, 'NULL') AS EnglishDescription, StartDate, EndDate,
         nullif(Status, 'NULL') AS Status
  FROM product_dim WHERE ProductSubcategoryKey <> 0
),
clean_subcategories AS (SELECT * FROM subcategory_dim WHERE ProductSubcategoryKey <> 0),
clean_categories AS (SELECT * FROM category_dim WHERE ProductCategoryKey <> 0),
clean_dates AS (SELECT * FROM date_dim WHERE DateKey <> 0),
clean_customers AS (
  SELECT CustomerKey, GeographyKey, nullif(CustomerAlternateKey, 'NULL') AS CustomerAlternateKey,
         nullif(Title, 'NULL') AS Title, nullif(FirstName, 'NULL') AS FirstName,
         nullif(MiddleName, 'NULL') AS MiddleName, nullif(LastName, 'NULL') AS LastName, NameStyle,
         try_cast(nullif(regexp_extract(nullif(BirthDate, 'NULL'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
           AS BirthDate,
         nullif(MaritalStatus, 'NULL') AS MaritalStatus, nullif(Suffix, 'NULL') AS Suffix,
         CASE nullif(Gender, 'NULL') WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE nullif(Gender, 'NULL') END
           AS Gender,
         nullif(EmailAddress, 'NULL') AS EmailAddress, YearlyIncome, TotalChildren, NumberChildrenAtHome,
         nullif(EnglishEducation, 'NULL') AS EnglishEducation, nullif(SpanishEducation, 'NULL') AS SpanishEducation,
         nullif(FrenchEducation, 'NULL') AS FrenchEducation, nullif(EnglishOccupation, 'NULL') AS EnglishOccupation,
         nullif(SpanishOccupation, 'NULL') AS SpanishOccupation, nullif(FrenchOccupation, 'NULL') AS FrenchOccupation,
         nullif(HouseOwnerFlag, 'NULL') AS HouseOwnerFlag, NumberCarsOwned,
         nullif(AddressLine1, 'NULL') AS AddressLine1, nullif(AddressLine2, 'NULL') AS AddressLine2,
         nullif(Phone, 'NULL') AS Phone,
         try_cast(nullif(regexp_extract(nullif(DateFirstPurchase, 'NULL'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')
           AS DATE) AS DateFirstPurchase,
         nullif(CommuteDistance, 'NULL') AS CommuteDistance
  FROM customer_dim WHERE CustomerKey <> 0
),
clean_geographies AS (
  SELECT nullif(GeographyKey, 0) AS GeographyKey, nullif(City, '0') AS City,
         nullif(StateProvinceCode, '0') AS StateProvinceCode, nullif(StateProvinceName, '0') AS StateProvinceName,
         nullif(CountryRegionCode, '0') AS CountryRegionCode,
         nullif(EnglishCountryRegionName, '0') AS EnglishCountryRegionName,
         nullif(SpanishCountryRegionName, '0') AS SpanishCountryRegionName,
         nullif(FrenchCountryRegionName, '0') AS FrenchCountryRegionName, nullif(PostalCode, '0') AS PostalCode,
         nullif(SalesTerritoryKey, 0) AS SalesTerritoryKey, nullif(IpAddressLocator, '0') AS IpAddressLocator
  FROM geography_dim WHERE GeographyKey <> 0
),
conformed_sales AS (SELECT * EXCLUDE (CustomerPONumber, CarrierTrackingNumber) FROM internet_sales),
product_hierarchy AS (
  SELECT p.*, s.* EXCLUDE (ProductSubcategoryKey), c.* EXCLUDE (ProductCategoryKey)
  FROM clean_products p
  LEFT JOIN clean_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
  LEFT JOIN clean_categories c ON s.ProductCategoryKey = c.ProductCategoryKey
),
customer_geography AS (
  SELECT c.*, g.* EXCLUDE (GeographyKey)
  FROM clean_customers c LEFT JOIN clean_geographies g ON c.GeographyKey = g.GeographyKey
),
one_customer AS (SELECT DISTINCT ON (CustomerKey) * FROM customer_geography),
wide AS (
  SELECT f.*, ph.* EXCLUDE (ProductKey), cg.* EXCLUDE (CustomerKey, SalesTerritoryKey), d.* EXCLUDE (DateKey)
  FROM conformed_sales f
  LEFT JOIN product_hierarchy ph ON f.ProductKey = ph.ProductKey
  LEFT JOIN one_customer cg ON f.CustomerKey = cg.CustomerKey
  LEFT JOIN clean_dates d ON f.OrderDateKey = d.DateKey
),
regional AS (
  SELECT *, CASE EnglishCountryRegionName
              WHEN 'United Kingdom' THEN 'Europe' WHEN 'France' THEN 'Europe' WHEN 'Germany' THEN 'Europe'
              WHEN 'United States' THEN 'Americas' WHEN 'Canada' THEN 'Americas'
              WHEN 'Australia' THEN 'Oceania' END AS Region
  FROM wide
),
customer_revenue AS (
  SELECT coalesce(CustomerKey, 0) AS CustomerKey,
         CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_customer_revenue, count(*) AS lines
  FROM internet_sales GROUP BY 1
),
threshold AS (
  SELECT total_customer_revenue AS threshold FROM customer_revenue
  ORDER BY total_customer_revenue
  LIMIT 1 OFFSET (SELECT CAST(ceil(0.7 * count(*)) AS BIGINT) - 1 FROM customer_revenue)
),
labels AS (
  SELECT CustomerKey, total_customer_revenue,
         CASE WHEN total_customer_revenue >= (SELECT threshold FROM threshold) THEN 1 ELSE 0 END AS label
  FROM customer_revenue
),
labelled AS (
  SELECT w.*, l.label FROM wide w JOIN labels l ON coalesce(w.CustomerKey, 0) = l.CustomerKey
),
stand_in AS (
  SELECT label, coalesce(CAST(YearlyIncome AS DOUBLE), 0.0) / 200000 AS score,
         CASE WHEN coalesce(CAST(YearlyIncome AS DOUBLE), 0.0) / 200000 > 0.45 THEN 1 ELSE 0 END AS prediction
  FROM labelled
),
orphan_flags AS (
  SELECT s.*,
         NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.ProductKey = s.ProductKey) AS missing_product,
         NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.CustomerKey = s.CustomerKey) AS missing_customer,
         NOT EXISTS (SELECT 1 FROM clean_dates d WHERE d.DateKey = s.OrderDateKey) AS missing_date
  FROM internet_sales s
)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


CLEAN_PRODUCTS_SQL = _q("SELECT * FROM clean_products")
CLEAN_SUBCATEGORIES_SQL = _q("SELECT * FROM clean_subcategories")
CLEAN_CATEGORIES_SQL = _q("SELECT * FROM clean_categories")
CLEAN_DATES_SQL = _q("SELECT * FROM clean_dates")
CLEAN_CUSTOMERS_SQL = _q("SELECT * FROM clean_customers")
CLEAN_GEOGRAPHIES_SQL = _q("SELECT * FROM clean_geographies")
CONFORMED_SALES_SQL = _q("SELECT * FROM conformed_sales")
PRODUCT_HIERARCHY_SQL = _q("SELECT * FROM product_hierarchy")
CUSTOMER_GEOGRAPHY_SQL = _q("SELECT * FROM customer_geography")
WIDE_SALES_SQL = _q("SELECT * FROM wide")

WIDE_SHAPE_SQL = _q("SELECT count(*) AS row_count, 110 AS column_count FROM wide")
MISSING_COUNTRY_SQL = _q(
    "SELECT CAST(count(*) FILTER (WHERE EnglishCountryRegionName IS NULL) AS BIGINT) AS missing_country FROM wide")
UNMAPPED_REGION_SQL = _q("SELECT CAST(count(*) FILTER (WHERE Region IS NULL) AS BIGINT) AS unmapped FROM regional")
WIDE_RECONCILIATION_SQL = _q("""
SELECT f.n AS fact_rows, w.n AS wide_rows, f.s AS fact_sales, w.s AS wide_sales,
       f.n = w.n AS rows_match, f.s = w.s AS sales_match
FROM (SELECT count(*) AS n, CAST(coalesce(sum(SalesAmount), 0) AS DECIMAL(29,4)) AS s FROM internet_sales) f,
     (SELECT count(*) AS n, CAST(coalesce(sum(SalesAmount), 0) AS DECIMAL(29,4)) AS s FROM wide) w
""")
CLEANING_ROW_COUNTS_SQL = _q("""
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS dropped FROM (
  SELECT 'internet_sales' AS table_name, (SELECT count(*) FROM internet_sales) AS rows_in,
         (SELECT count(*) FROM conformed_sales) AS rows_out
  UNION ALL SELECT 'product_dim', (SELECT count(*) FROM product_dim), (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'subcategory_dim', (SELECT count(*) FROM subcategory_dim),
                   (SELECT count(*) FROM clean_subcategories)
  UNION ALL SELECT 'category_dim', (SELECT count(*) FROM category_dim), (SELECT count(*) FROM clean_categories)
  UNION ALL SELECT 'customer_dim', (SELECT count(*) FROM customer_dim), (SELECT count(*) FROM clean_customers)
  UNION ALL SELECT 'geography_dim', (SELECT count(*) FROM geography_dim), (SELECT count(*) FROM clean_geographies)
  UNION ALL SELECT 'date_dim', (SELECT count(*) FROM date_dim), (SELECT count(*) FROM clean_dates))""")

SALES_WITH_REGION_SQL = _q("""
SELECT SalesOrderNumber, SalesOrderLineNumber, CustomerKey, EnglishCountryRegionName, SalesAmount, Region
FROM regional""")
ORDER_DATE_PARTS_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, OrderDate, CAST(year(OrderDate) AS INTEGER) AS OrderYear,
       CAST(month(OrderDate) AS INTEGER) AS OrderMonth, CAST(day(OrderDate) AS INTEGER) AS OrderDay
FROM internet_sales"""

SALES_BY_INCOME_REGION_SQL = _q("""
SELECT YearlyIncome, Region, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM regional WHERE Region IS NOT NULL AND YearlyIncome IS NOT NULL GROUP BY 1, 2""")
SALES_BY_PRODUCT_REGION_SQL = _q("""
SELECT EnglishProductName, Region, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM regional WHERE Region IS NOT NULL AND EnglishProductName IS NOT NULL GROUP BY 1, 2""")
TOP_PRODUCTS_PER_REGION_SQL = _q("""
SELECT Region, CAST(rank AS INTEGER) AS rank, EnglishProductName, SalesAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY Region ORDER BY SalesAmount DESC, EnglishProductName) AS rank
  FROM (SELECT EnglishProductName, Region, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
        FROM regional WHERE Region IS NOT NULL AND EnglishProductName IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5""")
TOP_PRODUCT_PER_REGION_SQL = _q("""
SELECT Region, EnglishProductName, SalesAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY Region ORDER BY SalesAmount DESC, EnglishProductName) AS rank
  FROM (SELECT EnglishProductName, Region, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
        FROM regional WHERE Region IS NOT NULL AND EnglishProductName IS NOT NULL GROUP BY 1, 2))
WHERE rank = 1""")
REGIONAL_REPORTS_SQL = _q("""
SELECT 'income_region' AS report, Region, YearlyIncome, CAST(NULL AS VARCHAR) AS EnglishProductName,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM regional WHERE Region IS NOT NULL AND YearlyIncome IS NOT NULL GROUP BY Region, YearlyIncome
UNION ALL
SELECT 'top_product', Region, CAST(NULL AS DECIMAL(19,4)), EnglishProductName, SalesAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY Region ORDER BY SalesAmount DESC, EnglishProductName) AS rank
  FROM (SELECT EnglishProductName, Region, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
        FROM regional WHERE Region IS NOT NULL AND EnglishProductName IS NOT NULL GROUP BY 1, 2))
WHERE rank = 1""")
SALES_BY_REGION_SQL = _q("""
SELECT Region, count(*) AS lines, count(DISTINCT CustomerKey) AS customers,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM regional GROUP BY Region""")
SALES_BY_CALENDAR_MONTH_SQL = _q("""
SELECT d.CalendarYear, d.MonthNumberOfYear, min(d.EnglishMonthName) AS EnglishMonthName, count(*) AS lines,
       CAST(sum(s.SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM internet_sales s LEFT JOIN clean_dates d ON s.OrderDateKey = d.DateKey
GROUP BY d.CalendarYear, d.MonthNumberOfYear, d.DateKey IS NULL""")
SALES_BY_CATEGORY_YEAR_SQL = _q("""
SELECT EnglishProductCategoryName, CalendarYear, count(*) AS lines,
       CAST(coalesce(sum(OrderQuantity), 0) AS BIGINT) AS OrderQuantity,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM wide GROUP BY 1, 2""")

CUSTOMER_REVENUE_SQL = _q("SELECT CustomerKey, total_customer_revenue FROM customer_revenue")
DISTINCT_SALES_CUSTOMERS_SQL = _q("SELECT CustomerKey, lines FROM customer_revenue")
REVENUE_THRESHOLD_EXACT_SQL = _q("SELECT threshold FROM threshold")
HIGH_VALUE_LABELS_SQL = _q("SELECT * FROM labels")
LABELLED_SALES_LINES_SQL = _q("""
SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, CustomerKey, SalesAmount, label FROM labelled""")
LABEL_CLASS_COUNTS_SQL = _q("SELECT label, count(*) AS lines FROM labelled GROUP BY label")
LABEL_CLASS_WEIGHTS_SQL = _q("""
SELECT label, count(*) AS lines, CAST(sum(count(*)) OVER () AS DOUBLE) / count(*) AS weight
FROM labelled GROUP BY label""")
CUSTOMER_SPLIT_SQL = _q("""
SELECT CustomerKey, CASE WHEN rn <= (SELECT CAST(floor(count(*) * 4 / 5) AS BIGINT) FROM customer_revenue)
                         THEN 'train' ELSE 'test' END AS split
FROM (SELECT CustomerKey,
             row_number() OVER (ORDER BY md5('42:' || CAST(CustomerKey AS VARCHAR)), CustomerKey) AS rn
      FROM customer_revenue)""")
ROC_AUC_FIXED_SCORE_SQL = _q("""
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
            FROM stand_in GROUP BY score))""")
WEIGHTED_PRECISION_RECALL_FIXED_SCORE_SQL = _q("""
SELECT (tn + fp) / n * (CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END)
         + (tp + fn) / n * (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) AS weighted_precision,
       (tn + fp) / n * (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END)
         + (tp + fn) / n * (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END) AS weighted_recall
FROM (SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS fn,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS tn,
             CAST(count(*) AS DOUBLE) AS n
      FROM stand_in)""")
CONFUSION_MATRIX_FIXED_SCORE_SQL = _q("""
SELECT l.label, p.prediction, count(s.label) AS lines
FROM (VALUES (0), (1)) l(label) CROSS JOIN (VALUES (0), (1)) p(prediction)
LEFT JOIN stand_in s ON s.label = l.label AND s.prediction = p.prediction
GROUP BY 1, 2""")

RAW_TABLES = ("internet_sales", "product_dim", "subcategory_dim", "category_dim", "customer_dim",
              "geography_dim", "date_dim")
DIMENSION_KEYS = {"product_dim": "ProductKey", "subcategory_dim": "ProductSubcategoryKey",
                  "category_dim": "ProductCategoryKey", "customer_dim": "CustomerKey",
                  "geography_dim": "GeographyKey", "date_dim": "DateKey"}


def _null_counts(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count "
            f"FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) "
            f"INTO NAME column_name VALUE null_count)")


COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(_null_counts(t) for t in RAW_TABLES)

RAW_DATA_QUALITY_SQL = "\nUNION ALL\n".join(
    [f"SELECT table_name, 'null_cells' AS \"check\", CAST(sum(null_count) AS BIGINT) AS count "
     f"FROM ({_null_counts(t)}) GROUP BY table_name" for t in RAW_TABLES]
    + [f"SELECT '{t}', 'duplicate_rows', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
       for t in RAW_TABLES]
    + [f"SELECT 'internet_sales', 'orphan_{edge}', CAST(count(*) AS BIGINT) FROM internet_sales s "
       f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dkey} = s.{fkey})"
       for edge, fkey, dim, dkey in (("product", "ProductKey", "product_dim", "ProductKey"),
                                     ("customer", "CustomerKey", "customer_dim", "CustomerKey"),
                                     ("date", "OrderDateKey", "date_dim", "DateKey"))])

DIMENSION_KEY_REPEATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(sum(n) AS BIGINT) AS rows,
       count(*) FILTER (WHERE {k} IS NOT NULL) AS distinct_keys,
       count(*) FILTER (WHERE {k} IS NOT NULL AND n >= 2) AS repeated_keys,
       count(*) FILTER (WHERE {k} IS NOT NULL AND variants >= 2) AS conflicting_keys,
       CAST(coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0) AS BIGINT) AS null_keys
FROM (SELECT {k}, sum(c) AS n, count(*) AS variants
      FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY {k})"""
    for t, k in DIMENSION_KEYS.items())

CLEAN_ORPHAN_COUNTS_SQL = _q("""
SELECT 'product' AS edge, count(*) FILTER (WHERE missing_product) AS orphan_lines,
       CAST(coalesce(sum(SalesAmount) FILTER (WHERE missing_product), 0) AS DECIMAL(29,4)) AS orphan_sales
FROM orphan_flags
UNION ALL SELECT 'customer', count(*) FILTER (WHERE missing_customer),
       CAST(coalesce(sum(SalesAmount) FILTER (WHERE missing_customer), 0) AS DECIMAL(29,4)) FROM orphan_flags
UNION ALL SELECT 'date', count(*) FILTER (WHERE missing_date),
       CAST(coalesce(sum(SalesAmount) FILTER (WHERE missing_date), 0) AS DECIMAL(29,4)) FROM orphan_flags""")
ORPHAN_SALES_QUARANTINE_SQL = _q(
    "SELECT * FROM orphan_flags WHERE missing_product OR missing_customer OR missing_date")

LATEST_LINE_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber
                               ORDER BY RevisionNumber DESC) AS rn
  FROM internet_sales) WHERE rn = 1"""
RESENT_FACT_LINES_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, count(*) AS copies, max(SalesAmount) AS SalesAmount
FROM internet_sales GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
LINE_REVISION_CHANGES_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, count(*) AS revisions,
       arg_min(q, RevisionNumber) AS first_quantity, arg_min(a, RevisionNumber) AS first_amount,
       arg_max(q, RevisionNumber) AS last_quantity, arg_max(a, RevisionNumber) AS last_amount,
       CAST(arg_max(a, RevisionNumber) - arg_min(a, RevisionNumber) AS DECIMAL(20,4)) AS amount_change
FROM (SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, max(OrderQuantity) AS q,
             max(SalesAmount) AS a
      FROM internet_sales GROUP BY 1, 2, 3)
GROUP BY 1, 2 HAVING count(*) >= 2"""

CATEGORICAL_COLUMNS = ("EnglishProductSubcategoryName", "EnglishProductCategoryName", "City", "StateProvinceName",
                       "CountryRegionCode", "Gender", "EnglishEducation", "EnglishOccupation", "MaritalStatus")
_VALUE_COUNTS = "\n  UNION ALL\n  ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS lines FROM wide GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS)
CATEGORY_INDEXES_SQL = _q(f""", value_counts AS (
  {_VALUE_COUNTS}
)
SELECT column_name, value, lines,
       CAST(CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY lines DESC, value) - 1
            END AS INTEGER) AS idx
FROM value_counts""")
ONE_HOT_CATEGORIES_SQL = _q(f""", value_counts AS (
  {_VALUE_COUNTS}
), indexed AS (
  SELECT column_name, value,
         CAST(CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                   ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY lines DESC, value) - 1
              END AS INTEGER) AS idx,
         CAST(count(value) OVER (PARTITION BY column_name) AS INTEGER) AS width
  FROM value_counts)
SELECT column_name, value, idx, width, CASE WHEN idx < width THEN idx END AS slot FROM indexed""")

SALES_REPORT_SQL = _q("""
SELECT SalesOrderNumber, OrderDate, CustomerKey, ProductKey, EnglishProductName, EnglishProductCategoryName,
       EnglishCountryRegionName, SalesAmount
FROM wide""")
CSV_LANDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"CAST(0 AS BIGINT) AS rows_rejected, true AS identical FROM {t}" for t in RAW_TABLES)
REGION_MONTH_SALES_SQL = _q("""
SELECT Region, CAST(date_trunc('month', OrderDate) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM regional GROUP BY 1, 2""")

CUSTOMER_REVENUE_BY_MONTH_SQL = """
SELECT coalesce(CustomerKey, 0) AS CustomerKey, CAST(date_trunc('month', OrderDate) AS DATE) AS order_month,
       count(*) AS lines, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS revenue
FROM internet_sales GROUP BY 1, 2"""
HIGH_VALUE_SHARE_BY_REGION_SQL = _q("""
, customer_region AS (
  SELECT CustomerKey,
         CASE EnglishCountryRegionName
           WHEN 'United Kingdom' THEN 'Europe' WHEN 'France' THEN 'Europe' WHEN 'Germany' THEN 'Europe'
           WHEN 'United States' THEN 'Americas' WHEN 'Canada' THEN 'Americas'
           WHEN 'Australia' THEN 'Oceania' END AS Region
  FROM one_customer)
SELECT r.Region, count(*) AS customers, count(*) FILTER (WHERE l.label = 1) AS high_value_customers,
       CAST(count(*) FILTER (WHERE l.label = 1) AS DOUBLE) / count(*) AS high_value_share
FROM labels l LEFT JOIN customer_region r ON l.CustomerKey = r.CustomerKey
GROUP BY r.Region""")

CUSTOMER_RETENTION_SQL = """
WITH lines AS (
  SELECT CustomerKey, SalesAmount, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
         CAST(date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerKey)) AS DATE) AS cohort_month
  FROM internet_sales), cohorts AS (
  SELECT cohort_month, count(DISTINCT CustomerKey) AS cohort_customers FROM lines GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT CustomerKey) AS active_customers,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM lines JOIN cohorts USING (cohort_month) GROUP BY 1, 2"""
SALES_RESTATEMENT_SQL = """
WITH ranked AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS order_month, SalesAmount,
         row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber, RevisionNumber) AS copy,
         RevisionNumber = max(RevisionNumber) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS latest
  FROM internet_sales)
SELECT order_month, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS reported_amount,
       CAST(coalesce(sum(SalesAmount) FILTER (copy > 1), 0) AS DECIMAL(29,4)) AS resent_amount,
       CAST(coalesce(sum(SalesAmount) FILTER (copy = 1 AND NOT latest), 0) AS DECIMAL(29,4)) AS superseded_amount,
       CAST(coalesce(sum(SalesAmount) FILTER (copy = 1 AND latest), 0) AS DECIMAL(29,4)) AS corrected_amount
FROM ranked GROUP BY 1"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL}), held AS (
  SELECT DISTINCT s.SalesOrderNumber AS o, p.EnglishProductName AS name
  FROM internet_sales s JOIN clean p USING (ProductKey) WHERE p.EnglishProductName IS NOT NULL), orders AS (
  SELECT name, count(*) AS n FROM held GROUP BY 1), pairs AS (
  SELECT a.name AS product_a, b.name AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.o = b.o AND a.name < b.name GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT o) FROM held)
       / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN orders x ON x.name = product_a JOIN orders y ON y.name = product_b"""

SALES_AS_KNOWN_SQL = """
WITH known AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, min(LoadedAt) AS known
  FROM sales_loads GROUP BY ALL),
versions AS (
  SELECT DISTINCT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, OrderDate, SalesAmount, known
  FROM internet_sales JOIN known USING (SalesOrderNumber, SalesOrderLineNumber, RevisionNumber)),
months AS (SELECT DISTINCT CAST(date_trunc('month', LoadedAt) AS DATE) AS known_month FROM sales_loads)
SELECT known_month, CAST(date_trunc('month', OrderDate) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS SalesAmount
FROM (SELECT *, row_number() OVER (PARTITION BY known_month, SalesOrderNumber, SalesOrderLineNumber
                                   ORDER BY RevisionNumber DESC) AS place
      FROM months JOIN versions ON known < known_month + INTERVAL 1 MONTH)
WHERE place = 1 GROUP BY 1, 2"""

VALID_PRODUCT_VERSION_SQL = _q("""
SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, s.ProductKey, OrderDate, SalesAmount,
       v.ProductKey AS valid_product_key, v.ListPrice, v.StandardCost
FROM (SELECT row_number() OVER () AS n, * FROM internet_sales) s
LEFT JOIN clean_products own ON own.ProductKey = s.ProductKey
LEFT JOIN clean_products v ON v.ProductAlternateKey = own.ProductAlternateKey AND v.StartDate <= s.OrderDate
                          AND (v.EndDate IS NULL OR s.OrderDate < v.EndDate)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.ProductKey = s.ProductKey DESC NULLS LAST,
                           v.StartDate DESC NULLS LAST, v.ProductKey DESC) = 1""")
