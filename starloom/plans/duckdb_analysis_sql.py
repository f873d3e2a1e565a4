"""SQL for DuckDB that restates the customer, basket, delivery, margin and quality analyses.

Like ``duckdb_sql``, each constant is one self-contained statement over the six
raw extracts, written for clarity: it pairs and sorts lines one by one.
"""

from __future__ import annotations

from starloom.plans.duckdb_sql import _star, _with
from starloom.schemas import STAGED_SCHEMAS, WAREHOUSE_SCHEMAS

_BARE = "upper(regexp_replace({c}, '[^A-Za-z0-9]', '', 'g'))"
_COUNTRY = """CASE WHEN lower(trim(CNTRY, ' ')) IN ('us', 'usa', 'united states') THEN 'United States'
              WHEN lower(trim(CNTRY, ' ')) = 'uk' THEN 'United Kingdom' WHEN lower(trim(CNTRY, ' ')) = 'de' THEN 'Germany'
              WHEN trim(CNTRY, ' ') = '' THEN NULL ELSE trim(CNTRY, ' ') END"""
_GENDER = """CASE WHEN lower(trim(GEN)) IN ('m', 'male') THEN 'M' WHEN lower(trim(GEN)) IN ('f', 'female') THEN 'F' END"""

_CUSTOMER_MASTER_CTE = f"""
latest AS (
  SELECT *, {_BARE.format(c="cst_key")} AS k FROM st_cust WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
    cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) = 1),
people AS (
  SELECT CASE WHEN b LIKE 'NASA%' THEN b[5:] WHEN b LIKE 'NAS%' THEN b[4:] ELSE b END AS k,
         list(DISTINCT {_GENDER}) FILTER ({_GENDER} IS NOT NULL) AS genders,
         list(DISTINCT BDATE) FILTER (BDATE IS NOT NULL) AS births
  FROM (SELECT *, {_BARE.format(c="CID")} AS b FROM st_demo) GROUP BY 1),
places AS (
  SELECT {_BARE.format(c="CID")} AS k, list(DISTINCT {_COUNTRY}) FILTER ({_COUNTRY} IS NOT NULL) AS countries FROM st_loc GROUP BY 1),
master AS (
  SELECT cst_id AS customer_id, cst_key AS customer_key, cst_firstname AS first_name, cst_lastname AS last_name,
         CASE WHEN cst_gndr IN ('M', 'F') THEN cst_gndr WHEN len(genders) = 1 THEN genders[1] END AS gender,
         cst_marital_status AS marital_status, CASE WHEN len(births) = 1 THEN births[1] END AS birth_date,
         CASE WHEN len(countries) = 1 THEN countries[1] END AS country, cst_create_date AS create_date,
         list_filter([CASE WHEN coalesce(cst_gndr NOT IN ('M', 'F'), true) AND len(genders) > 1 THEN 'gender' END,
                      CASE WHEN len(births) > 1 THEN 'birth_date' END,
                      CASE WHEN len(countries) > 1 THEN 'country' END], lambda x: x IS NOT NULL) AS conflicts
  FROM latest LEFT JOIN people ON latest.k = people.k AND latest.k <> '' LEFT JOIN places ON latest.k = places.k AND latest.k <> '')"""

CUSTOMER_MASTER_SQL = _with(_CUSTOMER_MASTER_CTE) + "SELECT * FROM master"

CUSTOMER_HISTORY_SQL = _with() + """,
composed AS (
  SELECT cst_id, nfc_normalize(cst_key) AS customer_key, nfc_normalize(cst_firstname) AS first_name,
         nfc_normalize(cst_lastname) AS last_name, nfc_normalize(cst_gndr) AS gender,
         nfc_normalize(cst_marital_status) AS marital_status, cst_create_date AS valid_from
  FROM st_cust WHERE cst_id IS NOT NULL),
daily AS (
  SELECT *, row(customer_key, first_name, last_name, gender, marital_status) AS state FROM composed
  QUALIFY row_number() OVER (PARTITION BY cst_id, valid_from ORDER BY customer_key DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, marital_status DESC NULLS LAST, gender DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)
  QUALIFY lag(state) OVER w IS DISTINCT FROM state OR row_number() OVER w = 1)
SELECT cst_id AS customer_id, customer_key, first_name, last_name, gender, marital_status, valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY cst_id) AS is_current
FROM starts WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _star() + """,
b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM b) / (a.orders::DOUBLE * c.orders) AS lift
FROM p JOIN n a ON a.product_key = product_a JOIN n c ON c.product_key = product_b"""

DELIVERY_PERFORMANCE_SQL = _star() + """,
l AS (SELECT *, coalesce(ship_date >= order_date AND due_date IS NOT NULL, false) AS measured, ship_date - order_date AS days
      FROM fact_sales WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS order_lines,
       count(*) FILTER (measured) AS measured_lines, count(*) FILTER (measured AND ship_date > due_date) AS late_lines,
       count(*) FILTER (measured AND ship_date > due_date) / nullif(count(*) FILTER (measured), 0) AS late_share,
       avg(days) FILTER (measured) AS average_days, median(days) FILTER (measured) AS median_days
FROM l GROUP BY 1, 2 ORDER BY 1, 2"""

CUSTOMER_RETENTION_SQL = _star() + """,
l AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, CAST(sales_amount AS DECIMAL(18,2)) AS amount,
             CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
      FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT cohort_month, count(DISTINCT customer_id) AS customers FROM l GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, any_value(customers) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(customers) AS retention,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_sales
FROM l JOIN c USING (cohort_month) GROUP BY 1, 2"""

CUSTOMER_VALUE_SCORES_SQL = _star() + """,
c AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_number) AS order_count,
             CAST(coalesce(sum(CAST(sales_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_sales
      FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score
FROM c"""

SALES_WIDE_TABLE_SQL = _star(tokens=2) + f""",
{_CUSTOMER_MASTER_CTE},
l AS (SELECT row_number() OVER () AS line_id, * FROM fact_sales)
SELECT l.* EXCLUDE line_id, m.first_name || ' ' || m.last_name AS customer_name, m.gender, m.marital_status, m.birth_date, m.country,
       p.product_id, p.product_name, p.product_line, p.category, p.subcategory
FROM l LEFT JOIN master m ON m.customer_id = l.customer_id LEFT JOIN dim_products p ON p.product_key = l.product_key
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY coalesce(p.start_date <= l.order_date, false) DESC,
                           p.start_date DESC NULLS LAST, p.product_id DESC) = 1"""

SALES_CUBE_SQL = _star(tokens=2) + f""",
{_CUSTOMER_MASTER_CTE},
l AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, m.country, p.category, order_number, f.customer_id, CAST(sales_amount AS DECIMAL(18,2)) AS amount
  FROM fact_sales f LEFT JOIN master m ON m.customer_id = f.customer_id
  LEFT JOIN (SELECT DISTINCT product_key, category FROM dim_products) p ON p.product_key = f.product_key)
SELECT grouping(year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       year, country, category, count(*) AS order_lines, count(DISTINCT order_number) AS distinct_orders,
       count(DISTINCT customer_id) AS distinct_customers, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_sales
FROM l GROUP BY CUBE (year, country, category) HAVING count(*) > 0"""

GROSS_MARGIN_BY_CATEGORY_SQL = _star(tokens=2) + """,
l AS (SELECT row_number() OVER () AS line_id, * FROM fact_sales),
c AS (
  SELECT l.*, p.category, p.subcategory, CAST(r.prd_cost AS DECIMAL(18,2)) AS unit_cost, CAST(sales_amount AS DECIMAL(18,2)) AS amount
  FROM l JOIN dim_products p ON l.product_key = p.product_key JOIN crm_prd_info r ON r.prd_id = p.product_id
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY coalesce(p.start_date <= l.order_date, false) DESC,
                             p.start_date DESC NULLS LAST, p.product_id DESC) = 1),
s AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, category, subcategory,
         count(amount * quantity * unit_cost) AS costed_lines, count(*) - count(amount * quantity * unit_cost) AS uncosted_lines,
         coalesce(sum(amount) FILTER (quantity * unit_cost IS NOT NULL), 0) AS sales,
         coalesce(sum(quantity * unit_cost) FILTER (amount IS NOT NULL), 0) AS cost,
         coalesce(sum(amount) FILTER (quantity * unit_cost IS NULL), 0) AS uncosted_sales
  FROM c GROUP BY 1, 2, 3)
SELECT year, category, subcategory, costed_lines, uncosted_lines, CAST(sales AS DOUBLE) AS sales, CAST(cost AS DOUBLE) AS cost,
       CAST(sales - cost AS DOUBLE) AS margin, CAST(sales - cost AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS margin_rate,
       CAST(uncosted_sales AS DOUBLE) AS uncosted_sales
FROM s"""

SALES_QUARANTINE_SQL = _star() + """,
n AS (
  SELECT *, row_number() OVER (PARTITION BY order_number, product_key, customer_id, order_date, ship_date, due_date,
                               sales_amount, quantity, unit_price) > 1 AS again
  FROM fact_sales),
r AS (
  SELECT * EXCLUDE again, list_filter([
    CASE WHEN again THEN 'repeated' END,
    CASE WHEN order_date IS NULL THEN 'order_date' END,
    CASE WHEN customer_id IS NULL OR NOT EXISTS (FROM st_cust WHERE cst_id = customer_id) THEN 'customer' END,
    CASE WHEN product_key IS NULL OR NOT EXISTS (FROM st_prd WHERE prd_key = product_key) THEN 'product' END,
    CASE WHEN coalesce(abs(sales_amount - quantity * unit_price) > 0.005, true) THEN 'amount' END,
    CASE WHEN ship_date < order_date THEN 'shipped_early' END], lambda x: x IS NOT NULL) AS reasons
  FROM n)
SELECT * FROM r WHERE len(reasons) > 0"""


def _column_profile(table: str, source: str, column: str, kind: str) -> str:
    number = kind in ("bigint", "double")
    low, high = f"min({column})", f"max({column})"
    typed = lambda c, wanted, sql_type: f"CAST({c} AS {sql_type})" if wanted else f"CAST(NULL AS {sql_type})"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       {typed(low, number, "DOUBLE")} AS min_number, {typed(high, number, "DOUBLE")} AS max_number,
       {typed(low, not number, "VARCHAR")} AS min_text, {typed(high, not number, "VARCHAR")} AS max_text
FROM {source}"""


# Each loaded table under the name of its common table expression.
_LOADED = {
    "crm_customer_info": "st_cust",
    "crm_product_info": "st_prd",
    "crm_sales_details": "st_sales",
    "erp_customer_demographics": "st_demo",
    "erp_customer_location": "st_loc",
    "erp_product_categories": "st_cat",
    **{name: name for name in WAREHOUSE_SCHEMAS},
}

WAREHOUSE_PROFILE_SQL = _star() + "\nUNION ALL".join(
    _column_profile(table, source, f.name, f.dataType.simpleString())
    for table, source in _LOADED.items()
    for f in {**STAGED_SCHEMAS, **WAREHOUSE_SCHEMAS}[table].fields
)

WAREHOUSE_FROM_DATABASES_SQL = _star() + "\nUNION ALL".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       CAST({" + ".join(f"count(*) - count({f.name})" for f in schema.fields)} AS BIGINT) AS null_cells
FROM {name}"""
    for name, schema in WAREHOUSE_SCHEMAS.items()
)
