"""The reports of ``extract_reports`` restated as plain SQL for DuckDB.

Each constant is one self-contained statement over the six raw extracts,
registered as views under their own names (``crm_cust_info``, ...).  They are
an independent statement of what each report returns: the tests run them in
DuckDB and compare with the Spark results.  They are written for clarity,
not speed, and join line by line where the Spark plans pre-aggregate.
"""

from __future__ import annotations

# Text values read as "missing" (same list as functions.tokens.NULL_TOKENS).
_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strict(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"ELSE error('invalid yyyy-MM-dd value') END"
    )


def _guard(d: str) -> str:
    return f"CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END"


def _lenient_iso(c: str) -> str:
    d = (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )
    return _guard(d)


def _compact(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    d = f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"
    return _guard(d)


# Staged tables, as common table expressions.
STAGED_CTES = f"""
st_cust AS (
  SELECT cst_id,
         {_tok('cst_key')} AS cst_key,
         trim({_tok('cst_firstname')}, ' ') AS cst_firstname,
         trim({_tok('cst_lastname')}, ' ') AS cst_lastname,
         {_tok('cst_marital_status')} AS cst_marital_status,
         {_tok('cst_gndr')} AS cst_gndr,
         {_strict(_tok('cst_create_date'))} AS cst_create_date
  FROM crm_cust_info),
st_prd AS (
  SELECT prd_id,
         {_tok('prd_key')} AS prd_key,
         {_tok('prd_nm')} AS prd_nm,
         coalesce(prd_cost, 0.0) AS prd_cost,
         {_tok('prd_line')} AS prd_line,
         {_strict(_tok('prd_start_dt'))} AS prd_start_dt,
         {_strict(_tok('prd_end_dt'))} AS prd_end_dt
  FROM crm_prd_info),
st_sales AS (
  SELECT {_tok('sls_ord_num')} AS sls_ord_num,
         {_tok('sls_prd_key')} AS sls_prd_key,
         sls_cust_id,
         {_compact('sls_order_dt')} AS sls_order_dt,
         {_compact('sls_ship_dt')} AS sls_ship_dt,
         {_compact('sls_due_dt')} AS sls_due_dt,
         sls_sales, sls_quantity, sls_price
  FROM crm_sales_details),
st_demo AS (
  SELECT {_tok('CID')} AS CID,
         {_lenient_iso(_tok('BDATE'))} AS BDATE,
         CASE WHEN GEN = 'Male' THEN 'M' WHEN GEN = 'Female' THEN 'F' ELSE {_tok('GEN')} END AS GEN
  FROM erp_cust_az12),
st_loc AS (
  SELECT replace({_tok('CID')}, '-', '') AS CID, {_tok('CNTRY')} AS CNTRY
  FROM erp_loc_a101),
st_cat AS (
  SELECT {_tok('ID')} AS ID, {_tok('CAT')} AS CAT, {_tok('SUBCAT')} AS SUBCAT,
         CASE WHEN MAINTENANCE = 'Yes' THEN 'true' WHEN MAINTENANCE = 'No' THEN 'false'
              ELSE {_tok('MAINTENANCE')} END AS MAINTENANCE
  FROM erp_px_cat_g1v2)"""


def _dim_customers_cte(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return f"""
dim_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_key, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_gndr AS gender, c.cst_marital_status AS marital_status,
         d.BDATE AS birth_date, l.CNTRY AS country, c.cst_create_date AS create_date
  FROM st_cust c
  LEFT JOIN (SELECT replace(CID, 'NASA', '') AS k, BDATE FROM st_demo) d ON c.cst_key {eq} d.k
  LEFT JOIN (SELECT replace(CID, '-', '') AS k, CNTRY FROM st_loc) l ON c.cst_key {eq} l.k)"""


def _dim_products_cte(tokens: int) -> str:
    key = "split_part(p.prd_key, '-', 1)" if tokens == 1 else "array_to_string(string_split(p.prd_key, '-')[1:2], '_')"
    return f"""
dim_products AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name,
         p.prd_cost AS product_cost, p.prd_line AS product_line, c.CAT AS category,
         c.SUBCAT AS subcategory, c.MAINTENANCE AS maintenance_required,
         p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM st_prd p LEFT JOIN st_cat c ON {key} = c.ID)"""


FACT_CTE = """
fact_sales AS (
  SELECT sls_ord_num AS order_number, sls_prd_key AS product_key, sls_cust_id AS customer_id,
         sls_order_dt AS order_date, sls_ship_dt AS ship_date, sls_due_dt AS due_date,
         sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS unit_price
  FROM st_sales)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join([STAGED_CTES, *ctes]) + "\n"


def _star(null_safe: bool = False, tokens: int = 1) -> str:
    return _with(_dim_customers_cte(null_safe), _dim_products_cte(tokens), FACT_CTE)


EXTRACT_INGEST_SQL = f"""
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, CAST(coalesce(sum(
  coalesce((cst_key IN ({_TOKENS}))::INT, 0) + coalesce((cst_firstname IN ({_TOKENS}))::INT, 0)
  + coalesce((cst_lastname IN ({_TOKENS}))::INT, 0) + coalesce((cst_marital_status IN ({_TOKENS}))::INT, 0)
  + coalesce((cst_gndr IN ({_TOKENS}))::INT, 0) + coalesce((cst_create_date IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT) AS token_nulls
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info', count(*), CAST(coalesce(sum(
  coalesce((prd_key IN ({_TOKENS}))::INT, 0) + coalesce((prd_nm IN ({_TOKENS}))::INT, 0)
  + coalesce((prd_line IN ({_TOKENS}))::INT, 0) + coalesce((prd_start_dt IN ({_TOKENS}))::INT, 0)
  + coalesce((prd_end_dt IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT)
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details', count(*), CAST(coalesce(sum(
  coalesce((sls_ord_num IN ({_TOKENS}))::INT, 0) + coalesce((sls_prd_key IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT)
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12', count(*), CAST(coalesce(sum(
  coalesce((CID IN ({_TOKENS}))::INT, 0) + coalesce((BDATE IN ({_TOKENS}))::INT, 0)
  + coalesce((GEN IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT)
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', count(*), CAST(coalesce(sum(
  coalesce((CID IN ({_TOKENS}))::INT, 0) + coalesce((CNTRY IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT)
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2', count(*), CAST(coalesce(sum(
  coalesce((ID IN ({_TOKENS}))::INT, 0) + coalesce((CAT IN ({_TOKENS}))::INT, 0)
  + coalesce((SUBCAT IN ({_TOKENS}))::INT, 0) + coalesce((MAINTENANCE IN ({_TOKENS}))::INT, 0)), 0) AS BIGINT)
FROM erp_px_cat_g1v2
"""

STAGE_CRM_CUSTOMERS_SQL = _with() + "SELECT * FROM st_cust"
STAGE_CRM_PRODUCTS_SQL = _with() + "SELECT * FROM st_prd"
STAGE_CRM_SALES_SQL = _with() + "SELECT * FROM st_sales"
STAGE_ERP_DEMOGRAPHICS_SQL = _with() + "SELECT * FROM st_demo"
STAGE_ERP_LOCATIONS_SQL = _with() + "SELECT * FROM st_loc"
STAGE_ERP_CATEGORIES_SQL = _with() + "SELECT * FROM st_cat"

DIM_CUSTOMERS_SQL = _star() + "SELECT * FROM dim_customers"
DIM_CUSTOMERS_NULL_SAFE_SQL = _star(null_safe=True) + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = _star() + "SELECT * FROM dim_products"
DIM_PRODUCTS_TWO_TOKEN_SQL = _star(tokens=2) + "SELECT * FROM dim_products"
FACT_SALES_SQL = _star() + "SELECT * FROM fact_sales"

_BY_CUSTOMER = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country,
       CAST(count(s.order_number) AS BIGINT) AS order_count,
       CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM fact_sales s JOIN dim_customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name || ' ' || c.last_name, c.country"""

SALES_BY_CUSTOMER_SQL = _star() + _BY_CUSTOMER + "\nORDER BY total_sales DESC NULLS FIRST, customer_id"

SALES_BY_CUSTOMER_FALLBACK_SQL = _star() + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country,
       CAST(count(s.order_number) AS BIGINT) AS order_count,
       CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM fact_sales s JOIN dim_customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.country
ORDER BY total_sales DESC NULLS FIRST, customer_id"""

_BY_PRODUCT = """
SELECT p.product_id, p.product_name, p.category, p.subcategory,
       CAST(count(s.order_number) AS BIGINT) AS order_count,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM fact_sales s JOIN dim_products p ON s.product_key = p.product_key
GROUP BY p.product_id, p.product_name, p.category, p.subcategory"""

SALES_BY_PRODUCT_SQL = _star() + _BY_PRODUCT + "\nORDER BY total_sales DESC NULLS FIRST, product_id"
SALES_BY_PRODUCT_TWO_TOKEN_SQL = _star(tokens=2) + _BY_PRODUCT + "\nORDER BY total_sales DESC NULLS FIRST, product_id"

_BY_DATE = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(order_number) AS BIGINT) AS order_count,
       CAST(sum(CAST(sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM fact_sales GROUP BY 1, 2"""

SALES_BY_DATE_SQL = _star() + _BY_DATE + "\nORDER BY year NULLS LAST, month NULLS LAST"

KPI_SUMMARY_SQL = _star() + """,
k AS (
  SELECT coalesce(CAST(sum(CAST(sales_amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_sales,
         CAST(count(*) AS BIGINT) AS total_orders
  FROM fact_sales)
SELECT k.total_sales, k.total_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_customers) AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_products) AS total_products,
       CASE WHEN k.total_orders > 0 THEN k.total_sales / k.total_orders ELSE 0.0 END AS avg_order_value
FROM k"""

KPI_LABELS_SQL = f"""
WITH kpi AS ({KPI_SUMMARY_SQL})
SELECT '$' || format('{{:,.2f}}', total_sales) AS total_sales_label,
       format('{{:,}}', total_orders) AS total_orders_label,
       format('{{:,}}', total_customers) AS total_customers_label,
       format('{{:,}}', total_products) AS total_products_label,
       '$' || format('{{:,.2f}}', avg_order_value) AS avg_order_value_label
FROM kpi"""

TOP_CUSTOMERS_SQL = _star() + _BY_CUSTOMER + """
ORDER BY total_sales DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST, country NULLS LAST
LIMIT 10"""

TOP_PRODUCTS_SQL = _star() + _BY_PRODUCT + "\nORDER BY total_sales DESC NULLS LAST, product_id LIMIT 10"
TOP_PRODUCTS_TWO_TOKEN_SQL = _star(tokens=2) + _BY_PRODUCT + "\nORDER BY total_sales DESC NULLS LAST, product_id LIMIT 10"

MONTHLY_TREND_SQL = _star() + f""", by_date AS ({_BY_DATE})
SELECT year, month, make_date(year, month, 1) AS date, order_count, total_sales
FROM by_date WHERE year IS NOT NULL ORDER BY date"""


def _by_category(tokens: int) -> str:
    return _star(tokens=tokens) + f""", by_product AS ({_BY_PRODUCT}),
per_cat AS (
  SELECT category, coalesce(sum(CAST(total_sales AS DECIMAL(38,2))), 0) AS amount
  FROM by_product WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(amount AS DOUBLE) AS total_sales,
       CASE WHEN (SELECT CAST(sum(amount) AS DOUBLE) FROM per_cat) = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM per_cat) END AS share
FROM per_cat ORDER BY category"""


SALES_BY_CATEGORY_SQL = _by_category(1)
SALES_BY_CATEGORY_TWO_TOKEN_SQL = _by_category(2)


def _products_by_category(tokens: int) -> str:
    return _star(tokens=tokens) + """
SELECT category, subcategory, CAST(count(*) AS BIGINT) AS product_count
FROM dim_products WHERE category IS NOT NULL AND subcategory IS NOT NULL
GROUP BY category, subcategory ORDER BY category, subcategory"""


PRODUCTS_BY_CATEGORY_SQL = _products_by_category(1)
PRODUCTS_BY_CATEGORY_TWO_TOKEN_SQL = _products_by_category(2)


def _distribution(column: str, share: bool) -> str:
    share_col = (
        ", CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share" if share else ""
    )
    return _star() + f"""
SELECT {column}, CAST(count(*) AS BIGINT) AS customer_count{share_col}
FROM dim_customers WHERE {column} IS NOT NULL
GROUP BY {column} ORDER BY customer_count DESC, {column}"""


GENDER_DISTRIBUTION_SQL = _distribution("gender", True)
MARITAL_DISTRIBUTION_SQL = _distribution("marital_status", True)
COUNTRY_DISTRIBUTION_SQL = _distribution("country", False)


def _repeated(table: str, cte: str, key_column: str, key_expr: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key_column}' AS key_column, k AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT CAST({key_expr} AS VARCHAR) AS k, {cols}, count(*) AS copies
      FROM {cte} WHERE {key_expr} IS NOT NULL GROUP BY ALL) g
GROUP BY k HAVING sum(copies) > 1"""


DUPLICATE_KEY_REPORT_SQL = _with() + "\nUNION ALL\n".join(
    [
        _repeated("crm_customer_info", "st_cust", "cst_id", "cst_id",
                  "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"),
        _repeated("crm_product_info", "st_prd", "prd_id", "prd_id",
                  "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt"),
        _repeated("erp_customer_demographics", "st_demo", "CID", "CID", "CID, BDATE, GEN"),
        _repeated("erp_customer_location", "st_loc", "CID", "replace(CID, '-', '')", "CID, CNTRY"),
        _repeated("erp_product_categories", "st_cat", "ID", "ID", "ID, CAT, SUBCAT, MAINTENANCE"),
    ]
)

UNMATCHED_KEY_REPORT_SQL = _star() + """
SELECT 'customers_to_demographics' AS join_name, CAST(count(*) AS BIGINT) AS left_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM st_demo d WHERE replace(d.CID, 'NASA', '') = c.cst_key)) AS BIGINT) AS unmatched_rows,
       CAST(NULL AS DOUBLE) AS unmatched_amount
FROM st_cust c
UNION ALL
SELECT 'customers_to_locations', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM st_loc l WHERE replace(l.CID, '-', '') = c.cst_key)), NULL
FROM st_cust c
UNION ALL
SELECT 'products_to_categories_one_token', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM st_cat k WHERE k.ID = split_part(p.prd_key, '-', 1))), NULL
FROM st_prd p
UNION ALL
SELECT 'products_to_categories_two_token', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM st_cat k
                        WHERE k.ID = array_to_string(string_split(p.prd_key, '-')[1:2], '_'))), NULL
FROM st_prd p
UNION ALL
SELECT 'sales_to_customers', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.customer_id)),
       coalesce(CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) FILTER (
         WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.customer_id)) AS DOUBLE), 0.0)
FROM fact_sales s
UNION ALL
SELECT 'sales_to_products', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = s.product_key)),
       coalesce(CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) FILTER (
         WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = s.product_key)) AS DOUBLE), 0.0)
FROM fact_sales s"""

SALES_FANOUT_REPORT_SQL = _star() + """,
v AS (SELECT product_key, count(*) AS versions FROM dim_products GROUP BY product_key HAVING count(*) > 1)
SELECT s.product_key, CAST(v.versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS sales_lines,
       coalesce(CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS sales_amount,
       coalesce(CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) * v.versions AS DOUBLE), 0.0) AS credited_amount
FROM fact_sales s JOIN v ON s.product_key = v.product_key
GROUP BY s.product_key, v.versions"""

WAREHOUSE_RECONCILIATION_SQL = _star() + f""",
by_date AS ({_BY_DATE}),
by_customer AS ({_BY_CUSTOMER}),
t AS (
  SELECT (SELECT count(*) FROM fact_sales) AS fact_rows,
         (SELECT coalesce(sum(CAST(sales_amount AS DECIMAL(18,2))), 0) FROM fact_sales) AS fact_total,
         (SELECT coalesce(sum(CAST(total_sales AS DECIMAL(38,2))), 0) FROM by_date) AS by_date_total,
         (SELECT coalesce(sum(CAST(total_sales AS DECIMAL(38,2))), 0) FROM by_customer) AS by_customer_total,
         (SELECT coalesce(sum(CAST(sales_amount AS DECIMAL(18,2))), 0) FROM fact_sales s
          WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.customer_id)) AS orphans)
SELECT CAST(fact_rows AS BIGINT) AS fact_rows, CAST(fact_total AS DOUBLE) AS fact_sales_total,
       CAST(by_date_total AS DOUBLE) AS by_date_total, CAST(by_customer_total AS DOUBLE) AS by_customer_total,
       CAST(orphans AS DOUBLE) AS orphan_customer_total,
       by_date_total = fact_total AS by_date_matches,
       by_customer_total + orphans = fact_total AS by_customer_matches
FROM t"""


def _parse_counts(column: str, before: bool) -> str:
    before_col = (
        f"CAST(count(*) FILTER (WHERE {_compact(column)} < {_compact('sls_order_dt')}) AS BIGINT)"
        if before
        else "CAST(NULL AS BIGINT)"
    )
    return f"""
SELECT '{column}' AS column_name,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS raw_nulls,
       CAST(count(*) FILTER (WHERE {column} = 0) AS BIGINT) AS zeros,
       CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {_compact(column)} IS NULL) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE {_compact(column)} IS NOT NULL) AS BIGINT) AS parsed,
       {before_col} AS before_order
FROM crm_sales_details"""


SALES_DATE_PARSE_REPORT_SQL = "\nUNION ALL\n".join(
    [_parse_counts("sls_order_dt", False), _parse_counts("sls_ship_dt", True), _parse_counts("sls_due_dt", True)]
)

PRODUCT_VERSION_END_DATES_SQL = _with() + """
SELECT prd_id AS product_id, prd_key AS product_key, prd_start_dt AS start_date, prd_end_dt AS end_date,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id)
            - INTERVAL 1 DAY AS DATE) AS rebuilt_end_date,
       coalesce(prd_end_dt < prd_start_dt, false) AS inverted
FROM st_prd"""

# Brute force: every line is compared with every version of its key.
SALES_BY_PRODUCT_VALID_VERSION_SQL = _star() + """,
v AS (
  SELECT product_id, product_key, start_date,
         CAST(lead(start_date) OVER (PARTITION BY product_key ORDER BY start_date NULLS FIRST, product_id)
              - INTERVAL 1 DAY AS DATE) AS rebuilt_end,
         row_number() OVER (PARTITION BY product_key ORDER BY start_date DESC, product_id DESC) AS recency
  FROM dim_products),
lines AS (SELECT row_number() OVER () AS line_id, * FROM fact_sales WHERE product_key IN (SELECT product_key FROM v)),
valid AS (
  SELECT l.line_id, v.product_id FROM lines l JOIN v ON l.product_key = v.product_key
  WHERE l.order_date >= v.start_date AND (v.rebuilt_end IS NULL OR l.order_date <= v.rebuilt_end)),
credited AS (
  SELECT l.*, coalesce(valid.product_id, latest.product_id) AS credited_id
  FROM lines l LEFT JOIN valid ON l.line_id = valid.line_id
  JOIN v latest ON latest.product_key = l.product_key AND latest.recency = 1)
SELECT p.product_id, p.product_name, p.category, p.subcategory,
       CAST(count(c.order_number) AS BIGINT) AS order_count,
       CAST(sum(c.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(c.sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM credited c JOIN dim_products p ON p.product_id = c.credited_id
GROUP BY p.product_id, p.product_name, p.category, p.subcategory
ORDER BY total_sales DESC NULLS FIRST, product_id"""

SALES_BY_PRODUCT_LINE_SQL = _star() + """,
lines AS (SELECT row_number() OVER () AS line_id, * FROM fact_sales),
credited AS (
  SELECT l.*, p.product_line
  FROM lines l JOIN dim_products p ON l.product_key = p.product_key
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY coalesce(p.start_date <= l.order_date, false) DESC,
                             p.start_date DESC NULLS LAST, p.product_id DESC) = 1)
SELECT product_line, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(order_number) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM credited GROUP BY 1, 2, 3"""

DISTINCT_ORDER_COUNT_SQL = _star() + """
SELECT CAST(count(*) AS BIGINT) AS order_lines, CAST(count(DISTINCT order_number) AS BIGINT) AS distinct_orders,
       CAST(count(*) FILTER (WHERE order_number IS NULL) AS BIGINT) AS null_order_numbers
FROM fact_sales"""

DISTINCT_ORDERS_BY_MONTH_SQL = _star() + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS order_lines, CAST(count(DISTINCT order_number) AS BIGINT) AS distinct_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM fact_sales GROUP BY 1, 2 ORDER BY year NULLS LAST, month NULLS LAST"""


# Row counts the writing jobs report.

_STAGE_CRM_COUNTS = """
SELECT 'crm_customer_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_product_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details"""

_STAGE_ERP_COUNTS = """
SELECT 'erp_customer_demographics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM erp_cust_az12
UNION ALL SELECT 'erp_customer_location', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_product_categories', count(*) FROM erp_px_cat_g1v2"""

_WAREHOUSE_COUNTS = """
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

STAGE_CRM_SQL = _STAGE_CRM_COUNTS
STAGE_ERP_SQL = _STAGE_ERP_COUNTS
BUILD_WAREHOUSE_SQL = _star() + _WAREHOUSE_COUNTS
LOAD_AUDIT_SQL = _star() + f"""
SELECT * FROM ({_STAGE_CRM_COUNTS})
UNION ALL SELECT * FROM ({_STAGE_ERP_COUNTS})
UNION ALL SELECT * FROM ({_WAREHOUSE_COUNTS})"""

PUBLISH_VIEWS_SQL = _star() + f""",
by_customer AS ({_BY_CUSTOMER}), by_product AS ({_BY_PRODUCT}), by_date AS ({_BY_DATE})
SELECT 'vw_sales_by_customer' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM by_customer
UNION ALL SELECT 'vw_sales_by_product', count(*) FROM by_product
UNION ALL SELECT 'vw_sales_by_date', count(*) FROM by_date"""

WAREHOUSE_DATABASE_EXPORT_SQL = _star() + """
SELECT table_name, row_count AS rows_written, row_count AS rows_read, true AS same FROM (""" + _WAREHOUSE_COUNTS + ")"

STREAM_KPI_TOTALS_SQL = _star() + """
SELECT coalesce(CAST(sum(CAST(sales_amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_sales,
       CAST(count(*) AS BIGINT) AS total_orders,
       CASE WHEN count(*) > 0 THEN coalesce(CAST(sum(CAST(sales_amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) / count(*)
            ELSE 0.0 END AS avg_order_value
FROM fact_sales"""

SALES_BY_COUNTRY_SQL = _star() + """
SELECT c.country, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customer_count,
       CAST(count(s.order_number) AS BIGINT) AS order_count,
       CAST(sum(CAST(s.sales_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM fact_sales s JOIN dim_customers c ON s.customer_id = c.customer_id
GROUP BY c.country ORDER BY total_sales DESC NULLS LAST, country NULLS LAST"""

# Latest row per customer id: newest create date (missing dates oldest), then the
# greatest values of the remaining columns in order; rows without an id kept.
LATEST_CUSTOMER_ROWS_SQL = _with() + """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
             cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM st_cust WHERE cst_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM st_cust WHERE cst_id IS NULL"""

ACCOUNT_CONCENTRATION_SQL = _star() + """,
per_customer AS (
  SELECT customer_id, count(*) AS order_lines, sum(CAST(sales_amount AS DECIMAL(18,2))) AS amount
  FROM fact_sales GROUP BY customer_id),
totals AS (SELECT sum(order_lines) AS all_lines, sum(amount) AS all_amount FROM per_customer)
SELECT customer_id, CAST(order_lines AS BIGINT) AS order_lines, CAST(amount AS DOUBLE) AS total_sales,
       CAST(order_lines AS DOUBLE) / CAST(all_lines AS DOUBLE) AS line_share,
       CASE WHEN CAST(all_amount AS DOUBLE) = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(all_amount AS DOUBLE) END AS sales_share
FROM per_customer, totals WHERE customer_id IS NOT NULL
ORDER BY order_lines DESC, customer_id LIMIT 10"""
