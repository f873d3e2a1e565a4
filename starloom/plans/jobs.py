"""Jobs that write: CRM staging, ERP staging, the warehouse build, view
publishing and the full refresh.

Each job resolves all of its inputs first (a missing extract or column fails
before anything is written), writes every table it replaces to a new folder,
and only then repoints the catalog tables (see ``sources.store``).  Each
returns the row count of every table it loaded, observed during the write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import customers, dimensions
from starloom.operators.frames import union_all
from starloom.operators.profile import profile_columns
from starloom.operators.staging import STAGING_STEPS
from starloom.operators.validation import checked_sales
from starloom.operators.wide import sales_wide_table
from starloom.schemas import (
    CRM_EXTRACTS,
    ERP_EXTRACTS,
    LOADED_TABLES,
    STAGED_SCHEMAS,
    STAGING_TABLE,
    VIEWS,
    WAREHOUSE_SCHEMAS,
)
from starloom.sources.extracts import ExtractSource, read_extracts
from starloom.sources.store import TableStore, counts_frame

log = logging.getLogger(__name__)


def _stage(spark: SparkSession, source: ExtractSource | str, store: TableStore, names: list[str]) -> DataFrame:
    extracts = read_extracts(spark, source, names)
    staged = {STAGING_TABLE[n]: STAGING_STEPS[n](extracts[n]).to(STAGED_SCHEMAS[STAGING_TABLE[n]]) for n in names}
    counts = store.replace_all(staged)
    for table, rows in counts.items():
        log.info("loaded %d rows into %s", rows, table)
    return counts_frame(spark, list(counts.items()))


def stage_crm(spark: SparkSession, source: ExtractSource | str, store: TableStore) -> DataFrame:
    """Load, clean and replace the three CRM staging tables; return their row counts."""
    return _stage(spark, source, store, CRM_EXTRACTS)


def stage_erp(spark: SparkSession, source: ExtractSource | str, store: TableStore) -> DataFrame:
    """Load, clean and replace the three ERP staging tables; return their row counts."""
    return _stage(spark, source, store, ERP_EXTRACTS)


# The published views, in Spark SQL over the warehouse tables.  The fact is
# aggregated per join key before it meets a dimension, and amounts are summed
# as whole cents, as in operators.sales.
SALES_BY_CUSTOMER_VIEW = """
WITH per_customer AS (
  SELECT customer_id, count(order_number) AS lines,
         sum(CAST(CAST(sales_amount AS DECIMAL(18,2)) * 100 AS BIGINT)) AS amount_cents
  FROM {db}.fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, concat(c.first_name, ' ', c.last_name) AS customer_name, c.country,
       CAST(sum(p.lines) AS BIGINT) AS order_count,
       CAST(CAST(sum(p.amount_cents) AS DECIMAL(20,0)) / 100 AS DOUBLE) AS total_sales
FROM per_customer p JOIN {db}.dim_customers c ON p.customer_id = c.customer_id
GROUP BY c.customer_id, concat(c.first_name, ' ', c.last_name), c.country"""

SALES_BY_PRODUCT_VIEW = """
WITH per_key AS (
  SELECT product_key, count(order_number) AS lines, sum(quantity) AS units,
         sum(CAST(CAST(sales_amount AS DECIMAL(18,2)) * 100 AS BIGINT)) AS amount_cents
  FROM {db}.fact_sales WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT p.product_id, p.product_name, p.category, p.subcategory,
       CAST(sum(k.lines) AS BIGINT) AS order_count, CAST(sum(k.units) AS BIGINT) AS total_quantity,
       CAST(CAST(sum(k.amount_cents) AS DECIMAL(20,0)) / 100 AS DOUBLE) AS total_sales
FROM per_key k JOIN {db}.dim_products p ON k.product_key = p.product_key
GROUP BY p.product_id, p.product_name, p.category, p.subcategory"""

SALES_BY_DATE_VIEW = """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       count(order_number) AS order_count,
       CAST(CAST(sum(CAST(CAST(sales_amount AS DECIMAL(18,2)) * 100 AS BIGINT)) AS DECIMAL(20,0)) / 100 AS DOUBLE)
         AS total_sales
FROM {db}.fact_sales
GROUP BY CAST(year(order_date) AS INT), CAST(month(order_date) AS INT)"""

VIEW_SQL = {
    "vw_sales_by_customer": SALES_BY_CUSTOMER_VIEW,
    "vw_sales_by_product": SALES_BY_PRODUCT_VIEW,
    "vw_sales_by_date": SALES_BY_DATE_VIEW,
}


def publish_views(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create or replace the three aggregate views; return each view's row count.

    The views read the tables when queried, so they follow later refreshes.
    """
    for name in VIEWS:
        store.publish_view(name, VIEW_SQL[name].format(db=f"`{store.database}`"))
    return union_all(
        [
            store.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"), "row_count"
            )
            for name in VIEWS
        ]
    )


def warehouse_frames(staged: dict[str, DataFrame], category_tokens: int = 1, null_safe: bool = False) -> dict[str, DataFrame]:
    """The three warehouse tables as they follow from the six staging tables, dimensions first."""
    return {
        "dim_customers": dimensions.dim_customers(
            staged["crm_customer_info"],
            staged["erp_customer_demographics"],
            staged["erp_customer_location"],
            null_safe=null_safe,
        ),
        "dim_products": dimensions.dim_products(
            staged["crm_product_info"], staged["erp_product_categories"], category_tokens
        ),
        "fact_sales": dimensions.fact_sales(staged["crm_sales_details"]),
    }


def build_warehouse(
    spark: SparkSession,
    store: TableStore,
    category_tokens: int = 1,
    null_safe: bool = False,
) -> DataFrame:
    """Build both dimensions and the fact from the staging tables, replace them and publish the views.

    ``category_tokens`` and ``null_safe`` choose the product category key and
    the NULL rule of the customer joins (see ``operators.dimensions``).  The
    warehouse tables appear in the catalog only once all of them are written,
    so after a failed first build there is no warehouse to report from.
    """
    staged = {STAGING_TABLE[n]: store.table(STAGING_TABLE[n]) for n in CRM_EXTRACTS + ERP_EXTRACTS}
    frames = warehouse_frames(staged, category_tokens, null_safe)
    counts = store.replace_all({name: df.to(WAREHOUSE_SCHEMAS[name]) for name, df in frames.items()})
    for table, rows in counts.items():
        log.info("loaded %d rows into %s", rows, table)
    publish_views(spark, store)
    return counts_frame(spark, list(counts.items()))


def quarantine_sales(store: TableStore) -> DataFrame:
    """Check every staged sales line and replace the tables ``accepted_sales`` and ``quarantined_sales``.

    Together they hold exactly the lines of the fact; no two accepted lines are
    equal.  Returns the quarantined lines with their reasons (see
    ``operators.validation``).  The lines are checked once, and both tables
    come from one write.
    """
    fact = dimensions.fact_sales(store.table("crm_sales_details"))
    checked = checked_sales(fact, store.table("crm_customer_info"), store.table("crm_product_info"))
    sound = WAREHOUSE_SCHEMAS["fact_sales"]
    faulty = T.StructType([*sound.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
    store.replace_divided(
        checked.withColumn("accepted", F.size("reasons") == 0),
        "accepted",
        {"true": ("accepted_sales", sound), "false": ("quarantined_sales", faulty)},
    )
    return store.table("quarantined_sales")


def store_wide_sales(store: TableStore) -> DataFrame:
    """Replace ``sales_wide``: every sales line with its customer's and product's details, stored by order month.

    A filter on ``order_month`` reads that month's files only; undated lines have
    no month.  Returns the stored rows without that column.
    """
    master = customers.customer_master(
        store.table("crm_customer_info"), store.table("erp_customer_demographics"), store.table("erp_customer_location")
    )
    products = dimensions.dim_products(store.table("crm_product_info"), store.table("erp_product_categories"), category_tokens=2)
    wide = sales_wide_table(dimensions.fact_sales(store.table("crm_sales_details")), master, products)
    store.replace_partitioned("sales_wide", wide, "order_month", "date")
    return store.table("sales_wide").drop("order_month")


def profile_warehouse(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per column of the nine loaded tables: declared type, NULLs, distinct values and range."""
    schemas = {**STAGED_SCHEMAS, **WAREHOUSE_SCHEMAS}
    return profile_columns(spark, {name: store.table(name) for name in LOADED_TABLES}, schemas)


def declare_tables(store: TableStore) -> None:
    """Create those of the nine loaded tables that don't exist yet, empty and with their column types."""
    for name, schema in {**STAGED_SCHEMAS, **WAREHOUSE_SCHEMAS}.items():
        store.declare(name, schema)


def full_refresh(
    spark: SparkSession,
    source: ExtractSource | str,
    store: TableStore,
    erp_source: ExtractSource | str | None = None,
    **build_options,
) -> DataFrame:
    """CRM staging, ERP staging and the warehouse build, in order; the first failure stops the run.

    ``source`` holds the CRM extracts, and the ERP ones too unless
    ``erp_source`` names their own folder.  Returns the load audit: the row
    count of each of the nine loaded tables.  Rerunning after a stop at any
    point leaves what one uninterrupted run leaves, because every table is
    replaced whole.
    """
    counts = dict(stage_crm(spark, source, store).collect())
    counts.update(dict(stage_erp(spark, erp_source if erp_source is not None else source, store).collect()))
    counts.update(dict(build_warehouse(spark, store, **build_options).collect()))
    return counts_frame(spark, [(name, counts[name]) for name in LOADED_TABLES])


def load_audit(store: TableStore) -> DataFrame:
    """Row count of each of the nine tables a full refresh loads, as they stand."""
    return union_all(
        [
            store.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in LOADED_TABLES
        ]
    )
