"""Report data for the sales dashboard, read from a built warehouse.

``warehouse_ready`` and ``aggregate_reports`` implement the readiness rule:
reports need the three warehouse tables; they read the published views when
these exist and otherwise compute the same aggregates directly from the
tables.  ``dashboard_reports`` gathers everything the dashboard shows, and
``as_one_frame`` packs such a set of reports into one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import dimensions, sales
from starloom.operators.frames import union_all
from starloom.schemas import WAREHOUSE_TABLES
from starloom.sources.store import TableStore

AGGREGATE_VIEWS = {
    "sales_by_customer": "vw_sales_by_customer",
    "sales_by_product": "vw_sales_by_product",
    "sales_by_date": "vw_sales_by_date",
}



def _aggregate_order(name: str) -> list:
    """Sort order of each aggregate, which a view does not keep."""
    return {
        "sales_by_customer": [F.desc_nulls_first("total_sales"), F.asc_nulls_last("customer_id")],
        "sales_by_product": [F.desc_nulls_first("total_sales"), F.asc_nulls_last("product_id")],
        "sales_by_date": [F.asc_nulls_last("year"), F.asc_nulls_last("month")],
    }[name]


class WarehouseNotReady(RuntimeError):
    """A warehouse table is missing; the warehouse build has not run yet."""


def warehouse_ready(store: TableStore) -> bool:
    return all(store.exists(name) for name in WAREHOUSE_TABLES)


def aggregate_reports(store: TableStore) -> tuple[dict[str, DataFrame], str]:
    """The three aggregates and where they came from: 'views' or 'tables'.

    Views are used when all three exist; otherwise the aggregates are computed
    from the warehouse tables with the same definitions.
    """
    if not warehouse_ready(store):
        raise WarehouseNotReady(f"warehouse tables missing in {store.database}; run the warehouse build first")
    if all(store.exists(view) for view in AGGREGATE_VIEWS.values()):
        out = {
            name: store.table(view).orderBy(*_aggregate_order(name)) for name, view in AGGREGATE_VIEWS.items()
        }
        return out, "views"
    fact, customers, products = (store.table(n) for n in ("fact_sales", "dim_customers", "dim_products"))
    out = {
        "sales_by_customer": sales.sales_by_customer(fact, customers),
        "sales_by_product": sales.sales_by_product(fact, products),
        "sales_by_date": sales.sales_by_date(fact),
    }
    return out, "tables"


def dashboard_reports(store: TableStore) -> dict[str, DataFrame]:
    """Every report the dashboard shows, as lazy DataFrames keyed by report name."""
    aggregates, _ = aggregate_reports(store)
    fact, customers, products = (store.table(n) for n in ("fact_sales", "dim_customers", "dim_products"))
    kpis = sales.kpi_summary(fact, customers, products)
    by_two_codes = dimensions.dim_products(store.table("crm_product_info"), store.table("erp_product_categories"), 2)
    return {
        "kpi_summary": kpis,
        "kpi_labels": sales.kpi_labels(kpis),
        "top_customers": sales.top_customers(aggregates["sales_by_customer"]),
        "top_products": sales.top_products(aggregates["sales_by_product"]),
        "monthly_trend": sales.monthly_trend(aggregates["sales_by_date"]),
        "sales_by_category": sales.sales_by_category(aggregates["sales_by_product"]),
        "gender_distribution": sales.gender_distribution(customers),
        "marital_distribution": sales.marital_distribution(customers),
        "country_distribution": sales.country_distribution(customers),
        "products_by_category": sales.products_by_category(products),
        "sales_by_category_two_token": sales.sales_by_category(sales.sales_by_product(fact, by_two_codes)),
        "products_by_category_two_token": sales.products_by_category(by_two_codes),
        "customer_listing": customers,
        "product_listing": products,
    }


def as_one_frame(reports: dict[str, DataFrame], source: str | None = None) -> DataFrame:
    """Pack reports into one frame: report name, optional source, position and each row as JSON text.

    ``position`` grows in the order of the report, with gaps, so sorting by it
    restores the order.  NULL fields stay in the text.
    Rows stay distributed; nothing is collected.
    """
    parts = []
    for name, df in reports.items():
        cols = [F.lit(name).alias("report")]
        if source is not None:
            cols.append(F.lit(source).alias("source"))
        cols.append(F.monotonically_increasing_id().alias("position"))
        cols.append(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        parts.append(df.select(*cols))
    return union_all(parts)


def readiness_report(store: TableStore) -> DataFrame:
    """The three aggregates as one frame, marked with whether views or tables served them."""
    aggregates, source = aggregate_reports(store)
    return as_one_frame(aggregates, source)

