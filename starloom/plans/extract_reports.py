"""Reports computed straight from a folder of raw extracts.

Each function takes a SparkSession and the extract source (a folder path or
an ``ExtractSource``) and returns a lazy DataFrame: staging, the star schema
and the report form one plan, so Catalyst prunes every column the report does
not need down to the extract scan.  Nothing is written; the jobs in
``plans.jobs`` are the writing counterparts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import (
    baskets,
    cube,
    customers,
    delivery,
    dimensions,
    forecast,
    identities,
    orders,
    quality,
    retention,
    sales,
    scoring,
    staging,
    versions,
)
from starloom.sources.extracts import ExtractSource, read_extract, token_null_counts
from starloom.schemas import CRM_EXTRACTS, ERP_EXTRACTS


class ExtractStar:
    """The staged extracts and star schema of one extract source, each built once.

    A report that needs a table several times (the quality reports use most
    of them) shares one DataFrame per table instead of re-reading the files.
    """

    def __init__(self, spark: SparkSession, source: ExtractSource | str):
        self.spark = spark
        self.source = source
        self._cache: dict = {}

    def _once(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._once(("raw", name), lambda: read_extract(self.spark, self.source, name))

    def staged(self, name: str) -> DataFrame:
        return self._once(("staged", name), lambda: staging.STAGING_STEPS[name](self.raw(name)))

    def customers(self, null_safe: bool = False) -> DataFrame:
        return self._once(
            ("customers", null_safe),
            lambda: dimensions.dim_customers(
                self.staged("crm_cust_info"),
                self.staged("erp_cust_az12"),
                self.staged("erp_loc_a101"),
                null_safe=null_safe,
            ),
        )

    def customer_weights(self) -> DataFrame:
        """The customer dimension as weighted rows, for reports that only count or sum over it."""
        return self._once(
            "customer_weights",
            lambda: dimensions.customer_weights(
                self.staged("crm_cust_info"), self.staged("erp_cust_az12"), self.staged("erp_loc_a101")
            ),
        )

    def products(self, category_tokens: int = 1) -> DataFrame:
        return self._once(
            ("products", category_tokens),
            lambda: dimensions.dim_products(
                self.staged("crm_prd_info"), self.staged("erp_px_cat_g1v2"), category_tokens=category_tokens
            ),
        )

    def products_with_delivered_cost(self) -> DataFrame:
        """The product dimension under the two-code category key, its cost NULL where none was delivered."""
        delivered = self.raw("crm_prd_info").select("*", F.col("prd_cost").alias("_delivered"))
        kept = staging.stage_crm_products(delivered).withColumn("prd_cost", F.col("_delivered"))
        return dimensions.dim_products(kept, self.staged("erp_px_cat_g1v2"), category_tokens=2)

    def customer_master(self) -> DataFrame:
        return self._once(
            "customer_master",
            lambda: customers.customer_master(
                self.staged("crm_cust_info"), self.staged("erp_cust_az12"), self.staged("erp_loc_a101")
            ),
        )

    def fact(self) -> DataFrame:
        return self._once("fact", lambda: dimensions.fact_sales(self.staged("crm_sales_details")))


def staged(spark: SparkSession, source: ExtractSource | str, name: str) -> DataFrame:
    """The staged form of one extract."""
    return ExtractStar(spark, source).staged(name)


def star_customers(spark: SparkSession, source: ExtractSource | str, null_safe: bool = False) -> DataFrame:
    """The customer dimension built from the extracts."""
    return ExtractStar(spark, source).customers(null_safe)


def star_products(spark: SparkSession, source: ExtractSource | str, category_tokens: int = 1) -> DataFrame:
    """The product dimension built from the extracts."""
    return ExtractStar(spark, source).products(category_tokens)


def star_fact(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """The sales fact built from the extracts."""
    return ExtractStar(spark, source).fact()


# Ingest and staging


def extract_ingest(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Rows and null-token cells per extract, after checking every declared column exists."""
    parts = [token_null_counts(spark, source, name) for name in CRM_EXTRACTS + ERP_EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_crm_customers(spark, source):
    """Staged CRM customers: tokens NULL, names trimmed of spaces, create date parsed strictly."""
    return staged(spark, source, "crm_cust_info")


def stage_crm_products(spark, source):
    """Staged CRM product versions: missing cost 0, start and end dates parsed strictly."""
    return staged(spark, source, "crm_prd_info")


def stage_crm_sales(spark, source):
    """Staged CRM sales lines: yyyyMMdd dates parsed leniently, every line kept."""
    return staged(spark, source, "crm_sales_details")


def stage_erp_demographics(spark, source):
    """Staged ERP demographics: birth dates range-guarded, 'Male'/'Female' recoded."""
    return staged(spark, source, "erp_cust_az12")


def stage_erp_locations(spark, source):
    """Staged ERP locations: hyphens removed from the customer key."""
    return staged(spark, source, "erp_loc_a101")


def stage_erp_categories(spark, source):
    """Staged ERP categories: maintenance flag as the text 'true'/'false'."""
    return staged(spark, source, "erp_px_cat_g1v2")


# Star schema


def dim_customers(spark, source):
    """Customer dimension; NULL keys match nothing."""
    return star_customers(spark, source)


def dim_customers_null_safe(spark, source):
    """Customer dimension where a NULL customer key matches NULL ERP keys."""
    return star_customers(spark, source, null_safe=True)


def dim_products(spark, source):
    """Product dimension keyed to categories by the product key's first code."""
    return star_products(spark, source, category_tokens=1)


def dim_products_two_token(spark, source):
    """Product dimension keyed to categories by the first two codes joined by '_'."""
    return star_products(spark, source, category_tokens=2)


def fact_sales(spark, source):
    """Sales fact: staged lines under warehouse names."""
    return star_fact(spark, source)


# Reports


def sales_by_customer(spark, source):
    """Lines and exact sales per customer id, full name and country; sorted by sales, NULL totals first."""
    star = ExtractStar(spark, source)
    return sales.sales_by_customer(star.fact(), star.customer_weights())


def sales_by_customer_fallback(spark, source):
    """Sales per customer grouped by first and last name separately, as a direct query does."""
    star = ExtractStar(spark, source)
    return sales.sales_by_customer(star.fact(), star.customer_weights(), names_separately=True)


def sales_by_country(spark, source):
    """Sales and buying customers per country as spelled in the location data."""
    star = ExtractStar(spark, source)
    return sales.sales_by_country(star.fact(), star.customer_weights())


def account_concentration(spark, source):
    """The ten customer ids with the most sales lines and their shares of all lines and sales."""
    return sales.account_concentration(ExtractStar(spark, source).fact())


def sales_by_product(spark, source, category_tokens: int = 1):
    """Lines, units and exact sales per product version, each line counted once per version of its key."""
    star = ExtractStar(spark, source)
    return sales.sales_by_product(star.fact(), star.products(category_tokens))


def sales_by_product_two_token(spark, source):
    """Sales per product version with categories from the two-code category key."""
    return sales_by_product(spark, source, category_tokens=2)


def sales_by_date(spark, source):
    """Lines and exact sales per calendar month of the order date; undated lines form the last group."""
    return sales.sales_by_date(star_fact(spark, source))


def kpi_summary(spark, source):
    """One row of headline figures: total sales, lines, customer rows, product versions, average line value."""
    star = ExtractStar(spark, source)
    return sales.kpi_summary(star.fact(), star.customer_weights(), star.products())


def kpi_labels(spark, source):
    """The headline figures as display text: "$12,345.60" and "60,000"."""
    return sales.kpi_labels(kpi_summary(spark, source))


def top_customers(spark, source):
    """The ten customers with the highest sales; NULL totals last, ties to the lower id."""
    return sales.top_customers(sales_by_customer(spark, source))


def top_products(spark, source):
    """The ten product versions with the highest sales; NULL totals last, ties to the lower id."""
    return sales.top_products(sales_by_product(spark, source))


def top_products_two_token(spark, source):
    """The ten top product versions with categories from the two-code key."""
    return sales.top_products(sales_by_product_two_token(spark, source))


def monthly_trend(spark, source):
    """Dated months of sales by date, each with its first day, in time order."""
    return sales.monthly_trend(sales_by_date(spark, source))


def sales_by_category(spark, source):
    """Sales and share per category under the first-code category key (empty when no ID matches)."""
    return sales.sales_by_category(sales_by_product(spark, source))


def sales_by_category_two_token(spark, source):
    """Sales and share per category under the two-code category key."""
    return sales.sales_by_category(sales_by_product_two_token(spark, source))


def products_by_category(spark, source):
    """Product versions per category and subcategory under the first-code key."""
    return sales.products_by_category(star_products(spark, source, 1))


def products_by_category_two_token(spark, source):
    """Product versions per category and subcategory under the two-code key."""
    return sales.products_by_category(star_products(spark, source, 2))


def gender_distribution(spark, source):
    """Customer dimension rows per gender value, with shares."""
    return sales.gender_distribution(ExtractStar(spark, source).customer_weights())


def marital_distribution(spark, source):
    """Customer dimension rows per marital status, with shares."""
    return sales.marital_distribution(ExtractStar(spark, source).customer_weights())


def country_distribution(spark, source):
    """Customer dimension rows per country as spelled in the location data."""
    return sales.country_distribution(ExtractStar(spark, source).customer_weights())


# Data quality


def duplicate_key_report(spark, source):
    """Declared keys of the staged customer, product, demographics, location and category tables that repeat."""
    star = ExtractStar(spark, source)
    return quality.duplicate_key_report(
        star.staged("crm_cust_info"),
        star.staged("crm_prd_info"),
        star.staged("erp_cust_az12"),
        star.staged("erp_loc_a101"),
        star.staged("erp_px_cat_g1v2"),
    )


def unmatched_key_report(spark, source):
    """Per warehouse join: left rows, those without a partner, and the sales amount they carry."""
    star = ExtractStar(spark, source)
    return quality.unmatched_key_report(
        star.staged("crm_cust_info"),
        star.staged("erp_cust_az12"),
        star.staged("erp_loc_a101"),
        star.staged("crm_prd_info"),
        star.staged("erp_px_cat_g1v2"),
        star.fact(),
    )


def latest_customer_rows(spark, source):
    """Staged customers with re-extracted ids reduced to their latest row."""
    return quality.latest_customer_rows(ExtractStar(spark, source).staged("crm_cust_info"))


def sales_fanout_report(spark, source):
    """Product keys whose sales the product report credits to several versions."""
    star = ExtractStar(spark, source)
    return quality.sales_fanout_report(star.fact(), star.products())


def warehouse_reconciliation(spark, source):
    """One-row check that the monthly and customer reports add up to the fact total."""
    star = ExtractStar(spark, source)
    return quality.warehouse_reconciliation(star.fact(), star.customer_weights())


def sales_date_parse_report(spark, source):
    """Per raw sales date column: missing, zero, invalid and parsed values, and dates before the order."""
    return quality.sales_date_parse_report(read_extract(spark, source, "crm_sales_details"))


# Product versions


def product_version_end_dates(spark, source):
    """Each version's end date rebuilt from its successor's start, with delivered inversions flagged."""
    return versions.product_version_end_dates(staged(spark, source, "crm_prd_info"))


def sales_by_product_valid_version(spark, source):
    """Sales per version, each line credited to the version valid on its order date."""
    star = ExtractStar(spark, source)
    return versions.sales_by_product_valid_version(star.fact(), star.products())


def sales_by_product_line(spark, source):
    """Sales per product line and month, each line under the version valid on its order date."""
    star = ExtractStar(spark, source)
    return versions.sales_by_product_line(star.fact(), star.products())


# Order counts


def distinct_order_count(spark, source):
    """One row: fact lines, distinct order numbers and lines without an order number."""
    return orders.distinct_order_count(star_fact(spark, source))


def distinct_orders_by_month(spark, source):
    """Per order month: lines, distinct orders and distinct customers, exact."""
    return orders.distinct_orders_by_month(star_fact(spark, source))


def approx_distinct_orders_by_month(spark, source):
    """Per order month: exact lines and a sketch estimate of distinct orders (1% standard error)."""
    return orders.approx_distinct_orders_by_month(star_fact(spark, source))


def approx_distinct_customers_by_month(spark, source):
    """Per order month: exact lines and a sketch estimate of distinct buying customers."""
    return orders.approx_distinct_customers_by_month(star_fact(spark, source))


def gross_margin_by_category(spark, source):
    """Exact sales, cost and margin per order year and category, by the cost of the version valid on the order date."""
    star = ExtractStar(spark, source)
    return versions.gross_margin_by_category(star.fact(), star.products_with_delivered_cost())


# Customers and their orders


def customer_master(spark, source):
    """One record per customer id: the latest CRM row, completed from ERP data, with conflicts listed."""
    return ExtractStar(spark, source).customer_master()


def customer_history(spark, source):
    """One row per state of a customer's CRM record, with the days it was valid."""
    return customers.customer_history(staged(spark, source, "crm_cust_info"))


def customer_retention(spark, source):
    """Per month of first purchase and month since then: the customers who buy again, and their sales."""
    return retention.customer_retention(star_fact(spark, source))


def customer_value_scores(spark, source):
    """Every buying customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return scoring.customer_value_scores(star_fact(spark, source))


def customer_identities(spark, source):
    """Each customer with the lowest id of the same person, found by birth date and nearly equal name."""
    return identities.customer_identities(ExtractStar(spark, source).customer_master())


def products_bought_together(spark, source):
    """Product pairs that share an order, with how much more often than chance."""
    return baskets.products_bought_together(star_fact(spark, source))


def demand_forecast(spark, source, first_month=dt.date(2026, 10, 1)):
    """Units expected of every product in the three months from ``first_month`` on, beside those really sold."""
    return forecast.demand_forecast(star_fact(spark, source), first_month)


def delivery_performance(spark, source):
    """Per order month: lines shipped late, and mean and median days from order to shipment."""
    return delivery.delivery_performance(star_fact(spark, source))


def sales_cube(spark, source):
    """Sales by order year, customer country and product category, with every subtotal."""
    star = ExtractStar(spark, source)
    # Versions of a key share its category, so this is one row per key.
    categories = star.products(2).groupBy("product_key").agg(F.max("category").alias("category"))
    return cube.sales_cube(star.fact(), star.customer_master(), categories)
