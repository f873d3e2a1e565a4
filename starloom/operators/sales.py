"""Sales reports over the star schema: the three published aggregates, the
headline figures, rankings, the monthly trend and category and customer
breakdowns.

The fact table is the big side of every join here.  Each report that joins a
dimension first aggregates the fact by the join key (partial aggregation
collapses a hot key, such as one trade account, inside each map task), then
joins the much smaller per-key result to the dimension and aggregates again.
Counts and sums compose exactly, so the result equals joining line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.labels import count_label, full_name, money_label
from starloom.functions.money import cents, from_cents, money_sum
from starloom.operators.dimensions import row_weight
from starloom.operators.frames import fold_one_row

TOP_N = 10


def one_value(total: DataFrame):
    """The single value of a one-column global aggregate, as a scalar subquery.

    A global aggregate has exactly one row; Spark evaluates it once and uses
    the value in every row, with no join.
    """
    return total.scalar()


def sales_by_customer(fact: DataFrame, customers: DataFrame, names_separately: bool = False) -> DataFrame:
    """Lines and exact sales per customer id, full name and country.

    Inner join on ``customer_id``: unknown and NULL customers drop out, and a
    customer with several dimension rows gets each line once per row.
    ``names_separately`` groups by first and last name instead of the joined
    name, as a direct query over the tables does.  ``customers`` is the
    dimension or its weighted form (``customer_weights``), which gives the
    same rows without materialising repeated ERP matches.
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_number").alias("_lines"),
            F.sum(cents(F.col("sales_amount"))).alias("_amount"),
        )
    )
    joined = per_customer.join(
        customers.select("customer_id", "first_name", "last_name", "country", row_weight(customers).alias("_w")),
        "customer_id",
    ).withColumn("customer_name", full_name(F.col("first_name"), F.col("last_name")))
    keys = ["customer_id", "first_name", "last_name", "country"] if names_separately else [
        "customer_id",
        "customer_name",
        "country",
    ]
    agg = joined.groupBy(*keys).agg(
        F.sum(F.col("_lines") * F.col("_w")).cast("long").alias("order_count"),
        from_cents(F.sum(F.col("_amount") * F.col("_w"))).alias("total_sales"),
    )
    if names_separately:
        agg = agg.withColumn("customer_name", full_name(F.col("first_name"), F.col("last_name")))
    return agg.select("customer_id", "customer_name", "country", "order_count", "total_sales").orderBy(
        F.desc_nulls_first("total_sales"), F.asc_nulls_last("customer_id")
    )


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, exact sales and distinct buying customers per country, as spelled in the location data.

    Like sales by customer, a line counts once per dimension row of its
    customer, and lines of unknown customers drop out; customers without a
    country form the NULL group.  The fact is reduced to one row per
    customer before the join, so the trade account is one row by then.
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_number").alias("_lines"),
            F.sum(cents(F.col("sales_amount"))).alias("_amount"),
        )
    )
    joined = per_customer.join(
        customers.select("customer_id", "country", row_weight(customers).alias("_w")), "customer_id"
    )
    return (
        joined.groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(F.col("_lines") * F.col("_w")).cast("long").alias("order_count"),
            from_cents(F.sum(F.col("_amount") * F.col("_w"))).alias("total_sales"),
        )
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("country"))
    )


def account_concentration(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customer ids with the most sales lines, with their share of all lines and sales.

    Read from the fact alone (no dimension join, so no fan-out): it shows how
    much of the business, and of every per-customer shuffle, a few accounts
    carry.  Shares are of all lines and of all amounts, unknown customers
    included; lines without a customer id are not ranked.  Ties go to the
    lower id.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum(cents(F.col("sales_amount"))).alias("_cents")
    )
    # Lines without an id sort last and go after the limit: a filter before it
    # would move below the aggregate and make the fact be read twice.
    ranked = (
        per_customer.orderBy(F.col("customer_id").isNull(), F.desc("order_lines"), F.asc("customer_id"))
        .limit(n)
        .where(F.col("customer_id").isNotNull())
        .withColumn("_total", F.lit(False))
    )
    totals = per_customer.agg(
        F.sum("order_lines").alias("order_lines"), F.sum("_cents").alias("_cents")
    ).select(F.lit(None).cast("long").alias("customer_id"), "order_lines", "_cents", F.lit(True).alias("_total"))
    # The ranked rows and the totals row (at most n + 1 rows) share one
    # per-customer aggregate; the totals reach every ranked row through a
    # window over those few rows.
    few = Window.partitionBy()
    all_lines = F.max(F.when(F.col("_total"), F.col("order_lines"))).over(few)
    all_cents = F.max(F.when(F.col("_total"), F.col("_cents"))).over(few)
    return (
        ranked.unionByName(totals)
        .select(
            "customer_id",
            "order_lines",
            "_total",
            from_cents(F.col("_cents")).alias("total_sales"),
            (F.col("order_lines") / all_lines).alias("line_share"),
            F.try_divide(from_cents(F.col("_cents")), from_cents(all_cents)).alias("sales_share"),
        )
        .where(~F.col("_total"))
        .drop("_total")
        .orderBy(F.desc("order_lines"), F.asc("customer_id"))
    )


def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and exact sales per product version.

    Inner join on ``product_key``: a line counts once for every version of its
    product; unknown and NULL keys drop out.
    """
    per_key = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count("order_number").alias("_lines"),
            F.sum("quantity").alias("_units"),
            F.sum(cents(F.col("sales_amount"))).alias("_amount"),
        )
    )
    joined = per_key.join(
        products.select("product_key", "product_id", "product_name", "category", "subcategory"),
        "product_key",
    )
    return (
        joined.groupBy("product_id", "product_name", "category", "subcategory")
        .agg(
            F.sum("_lines").cast("long").alias("order_count"),
            F.sum("_units").cast("long").alias("total_quantity"),
            from_cents(F.sum("_amount")).alias("total_sales"),
        )
        .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("product_id"))
    )


def sales_by_date(fact: DataFrame) -> DataFrame:
    """Lines and exact sales per calendar month of the order date; undated lines form one group."""
    return (
        fact.groupBy(
            F.year("order_date").cast("int").alias("year"),
            F.month("order_date").cast("int").alias("month"),
        )
        .agg(
            F.count("order_number").alias("order_count"),
            money_sum(F.col("sales_amount")).alias("total_sales"),
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def kpi_summary(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of headline figures.

    total_sales and total_orders cover every fact line, orphans included;
    total_customers and total_products count dimension rows.  The average
    divides by all lines, those with a NULL amount included.
    """
    merged = fold_one_row(
        [
            fact.agg(
                F.sum(cents(F.col("sales_amount"))).alias("total_cents"),
                F.count(F.lit(1)).alias("total_orders"),
            ),
            customers.agg(F.coalesce(F.sum(row_weight(customers)), F.lit(0)).cast("long").alias("total_customers")),
            products.agg(F.count(F.lit(1)).alias("total_products")),
        ]
    )
    total = F.coalesce(from_cents(F.col("total_cents")), F.lit(0.0))
    return merged.select(
        total.alias("total_sales"),
        F.col("total_orders"),
        F.col("total_customers"),
        F.col("total_products"),
        F.coalesce(F.try_divide(total, F.col("total_orders")), F.lit(0.0)).alias("avg_order_value"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display text for the headline figures: '$12,345.60' and '60,000'."""
    return kpis.select(
        money_label(F.col("total_sales")).alias("total_sales_label"),
        count_label(F.col("total_orders")).alias("total_orders_label"),
        count_label(F.col("total_customers")).alias("total_customers_label"),
        count_label(F.col("total_products")).alias("total_products_label"),
        money_label(F.col("avg_order_value")).alias("avg_order_value_label"),
    )


def top_customers(by_customer: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customers with the highest sales; NULL totals rank last, ties go to the lower id."""
    return by_customer.orderBy(
        F.desc_nulls_last("total_sales"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("customer_name"),
        F.asc_nulls_last("country"),
    ).limit(n)


def top_products(by_product: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` product versions with the highest sales; NULL totals rank last, ties go to the lower id."""
    return by_product.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("product_id")).limit(n)


def monthly_trend(by_date: DataFrame) -> DataFrame:
    """Dated months of sales by date, each with its first day, in time order."""
    return (
        by_date.where(F.col("year").isNotNull())
        .select("year", "month", F.make_date("year", "month", F.lit(1)).alias("date"), "order_count", "total_sales")
        .orderBy("date")
    )


def sales_by_category(by_product: DataFrame) -> DataFrame:
    """Exact sales per category with each category's share; NULL categories are left out.

    Each version carries the full amount of its key's lines, so category
    totals can exceed fact sales, as they do in the product report.
    """
    per_category = (
        by_product.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum(cents(F.col("total_sales"))), F.lit(0).cast("long")).alias("_amount"))
    )
    total = one_value(per_category.agg(from_cents(F.sum("_amount"))))
    return per_category.select(
        "category",
        from_cents(F.col("_amount")).alias("total_sales"),
        F.try_divide(from_cents(F.col("_amount")), total).alias("share"),
    ).orderBy("category")


def products_by_category(products: DataFrame) -> DataFrame:
    """Product versions per category and subcategory; rows missing either are left out."""
    return (
        products.where(F.col("category").isNotNull() & F.col("subcategory").isNotNull())
        .groupBy("category", "subcategory")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy("category", "subcategory")
    )


def customer_distribution(customers: DataFrame, column: str, with_share: bool = True) -> DataFrame:
    """Dimension rows per value of ``column`` (exact text), NULL left out, largest first.

    ``customers`` is the dimension or its weighted form (``customer_weights``).
    """
    counts = (
        customers.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(row_weight(customers)).cast("long").alias("customer_count"))
    )
    if with_share:
        total = one_value(counts.agg(F.sum("customer_count")))
        counts = counts.select(column, "customer_count", (F.col("customer_count") / total).alias("share"))
    return counts.orderBy(F.desc("customer_count"), F.asc(column))


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Dimension rows per gender value (as staged from CRM), with shares."""
    return customer_distribution(customers, "gender")


def marital_distribution(customers: DataFrame) -> DataFrame:
    """Dimension rows per marital status (exact text), with shares."""
    return customer_distribution(customers, "marital_status")


def country_distribution(customers: DataFrame) -> DataFrame:
    """Dimension rows per country as spelled in the location data; no share."""
    return customer_distribution(customers, "country", with_share=False)
