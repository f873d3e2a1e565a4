"""Data-quality reports: repeated keys, unmatched joins, version fan-out,
report reconciliation, sales-date parsing and customer re-extracts.

They quantify the known weaknesses of the source data (keys that repeat,
ERP rows that reconcile to no customer, sales credited to every version of a
product) so a data team can see how far each report is affected.  Each
aggregates by key before it joins, so a single very frequent key is reduced
inside the map tasks instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import lenient_compact_date
from starloom.functions.keys import DEMOGRAPHICS_KEY_TOKEN, category_key, remove_hyphens, strip_token
from starloom.functions.money import cents, from_cents
from starloom.operators.dimensions import row_weight
from starloom.operators.frames import fold_one_row, union_all
from starloom.operators.staging import SALES_DATE_COLUMNS


def zero_money():
    """A zero amount in cents."""
    return F.lit(0).cast("long")


# Repeated keys


def repeated_keys(df: DataFrame, table_name: str, key_column: str, key: Column | None = None) -> DataFrame:
    """Key values that occur in more than one row, with how many distinct whole rows they cover.

    Rows are first grouped by every column, so exact copies collapse before
    the per-key shuffle; NULL keys are not reported.
    """
    key = F.col(key_column) if key is None else key
    rows = df.where(key.isNotNull()).groupBy(key.cast("string").alias("_key"), *df.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        rows.groupBy("_key")
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key_column).alias("key_column"),
            F.col("_key").alias("key_value"),
            F.col("row_count").cast("long"),
            F.col("distinct_rows").cast("long"),
        )
    )


def duplicate_key_report(
    customers: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Declared keys of the staged tables that occur more than once."""
    return union_all(
        [
            repeated_keys(customers, "crm_customer_info", "cst_id"),
            repeated_keys(products, "crm_product_info", "prd_id"),
            repeated_keys(demographics, "erp_customer_demographics", "CID"),
            repeated_keys(locations, "erp_customer_location", "CID", remove_hyphens(F.col("CID"))),
            repeated_keys(categories, "erp_product_categories", "ID"),
        ]
    )


# Unmatched join keys


def unmatched_totals(
    left: DataFrame, left_key: Column, right_keys: DataFrame, amount: Column | None = None
) -> DataFrame:
    """One row: left rows, left rows whose key has no partner, and their exact amount.

    The left side is reduced to one row per key before the join, and the
    right side to its distinct keys, so the join is one-to-one per key.  A
    NULL key never finds a partner.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if amount is not None:
        aggs.append(F.sum(cents(amount)).alias("_amount"))
    per_key = left.groupBy(left_key.alias("_k")).agg(*aggs)
    partners = right_keys.toDF("_rk").where(F.col("_rk").isNotNull()).distinct()
    joined = per_key.join(partners, per_key["_k"] == partners["_rk"], "left")
    miss = F.col("_rk").isNull()
    out = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(F.when(miss, F.col("_n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
    ]
    if amount is not None:
        out.append(
            F.coalesce(F.sum(F.when(miss, F.col("_amount"))), zero_money()).alias("unmatched_amount")
        )
    else:
        out.append(F.lit(None).cast("long").alias("unmatched_amount"))
    return joined.agg(*out)


def unmatched_key_report(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    fact: DataFrame,
    demographics_token: str = DEMOGRAPHICS_KEY_TOKEN,
) -> DataFrame:
    """Left rows without a partner, per warehouse join, with the sales amount they carry.

    The dimensions are built by left joins, which keep every staged row and
    its key, so the customer ids and product keys a sales line can match are
    exactly the staged ones; the sales joins are checked against those
    without building the dimensions.
    """
    parts = {
        "customers_to_demographics": unmatched_totals(
            customers, F.col("cst_key"), demographics.select(strip_token(F.col("CID"), demographics_token))
        ),
        "customers_to_locations": unmatched_totals(
            customers, F.col("cst_key"), locations.select(remove_hyphens(F.col("CID")))
        ),
        "products_to_categories_one_token": unmatched_totals(
            products, category_key(F.col("prd_key"), 1), categories.select("ID")
        ),
        "products_to_categories_two_token": unmatched_totals(
            products, category_key(F.col("prd_key"), 2), categories.select("ID")
        ),
        "sales_to_customers": unmatched_totals(
            fact, F.col("customer_id"), customers.select("cst_id"), F.col("sales_amount")
        ),
        "sales_to_products": unmatched_totals(
            fact, F.col("product_key"), products.select("prd_key"), F.col("sales_amount")
        ),
    }
    return union_all(
        [
            df.select(
                F.lit(name).alias("join_name"),
                "left_rows",
                "unmatched_rows",
                from_cents(F.col("unmatched_amount")).alias("unmatched_amount"),
            )
            for name, df in parts.items()
        ]
    )


# Version fan-out


def sales_fanout_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product keys whose sales are credited to several versions, and the amount credited."""
    versions = (
        products.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )
    per_key = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("sales_lines"),
            F.coalesce(F.sum(cents(F.col("sales_amount"))), zero_money()).alias("_amount"),
        )
    )
    return per_key.join(versions, "product_key").select(
        "product_key",
        F.col("versions").cast("long"),
        F.col("sales_lines").cast("long"),
        from_cents(F.col("_amount")).alias("sales_amount"),
        from_cents(F.col("_amount") * F.col("versions")).alias("credited_amount"),
    )


# Reconciliation


def warehouse_reconciliation(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row checking that the monthly and customer reports add up to the fact total.

    All figures come from one scan of the fact, aggregated per (customer,
    month): the monthly report's total is the sum of its month totals, the
    customer report's total counts each customer's amount once per
    dimension row of that customer (as the report's join does), and the
    orphans are customers with no dimension row.  All sums are whole cents,
    so the equality checks are exact.
    """
    per_customer_month = fact.groupBy(
        "customer_id", F.year("order_date").alias("_year"), F.month("order_date").alias("_month")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.sum(cents(F.col("sales_amount"))).alias("_cents"))
    # Lines are summed per month too, so both branches read the same
    # per-(customer, month) aggregate and its shuffle is computed once.
    months = per_customer_month.groupBy("_year", "_month").agg(
        F.sum("_rows").alias("_rows"), F.sum("_cents").alias("_cents")
    )
    per_customer = per_customer_month.groupBy("customer_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_cents").alias("_cents")
    )
    dim_rows = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(row_weight(customers)).alias("_dim_rows")
    )
    matched = per_customer.join(dim_rows, "customer_id", "left")
    known = F.col("_dim_rows").isNotNull()
    row = fold_one_row(
        [
            matched.agg(
                F.sum("_rows").alias("fact_rows"),
                F.coalesce(F.sum("_cents"), zero_money()).alias("_fact_total"),
                F.coalesce(F.sum(F.when(known, F.col("_cents") * F.col("_dim_rows"))), zero_money()).alias(
                    "_by_customer"
                ),
                F.coalesce(F.sum(F.when(~known, F.col("_cents"))), zero_money()).alias("_orphans"),
            ),
            months.agg(
                F.coalesce(F.sum("_cents"), zero_money()).alias("_by_date"),
                F.sum("_rows").alias("_month_rows"),
            ),
        ]
    )
    return row.select(
        F.coalesce(F.col("fact_rows"), F.col("_month_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        from_cents(F.col("_fact_total")).alias("fact_sales_total"),
        from_cents(F.col("_by_date")).alias("by_date_total"),
        from_cents(F.col("_by_customer")).alias("by_customer_total"),
        from_cents(F.col("_orphans")).alias("orphan_customer_total"),
        (F.col("_by_date") == F.col("_fact_total")).alias("by_date_matches"),
        ((F.col("_by_customer") + F.col("_orphans")) == F.col("_fact_total")).alias("by_customer_matches"),
    )


# Sales date parsing


def sales_date_parse_report(raw_sales: DataFrame) -> DataFrame:
    """Per raw sales date column: NULL, zero, invalid and parsed values, and dates before the order.

    ``raw_sales`` is the sales extract before staging.  One scan computes all
    counts; the one-row result is then turned into one row per column.
    """
    parsed = {c: lenient_compact_date(F.col(c)) for c in SALES_DATE_COLUMNS}
    order = parsed["sls_order_dt"]

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    aggs = []
    for c in SALES_DATE_COLUMNS:
        raw = F.col(c)
        aggs += [
            n(raw.isNull()).alias(f"{c}__raw_nulls"),
            n(raw.cast("string") == F.lit("0")).alias(f"{c}__zeros"),
            n(raw.isNotNull() & parsed[c].isNull()).alias(f"{c}__invalid"),
            n(parsed[c].isNotNull()).alias(f"{c}__parsed"),
            (n(parsed[c] < order) if c != "sls_order_dt" else F.lit(None).cast("long")).alias(
                f"{c}__before_order"
            ),
        ]
    counts = raw_sales.agg(*aggs)
    metrics = ["raw_nulls", "zeros", "invalid", "parsed", "before_order"]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
            for c in SALES_DATE_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


# Customer re-extracts


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """One staged customer row per ``cst_id``: the latest re-extract.

    The CRM system re-delivers some customers with a newer create date and
    edited attributes; every report counts both rows.  This keeps, per id,
    the row with the latest create date (a missing date counts as oldest),
    further ties going to the greatest remaining values in column order, so
    the choice is repeatable.  Rows without an id cannot be matched and are
    kept as they are.  ``max`` over a struct is computed partially in each
    map task, so an id repeated very often is reduced before the shuffle.
    """
    ordered = ["cst_create_date"] + [c for c in customers.columns if c not in ("cst_id", "cst_create_date")]
    latest = (
        customers.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.max(F.struct(*ordered)).alias("_row"))
        .select(*[F.col("cst_id") if c == "cst_id" else F.col("_row")[c].alias(c) for c in customers.columns])
    )
    return latest.unionByName(customers.where(F.col("cst_id").isNull()))
