"""How many customers come back, and how valuable each one is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import cents, from_cents


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: the customers who buy, and their sales.

    Lines without a customer or an order date are left out.  Everything follows
    from one row per customer and month, so a customer with very many lines
    weighs no more than any other.
    """
    month = F.trunc("order_date", "month")
    monthly = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month.alias("_month"))
        .agg(F.sum(cents(F.col("sales_amount"))).alias("_cents"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    active = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents")
    )
    # All customers of a cohort buy in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", cohort).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        from_cents(F.col("_cents")).alias("total_sales"),
    )
