"""Order counts: distinct orders and customers, exact and estimated.

The headline figures count fact lines; these count what a reader usually
means by "orders".  Exact distinct counts group by (month, value) first,
which spreads even a very large month over all reducers, then count per
month; the estimates use HyperLogLog++ sketches, merged map-side, for fact
tables where exact counts are too costly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: a 1% standard error keeps
# estimates well inside 5% of the exact count.
APPROX_RSD = 0.01


def _month_keys():
    return [
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
    ]


def _by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def distinct_order_count(fact: DataFrame) -> DataFrame:
    """One row: all lines, distinct non-NULL order numbers and lines without an order number."""
    return fact.agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_number").alias("distinct_orders"),
        F.count_if(F.col("order_number").isNull()).alias("null_order_numbers"),
    )


def distinct_orders_by_month(fact: DataFrame) -> DataFrame:
    """Per order month (undated lines as one group): lines, distinct orders, distinct customers.

    Two aggregations instead of two distinct aggregates in one: lines and
    distinct orders come from one (month, order) grouping, distinct customers
    from a (month, customer) grouping, and the two small per-month results
    are joined.  Each line is shuffled once per grouping rather than once per
    distinct aggregate plus once more for the line count.
    """
    per_order = fact.groupBy(*_month_keys(), "order_number").agg(F.count(F.lit(1)).alias("_lines"))
    orders_per_month = per_order.groupBy("year", "month").agg(
        F.sum("_lines").cast("long").alias("order_lines"),
        F.count("order_number").alias("distinct_orders"),
    )
    customers_per_month = (
        fact.select(*_month_keys(), "customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("distinct_customers"))
    )
    same_month = orders_per_month["year"].eqNullSafe(customers_per_month["year"]) & orders_per_month[
        "month"
    ].eqNullSafe(customers_per_month["month"])
    return _by_month(
        orders_per_month.join(customers_per_month, same_month, "left").select(
            orders_per_month["year"],
            orders_per_month["month"],
            "order_lines",
            "distinct_orders",
            F.coalesce(customers_per_month["distinct_customers"], F.lit(0)).cast("long").alias("distinct_customers"),
        )
    )


def approx_distinct_orders_by_month(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per order month: exact lines and an estimate of distinct order numbers."""
    return _by_month(
        fact.groupBy(*_month_keys()).agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.approx_count_distinct("order_number", rsd).alias("approx_distinct_orders"),
        )
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per order month: exact lines and an estimate of distinct buying customers."""
    return _by_month(
        fact.groupBy(*_month_keys()).agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )
