"""How punctually orders are shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_performance(fact: DataFrame) -> DataFrame:
    """Per order month: lines, those shipped after the due date, and the days from order to shipment.

    A line is measured if it has a due date and was not shipped before it was
    ordered.  The median is exact.  Lines are first counted per month and number
    of days, so the second grouping weighs a few hundred counts per month
    instead of sorting lines.
    """
    days = F.datediff("ship_date", "order_date")
    measured = F.when((days >= 0) & F.col("due_date").isNotNull(), days)
    counts = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            measured.alias("_days"),
            F.coalesce(measured.isNotNull() & (F.col("ship_date") > F.col("due_date")), F.lit(False)).alias("_late"),
        )
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    known = F.when(F.col("_days").isNotNull(), F.col("_lines"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return (
        counts.groupBy("year", "month")
        .agg(
            F.sum("_lines").alias("order_lines"),
            total(known).alias("measured_lines"),
            total(F.when(F.col("_late"), F.col("_lines"))).alias("late_lines"),
            F.sum(F.col("_days") * F.col("_lines")).alias("_all_days"),
            F.percentile("_days", F.lit(0.5), F.col("_lines")).alias("median_days"),
        )
        .select(
            "year",
            "month",
            "order_lines",
            "measured_lines",
            "late_lines",
            F.try_divide("late_lines", "measured_lines").alias("late_share"),
            F.try_divide("_all_days", "measured_lines").alias("average_days"),
            "median_days",
        )
        .orderBy("year", "month")
    )
