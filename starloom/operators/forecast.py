"""Expected units per product for the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Full years of history that a forecast follows, at most.
YEARS = 4


def _kept(noise: Column, signal: Column) -> Column:
    """The share of an effect to keep: none if chance alone explains its size, all if there is no noise."""
    return F.coalesce(F.greatest(F.lit(0.0), 1 - F.try_divide(noise, signal)), F.lit(0.0))


def demand_forecast(fact: DataFrame, first_month: dt.date, months: int = 3) -> DataFrame:
    """Per product and month from ``first_month`` on: the units expected, and those really sold.

    A product's level, its change per month and its calendar-month effects come
    from its last full years before ``first_month``, four at most.  The change is
    that between the first and the last of these years, so a yearly pattern
    doesn't disturb it.  Change and pattern count only as far as they exceed what
    the remaining noise would cause.  With less than two full years the forecast
    is the mean of the last twelve months.  Months without sales have 0 units,
    and forecasts are never negative.  ``months`` is 12 at most.

    Products without a line before ``first_month``, and lines without a product
    or a date, are left out.  Lines are summed per product and month first, so a
    frequent product weighs no more than any other.
    """
    start = F.lit(first_month)
    # Months from the order to first_month: 1 for the month before it, 0 or less for the months to forecast.
    age = (F.year(start) - F.year("order_date")) * 12 + F.month(start) - F.month("order_date")
    monthly = (
        fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_key", age.alias("age"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
        .where(F.col("age") > -months)
    )
    products = (
        monthly.groupBy("product_key")
        .agg(
            F.max("age").alias("_oldest"),
            (F.coalesce(F.sum(F.when(F.col("age").between(1, 12), F.col("units"))), F.lit(0)) / 12).alias("average_units"),
            *[F.coalesce(F.sum(F.when(F.col("age") == -k, F.col("units"))), F.lit(0)).alias(f"_actual{k}") for k in range(months)],
        )
        .where("_oldest > 0")
        .withColumn("years", F.least(F.floor(F.col("_oldest") / 12), F.lit(YEARS)).cast("int"))
    )

    history = products.where("years > 1").select("product_key", "years", F.explode(F.sequence(F.lit(1), F.col("years") * 12)).alias("age"))
    of_product = Window.partitionBy("product_key")
    mean_of = lambda condition: F.avg(F.when(condition, F.col("units"))).over(of_product)
    middle = (F.col("years") * 12 + 1) / 2
    fitted = (
        history.join(monthly, ["product_key", "age"], "left")
        .withColumn("units", F.coalesce("units", F.lit(0)).cast("double"))
        .withColumn("level", F.avg("units").over(of_product))
        .withColumn("change", (mean_of(F.col("age") <= 12) - mean_of(F.col("age") > (F.col("years") - 1) * 12)) / ((F.col("years") - 1) * 12))
        .withColumn("rest", F.col("units") - F.col("level") + F.col("change") * (F.col("age") - middle))
        .withColumn("season", F.avg("rest").over(Window.partitionBy("product_key", F.col("age") % 12)))
        .groupBy("product_key", "years", "level", "change")
        .agg(
            (F.sum(F.pow(F.col("rest") - F.col("season"), 2)) / (F.col("years") * 12 - 13)).alias("noise"),
            (F.sum(F.pow("season", 2)) / F.col("years") / 11).alias("pattern"),
            *[F.max(F.when(F.col("age") == 12 - k, F.col("season"))).alias(f"_season{k}") for k in range(months)],
        )
        .withColumn("_change", F.col("change") * _kept(F.col("noise") / 6 / F.pow((F.col("years") - 1) * 12, F.lit(2)), F.pow("change", F.lit(2))))
        .withColumn("_pattern", _kept(F.col("noise") / F.col("years"), F.col("pattern")))
        .drop("years")
    )

    def row(k: int) -> Column:
        expected = F.col("level") + F.col("_change") * (middle + k) + F.col("_pattern") * F.col(f"_season{k}")
        return F.struct(
            F.add_months(start, k).alias("month"),
            F.greatest(F.lit(0.0), F.coalesce(expected, "average_units")).alias("forecast_units"),
            F.col("average_units").alias("average_units"),
            F.col(f"_actual{k}").cast("long").alias("actual_units"),
        )

    return products.join(fitted, "product_key", "left").select("product_key", F.inline(F.array(*[row(k) for k in range(months)])))
