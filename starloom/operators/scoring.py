"""Which customers to address: scores by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import cents, from_cents

# Stands for a missing date: lower than the day number of any date.
NO_DAY = -(1 << 40)


def score_steps(values: DataFrame, parts: int) -> DataFrame:
    """Per measure, the values at which its score rises, in one row as a map from measure to array.

    ``values`` has a row (measure, value) per customer, the value a long.  Rows
    are reduced to counts per value.  How many lie below a value is the count of
    the lower ranges plus the lower values of its own range.  A range holds the
    numbers of one length with the same first four digits, so there are never
    more than some hundred thousand, and no task sorts all values.
    """
    digits = F.abs("value").cast("string")
    counted = (
        values.groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_length", F.signum("value") * F.length(digits))
        .withColumn("_head", F.signum("value") * F.substring(digits, 1, 4).cast("int"))
    )
    span = ["measure", "_length", "_head"]
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_measure = Window.partitionBy("measure")
    spans = counted.groupBy(*span).agg(F.sum("_n").alias("_n")).select(
        *span,
        F.coalesce(F.sum("_n").over(before(in_measure.orderBy("_length", "_head"))), F.lit(0)).alias("_below"),
        F.sum("_n").over(in_measure).alias("_all"),
    )
    within = F.coalesce(F.sum("_n").over(before(Window.partitionBy(*span).orderBy("value"))), F.lit(0))
    ranked = counted.withColumn("_within", within).join(spans, span)
    reached = lambda k: (F.col("_below") + F.col("_within")) * parts >= F.col("_all") * k
    steps = ranked.groupBy("measure").agg(F.array(*[F.min(F.when(reached(k), F.col("value"))) for k in range(1, parts)]).alias("_steps"))
    return steps.agg(F.map_from_entries(F.collect_list(F.struct("measure", "_steps"))).alias("steps"))


def customer_value_scores(fact: DataFrame, parts: int = 5) -> DataFrame:
    """Every buying customer with scores from 1 to ``parts`` (best) for recency, frequency and sales.

    A score tells which share of all customers has a strictly lower value, so
    equal values get equal scores.  A customer without any order date counts as
    the least recent.  Orders are counted once however many lines they have;
    lines without a customer are left out.
    """
    customers = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_number")
        .agg(F.max("order_date").alias("_last"), F.sum(cents(F.col("sales_amount"))).alias("_cents"))
        .groupBy("customer_id")
        .agg(
            F.max("_last").alias("last_order_date"),
            F.count("order_number").alias("order_count"),
            F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents"),
        )
    )
    measures = {
        "recency_score": F.coalesce(F.unix_date("last_order_date").cast("long"), F.lit(NO_DAY)),
        "frequency_score": F.col("order_count"),
        "sales_score": F.col("_cents"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    steps = score_steps(customers.select(F.inline(pairs)), parts).scalar()
    reached = lambda name, value: F.size(F.filter(F.col("_steps")[name], lambda step: step <= value))
    return customers.withColumn("_steps", steps).select(
        "customer_id",
        "last_order_date",
        "order_count",
        from_cents(F.col("_cents")).alias("total_sales"),
        *[(reached(name, value) + 1).cast("int").alias(name) for name, value in measures.items()],
    )
