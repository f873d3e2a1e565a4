"""Validation of sales lines before they are reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all

# How far an amount may lie from quantity times unit price: half a cent.
AMOUNT_TOLERANCE = 0.005
# Copies of one line that a task writes at most.
COPIES_PER_TASK = 100_000


def _unknown(column: str, known: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The keys of ``known`` and the condition under which ``column`` is none of them, for a left join."""
    keys = known.select(F.col(key).alias(f"_{key}")).where(f"_{key} is not null").distinct()
    return keys, F.col(f"_{key}").isNull()


def checked_sales(fact: DataFrame, customers: DataFrame, products: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Every row of the fact with ``reasons``, the list of what is wrong with it; sound lines have an empty one.

    In this order: 'repeated' (all but one of the lines that are equal in every
    column), 'order_date' (missing), 'customer' and 'product' (missing, or not
    among the staged ``customers`` and ``products``), 'amount' (a value is
    missing, or the amount is not quantity times unit price) and 'shipped_early'.

    Equal lines are counted before they are checked, so each different line is
    checked once.  A line that is repeated very often is written out again in
    parts of ``copies_per_task``, each by a task of its own.
    """
    columns = fact.columns
    lines = fact.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    known_customers, no_customer = _unknown("customer_id", customers, "cst_id")
    known_products, no_product = _unknown("product_key", products, "prd_key")
    off = F.abs(F.col("sales_amount") - F.col("quantity") * F.col("unit_price")) > AMOUNT_TOLERANCE
    faults = {
        "order_date": F.col("order_date").isNull(),
        "customer": no_customer,
        "product": no_product,
        "amount": F.coalesce(off, F.lit(True)),
        "shipped_early": F.col("ship_date") < F.col("order_date"),
    }
    own = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in faults.items()]))
    checked = (
        lines.join(known_customers, F.col("customer_id") == F.col("_cst_id"), "left")
        .join(known_products, F.col("product_key") == F.col("_prd_key"), "left")
        .select(*columns, "_copies", own.alias("reasons"))
    )
    upto = lambda n: F.explode(F.sequence(F.lit(1).cast("long"), n))
    again = F.concat(F.array(F.lit("repeated")), "reasons")
    # A line and its copies are written out together, up to the limit, so all lines pass the joins above once.
    here = checked.withColumn("_copy", upto(F.least("_copies", F.lit(copies_per_task))))
    here = here.withColumn("reasons", F.when(F.col("_copy") > 1, again).otherwise(F.col("reasons")))
    left = F.col("_copies") - copies_per_task
    parts = F.ceil(left / copies_per_task)
    many = checked.where(F.col("_copies") > copies_per_task).withColumn("_parts", parts).withColumn("_part", upto(parts))
    size = F.when(F.col("_part") < F.col("_parts"), copies_per_task).otherwise(left - (F.col("_parts") - 1) * copies_per_task)
    spread = many.select(*columns, "_part", again.alias("reasons"), size.cast("long").alias("_size"))
    spread = spread.repartition("_part", *columns).withColumn("_copy", upto(F.col("_size")))
    return union_all([df.select(*columns, "reasons") for df in (here, spread)])
