"""Sales by year, country and category with every subtotal."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import cents, from_cents
from starloom.operators.frames import union_all

CELL = ["year", "country", "category"]
TOTALS = ["all_years", "all_countries", "all_categories"]

# Orders of the cell's columns whose beginnings are, together, all the ways to keep some of them.
SORTED_BY = [["year", "country", "category"], ["category", "year", "country"], ["country", "category", "year"]]


def _first_of_key(cells: DataFrame, key: str) -> tuple[DataFrame, dict[frozenset, str]]:
    """``cells`` with marks by which each value of ``key`` is counted once in every subtotal.

    ``cells`` has every different cell of a key once.  For each set of kept
    columns, the column named in the second result marks one of the key's rows
    per different value of them.  A key's rows are compared with the row before
    them in three orders, so no row is copied for the subtotals it counts towards.
    """
    marks: dict[frozenset, str] = {}
    for order in SORTED_BY:
        cells = cells.withColumn("_before", F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order)))
        before = F.col("_before")
        new = {}
        for kept in (order[:n] for n in range(len(order) + 1)):
            if frozenset(kept) not in marks:
                same = reduce(and_, [F.col(c).eqNullSafe(before[c]) for c in kept], F.lit(True))
                name = marks[frozenset(kept)] = "_first_" + "_".join(kept)
                new[name] = F.col(key).isNotNull() & (before.isNull() | ~same)
        cells = cells.withColumns(new).drop("_before")
    return cells, marks


def _with_subtotals(cells: DataFrame, key: str, name: str, sums: list[str]) -> DataFrame:
    """Per cell and subtotal (``_at``) the different values of ``key``, as ``name``, and the ``sums``."""
    cells, marks = _first_of_key(cells, key)
    ways = list(product([False, True], repeat=len(CELL)))
    kept = [[c for c, totalled in zip(CELL, way) if not totalled] for way in ways]
    counts = [F.count_if(marks[frozenset(k)]).alias(f"_n{i}") for i, k in enumerate(kept)]
    per_cell = cells.groupBy(*CELL).agg(*counts, *[F.sum(s).alias(s) for s in sums])
    reached = [
        F.struct(
            F.struct(
                *[F.lit(t).alias(total) for t, total in zip(way, TOTALS)],
                *[F.when(F.lit(not t), F.col(c)).alias(c) for t, c in zip(way, CELL)],
            ).alias("_at"),
            F.col(f"_n{i}").alias(name),
        )
        for i, way in enumerate(ways)
    ]
    return per_cell.select(F.inline(F.array(*reached)), *sums)


def sales_cube(fact: DataFrame, countries: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines, distinct orders and customers and exact sales for every way to keep or total the three dimensions.

    ``countries`` has one row per customer_id with its ``country``, and
    ``categories`` one per product_key with its ``category``; a line without a
    match, or without a date, has NULL there.  ``all_years``, ``all_countries``
    and ``all_categories`` tell a total from a missing value.

    Lines are summed per customer, year and category before they meet the
    customer's country, which also gives the distinct customers.  Orders are
    counted from the different cells of each.  Neither is expanded: subtotals
    are formed from one row per cell.
    """
    countries = countries.select("customer_id", "country")
    lines = fact.select(
        "order_number", "customer_id", "product_key", F.year("order_date").alias("year"), cents(F.col("sales_amount")).alias("_cents")
    ).join(categories.select("product_key", "category"), "product_key", "left")
    per_customer = (
        lines.groupBy("customer_id", "year", "category")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("_cents").alias("_cents"))
        .join(countries, "customer_id", "left")
    )
    per_order = (
        lines.where(F.col("order_number").isNotNull())
        .join(countries, "customer_id", "left")
        .groupBy("order_number")
        .agg(F.collect_set(F.struct(*CELL)).alias("_cells"))
        .select("order_number", F.inline("_cells"))
    )
    parts = [
        _with_subtotals(per_customer, "customer_id", "distinct_customers", ["order_lines", "_cents"]),
        _with_subtotals(per_order, "order_number", "distinct_orders", []),
    ]
    measures = ["order_lines", "distinct_orders", "distinct_customers", "_cents"]
    missing = lambda df: [F.lit(0).cast("long").alias(m) for m in measures if m not in df.columns]
    whole = union_all([df.select("*", *missing(df)) for df in parts])
    total = lambda m: F.coalesce(F.sum(m), F.lit(0)).cast("long")
    return (
        whole.groupBy("_at")
        .agg(*[total(m).alias(m) for m in measures])
        .select("_at.*", "order_lines", "distinct_orders", "distinct_customers", from_cents(F.col("_cents")).alias("total_sales"))
    )
