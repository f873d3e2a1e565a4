"""Customer, basket, delivery, margin and quality analyses on small hand-written rows."""

import datetime as dt
import re
from collections import Counter
from itertools import combinations
from itertools import product as product_of

import pytest
from pyspark.sql import functions as F

from compare import norm_rows
from starloom.operators import baskets, cube, customers, delivery, retention, validation
from starloom.operators.profile import profile_columns
from starloom.schemas import STAGED_SCHEMAS, WAREHOUSE_SCHEMAS

FACT = WAREHOUSE_SCHEMAS["fact_sales"]
D = dt.date


def line(order="O1", product="P", customer=1, ordered=D(2024, 1, 5), shipped=None, due=None, amount=10.0, quantity=1, price=10.0):
    return (order, product, customer, ordered, shipped, due, amount, quantity, price)


def fact(spark, *lines):
    return spark.createDataFrame(list(lines), FACT)


def rows(df):
    return sorted(norm_rows(df.collect()), key=repr)


# All customers below are made up for the test.


def staged_customers(spark, *people):
    return spark.createDataFrame(list(people), STAGED_SCHEMAS["crm_customer_info"])


def test_master_takes_the_latest_row_and_lists_conflicts(spark):
    crm = staged_customers(
        spark,
        (1, "CX-1", "Old", "Lee", "M", "F", D(2020, 1, 1)),
        (1, "CX-1", "New", "Lee", "M", None, D(2021, 1, 1)),
        (1, "CX-1", "Undated", "Lee", "M", "M", None),
        (2, "cx2", "Bo", None, None, "U", None),
        (3, "--", "Cy", "Wu", None, "M", None),
        (None, "CX1", "No", "Id", None, "M", None),
    )
    people = spark.createDataFrame(
        [("NASACX1", D(1980, 1, 1), " male "), ("NAS-cx 1", D(1980, 1, 1), "M"), ("nasaCX2", D(1990, 1, 1), "F"),
         ("CX2", D(1991, 1, 1), "Male"), ("CX2", None, "unknown"), ("-", D(1999, 9, 9), "F"), (None, D(1999, 9, 9), "F")],
        STAGED_SCHEMAS["erp_customer_demographics"],
    )
    places = spark.createDataFrame(
        [("CX1", " usa "), ("CX-1", "United States"), ("CX2", "de"), ("CX2", "Germany"), ("CX2", "  "), ("CX2", "france"), (None, "UK")],
        STAGED_SCHEMAS["erp_customer_location"],
    )
    assert rows(customers.customer_master(crm, people, places)) == [
        (1, "CX-1", "New", "Lee", "M", "M", D(1980, 1, 1), "United States", D(2021, 1, 1), ()),
        (2, "cx2", "Bo", None, None, None, None, None, None, ("gender", "birth_date", "country")),
        (3, "--", "Cy", "Wu", "M", None, None, None, None, ()),
    ]


def test_history_merges_equal_neighbours(spark):
    got = customers.customer_history(
        staged_customers(
            spark,
            (1, "K", "Zoe\u0301", "Lee", "S", "F", None),
            (1, "K", "Zo\u00e9", "Lee", "S", "F", D(2020, 1, 1)),
            (1, "K", "Zo\u00e9", "Lee", "M", "F", D(2021, 1, 1)),
            (1, "K", "Zo\u00e9", "Lea", "M", "F", D(2021, 1, 1)),
            (1, "K", "Zo\u00e9", "Lee", "M", "F", D(2022, 1, 1)),
            (1, "K", "Zo\u00e9", "Lee", "S", "F", D(2023, 1, 1)),
            (2, None, None, None, None, None, D(2020, 5, 5)),
            (None, "K", "No", "Id", None, None, D(2020, 5, 5)),
        )
    )
    zoe = "Zo\u00e9"
    assert rows(got) == sorted(
        [
            (1, "K", "Zo\u00e9", "Lee", "F", "S", None, D(2020, 12, 31), False),
            (1, "K", zoe, "Lee", "F", "M", D(2021, 1, 1), D(2022, 12, 31), False),
            (1, "K", zoe, "Lee", "F", "S", D(2023, 1, 1), None, True),
            (2, None, None, None, None, None, D(2020, 5, 5), None, True),
        ],
        key=repr,
    )


def test_baskets_equal_a_plain_pair_count_with_one_huge_order(spark):
    orders = {"huge": [f"p{k:03}" for k in range(150)], "a": ["p001", "p002", "P1"], "b": ["p001", "p002"], "c": ["p001"]}
    lines = [line(order=o, product=p) for o, own in orders.items() for p in own]
    lines += [line(order="b", product="p001"), line(order=None, product="p009"), line(order="c", product=None)]
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    single = Counter(p for own in orders.values() for p in own)
    want = [(a, b, n, single[a], single[b], n * 4 / (single[a] * single[b])) for (a, b), n in pairs.items()]
    for size in (7, 1000):
        assert rows(baskets.products_bought_together(fact(spark, *lines), size)) == sorted(norm_rows(want), key=repr)


def test_products_meet_where_their_order_is(spark):
    plan = baskets.products_bought_together(fact(spark))._jdf.queryExecution().optimizedPlan().toString()
    # Only the orders of each product are looked up; lines are not joined with lines.
    assert plan.count("Join ") == 2


def test_delivery_takes_the_mean_of_the_middle_two(spark):
    def shipped(after, due=9, month=1):
        start = D(2024, month, 5)
        return line(ordered=start, shipped=start + dt.timedelta(after), due=start + dt.timedelta(due) if due is not None else None)

    got = delivery.delivery_performance(
        fact(spark, shipped(1), shipped(1), shipped(4), shipped(10), shipped(9, month=2), shipped(-1, month=2), shipped(3, due=None, month=3), line(ordered=None))
    )
    assert [tuple(r) for r in got.collect()] == [
        (2024, 1, 4, 4, 1, 0.25, 4.0, 2.5),
        (2024, 2, 2, 1, 0, 0.0, 9.0, 9.0),
        (2024, 3, 1, 0, 0, None, None, None),
    ]


def test_retention_counts_from_the_first_purchase(spark):
    got = retention.customer_retention(
        fact(spark, line(customer=1, ordered=D(2024, 3, 9), amount=None), line(customer=1, ordered=D(2023, 12, 31), amount=1.1), line(customer=1, ordered=D(2023, 12, 1), amount=2.2),
             line(customer=2, ordered=D(2023, 12, 7), amount=3.3), line(customer=None), line(customer=3, ordered=None))
    )
    assert rows(got) == [(D(2023, 12, 1), 0, 2, 2, 1.0, 6.6), (D(2023, 12, 1), 3, 2, 1, 0.5, 0.0)]


def test_each_way_of_the_cube_adds_up_to_the_fact(spark):
    sales = fact(
        spark, line("A", "P", 1), line("A", "P", 1), line("A", "Q", 2), line("B", "Q", 9, ordered=None, amount=None), line(None, None, None, ordered=D(2023, 1, 1), amount=0.5)
    )
    countries = spark.createDataFrame([(1, "Spain"), (2, None)], "customer_id long, country string")
    categories = spark.createDataFrame([("P", "Bikes"), ("Q", "Tents")], "product_key string, category string")
    got = cube.sales_cube(sales, countries, categories).collect()
    ways = Counter()
    for r in got:
        ways[r["all_years"], r["all_countries"], r["all_categories"], "lines"] += r["order_lines"]
        ways[r["all_years"], r["all_countries"], r["all_categories"], "sales"] += r["total_sales"]
    assert len(ways) == 16 and set(ways.values()) == {5, 30.5}
    found = {tuple(r)[:6]: tuple(r)[6:] for r in got}
    assert found[True, True, True, None, None, None] == (5, 2, 3, 30.5)
    assert found[False, True, True, 2024, None, None] == (3, 1, 2, 30.0)
    assert found[True, False, False, None, None, "Tents"] == (2, 2, 2, 10.0)
    assert found[False, False, False, None, None, "Tents"] == (1, 1, 1, 0.0)


def test_cube_counts_an_order_of_many_cells_once_per_subtotal(spark):
    lines = [
        line(f"O{k % 5}" if k % 7 else None, f"P{k % 4}", k % 6 or None, ordered=D(2020 + k % 3, 1, 1) if k % 8 else None) for k in range(60)
    ]
    country, category = {1: "Spain", 2: "Peru", 3: "Peru", 4: None}, {"P0": "Bikes", "P1": "Tents", "P2": "Tents"}
    want = {}
    for order, key, customer, ordered, *_ in lines:
        cell = (ordered and ordered.year, country.get(customer), category.get(key))
        for way in product_of([False, True], repeat=3):
            found = want.setdefault((*way, *[None if t else c for t, c in zip(way, cell)]), (set(), set()))
            found[0].add(order)
            found[1].add(customer)
    cells = cube.sales_cube(
        fact(spark, *lines),
        spark.createDataFrame(list(country.items()), "customer_id long, country string"),
        spark.createDataFrame(list(category.items()), "product_key string, category string"),
    )
    assert {tuple(r)[:6]: tuple(r)[7:9] for r in cells.collect()} == {at: tuple(len(s - {None}) for s in sets) for at, sets in want.items()}
    # Subtotals are formed from cells: no order or customer is copied for each subtotal that it counts towards.
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[(order_number|customer_id)#\w+, _at", plan)


def test_checked_lines_are_exactly_the_fact(spark):
    good = line("A", "P", 1, shipped=D(2024, 1, 5))
    bad = line(None, "X", 7, ordered=None, amount=None)
    lines = [good] * 8 + [bad] * 2 + [line("B", amount=10.004), line("C", amount=10.01), line("D", shipped=D(2024, 1, 4)), line("E", None, None)]
    crm = staged_customers(spark, *[(1, "K", None, None, None, None, None)] * 2)
    products = spark.createDataFrame([(1, "P", None, None, None, None, None), (2, "P", None, None, None, None, None)], STAGED_SCHEMAS["crm_product_info"])
    for most in (3, 100):
        got = validation.checked_sales(fact(spark, *lines), crm, products, most).collect()
        assert Counter(tuple(r)[:9] for r in got) == Counter(lines)
        reasons = Counter((r["order_number"], *r["reasons"]) for r in got)
        assert reasons == {
            ("A",): 1, ("A", "repeated"): 7, (None, "order_date", "customer", "product", "amount"): 1,
            (None, "repeated", "order_date", "customer", "product", "amount"): 1,
            ("B",): 1, ("C", "amount"): 1, ("D", "shipped_early"): 1, ("E", "customer", "product"): 1,
        }


def test_sales_lines_are_looked_up_once(spark):
    crm = spark.createDataFrame([(1,)], "cst_id long"), spark.createDataFrame([("P",)], "prd_key string")
    checked = validation.checked_sales(fact(spark), *crm)
    # One lookup of customers and products for all lines, and one for those with very many copies.
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 4


def test_profile_lists_every_column_of_an_empty_table(spark):
    schema = WAREHOUSE_SCHEMAS["fact_sales"]
    tables = {"empty": fact(spark), "full": fact(spark, line(amount=0.0), line(amount=-0.0, product="p"), line(order=None, amount=-2.5, ordered=D(999, 1, 2)))}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile_columns(spark, tables, {"empty": schema, "full": schema}).collect()}
    assert len(got) == 18 and got["empty", "quantity"] == ("bigint", 0, 0, 0, None, None, None, None)
    assert got["full", "sales_amount"] == ("double", 3, 0, 2, -2.5, 0.0, None, None)
    assert got["full", "order_number"] == ("string", 3, 1, 1, None, None, "O1", "O1")
    assert got["full", "product_key"] == ("string", 3, 0, 2, None, None, "P", "p")
    assert got["full", "order_date"] == ("date", 3, 0, 2, None, None, "0999-01-02", "2024-01-05")
    assert got["full", "ship_date"] == ("date", 3, 3, 0, None, None, None, None)


def test_profile_sorts_no_values(spark):
    schema = WAREHOUSE_SCHEMAS["fact_sales"]
    plan = profile_columns(spark, {"sales": fact(spark, line())}, {"sales": schema})._jdf.queryExecution().executedPlan().toString()
    # Text has no hash-based minimum, so a range per group would sort every different value of every table.
    assert not re.search(r"SortAggregate\(keys?=\[[^\]]", plan)


def product(number, key, start, cost, line_="R "):
    return (number, key, f"n{number}", cost, line_, "C", "S", None, start, None)
