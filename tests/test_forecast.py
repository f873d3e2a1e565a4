"""Forecasts follow a steady rise and a yearly pattern, and ignore noise and later sales."""

import datetime as dt
import random

from compare import data_dir
from starloom.operators.forecast import demand_forecast
from starloom.plans import extract_reports
from starloom.schemas import WAREHOUSE_SCHEMAS

START = dt.date(2024, 3, 1)


def fact(spark, series):
    """One line per month, the last of each series two months after the first forecast month."""
    lines = []
    for product, units in series.items():
        for k, n in enumerate(reversed(units)):
            month = START.year * 12 + START.month - 1 + 2 - k
            lines.append(("O", product, 1, dt.date(month // 12, month % 12 + 1, 1 + k % 28), None, None, 1.0, n, 1.0))
    return spark.createDataFrame(lines, WAREHOUSE_SCHEMAS["fact_sales"])


def test_rise_and_pattern_are_continued(spark):
    pattern = [5, 0, 40, 7, 7, 90, 3, 1, 0, 0, 12, 60]
    series = {
        "rise": [10 + 3 * k for k in range(51)],
        "year": [pattern[k % 12] for k in range(51)],
        "both": [pattern[k % 12] + 2 * k for k in range(51)],
        "fall": [max(0, 480 - 10 * k) for k in range(51)],
        "new": [12, 24, 7, 7, 7],
        "void": [None] * 30,
        "late": [5, 5, 5],
    }
    got = {}
    for r in demand_forecast(fact(spark, series), START).collect():
        got.setdefault(r["product_key"], []).append(r)
    assert set(got) == set(series) - {"late"}
    for product in ("rise", "year", "both", "fall"):
        assert [r["actual_units"] for r in got[product]] == series[product][-3:]
        assert all(abs(r["forecast_units"] - r["actual_units"]) < 1e-6 for r in got[product]), product
    assert [tuple(r)[1:] for r in got["new"]] == [(dt.date(2024, m, 1), 3.0, 3.0, 7) for m in (3, 4, 5)]
    assert [tuple(r)[2:] for r in got["void"]] == [(0.0, 0.0, 0)] * 3
    assert demand_forecast(fact(spark, {}), START).collect() == []


def test_later_sales_change_no_forecast(spark):
    draw = random.Random(1)
    units = [draw.randint(0, 50) for _ in range(51)]
    one, other = (
        [r["forecast_units"] for r in demand_forecast(fact(spark, {"P": units[:-3] + last}), START).collect()] for last in ([0, 0, 0], [900, 900, 900])
    )
    assert one == other


def test_error_on_the_test_tables_stays_near_that_of_the_mean(spark):
    rows = extract_reports.demand_forecast(spark, data_dir("sf0.01")).collect()
    error = lambda column: sum((r[column] - r["actual_units"]) ** 2 for r in rows)
    assert len(rows) >= 600 and error("forecast_units") <= 1.2 * error("average_units")
