"""Helpers that compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

EXTRACTS = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
]


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the six extracts of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False):
    got = norm_rows(spark_df.collect())
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    want = norm_rows(cur.fetchall())
    assert spark_df.columns == names, (spark_df.columns, names)
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (
            f"only in spark: {list((Counter(got) - Counter(want)).items())[:5]} "
            f"only in duckdb: {list((Counter(want) - Counter(got)).items())[:5]}"
        )
