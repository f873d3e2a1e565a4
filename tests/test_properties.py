"""Column rules checked against plain-Python statements of the same rules on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import dates, keys, tokens

LO, HI = dt.date(1677, 9, 22), dt.date(2262, 4, 11)


def compact_by_hand(v):
    if v is None:
        return None
    text = str(v)
    if len(text) != 8 or not text.isdigit():
        return None
    try:
        d = dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None
    return d if LO <= d <= HI else None


def iso_by_hand(v):
    if v is None or len(v) != 10 or v[4] != "-" or v[7] != "-":
        return None
    y, m, d = v[:4], v[5:7], v[8:]
    if not (y.isascii() and y.isdigit() and m.isascii() and m.isdigit() and d.isascii() and d.isdigit()):
        return None
    try:
        day = dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return day if LO <= day <= HI else None


compact_values = st.one_of(
    st.none(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d, st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)
iso_values = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-/ ", max_size=12),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(compact_values, min_size=1, max_size=200))
def test_compact_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(dates.lenient_compact_date(F.col("v"))).collect()]
    assert got == [compact_by_hand(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(iso_values, min_size=1, max_size=200))
def test_iso_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(dates.lenient_iso_date(F.col("v"))).collect()]
    assert got == [iso_by_hand(v) for v in values]


key_text = st.text(alphabet=["N", "A", "S", "-", "_", "x", "1", " ", "é"], max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), key_text, st.sampled_from(list(tokens.NULL_TOKENS))), min_size=1, max_size=100))
def test_key_and_token_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        tokens.null_tokens(F.col("v")),
        keys.strip_token(F.col("v")),
        keys.remove_hyphens(F.col("v")),
        keys.category_key(F.col("v"), 1),
        keys.category_key(F.col("v"), 2),
    ).collect()

    def by_hand(v):
        if v is None:
            return (None,) * 5
        parts = v.split("-")
        return (
            None if v in tokens.NULL_TOKENS else v,
            v.replace("NASA", ""),
            v.replace("-", ""),
            parts[0],
            "_".join(parts[:2]),
        )

    assert [tuple(r) for r in got] == [by_hand(v) for v in values]
