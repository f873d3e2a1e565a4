"""Date parsing rules of the staging step.

Three rules exist because the source systems deliver dates in two forms and
the warehouse treats some columns as trustworthy and others as dirty:

- ``strict_iso_date``: ``yyyy-MM-dd`` text that must be valid; anything else
  fails the load, so a bad extract never reaches the warehouse.
- ``lenient_iso_date``: ``yyyy-MM-dd`` text; invalid or out-of-range values
  become NULL and the row is kept.
- ``lenient_compact_date``: ``yyyyMMdd`` integers; anything that is not
  exactly eight digits naming a real day in range becomes NULL.

The range guard keeps dates a nanosecond timestamp can hold, the window
downstream tools that load these tables as timestamps accept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest and latest day a lenient parse keeps (inclusive).
MIN_LENIENT_DATE = _dt.date(1677, 9, 22)
MAX_LENIENT_DATE = _dt.date(2262, 4, 11)

ISO_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _in_range(d: Column) -> Column:
    return d.between(F.lit(MIN_LENIENT_DATE), F.lit(MAX_LENIENT_DATE))


def _iso(c: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL when it is not exactly a real day."""
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_iso_date(c: Column, column_name: str) -> Column:
    """Parse ``yyyy-MM-dd``; NULL stays NULL and any other invalid value raises.

    The failure happens inside the job that evaluates the column, so a write
    that depends on it never completes.
    """
    parsed = _iso(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"invalid yyyy-MM-dd value in {column_name}: '"), c, F.lit("'"))
            ).cast("date")
        )
    )


def lenient_iso_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` inside the supported range; anything else becomes NULL."""
    parsed = _iso(c)
    return F.when(_in_range(parsed), parsed)


def lenient_compact_date(c: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer; only eight digits naming a real day in range survive.

    Pure integer arithmetic (no text formatting or regular expression), so it
    stays inside whole-stage code generation.  For a real day, ``yyyyMMdd``
    orders like the date itself, so the range guard is an integer comparison.
    """
    v = c.cast("long")
    year, month, day = F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int")
    lo = MIN_LENIENT_DATE.year * 10000 + MIN_LENIENT_DATE.month * 100 + MIN_LENIENT_DATE.day
    hi = MAX_LENIENT_DATE.year * 10000 + MAX_LENIENT_DATE.month * 100 + MAX_LENIENT_DATE.day
    month_ok = v.between(lo, hi) & month.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(F.lit(1), last_day), F.make_date(year, month, day)))
