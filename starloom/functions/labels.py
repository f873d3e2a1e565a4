"""Display text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def money_label(c: Column) -> Column:
    """'$' and the value with two decimals and ',' thousands separators, e.g. '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def count_label(c: Column) -> Column:
    """A count with ',' thousands separators and no decimals."""
    return F.format_number(c, 0)
