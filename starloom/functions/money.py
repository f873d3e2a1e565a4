"""Exact money arithmetic.

Amounts are held as doubles, but a double sum depends on the order in which
partitions are combined.  Each amount is rounded to whole cents exactly as a
``decimal(18,2)`` cast rounds it, the cents are summed as a 64-bit integer
(fast, order-independent and exact), and only the final total becomes a
double again, correctly rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision and scale of one amount: cents, up to 10^16.
MONEY_TYPE = "decimal(18,2)"


def money(c: Column) -> Column:
    """An amount as a decimal in cents."""
    return c.cast(MONEY_TYPE)


def cents(c: Column) -> Column:
    """An amount as whole cents (a long), rounded half up like the decimal cast."""
    return (money(c) * 100).cast("long")


def from_cents(c: Column) -> Column:
    """Whole cents back to an amount, the double nearest the exact value."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("double")


def money_sum(c: Column) -> Column:
    """Exact sum of amounts, returned as a double; NULL when every amount is NULL."""
    return from_cents(F.sum(cents(c)))
