"""Null tokens: text values the source systems write in place of a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as "missing": matched exactly, case-sensitive, untrimmed.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def is_null_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the text value is one of ``tokens``; NULL stays NULL."""
    return c.isin(list(tokens))


def null_tokens(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or NULL where it is a null token.  Other text is kept byte for byte."""
    return F.when(~is_null_token(c, tokens), c)
