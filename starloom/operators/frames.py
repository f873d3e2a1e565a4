"""Small helpers for shaping DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def fold_one_row(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with distinct columns into one row, without a join.

    Each frame is a global aggregate (exactly one row).  The union holds one
    row per frame with NULLs in the other frames' columns; ``max`` per column
    then picks the single non-NULL value.
    """
    columns = [c for f in frames for c in f.columns]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in columns])
