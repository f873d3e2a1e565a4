"""Materialised intermediate tables on the cluster's shared storage, and joins that stay balanced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.snapshots import discard, written

__all__ = ["block_pairs", "discard", "written"]


def block_pairs(df: DataFrame, key: str, order: str, size: int) -> DataFrame:
    """The rows of ``df`` whose key occurs more than once, with a column ``blocks`` under which any two rows of a key meet.

    Keys of up to ``size`` rows make one group (key, blocks).  The rows of a
    larger key are dealt over blocks by the hash of ``order``, and each pair of
    blocks is a group, so no task holds more than about two blocks however large
    the key is.  ``blocks`` is a struct (first, second), and ``block`` the row's own.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    counts = counts.select("_key", F.ceil(F.col("_rows") / size).cast("int").alias("_n"))
    rows = df.join(counts, F.col(key) == F.col("_key")).withColumn("block", F.pmod(F.xxhash64(order), F.col("_n")).cast("int"))
    met = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_other"))
    pair = F.struct(F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second"))
    return met.withColumn("blocks", pair).drop("_key", "_n", "_other")
