"""A profile of every column of a set of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.frames import union_all

NUMBERS = ("bigint", "double")


def _text(field: T.StructField) -> Column:
    """A value as text; equal values have equal text."""
    c = F.col(field.name)
    # Adding zero turns minus zero into zero, so that both are one value.
    return (c + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else c).cast("string")


def _ranges(df: DataFrame, fields: dict[int, T.StructField]) -> DataFrame:
    """Rows, NULLs, least and greatest value of each column, by its number; an empty table has them too."""
    aggregates, cells = [F.count(F.lit(1)).alias("row_count")], []
    for k, field in fields.items():
        is_number = field.dataType.simpleString() in NUMBERS
        value = _text(field).cast("double") if is_number else _text(field)
        aggregates += [F.count(field.name).alias(f"_filled{k}"), F.min(value).alias(f"_min{k}"), F.max(value).alias(f"_max{k}")]
        low, high = F.col(f"_min{k}"), F.col(f"_max{k}")
        number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
        cells.append(
            F.struct(
                F.lit(k).alias("_column"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"_filled{k}")).alias("null_count"),
                (low if is_number else number).alias("min_number"),
                (high if is_number else number).alias("max_number"),
                (text if is_number else low).alias("min_text"),
                (text if is_number else high).alias("max_text"),
            )
        )
    return df.agg(*aggregates).select(F.inline(F.array(*cells)))


def _values(df: DataFrame, fields: dict[int, T.StructField]) -> DataFrame:
    """The table in long form: one row per row and column, values as text."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(k).alias("_column"), _text(f).alias("value")) for k, f in fields.items()])))


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame], schemas: dict[str, T.StructType]) -> DataFrame:
    """Per column: declared type, rows, NULLs, exact distinct values and range; empty tables are listed too.

    Counts and ranges come from one pass over each table that keeps a single
    row.  Only different values go through a long (column, value) form, where
    a column is a number.  It is shuffled by value, so no column lands in one task.
    """
    listed = [(t, f) for t in tables for f in schemas[t].fields]
    fields = {t: {k: f for k, (table, f) in enumerate(listed) if table == t} for t in tables}
    declared = spark.createDataFrame(
        [(k, t, f.name, f.dataType.simpleString()) for k, (t, f) in enumerate(listed)],
        "_column int, table_name string, column_name string, data_type string",
    )
    ranges = union_all([_ranges(df, fields[name]) for name, df in tables.items()])
    different = (
        union_all([_values(df, fields[name]) for name, df in tables.items()])
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("_column")
        .agg(F.count(F.lit(1)).alias("_different"))
    )
    return declared.join(ranges, "_column").join(different, "_column", "left").select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.coalesce("_different", F.lit(0)).cast("long").alias("distinct_count"),
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )
