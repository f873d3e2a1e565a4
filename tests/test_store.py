"""The table store: whole-table replacement, declared tables and recorded row counts."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.sources.store import TableStore


def store_for(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "store"), "s_" + uuid.uuid4().hex[:10])


def test_failed_write_leaves_every_table_as_it_was(spark, scratch_dir):
    store = store_for(spark, scratch_dir)
    store.replace_all({"a": spark.range(3), "b": spark.range(5)})
    failing = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        store.replace_all({"a": spark.range(10), "b": failing})
    assert (store.table("a").count(), store.table("b").count()) == (3, 5)
    assert (store.recorded_rows("a"), store.recorded_rows("b")) == (3, 5)


def test_replace_repoints_and_records_rows(spark, scratch_dir):
    store = store_for(spark, scratch_dir)
    assert store.replace("t", spark.range(7)) == 7
    reader = store.table("t")
    assert store.replace("t", spark.range(2)) == 2
    assert store.table("t").count() == 2 and store.recorded_rows("t") == 2
    # A reader planned before the swap still sees a whole version.
    assert reader.count() in (7, 2)


def test_declare_creates_an_empty_typed_table(spark, scratch_dir):
    from starloom.schemas import WAREHOUSE_SCHEMAS

    store = store_for(spark, scratch_dir)
    store.declare("fact_sales", WAREHOUSE_SCHEMAS["fact_sales"])
    table = store.table("fact_sales")
    assert table.count() == 0 and table.schema.simpleString() == WAREHOUSE_SCHEMAS["fact_sales"].simpleString()
    assert store.recorded_rows("fact_sales") == 0
    store.replace("fact_sales", spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_sales"]))
    store.declare("fact_sales", WAREHOUSE_SCHEMAS["fact_sales"])
    assert store.table("fact_sales").count() == 0


def test_rows_stored_by_value_are_written_where_they_are(spark, scratch_dir):
    store = store_for(spark, scratch_dir)
    df = spark.range(0, 60, 1, 3).select("id", (F.col("id") % 2).alias("part"))
    store.replace_partitioned("t", df, "part", "bigint")
    files = [r[0] for r in store.table("t").select(F.input_file_name()).distinct().collect()]
    # Three tasks hold both values; moving the rows first would leave a file per value.
    assert sorted(f.split("part=")[1][0] for f in files) == ["0"] * 3 + ["1"] * 3
    assert store.table("t").where("part = 1").count() == 30
