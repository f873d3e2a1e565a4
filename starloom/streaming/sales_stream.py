"""Sales lines as a stream: staging and the sales aggregates kept up to date.

Lines arrive as files in a landing folder, in any order and any batch size.
Each stream is a Structured Streaming query with its own checkpoint, so it
restarts where it stopped, neither losing nor repeating a line.

- Staging appends staged lines to a Parquet table through the file sink,
  whose commit log makes the table exactly-once.
- Aggregates keep their running totals in Spark's state store, keyed by
  month, customer id, product key or nothing (the totals).  No watermark is
  used: a backdated line, however late, updates its own month.  Each
  micro-batch writes the rows it changed to a changelog folder of its own
  (``epoch=<batch>/attempt=<id>``); a replayed batch writes identical rows,
  so reading the latest row per key is exact.  ``compact_changelog`` folds
  the log up to a committed batch so readers can skip older folders.
- Customer and product reports join the dimension when they are read: the
  stream aggregates per key (partial aggregation collapses a hot key inside
  each task), and the small per-key result meets the dimension as it
  currently stands.
- Distinct orders and customers per month keep one state entry per
  (month, value), spread over the state store's partitions, via streaming
  deduplication.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.labels import full_name
from starloom.functions.money import cents, from_cents
from starloom.operators.dimensions import fact_sales, row_weight
from starloom.operators.staging import stage_crm_sales
from starloom.schemas import EXTRACT_COLUMNS
from starloom.sources.extracts import bind_extract

SALES_EXTRACT = "crm_sales_details"


# Values that no sales line has, in SQL; a column that a Parquet file lacks reads as these instead of NULL.
ABSENT = {
    T.LongType(): "-9223372036854775807L",
    T.DoubleType(): "-1.7976931348623157E308D",
    T.StringType(): "'(this file has no such column)'",
}


def raw_sales_schema() -> T.StructType:
    """Declared columns of the raw sales extract, as a stream source needs them up front."""
    return T.StructType(
        [T.StructField(c, t, True, {"EXISTS_DEFAULT": ABSENT[t]}) for c, t in EXTRACT_COLUMNS[SALES_EXTRACT]]
    )


def _complete(raw: DataFrame) -> DataFrame:
    """``raw`` as it is, or an error that names a declared column which one of its files lacks."""
    checks = F.lit(True)
    for name, kind in EXTRACT_COLUMNS[SALES_EXTRACT]:
        fault = F.raise_error(F.lit(f"a file of extract {SALES_EXTRACT} lacks declared column {name}")).cast("boolean")
        checks = F.when(F.col(name).eqNullSafe(F.expr(ABSENT[kind])), fault).otherwise(checks)
    return raw.where(checks)


def staged_sales_stream(
    spark: SparkSession, path: str, file_format: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Staged sales lines read as a stream from ``path`` (a folder or a glob of extract files).

    CSV files whose header names other columns, or in another order, fail their
    batch.  Parquet files already there must have all declared columns, or the
    stream does not start; a later file without one fails its batch.
    """
    reader = spark.readStream.format(file_format)
    if file_format == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).schema(
            T.StructType([T.StructField(c, T.StringType(), True) for c, _ in EXTRACT_COLUMNS[SALES_EXTRACT]])
        )
    else:
        try:
            present = spark.read.parquet(path)
        except AnalysisException:  # nothing has arrived yet
            present = None
        if present is not None:
            bind_extract(present, SALES_EXTRACT, as_text=False)
        reader = reader.schema(raw_sales_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    if file_format == "parquet":
        raw = _complete(raw)
    return stage_crm_sales(bind_extract(raw, SALES_EXTRACT, as_text=file_format == "csv"))


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_staging(
    staged: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append staged lines to the Parquet table at ``table_path``, exactly once."""
    writer = staged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start(table_path)


def _changelog_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{sink}/epoch={epoch}/attempt={uuid.uuid4().hex}")

    return write


def start_changelog(
    aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's changed rows to ``sink``."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(sink))
    )
    return _trigger(writer, available_now, processing_time).start()


def latest(
    spark: SparkSession,
    sink: str,
    keys: list[str],
    schema: T.StructType,
    from_epoch: int | None = None,
    until_epoch: int | None = None,
) -> DataFrame:
    """The current row of every key in a changelog: the one from the latest batch.

    ``from_epoch`` (a batch a compaction covered, see ``compact_changelog``)
    skips the folders of earlier batches; ``until_epoch`` reads the state as
    of that batch.
    """
    log_schema = T.StructType(
        list(schema.fields) + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    try:
        log = spark.read.schema(log_schema).parquet(sink)
    except AnalysisException:
        # No batch has run yet, so the changelog folder does not exist.
        log = spark.createDataFrame([], log_schema)
    if from_epoch is not None:
        log = log.where(F.col("epoch") >= from_epoch)
    if until_epoch is not None:
        log = log.where(F.col("epoch") <= until_epoch)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_row"))
    return newest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def compact_changelog(
    spark: SparkSession,
    sink: str,
    keys: list[str],
    schema: T.StructType,
    upto_epoch: int,
    previous_epoch: int | None = None,
) -> int:
    """Fold a changelog up to committed batch ``upto_epoch`` into one more batch folder.

    The latest row of every key as of ``upto_epoch`` is written under that
    batch, so a reader passing ``from_epoch=upto_epoch`` to ``latest`` reads
    only this folder and later batches.  ``upto_epoch`` must be a batch the
    stream has committed (``StreamingQuery.lastProgress["batchId"]``);
    ``previous_epoch`` is the batch of the previous compaction, which bounds
    this one's read.  Nothing is removed: earlier folders stay for the
    storage's own retention rules, and a compaction cut short leaves rows equal
    to what a full read picks, so it never changes a result.
    """
    current = latest(spark, sink, keys, schema, from_epoch=previous_epoch, until_epoch=upto_epoch)
    current.select(*schema.fieldNames()).write.mode("errorifexists").parquet(
        f"{sink}/epoch={upto_epoch}/attempt=compacted-{uuid.uuid4().hex}"
    )
    return upto_epoch


# Aggregates over the stream of staged lines, and how to read each one.


def _months(fact: DataFrame) -> list:
    return [
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
    ]


def monthly_sales_state(staged: DataFrame) -> DataFrame:
    """Running lines and cents per order month (undated lines as one group)."""
    fact = fact_sales(staged)
    return fact.groupBy(*_months(fact)).agg(
        F.count("order_number").alias("order_count"), F.sum(cents(F.col("sales_amount"))).alias("amount")
    )


MONTHLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)


def read_monthly_sales(spark: SparkSession, sink: str, from_epoch: int | None = None) -> DataFrame:
    """Sales by month as the stream has seen it so far, in the form of the batch report."""
    return (
        latest(spark, sink, ["year", "month"], MONTHLY_SALES_SCHEMA, from_epoch)
        .select("year", "month", "order_count", from_cents(F.col("amount")).alias("total_sales"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def customer_sales_state(staged: DataFrame) -> DataFrame:
    """Running lines and cents per known customer id."""
    fact = fact_sales(staged)
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_number").alias("lines"), F.sum(cents(F.col("sales_amount"))).alias("amount"))
    )


CUSTOMER_SALES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)


def read_customer_sales(
    spark: SparkSession, sink: str, customers: DataFrame, from_epoch: int | None = None
) -> DataFrame:
    """Sales per customer so far, joined to the customer dimension (or its weighted form) as it stands now."""
    state = latest(spark, sink, ["customer_id"], CUSTOMER_SALES_SCHEMA, from_epoch)
    joined = state.join(
        customers.select("customer_id", "first_name", "last_name", "country", row_weight(customers).alias("_w")),
        "customer_id",
    )
    return (
        joined.groupBy(
            "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"), "country"
        )
        .agg(
            F.sum(F.col("lines") * F.col("_w")).cast("long").alias("order_count"),
            from_cents(F.sum(F.col("amount") * F.col("_w"))).alias("total_sales"),
        )
        .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("customer_id"))
    )


def product_sales_state(staged: DataFrame) -> DataFrame:
    """Running lines, units and cents per product key."""
    fact = fact_sales(staged)
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count("order_number").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(cents(F.col("sales_amount"))).alias("amount"),
        )
    )


PRODUCT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)


def read_product_sales(
    spark: SparkSession, sink: str, products: DataFrame, from_epoch: int | None = None
) -> DataFrame:
    """Sales per product version so far, each line counted once per version of its key."""
    state = latest(spark, sink, ["product_key"], PRODUCT_SALES_SCHEMA, from_epoch)
    joined = state.join(
        products.select("product_key", "product_id", "product_name", "category", "subcategory"), "product_key"
    )
    return (
        joined.groupBy("product_id", "product_name", "category", "subcategory")
        .agg(
            F.sum("lines").cast("long").alias("order_count"),
            F.sum("units").cast("long").alias("total_quantity"),
            from_cents(F.sum("amount")).alias("total_sales"),
        )
        .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("product_id"))
    )


def kpi_totals_state(staged: DataFrame) -> DataFrame:
    """Running cents and line count over all lines, under one constant key."""
    fact = fact_sales(staged)
    return fact.agg(
        F.sum(cents(F.col("sales_amount"))).alias("amount"), F.count(F.lit(1)).alias("lines")
    ).withColumn("_one", F.lit(1))


KPI_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("amount", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("_one", T.IntegerType()),
    ]
)


def read_kpi_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Running total sales, line count and average line value; zeros before any line."""
    state = latest(spark, sink, ["_one"], KPI_TOTALS_SCHEMA)
    zero = spark.range(1).select(
        F.lit(None).cast("long").alias("amount"), F.lit(0).cast("long").alias("lines")
    )
    row = state.select("amount", "lines").unionByName(zero).agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    )
    total = F.coalesce(from_cents(F.col("amount")), F.lit(0.0))
    return row.select(
        total.alias("total_sales"),
        F.col("lines").cast("long").alias("total_orders"),
        F.coalesce(F.try_divide(total, F.col("lines")), F.lit(0.0)).alias("avg_order_value"),
    )


def monthly_lines_state(staged: DataFrame) -> DataFrame:
    """Running line count per order month."""
    fact = fact_sales(staged)
    return fact.groupBy(*_months(fact)).agg(F.count(F.lit(1)).alias("order_lines"))


def monthly_distinct_state(staged: DataFrame) -> DataFrame:
    """Distinct order numbers and customer ids per month, from deduplicated (month, kind, value) rows."""
    fact = fact_sales(staged)
    tagged = fact.select(
        *_months(fact),
        F.explode(
            F.array(
                F.struct(F.lit("order").alias("kind"), F.col("order_number").alias("value")),
                F.struct(F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("value")),
            )
        ).alias("_t"),
    ).select("year", "month", F.col("_t.kind").alias("kind"), F.col("_t.value").alias("value"))
    return (
        tagged.where(F.col("value").isNotNull())
        .dropDuplicates(["year", "month", "kind", "value"])
        .groupBy("year", "month", "kind")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )


MONTHLY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("order_lines", T.LongType()),
    ]
)
MONTHLY_DISTINCT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("distinct_values", T.LongType()),
    ]
)


def read_monthly_distinct(spark: SparkSession, lines_sink: str, distinct_sink: str) -> DataFrame:
    """Lines, distinct orders and distinct customers per month, from the two changelogs."""
    lines = latest(spark, lines_sink, ["year", "month"], MONTHLY_LINES_SCHEMA)
    distinct = (
        latest(spark, distinct_sink, ["year", "month", "kind"], MONTHLY_DISTINCT_SCHEMA)
        .groupBy("year", "month")
        .agg(
            F.sum(F.when(F.col("kind") == "order", F.col("distinct_values"))).alias("distinct_orders"),
            F.sum(F.when(F.col("kind") == "customer", F.col("distinct_values"))).alias("distinct_customers"),
        )
    )
    cond = lines["year"].eqNullSafe(distinct["year"]) & lines["month"].eqNullSafe(distinct["month"])
    return (
        lines.join(distinct, cond, "left")
        .select(
            lines["year"],
            lines["month"],
            lines["order_lines"],
            F.coalesce(distinct["distinct_orders"], F.lit(0)).cast("long").alias("distinct_orders"),
            F.coalesce(distinct["distinct_customers"], F.lit(0)).cast("long").alias("distinct_customers"),
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )
