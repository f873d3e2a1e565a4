"""Streaming jobs run over the sales extract of a delivery folder, to completion.

Each function streams the sales lines of the extract source into a new
folder under the session's shared folder (sink and checkpoint), processes
everything available, and returns the result as the stream left it.  With a
landing folder that keeps receiving files, the same ``sales_stream`` calls
run continuously instead (``available_now=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import extract_reports
from starloom.schemas import STAGED_SCHEMAS
from starloom.session import fresh_dir
from starloom.sources.extracts import ExtractSource, as_source
from starloom.streaming import sales_stream as S


def _lines(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    src = as_source(source)
    return S.staged_sales_stream(spark, src.stream_path(S.SALES_EXTRACT), src.format)


def _run(query) -> None:
    query.awaitTermination()


def stream_stage_sales(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Staged sales lines appended by a stream; ends equal to batch staging."""
    base = fresh_dir(spark, "stream-stage")
    _run(S.start_staging(_lines(spark, source), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(STAGED_SCHEMAS["crm_sales_details"]).parquet(f"{base}/table")


def stream_sales_by_date(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Monthly sales maintained over the stream, backdated lines included."""
    base = fresh_dir(spark, "stream-month")
    _run(S.start_changelog(S.monthly_sales_state(_lines(spark, source)), f"{base}/log", f"{base}/checkpoint"))
    return S.read_monthly_sales(spark, f"{base}/log")


def stream_sales_by_customer(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Sales per customer maintained over the stream, joined to the current customer dimension."""
    base = fresh_dir(spark, "stream-customer")
    _run(S.start_changelog(S.customer_sales_state(_lines(spark, source)), f"{base}/log", f"{base}/checkpoint"))
    return S.read_customer_sales(spark, f"{base}/log", extract_reports.ExtractStar(spark, source).customer_weights())


def stream_sales_by_product(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Sales per product version maintained over the stream, joined to the current product dimension."""
    base = fresh_dir(spark, "stream-product")
    _run(S.start_changelog(S.product_sales_state(_lines(spark, source)), f"{base}/log", f"{base}/checkpoint"))
    return S.read_product_sales(spark, f"{base}/log", extract_reports.star_products(spark, source))


def stream_kpi_totals(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Running total sales, line count and average line value over the stream."""
    base = fresh_dir(spark, "stream-kpi")
    _run(S.start_changelog(S.kpi_totals_state(_lines(spark, source)), f"{base}/log", f"{base}/checkpoint"))
    return S.read_kpi_totals(spark, f"{base}/log")


def stream_distinct_orders_by_month(spark: SparkSession, source: ExtractSource | str) -> DataFrame:
    """Lines, distinct orders and distinct customers per month, exact over the stream."""
    base = fresh_dir(spark, "stream-distinct")
    _run(S.start_changelog(S.monthly_lines_state(_lines(spark, source)), f"{base}/lines", f"{base}/lines-checkpoint"))
    _run(
        S.start_changelog(
            S.monthly_distinct_state(_lines(spark, source)), f"{base}/distinct", f"{base}/distinct-checkpoint"
        )
    )
    return S.read_monthly_distinct(spark, f"{base}/lines", f"{base}/distinct")
