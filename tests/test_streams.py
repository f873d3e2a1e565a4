"""Streams over a landing folder: several batches, a restart with new files, a replayed batch."""

import glob
import os
import shutil

import pytest

from compare import data_dir, norm_rows
from starloom.plans import extract_reports as R
from starloom.streaming import sales_stream as S

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The sales extract split into six files, so lines arrive in several batches."""
    out = str(tmp_path_factory.mktemp("split")) + "/parts"
    spark.read.parquet(f"{data_dir(FOLDER)}/crm_sales_details.parquet").repartition(6).write.parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def rows(df):
    return sorted(norm_rows(df.collect()), key=repr)


def drop_last_commit(checkpoint):
    """Forget that the last batch committed, as after a crash just before the commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_in_two_deliveries(spark, parts, base, start, replay=True):
    landing = f"{base}/landing"
    land(parts[:3], landing)
    start(S.staged_sales_stream(spark, landing, max_files_per_trigger=1)).awaitTermination()
    land(parts[3:], landing)
    start(S.staged_sales_stream(spark, landing, max_files_per_trigger=2)).awaitTermination()
    if replay:
        drop_last_commit(f"{base}/checkpoint")
        start(S.staged_sales_stream(spark, landing, max_files_per_trigger=2)).awaitTermination()


def test_stream_staging_equals_batch(spark, parts, tmp_path):
    base = str(tmp_path)
    run_in_two_deliveries(
        spark, parts, base, lambda s: S.start_staging(s, f"{base}/table", f"{base}/checkpoint"), replay=False
    )
    got = spark.read.parquet(f"{base}/table")
    assert rows(got) == rows(R.stage_crm_sales(spark, data_dir(FOLDER)))


def aggregate_case(spark, parts, base, state_fn):
    run_in_two_deliveries(
        spark, parts, base, lambda s: S.start_changelog(state_fn(s), f"{base}/log", f"{base}/checkpoint")
    )
    return f"{base}/log"


def test_stream_monthly_sales(spark, parts, tmp_path):
    log = aggregate_case(spark, parts, str(tmp_path), S.monthly_sales_state)
    assert S.read_monthly_sales(spark, log).collect() == R.sales_by_date(spark, data_dir(FOLDER)).collect()


def test_stream_customer_sales(spark, parts, tmp_path):
    log = aggregate_case(spark, parts, str(tmp_path), S.customer_sales_state)
    src = data_dir(FOLDER)
    got = S.read_customer_sales(spark, log, R.star_customers(spark, src))
    assert rows(got) == rows(R.sales_by_customer(spark, src))


def test_stream_product_sales(spark, parts, tmp_path):
    log = aggregate_case(spark, parts, str(tmp_path), S.product_sales_state)
    src = data_dir(FOLDER)
    got = S.read_product_sales(spark, log, R.star_products(spark, src))
    assert rows(got) == rows(R.sales_by_product(spark, src))


def test_stream_kpi_totals(spark, parts, tmp_path):
    log = aggregate_case(spark, parts, str(tmp_path), S.kpi_totals_state)
    kpi = R.kpi_summary(spark, data_dir(FOLDER)).first()
    got = S.read_kpi_totals(spark, log).first()
    assert (got.total_sales, got.total_orders, got.avg_order_value) == (
        kpi.total_sales, kpi.total_orders, kpi.avg_order_value,
    )


def test_stream_kpi_totals_before_any_line(spark, tmp_path):
    base = str(tmp_path)
    os.makedirs(f"{base}/landing")
    S.start_changelog(
        S.kpi_totals_state(S.staged_sales_stream(spark, f"{base}/landing")), f"{base}/log", f"{base}/checkpoint"
    ).awaitTermination()
    got = S.read_kpi_totals(spark, f"{base}/log").first()
    assert (got.total_sales, got.total_orders, got.avg_order_value) == (0.0, 0, 0.0)


def test_stream_distinct_orders_by_month(spark, parts, tmp_path):
    base = str(tmp_path)
    lines = aggregate_case(spark, parts, f"{base}/lines", S.monthly_lines_state)
    distinct = aggregate_case(spark, parts, f"{base}/distinct", S.monthly_distinct_state)
    got = S.read_monthly_distinct(spark, lines, distinct)
    assert got.collect() == R.distinct_orders_by_month(spark, data_dir(FOLDER)).collect()


def test_stream_staging_from_csv_landing(spark, tmp_path):
    base = str(tmp_path)
    rows_in = spark.read.parquet(f"{data_dir(FOLDER)}/crm_sales_details.parquet").limit(2000)
    # Two CSV deliveries of the same extract layout.
    landing = f"{base}/landing/crm_sales_details.csv"
    rows_in.repartition(2).write.option("header", True).csv(landing)
    stream = S.staged_sales_stream(spark, landing, "csv", max_files_per_trigger=1)
    S.start_staging(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    from starloom.operators.staging import stage_crm_sales
    from starloom.sources.extracts import read_extract, ExtractSource

    batch = stage_crm_sales(read_extract(spark, ExtractSource(base + "/landing", "csv"), "crm_sales_details"))
    assert rows(spark.read.parquet(f"{base}/table")) == rows(batch)


def test_compacted_changelog_reads_the_same(spark, parts, tmp_path):
    base = str(tmp_path)
    landing, log, checkpoint = f"{base}/landing", f"{base}/log", f"{base}/checkpoint"
    keys, schema = ["customer_id"], S.CUSTOMER_SALES_SCHEMA

    def deliver(files):
        land(files, landing)
        q = S.start_changelog(
            S.customer_sales_state(S.staged_sales_stream(spark, landing, max_files_per_trigger=1)), log, checkpoint
        )
        q.awaitTermination()
        return q.lastProgress["batchId"]

    first = deliver(parts[:3])
    upto = S.compact_changelog(spark, log, keys, schema, first)
    assert rows(S.latest(spark, log, keys, schema, from_epoch=upto)) == rows(S.latest(spark, log, keys, schema))
    last = deliver(parts[3:])
    again = S.compact_changelog(spark, log, keys, schema, last, previous_epoch=upto)
    src = data_dir(FOLDER)
    expected = rows(R.sales_by_customer(spark, src))
    for start in (None, upto, again):
        assert rows(S.read_customer_sales(spark, log, R.star_customers(spark, src), from_epoch=start)) == expected


@pytest.mark.parametrize("state", [None, S.kpi_totals_state])
def test_a_later_file_without_a_column_fails_its_batch(spark, parts, tmp_path, state):
    base = str(tmp_path)
    land(parts[:1], f"{base}/landing")

    def start(lines):
        if state is None:
            return S.start_staging(lines, f"{base}/table", f"{base}/checkpoint")
        return S.start_changelog(state(lines), f"{base}/log", f"{base}/checkpoint")

    start(S.staged_sales_stream(spark, f"{base}/landing")).awaitTermination()
    # The stream is set up before the faulty file arrives.
    lines = S.staged_sales_stream(spark, f"{base}/landing")
    spark.read.parquet(parts[1]).drop("sls_due_dt").coalesce(1).write.parquet(f"{base}/lacking")
    land(glob.glob(f"{base}/lacking/part-*"), f"{base}/landing")
    with pytest.raises(Exception, match="sls_due_dt"):
        start(lines).awaitTermination()
