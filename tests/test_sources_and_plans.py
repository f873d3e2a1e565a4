"""CSV extracts, approximate counts, and the shape of the physical plans."""

import os

import pytest

from compare import data_dir
from starloom.plans import extract_reports as R
from starloom.sources.extracts import ExtractSource, read_extract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_csv(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")


def test_csv_extract_tokens_and_spaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "crm_cust_info.csv")
    # Customers made up for the test.
    write_csv(
        path,
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        ["1,K1,,Lee ,NA,n/a,2020-01-01", "NA,K2,Ann,\"Smith, Jr\",M,F,NULL"],
    )
    got = read_extract(spark, ExtractSource(scratch_dir, "csv"), "crm_cust_info").collect()
    assert got[0].cst_firstname is None and got[0].cst_lastname == "Lee "
    assert got[0].cst_marital_status is None and got[0].cst_gndr is None
    assert got[1].cst_id is None and got[1].cst_lastname == "Smith, Jr" and got[1].cst_create_date is None


def test_csv_binds_by_name_and_fails_on_missing_column(spark, scratch_dir):
    write_csv(os.path.join(scratch_dir, "erp_loc_a101.csv"), "CNTRY,CID", ["DE,CX-1"])
    got = read_extract(spark, ExtractSource(scratch_dir, "csv"), "erp_loc_a101").first()
    assert (got.CID, got.CNTRY) == ("CX-1", "DE")
    write_csv(os.path.join(scratch_dir, "erp_px_cat_g1v2.csv"), "ID,CAT,SUB_CAT,MAINTENANCE", ["A_B,c,s,Yes"])
    with pytest.raises(ValueError, match="SUBCAT"):
        read_extract(spark, ExtractSource(scratch_dir, "csv"), "erp_px_cat_g1v2")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, folder):
    src = data_dir(folder)
    exact = {(r.year, r.month): r for r in R.distinct_orders_by_month(spark, src).collect()}
    for r in R.approx_distinct_orders_by_month(spark, src).collect():
        e = exact[(r.year, r.month)]
        assert r.order_lines == e.order_lines
        assert abs(r.approx_distinct_orders - e.distinct_orders) <= 0.05 * e.distinct_orders
    for r in R.approx_distinct_customers_by_month(spark, src).collect():
        e = exact[(r.year, r.month)]
        assert abs(r.approx_customers - e.distinct_customers) <= 0.05 * e.distinct_customers
    again = R.approx_distinct_orders_by_month(spark, src).collect()
    assert again == R.approx_distinct_orders_by_month(spark, src).collect()


def test_no_python_in_report_plans(spark):
    src = data_dir("sf0.001")
    for fn in [R.sales_by_customer, R.sales_by_product, R.kpi_summary, R.sales_by_product_valid_version, R.unmatched_key_report]:
        text = plan_text(fn(spark, src))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_top_k_plans_as_take_ordered(spark):
    df = R.top_customers(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_fact_scan_reads_only_needed_columns(spark):
    df = R.sales_by_date(spark, data_dir("sf0.001"))
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    assert scans and all("sls_prd_key" not in s and "sls_price" not in s for s in scans)


def test_sales_facts_preaggregate_before_joining(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(R.sales_by_customer(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The fact reaches the join only after a partial and a final aggregation by customer_id.
    join_at = text.index("SortMergeJoin")
    assert text.count("HashAggregate", join_at) >= 2


def test_csv_files_with_columns_in_another_order_are_not_mixed_up(spark, scratch_dir):
    # Two made-up category files; the second has two columns exchanged.
    folder = f"{scratch_dir}/erp_px_cat_g1v2.csv"
    import os

    os.makedirs(folder)
    for name, header, row in (("a", "ID,CAT,SUBCAT,MAINTENANCE", "AA_BB,Cat,Sub,Yes"), ("b", "ID,SUBCAT,CAT,MAINTENANCE", "CC_DD,Sub,Cat,No")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(f"{header}\n{row}\n")
    from starloom.sources.extracts import ExtractSource, read_extract

    with pytest.raises(Exception, match="(?i)header|schema"):
        read_extract(spark, ExtractSource(scratch_dir, "csv"), "erp_px_cat_g1v2").collect()


def test_counts_of_an_empty_extract_are_zero(spark):
    from starloom.operators.orders import distinct_order_count
    from starloom.operators.quality import sales_date_parse_report

    empty = spark.createDataFrame([], "sls_order_dt bigint, sls_ship_dt bigint, sls_due_dt bigint")
    assert [tuple(r)[1:5] for r in sales_date_parse_report(empty).collect()] == [(0, 0, 0, 0)] * 3
    assert tuple(distinct_order_count(spark.createDataFrame([], "order_number string")).first()) == (0, 0, 0)
