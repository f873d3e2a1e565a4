"""Staging, warehouse build, views, refresh and export jobs on small extract folders."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import data_dir, norm_rows
from starloom.operators import sales
from starloom.plans import extract_reports as R
from starloom.plans import jobs, reports
from starloom.schemas import CRM_EXTRACTS, ERP_EXTRACTS, LOADED_TABLES, STAGED_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.sources.store import TableStore

SMALL = "sf0.001"


def new_store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "warehouse"), "t_" + uuid.uuid4().hex[:10])


def copy_extracts(spark, target, names, change=None):
    """Copy extracts of the small folder to ``target``, optionally changing one."""
    for name in names:
        df = spark.read.parquet(f"{data_dir(SMALL)}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.write.parquet(f"{target}/{name}.parquet")


def rows(df):
    return sorted(norm_rows(df.collect()), key=repr)


def test_stage_counts_and_rerun_replaces(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    src = data_dir(SMALL)
    first = dict(jobs.stage_crm(spark, src, store).collect())
    again = dict(jobs.stage_crm(spark, src, store).collect())
    expected = {
        "crm_customer_info": spark.read.parquet(f"{src}/crm_cust_info.parquet").count(),
        "crm_product_info": spark.read.parquet(f"{src}/crm_prd_info.parquet").count(),
        "crm_sales_details": spark.read.parquet(f"{src}/crm_sales_details.parquet").count(),
    }
    assert first == again == expected
    assert store.table("crm_sales_details").count() == expected["crm_sales_details"]
    assert rows(store.table("crm_customer_info")) == rows(R.stage_crm_customers(spark, src))


def test_missing_extract_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "extracts")
    copy_extracts(spark, src, ["crm_cust_info", "crm_prd_info"])
    store = new_store(spark, scratch_dir)
    with pytest.raises(Exception):
        jobs.stage_crm(spark, src, store)
    assert not any(store.exists(t) for t in ["crm_customer_info", "crm_product_info", "crm_sales_details"])


def test_missing_column_fails_before_writing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "extracts")
    copy_extracts(spark, src, ERP_EXTRACTS, {"erp_loc_a101": lambda df: df.withColumnRenamed("CNTRY", "COUNTRY")})
    store = new_store(spark, scratch_dir)
    with pytest.raises(Exception, match="CNTRY"):
        jobs.stage_erp(spark, src, store)
    assert not store.exists("erp_customer_demographics")


def test_bad_strict_date_keeps_previous_tables(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    jobs.stage_crm(spark, data_dir(SMALL), store)
    before = {t: store.table(t).count() for t in ["crm_customer_info", "crm_sales_details"]}
    src = os.path.join(scratch_dir, "extracts")
    # A corrupted create date, made up for the test.
    bad_date = {"crm_cust_info": lambda df: df.withColumn("cst_create_date", F.lit("2021-13-45"))}
    copy_extracts(spark, src, CRM_EXTRACTS, bad_date)
    with pytest.raises(Exception):
        jobs.stage_crm(spark, src, store)
    assert {t: store.table(t).count() for t in before} == before


def test_bad_strict_date_on_new_store_writes_no_table(spark, scratch_dir):
    src = os.path.join(scratch_dir, "extracts")
    # A corrupted product start date, made up for the test.
    bad_date = {"crm_prd_info": lambda df: df.withColumn("prd_start_dt", F.lit("2021/01/01"))}
    copy_extracts(spark, src, CRM_EXTRACTS, bad_date)
    store = new_store(spark, scratch_dir)
    with pytest.raises(Exception, match="prd_start_dt"):
        jobs.stage_crm(spark, src, store)
    assert not any(store.exists(t) for t in ["crm_customer_info", "crm_product_info", "crm_sales_details"])


def test_warehouse_views_match_reports_and_fallback(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    src = data_dir(SMALL)
    audit = dict(jobs.full_refresh(spark, src, store).collect())
    assert list(audit) == LOADED_TABLES
    assert audit["fact_sales"] == audit["crm_sales_details"]
    assert dict(jobs.load_audit(store).collect()) == audit
    fact, customers, products = (store.table(n) for n in ("fact_sales", "dim_customers", "dim_products"))
    expected = {
        "sales_by_customer": sales.sales_by_customer(fact, customers),
        "sales_by_product": sales.sales_by_product(fact, products),
        "sales_by_date": sales.sales_by_date(fact),
    }
    via_views, source = reports.aggregate_reports(store)
    assert source == "views"
    for name, df in expected.items():
        assert rows(via_views[name]) == rows(df)
        assert rows(df) == rows(getattr(R, name)(spark, src))
    for view in reports.AGGREGATE_VIEWS.values():
        store.drop_view(view)
    direct, source = reports.aggregate_reports(store)
    assert source == "tables"
    for name, df in expected.items():
        assert rows(direct[name]) == rows(df)
    counts = dict(jobs.publish_views(spark, store).collect())
    assert counts["vw_sales_by_date"] == expected["sales_by_date"].count()


def test_refresh_twice_is_identical(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    src = data_dir(SMALL)
    first = jobs.full_refresh(spark, src, store).collect()
    snapshot = {t: rows(store.table(t)) for t in LOADED_TABLES}
    assert jobs.full_refresh(spark, src, store).collect() == first
    assert {t: rows(store.table(t)) for t in LOADED_TABLES} == snapshot


def test_readiness_needs_warehouse_tables(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    with pytest.raises(reports.WarehouseNotReady):
        reports.aggregate_reports(store)


def test_dashboard_bundle(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    jobs.full_refresh(spark, data_dir(SMALL), store)
    bundle = reports.as_one_frame(reports.dashboard_reports(store))
    per_report = dict(bundle.groupBy("report").count().collect())
    assert per_report["kpi_summary"] == 1 and per_report["top_customers"] == 10
    assert per_report["customer_listing"] == store.table("dim_customers").count()
    for name, report in reports.dashboard_reports(store).items():
        if per_report.get(name, 0) <= 100:
            packed = bundle.where(F.col("report") == name).orderBy("position").collect()
            want = [json.loads(x) for x in report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0]]
            assert [json.loads(r["row"]) for r in packed] == want, name
            assert all(set(json.loads(r["row"])) == set(report.columns) for r in packed)


def test_refresh_from_csv_extracts_equals_parquet(spark, scratch_dir):
    from starloom.sources.extracts import ExtractSource

    src = os.path.join(scratch_dir, "csv")
    for name in CRM_EXTRACTS + ERP_EXTRACTS:
        (
            spark.read.parquet(f"{data_dir(SMALL)}/{name}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{src}/{name}.csv")
        )
    from_csv = new_store(spark, scratch_dir)
    from_parquet = new_store(spark, scratch_dir)
    audit = jobs.full_refresh(spark, ExtractSource(src, "csv"), from_csv).collect()
    assert audit == jobs.full_refresh(spark, data_dir(SMALL), from_parquet).collect()
    for name in LOADED_TABLES:
        assert rows(from_csv.table(name)) == rows(from_parquet.table(name)), name


def test_refresh_from_system_named_csv_folders(spark, scratch_dir):
    from starloom.sources.extracts import SYSTEM_FILE_NAMES, ExtractSource

    folders = {"crm": os.path.join(scratch_dir, "source_crm"), "erp": os.path.join(scratch_dir, "source_erp")}
    for name in CRM_EXTRACTS + ERP_EXTRACTS:
        folder = folders["crm"] if name in CRM_EXTRACTS else folders["erp"]
        (
            spark.read.parquet(f"{data_dir(SMALL)}/{name}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{SYSTEM_FILE_NAMES[name]}")
        )
    from_csv = new_store(spark, scratch_dir)
    audit = jobs.full_refresh(
        spark,
        ExtractSource.system_delivery(folders["crm"]),
        from_csv,
        erp_source=ExtractSource.system_delivery(folders["erp"]),
    ).collect()
    from_parquet = new_store(spark, scratch_dir)
    assert audit == jobs.full_refresh(spark, data_dir(SMALL), from_parquet).collect()
    assert rows(from_csv.table("dim_customers")) == rows(from_parquet.table("dim_customers"))


def test_failed_first_build_leaves_no_warehouse(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    jobs.stage_crm(spark, data_dir(SMALL), store)
    with pytest.raises(Exception):
        jobs.build_warehouse(spark, store)  # the ERP tables are missing
    with pytest.raises(reports.WarehouseNotReady):
        reports.aggregate_reports(store)


def test_stored_tables_have_the_declared_schema(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    jobs.full_refresh(spark, data_dir(SMALL), store)
    declared = STAGED_SCHEMAS | WAREHOUSE_SCHEMAS
    for name in LOADED_TABLES:
        assert store.table(name).dtypes == [(f.name, f.dataType.simpleString()) for f in declared[name]], name


def test_accepted_and_quarantined_lines_are_the_fact(spark, scratch_dir):
    store = new_store(spark, scratch_dir)
    jobs.stage_crm(spark, data_dir(SMALL), store)
    faulty = jobs.quarantine_sales(store)
    accepted = store.table("accepted_sales")
    assert rows(accepted.unionByName(faulty.drop("reasons"))) == rows(R.fact_sales(spark, data_dir(SMALL)))
    assert accepted.count() == accepted.distinct().count() > 0
    # Without any line both tables are there and empty.
    store.replace("crm_sales_details", store.table("crm_sales_details").where("false"))
    assert jobs.quarantine_sales(store).count() == store.table("accepted_sales").count() == 0
