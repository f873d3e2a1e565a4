"""Hand-written edge cases for the column rules, staging, joins and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, keys, labels, tokens
from starloom.operators import dimensions, sales, staging


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_null_tokens_exact_match_only(spark):
    values = ["", "NA", "n/a", "NULL", "#N/A", " NA", "na", "Smith ", "\tx", None]
    got = [r[0] for r in one_col(spark, values).select(tokens.null_tokens(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, " NA", "na", "Smith ", "\tx", None]


def test_strict_iso_date(spark):
    ok = one_col(spark, ["2020-02-29", None]).select(dates.strict_iso_date(F.col("v"), "v")).collect()
    assert [r[0] for r in ok] == [dt.date(2020, 2, 29), None]
    for bad in ["not-a-date", "2020-02-30", "2020-1-5", " 2020-01-05"]:
        with pytest.raises(Exception):
            one_col(spark, [bad]).select(dates.strict_iso_date(F.col("v"), "v")).collect()


def test_lenient_compact_date(spark):
    values = [20101229, 0, 32154, 2010122, 20100230, 99991231, 20101329, 16770922, 16770921, 22620411, 22620412, -20101229, None]
    got = [r[0] for r in one_col(spark, values, "bigint").select(dates.lenient_compact_date(F.col("v"))).collect()]
    assert got == [
        dt.date(2010, 12, 29), None, None, None, None, None, None,
        dt.date(1677, 9, 22), None, dt.date(2262, 4, 11), None, None, None,
    ]


def test_lenient_iso_date(spark):
    values = ["2050-01-01", "9999-09-13", "1500-01-01", "unknown", "1980-02-30", "12/07/1979", "1677-09-22", None]
    got = [r[0] for r in one_col(spark, values).select(dates.lenient_iso_date(F.col("v"))).collect()]
    assert got == [dt.date(2050, 1, 1), None, None, None, None, None, dt.date(1677, 9, 22), None]


def test_key_rules(spark):
    df = one_col(spark, ["NASAAW1", "NASAW1", "AW1NASA", "nasaAW1"])
    assert [r[0] for r in df.select(keys.strip_token(F.col("v"))).collect()] == ["AW1", "W1", "AW1", "nasaAW1"]
    assert one_col(spark, ["AW-00-1"]).select(keys.remove_hyphens(F.col("v"))).first()[0] == "AW001"
    df = one_col(spark, ["CO-RF-X", "CO", "CA-TE-LX-00001A-M"])
    assert [r[0] for r in df.select(keys.category_key(F.col("v"), 1)).collect()] == ["CO", "CO", "CA"]
    assert [r[0] for r in df.select(keys.category_key(F.col("v"), 2)).collect()] == ["CO_RF", "CO", "CA_TE"]


def test_labels(spark):
    df = spark.createDataFrame([(1234.5, 60000), (-1234.5, 0), (0.005, 1234567)], "x double, n bigint")
    got = df.select(labels.money_label(F.col("x")), labels.count_label(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [("$1,234.50", "60,000"), ("$-1,234.50", "0"), ("$0.01", "1,234,567")]
    # Names made up for the test.
    names = spark.createDataFrame([("Ann", "Lee"), (None, "Lee")], "a string, b string")
    assert [r[0] for r in names.select(labels.full_name(F.col("a"), F.col("b"))).collect()] == ["Ann Lee", None]


def test_trim_spaces_keeps_tabs(spark):
    # Customers made up for the test.
    df = spark.createDataFrame(
        [(1, "k", "  Ann  ", "\tLee\t", "M", "F", "2020-01-01"), (2, "k2", "   ", None, "s", None, None)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string",
    )
    got = staging.stage_crm_customers(df).collect()
    assert (got[0].cst_firstname, got[0].cst_lastname) == ("Ann", "\tLee\t")
    assert got[1].cst_firstname == "" and got[1].cst_marital_status == "s"


def test_recodes_exact_only(spark):
    df = spark.createDataFrame(
        [("a", "1980-01-01", g) for g in ["Male", "male", "Male ", "Female", " F", None]], "CID string, BDATE string, GEN string"
    )
    assert [r.GEN for r in staging.stage_erp_demographics(df).collect()] == ["M", "male", "Male ", "F", " F", None]
    cats = spark.createDataFrame([("A_B", "c", "s", m) for m in ["Yes", "No", "yes", None]], "ID string, CAT string, SUBCAT string, MAINTENANCE string")
    assert [r.MAINTENANCE for r in staging.stage_erp_categories(cats).collect()] == ["true", "false", "yes", None]


CUST = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
FACT = "order_number string, product_key string, customer_id bigint, order_date date, ship_date date, due_date date, sales_amount double, quantity bigint, unit_price double"


def test_join_fanout_and_null_keys(spark):
    # Customers made up for the test.
    customers = spark.createDataFrame(
        [(1, "K1", "A", "B", "M", "M", None), (2, None, "C", "D", "S", "F", None)], CUST
    )
    demo = spark.createDataFrame([("NASAK1", dt.date(1980, 1, 1), "M"), ("K1", dt.date(1981, 1, 1), "M"), (None, None, "F")], "CID string, BDATE date, GEN string")
    loc = spark.createDataFrame([("K-1", "DE"), (None, "FR")], "CID string, CNTRY string")
    dim = dimensions.dim_customers(customers, demo, loc)
    assert sorted((r.customer_id, str(r.birth_date), r.country) for r in dim.collect()) == [
        (1, "1980-01-01", "DE"), (1, "1981-01-01", "DE"), (2, "None", None)
    ]
    safe = dimensions.dim_customers(customers, demo, loc, null_safe=True)
    assert sorted((r.customer_id, str(r.birth_date), r.country) for r in safe.collect()) == [
        (1, "1980-01-01", "DE"), (1, "1981-01-01", "DE"), (2, "None", "FR")
    ]
    fact = spark.createDataFrame(
        [("SO1", "P", 1, None, None, None, 10.0, 1, 10.0), (None, "P", 1, None, None, None, 5.0, 1, 5.0), ("SO2", "P", 9, None, None, None, 7.0, 1, 7.0)],
        FACT,
    )
    by_customer = sales.sales_by_customer(fact, dim).collect()
    # Two dimension rows for customer 1: each line counts twice; the NULL order number is not counted.
    assert [(r.customer_id, r.customer_name, r.order_count, r.total_sales) for r in by_customer] == [(1, "A B", 2, 30.0)]


def test_version_fanout_and_category_share(spark):
    products = spark.createDataFrame(
        [(i, "K", f"n{i}", 1.0, "R ", "C", "S", "true", dt.date(2020, i, 1), None) for i in (1, 2, 3)],
        "product_id bigint, product_key string, product_name string, product_cost double, product_line string, "
        "category string, subcategory string, maintenance_required string, start_date date, end_date date",
    )
    fact = spark.createDataFrame([("SO1", "K", 1, None, None, None, 10.0, 2, 5.0)], FACT)
    by_product = sales.sales_by_product(fact, products)
    assert [(r.product_id, r.total_sales, r.total_quantity) for r in by_product.collect()] == [(1, 10.0, 2), (2, 10.0, 2), (3, 10.0, 2)]
    cat = sales.sales_by_category(by_product).collect()
    assert [(r.category, r.total_sales, r.share) for r in cat] == [("C", 30.0, 1.0)]


def test_null_totals_order_and_top(spark):
    rows = [(i, f"c{i}", "X", 1, float(i)) for i in range(1, 12)] + [(99, "null", "X", 1, None), (0, "tie", "X", 1, 1.0)]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string, country string, order_count bigint, total_sales double")
    top = [r.customer_id for r in sales.top_customers(df).collect()]
    assert top == [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]
    df2 = spark.createDataFrame([(1, "a", "X", 1, 1.0), (2, "b", "X", 1, None)], df.schema)
    assert [r.customer_id for r in sales.top_customers(df2).collect()] == [1, 2]
    ties = spark.createDataFrame([(i, "n", "X", 1, 5.0) for i in range(15, 0, -1)], df.schema)
    assert [r.customer_id for r in sales.top_customers(ties).collect()] == list(range(1, 11))


def test_kpis_empty_and_null_amounts(spark):
    products = spark.createDataFrame([], "product_id bigint")
    customers = spark.createDataFrame([], "customer_id bigint")
    empty = spark.createDataFrame([], FACT)
    row = sales.kpi_summary(empty, customers, products).first()
    assert (row.total_sales, row.total_orders, row.avg_order_value) == (0.0, 0, 0.0)
    fact = spark.createDataFrame(
        [("SO1", "P", 1, None, None, None, 10.0, 1, 10.0), ("SO2", "P", 1, None, None, None, None, 1, 1.0)], FACT
    )
    row = sales.kpi_summary(fact, customers, products).first()
    assert (row.total_sales, row.total_orders, row.avg_order_value) == (10.0, 2, 5.0)


def test_sales_by_date_null_group_last_and_trend(spark):
    fact = spark.createDataFrame(
        [
            ("SO1", "P", 1, None, None, None, 1.0, 1, 1.0),
            ("SO2", "P", 1, dt.date(2020, 2, 3), None, None, 2.0, 1, 2.0),
            ("SO3", "P", 1, dt.date(2019, 12, 31), None, None, None, 1, 2.0),
        ],
        FACT,
    )
    by_date = sales.sales_by_date(fact).collect()
    assert [(r.year, r.month, r.total_sales) for r in by_date] == [(2019, 12, None), (2020, 2, 2.0), (None, None, 1.0)]
    trend = sales.monthly_trend(sales.sales_by_date(fact)).collect()
    assert [r.date for r in trend] == [dt.date(2019, 12, 1), dt.date(2020, 2, 1)]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)] * 1000, "x double")
    assert df.agg(sales.money_sum(F.col("x"))).first()[0] == 600.0


def test_latest_customer_rows_ties_and_missing(spark):
    from starloom.operators.quality import latest_customer_rows

    # Customers made up for the test.
    rows = [
        (1, "K1", "Old", "A", "M", "M", dt.date(2020, 1, 1)),
        (1, "K1", "New", "A", "M", "M", dt.date(2021, 1, 1)),
        (2, "K2", "Dated", "B", "S", "F", dt.date(2019, 1, 1)),
        (2, "K2", "Undated", "B", "S", "F", None),
        (3, "K3", "Ann", "C", "M", "F", dt.date(2022, 5, 5)),
        (3, "K3", "Bob", "C", "M", "F", dt.date(2022, 5, 5)),
        (None, "K1", "NoId", "D", "S", "M", None),
        (None, "K1", "NoId", "D", "S", "M", None),
    ]
    got = latest_customer_rows(spark.createDataFrame(rows, CUST)).collect()
    assert sorted((r.cst_id or 0, r.cst_firstname) for r in got) == [(0, "NoId"), (0, "NoId"), (1, "New"), (2, "Dated"), (3, "Bob")]


def test_dimensions_keep_crm_rows_when_erp_keys_unique(spark):
    from starloom.plans.extract_reports import ExtractStar
    from compare import data_dir

    star = ExtractStar(spark, data_dir("sf0.01"))
    customers = star.staged("crm_cust_info")
    # Keep one ERP row per reconciled key, so no customer can fan out.
    demo = star.staged("erp_cust_az12").dropDuplicates(["CID"])
    loc = star.staged("erp_loc_a101").dropDuplicates(["CID"])
    demo = demo.withColumn("_k", keys.strip_token(F.col("CID"))).dropDuplicates(["_k"]).drop("_k")
    assert dimensions.dim_customers(customers, demo, loc).count() == customers.count()
    products = star.staged("crm_prd_info")
    assert dimensions.dim_products(products, star.staged("erp_px_cat_g1v2"), 2).count() == products.count()
    assert dimensions.fact_sales(star.staged("crm_sales_details")).count() == star.raw("crm_sales_details").count()


def test_reconciliation_on_empty_and_orphan_facts(spark):
    from starloom.operators.quality import warehouse_reconciliation

    customers = spark.createDataFrame([(1, "A"), (1, "A")], "customer_id bigint, country string")
    empty = warehouse_reconciliation(spark.createDataFrame([], FACT), customers).first()
    assert (empty.fact_rows, empty.fact_sales_total, empty.by_date_matches, empty.by_customer_matches) == (0, 0.0, True, True)
    fact = spark.createDataFrame(
        [("SO1", "P", 1, dt.date(2020, 1, 1), None, None, 10.0, 1, 10.0), ("SO2", "P", None, None, None, None, 2.5, 1, 2.5)],
        FACT,
    )
    row = warehouse_reconciliation(fact, customers).first()
    # Customer 1 has two dimension rows, so the customer report counts its 10.0 twice.
    assert (row.fact_sales_total, row.by_date_total, row.by_customer_total, row.orphan_customer_total) == (12.5, 12.5, 20.0, 2.5)
    assert (row.by_date_matches, row.by_customer_matches) == (True, False)
