"""Very frequent join keys give exactly the rows of the plain left joins."""

from pyspark.sql import functions as F

from compare import norm_rows
from starloom.operators import dimensions


def rows(df):
    return sorted(norm_rows(df.collect()), key=repr)


def test_dim_customers_with_one_hot_key_equals_plain_left_joins(spark):
    # Customers made up for the test; one ERP key holds most rows, with exact copies among them.
    customers = spark.createDataFrame(
        [(1, "HOT"), (2, "HOT"), (3, "WARM"), (4, None), (5, "NONE")], "cst_id bigint, cst_key string"
    ).select("cst_id", "cst_key", *[F.lit(None).cast("string").alias(c) for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")], F.lit(None).cast("date").alias("cst_create_date"))
    demo = spark.createDataFrame([("NASAHOT", i % 7) for i in range(500)] + [("WARM", 1), (None, 2)], "CID string, n int")
    demo = demo.select("CID", F.date_add(F.lit("2000-01-01").cast("date"), "n").alias("BDATE"), F.lit("M").alias("GEN"))
    loc = spark.createDataFrame([("H-OT", "DE"), ("HOT", "FR"), (None, "US")], "CID string, CNTRY string")
    for null_safe in (False, True):
        same = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
        d = demo.select(F.regexp_replace("CID", "NASA", "").alias("d"), "BDATE")
        c = loc.select(F.regexp_replace("CID", "-", "").alias("l"), "CNTRY")
        want = customers.join(d, same(customers["cst_key"], d["d"]), "left").join(c, same(customers["cst_key"], c["l"]), "left")
        got = dimensions.dim_customers(customers, demo, loc, null_safe)
        assert rows(got.select("customer_id", "birth_date", "country")) == rows(want.select("cst_id", "BDATE", "CNTRY"))


def test_weighted_customers_equal_the_materialised_dimension(spark):
    from starloom.operators import sales
    from starloom.operators.quality import warehouse_reconciliation

    # Customers made up for the test.
    customers = spark.createDataFrame(
        [(1, "K1", "Ann", "Lee", "M", "F", None), (2, "K2", "Bo", None, "S", "M", None), (3, None, "Cy", "Wu", "S", "M", None)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    # One ERP key repeated many times, as a very frequent key would be.
    demo = spark.createDataFrame([("NASAK1", None, "M")] * 300 + [("K2", None, "F"), (None, None, None)], "CID string, BDATE date, GEN string")
    loc = spark.createDataFrame([("K-1", "DE")] * 5 + [("K1", "FR"), ("K-1", None), ("K2", "US")], "CID string, CNTRY string")
    dim = dimensions.dim_customers(customers, demo, loc)
    weights = dimensions.customer_weights(customers, demo, loc)
    assert weights.count() < dim.count()
    fact = spark.createDataFrame(
        [("SO1", "P", 1, None, None, None, 10.0, 1, 10.0), ("SO2", "P", 2, None, None, None, None, 1, 1.0), ("SO3", "P", 3, None, None, None, 2.0, 1, 2.0)],
        "order_number string, product_key string, customer_id bigint, order_date date, ship_date date, "
        "due_date date, sales_amount double, quantity bigint, unit_price double",
    )
    products = spark.createDataFrame([], "product_id bigint")
    for report in (
        lambda c: sales.sales_by_customer(fact, c),
        lambda c: sales.sales_by_customer(fact, c, names_separately=True),
        lambda c: sales.sales_by_country(fact, c),
        lambda c: sales.gender_distribution(c),
        lambda c: sales.country_distribution(c),
        lambda c: sales.kpi_summary(fact, c, products),
        lambda c: warehouse_reconciliation(fact, c),
    ):
        assert rows(report(weights)) == rows(report(dim))
