"""The star schema: customer and product dimensions and the sales fact.

The dimensions reconcile the CRM and ERP keys and left-join the ERP
attributes; neither join deduplicates, so k matching ERP rows give k
dimension rows, exactly as the source data says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import DEMOGRAPHICS_KEY_TOKEN, category_key, remove_hyphens, strip_token
from starloom.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS


def _with_every_key(customers: DataFrame, erp: DataFrame, null_safe: bool) -> DataFrame:
    """``erp``, keyed by ``_key``, with a row of NULL attributes for every customer key it lacks.

    An inner join on the result gives the rows of a left join, and adaptive
    execution can split a hot key of either side of an inner join.  Unless
    ``null_safe``, ERP rows without a key match nothing.
    """
    if not null_safe:
        erp = erp.where(F.col("_key").isNotNull())
    wanted = customers.select(F.col("cst_key").alias("_wanted")).distinct()
    known = erp.select("_key").distinct()
    missing = wanted.join(known, wanted["_wanted"].eqNullSafe(known["_key"]), "left_anti")
    return erp.unionByName(missing.select(F.col("_wanted").alias("_key")), allowMissingColumns=True)


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    null_safe: bool = False,
    demographics_token: str = DEMOGRAPHICS_KEY_TOKEN,
) -> DataFrame:
    """Staged CRM customers left-joined to ERP demographics and locations on ``cst_key``.

    The demographics key is the ERP id with ``demographics_token`` removed
    everywhere; the location key is the ERP id without hyphens.  With
    ``null_safe`` a NULL customer key matches NULL ERP keys.  Both joins use
    the same left key, so the second reuses the first one's partitioning.
    """
    demo = demographics.select(strip_token(F.col("CID"), demographics_token).alias("_key"), F.col("BDATE"))
    loc = locations.select(remove_hyphens(F.col("CID")).alias("_key"), F.col("CNTRY"))
    demo, loc = (_with_every_key(customers, erp, null_safe) for erp in (demo, loc))
    joined = customers.join(demo, customers["cst_key"].eqNullSafe(demo["_key"])).join(
        loc, customers["cst_key"].eqNullSafe(loc["_key"])
    )
    return joined.select([F.col(src).alias(dst) for dst, src in CUSTOMER_COLUMNS])


def customer_weights(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    demographics_token: str = DEMOGRAPHICS_KEY_TOKEN,
) -> DataFrame:
    """The customer dimension as counts: one row per staged customer row and country, with a ``weight``.

    ``weight`` is how many rows of ``dim_customers`` that pair stands for
    (demographics matches times location matches of that country, each at
    least one).  The ERP sides are reduced to one row per key before the
    join, so a key repeated any number of times costs one row, and reports
    that only count or sum over dimension rows never materialise the
    fan-out.  Birth dates are not carried.
    """
    demo = demographics.groupBy(strip_token(F.col("CID"), demographics_token).alias("_demo_key")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    loc = locations.groupBy(remove_hyphens(F.col("CID")).alias("_loc_key"), F.col("CNTRY")).agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = customers.join(demo, customers["cst_key"] == demo["_demo_key"], "left").join(
        loc, customers["cst_key"] == loc["_loc_key"], "left"
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("CNTRY").alias("country"),
        F.col("cst_create_date").alias("create_date"),
        (F.coalesce(F.col("_k"), F.lit(1)) * F.coalesce(F.col("_m"), F.lit(1))).cast("long").alias("weight"),
    )


def row_weight(customers: DataFrame):
    """How many dimension rows a row stands for: its ``weight``, or 1 in the materialised dimension."""
    return F.col("weight") if "weight" in customers.columns else F.lit(1).cast("long")


def dim_products(products: DataFrame, categories: DataFrame, category_tokens: int = 1) -> DataFrame:
    """Staged product versions left-joined to ERP categories on the category key.

    ``category_tokens=1`` keys on the product key's first code; ``2`` on its
    first two codes joined by '_', the ERP list's own form.

    No join hint is given: the category list is a few dozen rows, and
    Catalyst broadcasts it because its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``; adaptive execution re-checks the
    real size at run time, so a list that grew would be shuffled instead.
    """
    cats = categories.select(F.col("ID").alias("_cat_id"), "CAT", "SUBCAT", "MAINTENANCE")
    joined = products.join(
        cats, category_key(products["prd_key"], category_tokens) == cats["_cat_id"], "left"
    )
    return joined.select([F.col(src).alias(dst) for dst, src in PRODUCT_COLUMNS])


def fact_sales(sales: DataFrame) -> DataFrame:
    """Staged sales lines under warehouse names: no filter, deduplication or repair."""
    return sales.select([F.col(src).alias(dst) for dst, src in SALES_COLUMNS])
