"""Staging: the cleaning each extract gets before it enters the warehouse.

Every function takes an extract as read by ``sources.extracts`` (null tokens
already NULL) and returns the staged table with the same column names and
order.  No row is ever dropped or added: the steps are pure projections, so
each fuses into the scan as one shuffle-free stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import lenient_compact_date, lenient_iso_date, strict_iso_date
from starloom.functions.keys import remove_hyphens

# ERP gender and maintenance codes, recoded to the CRM convention: exact matches only.
GENDER_CODES = {"Male": "M", "Female": "F"}
MAINTENANCE_CODES = {"Yes": "true", "No": "false"}


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace exact matches of ``mapping``'s keys; every other value, NULL included, passes."""
    out = c
    for old, new in reversed(list(mapping.items())):
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def stage_crm_customers(customers: DataFrame) -> DataFrame:
    """Trim first and last names of spaces and parse the create date strictly."""
    return customers.withColumns(
        {
            "cst_firstname": trim_spaces(F.col("cst_firstname")),
            "cst_lastname": trim_spaces(F.col("cst_lastname")),
            "cst_create_date": strict_iso_date(F.col("cst_create_date"), "cst_create_date"),
        }
    )


def stage_crm_products(products: DataFrame) -> DataFrame:
    """Default a missing cost to 0 and parse start and end dates strictly."""
    return products.withColumns(
        {
            "prd_cost": F.coalesce(F.col("prd_cost"), F.lit(0.0)),
            "prd_start_dt": strict_iso_date(F.col("prd_start_dt"), "prd_start_dt"),
            "prd_end_dt": strict_iso_date(F.col("prd_end_dt"), "prd_end_dt"),
        }
    )


SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def stage_crm_sales(sales: DataFrame) -> DataFrame:
    """Parse the three yyyyMMdd dates leniently; invalid dates become NULL and the line stays."""
    return sales.withColumns({c: lenient_compact_date(F.col(c)) for c in SALES_DATE_COLUMNS})


def stage_erp_demographics(demographics: DataFrame) -> DataFrame:
    """Parse birth dates leniently with the range guard and recode 'Male'/'Female' to 'M'/'F'."""
    return demographics.withColumns(
        {"BDATE": lenient_iso_date(F.col("BDATE")), "GEN": recode(F.col("GEN"), GENDER_CODES)}
    )


def stage_erp_locations(locations: DataFrame) -> DataFrame:
    """Remove every hyphen from the customer key; the country text is kept as delivered."""
    return locations.withColumn("CID", remove_hyphens(F.col("CID")))


def stage_erp_categories(categories: DataFrame) -> DataFrame:
    """Recode the maintenance flag from Yes/No to the text 'true'/'false'."""
    return categories.withColumn("MAINTENANCE", recode(F.col("MAINTENANCE"), MAINTENANCE_CODES))


# Staging step of each extract.
STAGING_STEPS = {
    "crm_cust_info": stage_crm_customers,
    "crm_prd_info": stage_crm_products,
    "crm_sales_details": stage_crm_sales,
    "erp_cust_az12": stage_erp_demographics,
    "erp_loc_a101": stage_erp_locations,
    "erp_px_cat_g1v2": stage_erp_categories,
}
