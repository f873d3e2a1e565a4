"""Declared columns of the extracts, the staging tables and the warehouse.

Every column is nullable: the source systems enforce nothing, and the
warehouse keeps what it is given.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts, in the order the source systems deliver their columns.
# Types are those the extracts carry; text stays text until staging parses it.
EXTRACT_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "crm_cust_info": [
        ("cst_id", T.LongType()),
        ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()),
        ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()),
        ("cst_gndr", T.StringType()),
        ("cst_create_date", T.StringType()),
    ],
    "crm_prd_info": [
        ("prd_id", T.LongType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", T.DoubleType()),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.StringType()),
        ("prd_end_dt", T.StringType()),
    ],
    "crm_sales_details": [
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.LongType()),
        ("sls_ship_dt", T.LongType()),
        ("sls_due_dt", T.LongType()),
        ("sls_sales", T.DoubleType()),
        ("sls_quantity", T.LongType()),
        ("sls_price", T.DoubleType()),
    ],
    "erp_cust_az12": [
        ("CID", T.StringType()),
        ("BDATE", T.StringType()),
        ("GEN", T.StringType()),
    ],
    "erp_loc_a101": [
        ("CID", T.StringType()),
        ("CNTRY", T.StringType()),
    ],
    "erp_px_cat_g1v2": [
        ("ID", T.StringType()),
        ("CAT", T.StringType()),
        ("SUBCAT", T.StringType()),
        ("MAINTENANCE", T.StringType()),
    ],
}

CRM_EXTRACTS = ["crm_cust_info", "crm_prd_info", "crm_sales_details"]
ERP_EXTRACTS = ["erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

# Staging table fed by each extract.
STAGING_TABLE = {
    "crm_cust_info": "crm_customer_info",
    "crm_prd_info": "crm_product_info",
    "crm_sales_details": "crm_sales_details",
    "erp_cust_az12": "erp_customer_demographics",
    "erp_loc_a101": "erp_customer_location",
    "erp_px_cat_g1v2": "erp_product_categories",
}

WAREHOUSE_TABLES = ["dim_customers", "dim_products", "fact_sales"]
VIEWS = ["vw_sales_by_customer", "vw_sales_by_product", "vw_sales_by_date"]

# Order of the load audit: the six staging tables, then the warehouse.
LOADED_TABLES = [STAGING_TABLE[name] for name in CRM_EXTRACTS + ERP_EXTRACTS] + WAREHOUSE_TABLES


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGED_SCHEMAS: dict[str, T.StructType] = {
    "crm_customer_info": T.StructType(
        [
            T.StructField("cst_id", T.LongType()),
            T.StructField("cst_key", T.StringType()),
            T.StructField("cst_firstname", T.StringType()),
            T.StructField("cst_lastname", T.StringType()),
            T.StructField("cst_marital_status", T.StringType()),
            T.StructField("cst_gndr", T.StringType()),
            T.StructField("cst_create_date", T.DateType()),
        ]
    ),
    "crm_product_info": T.StructType(
        [
            T.StructField("prd_id", T.LongType()),
            T.StructField("prd_key", T.StringType()),
            T.StructField("prd_nm", T.StringType()),
            T.StructField("prd_cost", T.DoubleType()),
            T.StructField("prd_line", T.StringType()),
            T.StructField("prd_start_dt", T.DateType()),
            T.StructField("prd_end_dt", T.DateType()),
        ]
    ),
    "crm_sales_details": T.StructType(
        [
            T.StructField("sls_ord_num", T.StringType()),
            T.StructField("sls_prd_key", T.StringType()),
            T.StructField("sls_cust_id", T.LongType()),
            T.StructField("sls_order_dt", T.DateType()),
            T.StructField("sls_ship_dt", T.DateType()),
            T.StructField("sls_due_dt", T.DateType()),
            T.StructField("sls_sales", T.DoubleType()),
            T.StructField("sls_quantity", T.LongType()),
            T.StructField("sls_price", T.DoubleType()),
        ]
    ),
    "erp_customer_demographics": _struct(
        [("CID", T.StringType()), ("BDATE", T.DateType()), ("GEN", T.StringType())]
    ),
    "erp_customer_location": _struct([("CID", T.StringType()), ("CNTRY", T.StringType())]),
    "erp_product_categories": _struct(
        [
            ("ID", T.StringType()),
            ("CAT", T.StringType()),
            ("SUBCAT", T.StringType()),
            ("MAINTENANCE", T.StringType()),
        ]
    ),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _struct(
        [
            ("customer_id", T.LongType()),
            ("customer_key", T.StringType()),
            ("first_name", T.StringType()),
            ("last_name", T.StringType()),
            ("gender", T.StringType()),
            ("marital_status", T.StringType()),
            ("birth_date", T.DateType()),
            ("country", T.StringType()),
            ("create_date", T.DateType()),
        ]
    ),
    "dim_products": _struct(
        [
            ("product_id", T.LongType()),
            ("product_key", T.StringType()),
            ("product_name", T.StringType()),
            ("product_cost", T.DoubleType()),
            ("product_line", T.StringType()),
            ("category", T.StringType()),
            ("subcategory", T.StringType()),
            ("maintenance_required", T.StringType()),
            ("start_date", T.DateType()),
            ("end_date", T.DateType()),
        ]
    ),
    "fact_sales": _struct(
        [
            ("order_number", T.StringType()),
            ("product_key", T.StringType()),
            ("customer_id", T.LongType()),
            ("order_date", T.DateType()),
            ("ship_date", T.DateType()),
            ("due_date", T.DateType()),
            ("sales_amount", T.DoubleType()),
            ("quantity", T.LongType()),
            ("unit_price", T.DoubleType()),
        ]
    ),
}

# Warehouse column <- staged column.
CUSTOMER_COLUMNS = [
    ("customer_id", "cst_id"),
    ("customer_key", "cst_key"),
    ("first_name", "cst_firstname"),
    ("last_name", "cst_lastname"),
    ("gender", "cst_gndr"),
    ("marital_status", "cst_marital_status"),
    ("birth_date", "BDATE"),
    ("country", "CNTRY"),
    ("create_date", "cst_create_date"),
]
PRODUCT_COLUMNS = [
    ("product_id", "prd_id"),
    ("product_key", "prd_key"),
    ("product_name", "prd_nm"),
    ("product_cost", "prd_cost"),
    ("product_line", "prd_line"),
    ("category", "CAT"),
    ("subcategory", "SUBCAT"),
    ("maintenance_required", "MAINTENANCE"),
    ("start_date", "prd_start_dt"),
    ("end_date", "prd_end_dt"),
]
SALES_COLUMNS = [
    ("order_number", "sls_ord_num"),
    ("product_key", "sls_prd_key"),
    ("customer_id", "sls_cust_id"),
    ("order_date", "sls_order_dt"),
    ("ship_date", "sls_ship_dt"),
    ("due_date", "sls_due_dt"),
    ("sales_amount", "sls_sales"),
    ("quantity", "sls_quantity"),
    ("unit_price", "sls_price"),
]
