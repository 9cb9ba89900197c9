"""Schemas for the CRM and ERP source tables and the tables derived from them.

All columns are nullable: the sources declare no constraints, and quality checks flag invalid data.
"""

from __future__ import annotations

from datetime import datetime

# Default as-of time for a directory of full extracts, used when a job does not specify one.
SNAPSHOT_TIME = datetime(2025, 1, 1)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_CHANGES = "crm_cust_changes"
SALES_DELTA = "crm_sales_delta"
NEXT_PRODUCTS = "crm_prd_next"
EXTRACT_LINES = "extract_lines"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

# Full extracts, in load order. Sales dates are yyyyMMdd integers.
BRONZE_SCHEMAS = {
    CUSTOMERS: (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING,"
        " cst_marital_status STRING, cst_gndr STRING, cst_create_date TIMESTAMP_NTZ"
    ),
    PRODUCTS: (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING,"
        " prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    SALES: (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT,"
        " sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    DEMOGRAPHICS: "cid STRING, bdate DATE, gen STRING",
    LOCATIONS: "cid STRING, cntry STRING",
    CATEGORIES: "id STRING, cat STRING, sub_cat STRING, maintenance STRING",
}

# Feeds that arrive between full extracts, and the archive of source CSV files.
FEED_SCHEMAS = {
    CUSTOMER_CHANGES: (
        f"change_id BIGINT, change_op STRING, changed_at TIMESTAMP_NTZ, {BRONZE_SCHEMAS[CUSTOMERS]}"
    ),
    SALES_DELTA: f"extracted_at TIMESTAMP_NTZ, {BRONZE_SCHEMAS[SALES]}",
    NEXT_PRODUCTS: BRONZE_SCHEMAS[PRODUCTS],
    EXTRACT_LINES: "file_id BIGINT, line_no BIGINT, source_table STRING, line_text STRING",
}

# Cleansed tables. A load timestamp column is appended to each on write.
SILVER_SCHEMAS = {
    CUSTOMERS: (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING,"
        " cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    PRODUCTS: (
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT,"
        " prd_line STRING, prd_start_dt DATE, prd_end_dt DATE"
    ),
    SALES: (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE,"
        " sls_ship_dt DATE, sls_due_dt DATE, sls_sales BIGINT, sls_quantity INT, sls_price BIGINT"
    ),
    DEMOGRAPHICS: BRONZE_SCHEMAS[DEMOGRAPHICS],
    LOCATIONS: BRONZE_SCHEMAS[LOCATIONS],
    CATEGORIES: BRONZE_SCHEMAS[CATEGORIES],
}

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: (
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING,"
        " last_name STRING, country STRING, marital_status STRING, gender STRING,"
        " birthdate DATE, create_date DATE"
    ),
    DIM_PRODUCTS: (
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING,"
        " category_id STRING, category STRING, subcategory STRING, maintenance STRING,"
        " cost INT, product_line STRING, start_date DATE"
    ),
    FACT_SALES: (
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE,"
        " shipping_date DATE, due_date DATE, quantity INT, price BIGINT, sales_amount BIGINT"
    ),
}

# Expected maximum length of source string columns, in characters, with per-column overrides.
DEFAULT_TEXT_LENGTH = 50
TEXT_LENGTH_OVERRIDES = {"gen": 20}


def column_types(schema: str) -> dict[str, str]:
    """Map column names to data types for one of the schemas above."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the schemas above."""
    return list(column_types(schema))


def text_lengths(schema: str) -> dict[str, int]:
    """Return the declared maximum length of each string column."""
    string_cols = [
        name
        for name, data_type in column_types(schema).items()
        if data_type == "STRING"
    ]
    return {
        name: TEXT_LENGTH_OVERRIDES.get(name, DEFAULT_TEXT_LENGTH)
        for name in string_cols
    }
