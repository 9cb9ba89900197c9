"""Cleansing rules that transform each bronze table into its silver counterpart.

Extra columns pass through unchanged, so the rules also work on feeds with metadata columns.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.operators import cleanse
from starloom.operators.cleanse import KeyPart
from starloom.operators.versions import derive_validity, latest_per_key
from starloom.plans.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    column_names,
)

# Mappings between source system codes or spellings and their standard values.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
GENDER_SPELLINGS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_SPELLINGS = {
    "Germany": ("DE", "GERMANY"),
    "United States": ("US", "USA", "UNITED STATES"),
}

# Source key formats: AB-CD-XY-1 is product XY-1 in category AB_CD, and the ERP writes the
# customer number KD1 as NASKD1 or KD-1.
PRODUCT_KEY_PARTS = {"cat_id": KeyPart(1, 5, separator="_"), "prd_key": KeyPart(7)}
ERP_KEY_PREFIX = "NAS"
ERP_KEY_SEPARATORS = "-"

# Tables whose rules compare versions of an entity, which requires a shuffle.
VERSIONED_TABLES = (CUSTOMERS, PRODUCTS)

NAMES = ("cst_firstname", "cst_lastname")
CUSTOMER_STATE = ("cst_key", *NAMES, "cst_marital_status", "cst_gndr")
PRODUCT_DEFAULTS = {"prd_cost": 0}
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_FIGURES = ("sls_sales", "sls_quantity", "sls_price")


def deduplicate_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record for each customer, dropping records with a null ID."""
    valid_df = cleanse.drop_null_keys(raw, ["cst_id"])
    return latest_per_key(valid_df, ["cst_id"], ["cst_create_date"], CUSTOMER_STATE)


def cleanse_customer_values(df: DataFrame) -> DataFrame:
    """Trim names, decode marital status and gender, and truncate the creation time to a date."""
    return (
        df.transform(cleanse.trim_columns, NAMES)
        .transform(cleanse.decode_codes, "cst_marital_status", MARITAL_STATUS_CODES)
        .transform(cleanse.decode_codes, "cst_gndr", GENDER_CODES)
        .transform(cleanse.truncate_to_date, ["cst_create_date"])
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Return one cleansed row per customer."""
    return cleanse_customer_values(deduplicate_customers(raw))


def derive_product_end_dates(raw: DataFrame) -> DataFrame:
    """Derive each end date from the start of the next version with the same full product key.

    The source end dates are unreliable.
    """
    tiebreak_cols = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    return derive_validity(
        raw, ["prd_key"], "prd_start_dt", "prd_end_dt", tiebreak_cols
    )


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Derive validity dates, then split the key, fill missing costs and decode the product line."""
    return (
        derive_product_end_dates(raw)
        .transform(cleanse.split_composite_key, "prd_key", PRODUCT_KEY_PARTS)
        .transform(cleanse.fill_missing, PRODUCT_DEFAULTS)
        .transform(cleanse.decode_codes, "prd_line", PRODUCT_LINE_CODES)
        .transform(cleanse.truncate_to_date, ["prd_start_dt"])
    )


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse integer dates and repair amounts and prices. No rows are dropped."""
    parsed_df = cleanse.convert_int_dates(raw, SALES_DATES)
    return cleanse.repair_amount_and_price(parsed_df, *SALES_FIGURES)


def cleanse_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Convert customer numbers to CRM format, null out future birth dates and standardize gender."""
    return (
        raw.transform(cleanse.strip_key_prefix, "cid", ERP_KEY_PREFIX)
        .transform(cleanse.null_future_dates, ["bdate"], as_of)
        .transform(cleanse.unify_synonyms, "gen", GENDER_SPELLINGS)
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Convert customer numbers to CRM format and standardize country names."""
    normalized_df = cleanse.remove_key_separators(raw, "cid", ERP_KEY_SEPARATORS)
    return cleanse.standardize_values(normalized_df, "cntry", COUNTRY_SPELLINGS)


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Strip line breaks and padding from the maintenance flag."""
    return cleanse.strip_line_breaks(raw, ["maintenance"])


def cleanse_table(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Apply a table's cleansing rules, ordering its silver schema columns before any extras."""
    rules = {
        CUSTOMERS: cleanse_customers,
        PRODUCTS: cleanse_products,
        SALES: cleanse_sales,
        DEMOGRAPHICS: partial(cleanse_demographics, as_of=as_of),
        LOCATIONS: cleanse_locations,
        CATEGORIES: cleanse_categories,
    }
    cleansed_df = rules[table](raw)
    return cleansed_df.select(
        *dict.fromkeys([*column_names(SILVER_SCHEMAS[table]), *cleansed_df.columns])
    )
