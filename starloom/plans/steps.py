"""Individual load steps, each run in isolation on a full table.

Use these to trace an unexpected cleansed value to the rule that produced it: each function returns
its input with only that step applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cleanse, conform, dimensions, versions
from starloom.plans import cleansing, star
from starloom.plans.bronze import land_extract
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    NEXT_PRODUCTS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.plans.silver import recreate_table
from starloom.sources.catalog import publish_view
from starloom.sources.extracts import load_extract
from starloom.sources.layers import Warehouse


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return Dataset.open(spark, source_dir).raw(table)


def _load_from_files(
    data: Dataset,
    warehouse_dir: str | None,
    table: str,
    lenient_date_cols: Sequence[str] = (),
) -> DataFrame:
    path = land_extract(data, table)
    with Warehouse(data.spark, warehouse_dir).bronze.update() as update:
        load_extract(
            update, table, path, BRONZE_SCHEMAS[table], loose_dates=lenient_date_cols
        )
    return update.read(table)


def products_from_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the archived product files as typed rows, quarantining malformed lines."""
    return _load_from_files(Dataset.open(spark, source_dir), warehouse_dir, PRODUCTS)


def demographics_from_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the archived demographics files, nulling bad birth dates instead of rejecting rows."""
    return _load_from_files(
        Dataset.open(spark, source_dir), warehouse_dir, DEMOGRAPHICS, ["bdate"]
    )


def recreated_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recreate a product table and load the raw rows that fit its column length limits."""
    bronze = Warehouse(spark, warehouse_dir).bronze
    raw_df = _raw(spark, source_dir, PRODUCTS)
    return recreate_table(bronze, "product_records", raw_df, BRONZE_SCHEMAS[PRODUCTS])


def refreshed_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze product table with the next full extract and return the result."""
    next_extract_df = _raw(spark, source_dir, NEXT_PRODUCTS)
    return Warehouse(spark, warehouse_dir).bronze.full_refresh(
        PRODUCTS, next_extract_df
    )


def conformed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast raw customers to the silver schema."""
    return conform.conform_schema(
        _raw(spark, source_dir, CUSTOMERS), SILVER_SCHEMAS[CUSTOMERS]
    )


def stamped_customers(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Add the load timestamp to raw customers."""
    data = Dataset.open(spark, source_dir, as_of)
    return conform.add_load_timestamp(data.raw(CUSTOMERS), data.as_of)


def product_versions_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish cleansed products as the ``product_versions`` view and return its rows."""
    # The view is scoped to the DataFrame's session, which must be the caller's session.
    data = Dataset.open(spark, source_dir, sized=False)
    return publish_view(data.cleansed(PRODUCTS), "product_versions")


def identified_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop raw customer records with a null ID."""
    return cleanse.drop_null_keys(_raw(spark, source_dir, CUSTOMERS), ["cst_id"])


def newest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return cleansing.deduplicate_customers(_raw(spark, source_dir, CUSTOMERS))


def trimmed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from raw customer names."""
    return cleanse.trim_columns(_raw(spark, source_dir, CUSTOMERS), cleansing.NAMES)


def dated_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set each raw product version's end date to the day before the next version starts."""
    return cleansing.derive_product_end_dates(_raw(spark, source_dir, PRODUCTS))


def split_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the raw composite product key into product number and category code."""
    raw_df = _raw(spark, source_dir, PRODUCTS)
    return cleanse.split_composite_key(raw_df, "prd_key", cleansing.PRODUCT_KEY_PARTS)


def defaulted_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing costs in raw products with 0."""
    return cleanse.fill_missing(
        _raw(spark, source_dir, PRODUCTS), cleansing.PRODUCT_DEFAULTS
    )


def decoded_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map raw product line codes to their labels."""
    raw_df = _raw(spark, source_dir, PRODUCTS)
    return cleanse.decode_codes(raw_df, "prd_line", cleansing.PRODUCT_LINE_CODES)


def product_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate raw product start and end timestamps to dates."""
    raw_df = _raw(spark, source_dir, PRODUCTS)
    return cleanse.truncate_to_date(raw_df, ["prd_start_dt", "prd_end_dt"])


def converted_sales_dates(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the integer dates in raw sales. With ``strict``, an invalid calendar date raises."""
    return cleanse.convert_int_dates(
        _raw(spark, source_dir, SALES), cleansing.SALES_DATES, strict
    )


def repaired_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute raw sales amounts from quantity and price."""
    return cleanse.repair_amount(
        _raw(spark, source_dir, SALES), *cleansing.SALES_FIGURES
    )


def derived_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive missing prices in raw sales from amount and quantity."""
    return cleanse.derive_price(
        _raw(spark, source_dir, SALES), *cleansing.SALES_FIGURES
    )


def unprefixed_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip the ERP prefix from customer numbers in raw demographics."""
    raw_df = _raw(spark, source_dir, DEMOGRAPHICS)
    return cleanse.strip_key_prefix(raw_df, "cid", cleansing.ERP_KEY_PREFIX)


def past_birthdates(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Replace future birth dates in raw demographics with null."""
    data = Dataset.open(spark, source_dir, as_of)
    return cleanse.null_future_dates(data.raw(DEMOGRAPHICS), ["bdate"], data.as_of)


def unified_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize gender values in raw demographics."""
    raw_df = _raw(spark, source_dir, DEMOGRAPHICS)
    return cleanse.unify_synonyms(raw_df, "gen", cleansing.GENDER_SPELLINGS)


def unhyphenated_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove hyphens from customer numbers in raw locations."""
    raw_df = _raw(spark, source_dir, LOCATIONS)
    return cleanse.remove_key_separators(raw_df, "cid", cleansing.ERP_KEY_SEPARATORS)


def unbroken_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip line breaks and padding from country values in raw locations."""
    return cleanse.strip_line_breaks(_raw(spark, source_dir, LOCATIONS), ["cntry"])


def standardized_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize country names in raw locations."""
    raw_df = _raw(spark, source_dir, LOCATIONS)
    return cleanse.standardize_values(raw_df, "cntry", cleansing.COUNTRY_SPELLINGS)


def integrated_customers(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Enrich cleansed customers with their ERP birth date, gender and country."""
    return star.integrate_customers(Dataset.open(spark, source_dir, as_of).cleansed)


def prevailing_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender and the resolved dimension value."""
    genders_df = integrated_customers(spark, source_dir).select(
        "cst_id", *star.GENDER_SOURCES
    )
    return dimensions.coalesce_sources(genders_df, "gender", star.GENDER_SOURCES)


def numbered_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to cleansed customers, ordered by ID."""
    customers_df = Dataset.open(spark, source_dir).cleansed(CUSTOMERS)
    return dimensions.assign_surrogate_key(customers_df, "customer_no", ["cst_id"])


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter cleansed products to their current versions."""
    products_df = Dataset.open(spark, source_dir).cleansed(PRODUCTS)
    return versions.current_versions(products_df, "prd_end_dt")


def categorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich all cleansed product versions with their ERP category."""
    data = Dataset.open(spark, source_dir)
    return star.categorize_products(data.cleansed(PRODUCTS), data.cleansed(CATEGORIES))


def renamed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename cleansed sales columns to their business names."""
    sales_df = Dataset.open(spark, source_dir).cleansed(SALES)
    return dimensions.project_business_names(sales_df, star.SALES_COLUMN_MAPPING)


def keyed_sales(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Replace the product number and customer ID in cleansed sales with surrogate keys."""
    data = Dataset.open(spark, source_dir, as_of)
    join_keys = {star.PRODUCT: "sls_prd_key", star.CUSTOMER: "sls_cust_id"}
    lookups = [
        dimensions.DimensionLookup(
            df, join_keys[dim], dim.natural_key, dim.surrogate_key
        )
        for dim, df in data.star.dimensions().items()
    ]
    return dimensions.resolve_surrogate_keys(data.cleansed(SALES), lookups)
