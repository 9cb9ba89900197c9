"""Integration checks for the star schema joins across the CRM and ERP sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators import quality
from starloom.operators.dimensions import lookup_attributes, coalesce_sources
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.versions import current_versions
from starloom.plans.cleansing import ERP_KEY_PREFIX
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.plans.star import customer_members, product_members
from starloom.session import run_concurrently

Join = tuple[DataFrame, DataFrame, tuple[str, str]]


def _get_string_key_joins(data: Dataset) -> dict[str, Join]:
    customers = data.cleansed(CUSTOMERS)
    sales = data.cleansed(SALES)
    products = current_versions(data.cleansed(PRODUCTS), "prd_end_dt")
    return {
        "customer_demographics": (
            customers,
            data.cleansed(DEMOGRAPHICS),
            ("cst_key", "cid"),
        ),
        "customer_location": (customers, data.cleansed(LOCATIONS), ("cst_key", "cid")),
        "product_category": (products, data.cleansed(CATEGORIES), ("cat_id", "id")),
        "sales_product": (
            sales,
            product_members(data.cleansed),
            ("sls_prd_key", "product_number"),
        ),
    }


def _get_star_joins(data: Dataset) -> dict[str, Join]:
    customer_join = (
        data.cleansed(SALES),
        customer_members(data.cleansed),
        ("sls_cust_id", "customer_id"),
    )
    return _get_string_key_joins(data) | {"sales_customer": customer_join}


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the keys that fan out in each star schema join, with the number of extra rows."""
    return union_by_name(
        quality.check_join_fanout(*join).select(
            F.lit(name).alias("join_name"),
            F.col("key").cast("string").alias("key_value"),
            "left_rows",
            "right_rows",
            "extra_rows",
        )
        for name, join in _get_star_joins(Dataset.open(spark, source_dir)).items()
    )


def check_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mismatches in each star schema join, and how many are due only to case or padding."""
    return union_by_name(
        prepend_literal_columns(quality.check_join_coverage(*join), join_name=name)
        for name, join in _get_star_joins(Dataset.open(spark, source_dir)).items()
    )


def _normalize_join_key(key: Column) -> Column:
    """Uppercase a key and strip non-alphanumerics and the ERP prefix; return null if empty."""
    alphanumeric = F.regexp_replace(F.upper(key), r"[^\p{L}\p{N}]", "")
    return F.nullif(
        F.regexp_replace(alphanumeric, f"^(?:{ERP_KEY_PREFIX})+", ""), F.lit("")
    )


def suggest_key_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest repairs for join keys unmatched only due to case, padding, punctuation or prefix.

    Each key is returned with its unambiguous match and the number of rows the repair would match.
    """

    def suggest_for_join(name: str, join: Join) -> DataFrame:
        suggestions = quality.suggest_matches(
            *join, _normalize_join_key
        ).withColumnRenamed("key", "key_value")
        return prepend_literal_columns(suggestions, join_name=name)

    joins = _get_string_key_joins(Dataset.open(spark, source_dir))
    return union_by_name(
        run_concurrently(
            spark, [partial(suggest_for_join, *entry) for entry in joins.items()]
        )
    )


def check_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers per CRM and ERP gender pair, with the resolved gender and a conflict flag."""
    data = Dataset.open(spark, source_dir)
    demographics = data.cleansed(DEMOGRAPHICS).select("cid", "gen").distinct()
    crm_gender = F.col("crm_gender")
    erp_gender = F.col("erp_gender")
    pair_counts = (
        lookup_attributes(
            data.cleansed(CUSTOMERS), demographics, {"cst_key": "cid"}, ["gen"]
        )
        .groupBy(
            F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")
        )
        .agg(F.count("*").alias("customer_count"))
    )
    is_conflict = (
        (crm_gender != UNKNOWN) & (erp_gender != UNKNOWN) & (crm_gender != erp_gender)
    )
    return coalesce_sources(pair_counts, "gender", ["crm_gender", "erp_gender"]).select(
        crm_gender,
        erp_gender,
        "gender",
        is_conflict.eqNullSafe(True).alias("is_conflict"),
        "customer_count",
    )
