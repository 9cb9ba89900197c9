"""Data quality rules for the silver layer and the gold star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import violates_amount_rule
from starloom.operators import quality
from starloom.plans.cleansing import SALES_FIGURES
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.plans.star import CUSTOMER, DIMENSIONS, PRODUCT, Dimension

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
TRIMMED_COLUMNS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "sub_cat", "maintenance"],
}
STANDARDISED_COLUMNS = {
    CUSTOMERS: "cst_marital_status",
    PRODUCTS: "prd_line",
    DEMOGRAPHICS: "gen",
    LOCATIONS: "cntry",
    CATEGORIES: "maintenance",
}
PRODUCT_DATE_ORDER = [("prd_start_dt", "prd_end_dt")]
SALES_DATE_ORDER = [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]
EARLIEST_BIRTHDATE = date(1924, 1, 1)


class Check(NamedTuple):
    """A data quality check on one table.

    ``find`` returns the violations, or rows for manual review if ``has_verdict`` is false. It takes
    the dataset for silver checks, and a mapping of table names to DataFrames for gold checks.
    """

    name: str
    table: str
    find: Callable[..., DataFrame]
    has_verdict: bool = True

    @property
    def findings_table(self) -> str:
        """Name of the quality layer table that stores this check's findings."""
        return f"{self.table}_{self.name}"

    def status(self, finding_count: int) -> str:
        """Return the check status: ``pass``, ``fail`` or ``review``."""
        if not self.has_verdict:
            return "review"
        return "fail" if finding_count else "pass"


def _make_silver_check(
    name: str, table: str, check_fn: Callable[..., DataFrame], *args: object
) -> Check:
    return Check(name, table, lambda data: check_fn(data.cleansed(table), *args))


def _find_implausible_due_dates(data: Dataset) -> DataFrame:
    # Check the raw table, because cleansing replaces invalid dates with null.
    return quality.check_int_dates(data.raw(SALES), "sls_due_dt")


def _find_implausible_birthdates(data: Dataset) -> DataFrame:
    demographics = data.cleansed(DEMOGRAPHICS)
    return quality.check_date_range(
        demographics, "bdate", EARLIEST_BIRTHDATE, data.as_of.date()
    )


def find_invalid_sales(data: Dataset) -> DataFrame:
    """Return cleansed sales lines that fail any of the ``SALES_LINE_CHECKS``, in a single scan."""
    has_invalid_amount = violates_amount_rule(*map(F.col, SALES_FIGURES))
    return data.cleansed(SALES).filter(
        quality.is_out_of_order(SALES_DATE_ORDER) | has_invalid_amount
    )


def _make_unique_key_check(dimension: Dimension) -> Check:
    def find_duplicate_keys(star: Mapping[str, DataFrame]) -> DataFrame:
        return quality.check_unique(star[dimension.table], [dimension.surrogate_key])

    return Check(
        f"{dimension.surrogate_key}_unique", dimension.table, find_duplicate_keys
    )


def _find_orphaned_facts(star: Mapping[str, DataFrame]) -> DataFrame:
    dimensions = {
        dimension.surrogate_key: star[dimension.table] for dimension in DIMENSIONS
    }
    return quality.find_orphans(star[FACT_SALES], dimensions)


PRODUCT_COST_CHECK = _make_silver_check(
    "non_negative", PRODUCTS, quality.check_non_negative, "prd_cost"
)
PRODUCT_PERIOD_CHECK = _make_silver_check(
    "date_order", PRODUCTS, quality.check_date_order, PRODUCT_DATE_ORDER
)
DUE_DATE_CHECK = Check("int_dates", SALES, _find_implausible_due_dates)
SALES_DATE_ORDER_CHECK = _make_silver_check(
    "date_order", SALES, quality.check_date_order, SALES_DATE_ORDER
)
AMOUNT_CHECK = _make_silver_check(
    "amounts", SALES, quality.check_amounts, *SALES_FIGURES
)
BIRTHDATE_CHECK = Check("date_range", DEMOGRAPHICS, _find_implausible_birthdates)

SALES_LINE_CHECKS = (SALES_DATE_ORDER_CHECK, AMOUNT_CHECK)
SILVER_CHECKS = (
    *(
        _make_silver_check("primary_key", table, quality.check_primary_key, [key])
        for table, key in PRIMARY_KEYS.items()
    ),
    *(
        _make_silver_check("whitespace", table, quality.check_whitespace, cols)
        for table, cols in TRIMMED_COLUMNS.items()
    ),
    PRODUCT_COST_CHECK,
    PRODUCT_PERIOD_CHECK,
    DUE_DATE_CHECK,
    SALES_DATE_ORDER_CHECK,
    AMOUNT_CHECK,
    BIRTHDATE_CHECK,
    *(
        _make_silver_check("domain", table, quality.profile_domain, col)._replace(
            has_verdict=False
        )
        for table, col in STANDARDISED_COLUMNS.items()
    ),
)

GOLD_CHECKS = (
    _make_unique_key_check(CUSTOMER),
    _make_unique_key_check(PRODUCT),
    Check("fact_references", FACT_SALES, _find_orphaned_facts),
)
