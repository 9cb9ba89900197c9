"""Run each layer's check suite and write the findings and results to the quality layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import FACT_SALES, SALES
from starloom.quality.rules import (
    GOLD_CHECKS,
    SALES_LINE_CHECKS,
    SILVER_CHECKS,
    Check,
    find_invalid_sales,
)
from starloom.session import run_concurrently
from starloom.sources.layers import Update, Warehouse
from starloom.sources.scratch import staged

SILVER_RESULTS_TABLE = "silver_checks"
GOLD_RESULTS_TABLE = "gold_checks"

CHECK_RESULT_SCHEMA = (
    "check_name STRING, table_name STRING, findings BIGINT, status STRING"
)

CheckResult = dict[str, object]


def _run_check(
    update: Update, subject: Dataset | dict[str, DataFrame], check: Check
) -> CheckResult:
    update.replace(check.findings_table, check.find(subject))
    finding_count = update.row_count(check.findings_table)
    return {
        "check_name": check.name,
        "table_name": check.table,
        "findings": finding_count,
        "status": check.status(finding_count),
    }


def check_silver(update: Update, data: Dataset) -> None:
    """Run the silver checks, writing each check's findings and a summary results table."""

    def run_checks(
        subject: Dataset, checks: Sequence[Check]
    ) -> dict[Check, CheckResult]:
        check_tasks = [partial(_run_check, update, subject, check) for check in checks]
        return dict(zip(checks, run_concurrently(data.spark, check_tasks)))

    def run_sales_line_checks() -> dict[Check, CheckResult]:
        with staged(data.spark, find_invalid_sales(data)) as invalid_sales:
            return run_checks(
                data.with_cleansed(SALES, invalid_sales), SALES_LINE_CHECKS
            )

    data.pin_cleansed()
    other_checks = [check for check in SILVER_CHECKS if check not in SALES_LINE_CHECKS]
    tasks = [run_sales_line_checks, partial(run_checks, data, other_checks)]
    sales_line_results, other_results = run_concurrently(data.spark, tasks)
    results = [(sales_line_results | other_results)[check] for check in SILVER_CHECKS]
    update.replace(
        SILVER_RESULTS_TABLE,
        create_literal_df(data.spark, results, CHECK_RESULT_SCHEMA),
    )


def check_gold(update: Update, data: Dataset) -> None:
    """Run the gold checks, writing each check's findings and a summary results table."""
    tables = data.star.tables()
    fact_observation = Observation()
    # The fact table may be computed on demand, so count its rows in the same pass that checks it.
    observed_tables = tables | {
        FACT_SALES: tables[FACT_SALES].observe(
            fact_observation, F.count("*").alias("rows")
        )
    }

    def run_gold_check(check: Check) -> CheckResult:
        result = _run_check(update, observed_tables, check)
        observed_count = (
            fact_observation.get.get("rows") if check.table == FACT_SALES else None
        )
        return result | {"checked_rows": observed_count or tables[check.table].count()}

    results = run_concurrently(
        data.spark, [partial(run_gold_check, check) for check in GOLD_CHECKS]
    )
    schema = f"{CHECK_RESULT_SCHEMA}, checked_rows BIGINT"
    update.replace(GOLD_RESULTS_TABLE, create_literal_df(data.spark, results, schema))


def quality_checks_silver(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the sixteen silver checks and return the finding count and status of each."""
    with Warehouse(spark, warehouse_dir).quality.update() as update:
        check_silver(update, Dataset.open(spark, source_dir, as_of))
    return update.read(SILVER_RESULTS_TABLE)


def quality_checks_gold(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check surrogate key uniqueness and referential integrity from facts to both dimensions."""
    with Warehouse(spark, warehouse_dir).quality.update() as update:
        check_gold(update, Dataset.open(spark, source_dir, as_of))
    return update.read(GOLD_RESULTS_TABLE).select(
        "check_name", "checked_rows", "findings", "status"
    )
