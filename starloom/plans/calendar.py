"""Date dimension, used by reporting tools to group the fact table by week, month or quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.cleansing import SALES_DATES
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.sources.layers import Warehouse

DIM_DATE = "dim_date"


def calendar_for(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Return one row per day for every year present in ``date_cols``, using ISO weeks."""
    years_df = (
        df.select(F.explode(F.array(*map(F.year, date_cols))).alias("year"))
        .dropna()
        .distinct()
    )
    dates_in_year = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    return years_df.withColumn("day", F.explode(dates_in_year)).selectExpr(
        "year * 10000 + month(day) * 100 + day(day) AS date_key",
        "day AS calendar_date",
        "year AS calendar_year",
        "quarter(day) AS calendar_quarter",
        "month(day) AS calendar_month",
        "extract(YEAROFWEEK FROM day) AS iso_year",
        "weekofyear(day) AS iso_week",
        "weekday(day) + 1 AS iso_weekday",
        "weekday(day) >= 5 AS is_weekend",
    )


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension for every year with a sales order, ship or due date."""
    calendar_df = calendar_for(
        Dataset.open(spark, source_dir).cleansed(SALES), SALES_DATES
    )
    return Warehouse(spark, warehouse_dir).gold.full_refresh(DIM_DATE, calendar_df)
