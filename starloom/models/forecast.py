"""Weekly demand forecast per category: current level times a seasonal index from all prior years.

Outliers are not dropped or clipped. Levels and seasonal indices are medians across weeks and years,
so they are robust to placeholder quantities and dates or one-off spikes, and the forecast scales
with the unit of measure.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.joins import lookup_join
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.plans.star import product_members
from starloom.sources.scratch import materialize

CUTOFF = date(2024, 10, 7)
WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 26
# Smoothing window around the same week of a prior year; the centre week has double weight.
SMOOTHING_WEEK_OFFSETS = [-1, 0, 0, 1]


def _aggregate_weekly_units(
    sales: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Sum ``units`` per category and ``week``, where week 0 starts at the cutoff."""
    lookup = products.groupBy(
        F.col("product_number").alias("sls_prd_key"), "category"
    ).count()
    lines = lookup_join(
        sales, materialize(lookup.dropna(), "listings"), ["sls_prd_key"]
    )
    week = F.floor(F.datediff("sls_order_dt", F.lit(cutoff)) / 7).cast("int")
    return (
        lines.dropna(subset=["category", "sls_order_dt"])
        .groupBy("category", week.alias("week"))
        .agg(total(F.col("count") * F.col("sls_quantity")).alias("units"))
    )


def _hodges_lehmann_estimate(values: str) -> Column:
    """Return the median of all pairwise means of a short array (the Hodges-Lehmann estimator).

    It is nearly as efficient as the mean, but tolerates outliers in a quarter of the values.
    """
    means = f"flatten(transform({values}, a -> transform({values}, b -> (a + b) / 2)))"
    return F.expr(
        f"get(sort_array({means}), int(size({values}) * size({values}) div 2))"
    )


def _build_yearly_history(history: DataFrame, weeks: int) -> DataFrame:
    """Build a snapshot per category and number of ``years`` before the cutoff, where it had sales.

    ``sold`` maps the weeks around the snapshot date to their units, and ``level`` is a robust
    weekly average over the preceding half year.
    """
    years_ago = F.ceil(-F.col("week") / WEEKS_PER_YEAR)
    aligned = (
        history.withColumn("years", F.explode(F.sequence(years_ago - 1, years_ago + 1)))
        .withColumn(
            "week", (F.col("week") + F.col("years") * WEEKS_PER_YEAR).cast("int")
        )
        .filter(F.col("week").between(-LEVEL_WEEKS, weeks))
    )
    units_map = F.map_from_entries(
        F.collect_list(F.struct("week", F.col("units").cast("double")))
    )
    lookback = F.expr(
        f"transform(sequence(-{LEVEL_WEEKS}, -1), week -> coalesce(sold[week], 0))"
    )
    series = aligned.groupBy("category", "years").agg(units_map.alias("sold"))
    series = series.withColumn("before", lookback)
    return series.withColumn("level", _hodges_lehmann_estimate("before"))


def forecast_categories(
    sales: DataFrame, products: DataFrame, cutoff: date, weeks: int
) -> DataFrame:
    """Forecast each category's units for ``weeks`` weeks from ``cutoff``, using only prior sales.

    The seasonal index is the ratio of a week's units to the preceding level in prior years. A
    category with no usable prior year gets a flat forecast at its current level.
    """
    if not 0 < weeks < WEEKS_PER_YEAR:
        raise ValueError(f"can forecast 1 to {WEEKS_PER_YEAR - 1} weeks, not {weeks}")
    weekly = materialize(_aggregate_weekly_units(sales, products, cutoff), "weeks")
    history = weekly.filter("week < 0")
    horizon = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    snapshots = _build_yearly_history(history, weeks).filter("level > 0")
    # Exclude the half year in which a category launched, or its growth would look like seasonality.
    established = snapshots.filter("years > 0 AND array_max(slice(before, 1, 4)) > 0")
    seasonal_ratios = (
        established.withColumn("week", horizon)
        .withColumn("shift", F.explode(F.lit(SMOOTHING_WEEK_OFFSETS)))
        .groupBy("category", "week")
        .agg(
            F.collect_list(F.expr("coalesce(sold[week + shift], 0) / level")).alias(
                "ratios"
            )
        )
    )
    forecast = F.greatest(
        F.col("level") * F.coalesce(_hodges_lehmann_estimate("ratios"), F.lit(1)),
        F.lit(0),
    )
    return (
        history.select("category")
        .distinct()
        .join(
            snapshots.filter("years = 0").select("category", "level"),
            "category",
            "left",
        )
        .withColumn("week", horizon)
        .join(seasonal_ratios, ["category", "week"], "left")
        .join(weekly, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"),
            F.coalesce("units", F.lit(0)).alias("actual_quantity"),
            forecast.alias("forecast_quantity"),
        )
    )


def sales_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF, weeks: int = 12
) -> DataFrame:
    """Return forecast and actual weekly units per category, starting at the cutoff."""
    data = Dataset.open(spark, source_dir)
    return forecast_categories(
        data.cleansed(SALES), product_members(data.cleansed), cutoff, weeks
    )
