"""Individual data quality checks. Each returns its violations; an empty result means it passed."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import any_of, ceil_div, total
from starloom.operators import quality
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.joins import lookup_join, semi_join_keys
from starloom.operators.ranks import exact_quantiles
from starloom.operators.sketches import may_have_duplicates
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import BRONZE_SCHEMAS, EXTRACT_LINES, SALES
from starloom.plans.star import CUSTOMER, PRODUCT
from starloom.quality import rules
from starloom.sources.extracts import summarize_parse_errors, validate_lines
from starloom.sources.scratch import materialize

IDENTIFYING_COLUMNS = {
    CUSTOMER: ["customer_key", "customer_id", "customer_number"],
    PRODUCT: ["product_key", "product_id", "product_number"],
}

# A product needs MIN_PRICE_SAMPLES prices to be checked. Outliers lie more than
# OUTLIER_IQR_MULTIPLIER interquartile ranges (IQR) outside the quartiles. The IQR is at least
# Q3 / MIN_IQR_DIVISOR, so ordinary discounts are not flagged.
MIN_PRICE_SAMPLES = 20
OUTLIER_IQR_MULTIPLIER = 3
MIN_IQR_DIVISOR = 5

# A day's baseline covers BASELINE_RADIUS_WEEKS weeks on either side. Its volume may differ by a
# factor of VOLUME_FACTOR plus VOLUME_TOLERANCE lines, to avoid false positives on low-volume days.
BASELINE_RADIUS_WEEKS = 4
VOLUME_FACTOR = 2
VOLUME_TOLERANCE = 20


def _cells(df: DataFrame, cols: list[str], value_col: str) -> DataFrame:
    strings_df = df.select(*[F.col(col).cast("string") for col in cols])
    return strings_df.unpivot([], cols, "column_name", value_col)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null or duplicate customer and product IDs, before and after cleansing."""
    data = Dataset.open(spark, source_dir)
    return union_by_name(
        prepend_literal_columns(
            quality.check_primary_key(read(table), [key]).withColumnRenamed(
                key, "key_value"
            ),
            layer=layer,
            table_name=table,
        )
        for layer, read in (("bronze", data.raw), ("silver", data.cleansed))
        for table, key in rules.PRIMARY_KEYS.items()
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate dimension keys, including natural keys, as surrogate keys mask duplicates."""
    dimension_dfs = Dataset.open(spark, source_dir).star.dimensions()
    unpivoted_df = union_by_name(
        prepend_literal_columns(
            _cells(dimension_dfs[dimension], cols, "key_value"),
            table_name=dimension.table,
        )
        for dimension, cols in IDENTIFYING_COLUMNS.items()
    )
    return quality.check_unique(unpivoted_df, unpivoted_df.columns)


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find and count values that still have leading or trailing spaces after cleansing."""
    data = Dataset.open(spark, source_dir)
    unpivoted_df = union_by_name(
        prepend_literal_columns(
            _cells(data.cleansed(table), cols, "cell_value"), table_name=table
        )
        for table, cols in rules.TRIMMED_COLUMNS.items()
    )
    untrimmed_df = quality.check_whitespace(unpivoted_df, ["cell_value"])
    return untrimmed_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("row_count")
    )


def profile_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return value counts for the standardized columns, for manual review."""
    data = Dataset.open(spark, source_dir)
    value_counts_df = union_by_name(
        prepend_literal_columns(
            quality.profile_domain(data.cleansed(table), col).withColumnRenamed(
                col, "cell_value"
            ),
            table_name=table,
            column_name=col,
        )
        for table, col in rules.STANDARDISED_COLUMNS.items()
    )
    return value_counts_df.orderBy("table_name", "cell_value")


def check_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cleansed product versions with a missing or negative cost."""
    violations_df = rules.PRODUCT_COST_CHECK.find(Dataset.open(spark, source_dir))
    return violations_df.select("prd_id", "prd_key", "prd_cost")


def check_product_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cleansed product versions that end before they start due to a duplicate start date."""
    return rules.PRODUCT_PERIOD_CHECK.find(Dataset.open(spark, source_dir))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cleansed sales lines with a shipping or due date before the order date."""
    return rules.SALES_DATE_ORDER_CHECK.find(Dataset.open(spark, source_dir))


def check_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw sales lines whose integer due date is malformed or outside the plausible range."""
    return rules.DUE_DATE_CHECK.find(Dataset.open(spark, source_dir)).select(
        "sls_ord_num", "sls_due_dt"
    )


def check_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find amount, quantity and price combinations still inconsistent after repair, ascending."""
    return rules.AMOUNT_CHECK.find(Dataset.open(spark, source_dir))


def check_birthdates(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find implausible birth dates that remain after cleansing."""
    return rules.BIRTHDATE_CHECK.find(Dataset.open(spark, source_dir, as_of))


def check_references(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find orphaned fact rows missing a customer or product, along with whichever one matched."""
    star = Dataset.open(spark, source_dir, as_of).star
    dimension_dfs = star.dimensions()
    dimensions_by_key = {
        dim.surrogate_key: dimension_dfs[dim] for dim in (CUSTOMER, PRODUCT)
    }
    return quality.check_references(star.fact, dimensions_by_key)


def check_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each archived CSV file against its table's schema and report its first error."""
    lines_df = Dataset.open(spark, source_dir).raw(EXTRACT_LINES)
    is_header = F.col("line_no") == 1
    return summarize_parse_errors(
        validate_lines(lines_df, BRONZE_SCHEMAS, is_header), ["source_table", "file_id"]
    )


def check_order_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders with conflicting customers or order dates, or with duplicate lines.

    A compact per-order aggregate rules out most orders; only the rest are compared line by line.
    """
    order_key = ["sls_ord_num"]
    sales_df = Dataset.open(spark, source_dir).cleansed(SALES).dropna(subset=order_key)
    has_conflict = any_of(
        F.min(col) < F.max(col) for col in ("sls_cust_id", "sls_order_dt")
    )
    flagged_df = (
        sales_df.withColumn("fingerprint", F.xxhash64("*"))
        .groupBy(*order_key)
        .agg((has_conflict | may_have_duplicates("fingerprint")).alias("is_suspect"))
    )
    candidates_df = materialize(
        flagged_df.filter("is_suspect").select(*order_key), "suspects"
    )
    line_counts_df = (
        semi_join_keys(sales_df, candidates_df).groupBy(*sales_df.columns).count()
    )
    orders_df = line_counts_df.groupBy(*order_key).agg(
        F.sum("count").alias("line_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
        F.count_distinct("sls_order_dt").alias("date_count"),
        F.sum(F.col("count") - 1).alias("repeated_lines"),
    )
    return orders_df.filter(
        "customer_count > 1 OR date_count > 1 OR repeated_lines > 0"
    )


def check_daily_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order dates with anomalous line counts, e.g. after a missing or duplicated batch.

    The baseline is the median for the same weekday in the surrounding weeks, taken as the day's
    own count clamped between the two middle values. This detects days with no lines and spikes on
    normally empty days, without flagging seasonality, weekends or the edges of the date range.
    """
    sales_df = Dataset.open(spark, source_dir).cleansed(SALES)
    week_offsets = F.explode(
        F.lit(list(range(-BASELINE_RADIUS_WEEKS, BASELINE_RADIUS_WEEKS + 1)))
    )
    is_target_day = F.col("weeks") == 0
    count = F.col("count")
    baseline_counts = F.sort_array(
        F.collect_list(F.when(~is_target_day, count)), asc=False
    )
    actual_count = total(F.when(is_target_day, count))
    median_high, median_low = (
        F.coalesce(F.get(baseline_counts, BASELINE_RADIUS_WEEKS - offset), F.lit(0))
        for offset in (1, 0)
    )
    daily_df = (
        sales_df.groupBy("sls_order_dt")
        .count()
        .withColumn("weeks", week_offsets)
        .groupBy(F.date_add("sls_order_dt", 7 * F.col("weeks")).alias("order_date"))
        .agg(
            actual_count.alias("line_count"),
            F.greatest(median_low, F.least(actual_count, median_high)).alias(
                "usual_lines"
            ),
        )
        .dropna()
    )
    min_count = F.least("line_count", "usual_lines")
    max_count = F.greatest("line_count", "usual_lines")
    side = F.when(F.col("line_count") == min_count, "low").otherwise("high")
    return daily_df.filter(
        max_count > VOLUME_FACTOR * min_count + VOLUME_TOLERANCE
    ).withColumn("side", side)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales lines whose unit price is an outlier for their product, using the IQR rule."""
    columns = ["sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price"]
    sales_df = Dataset.open(spark, source_dir).cleansed(SALES)
    valid_df = sales_df.filter("sls_prd_key IS NOT NULL AND sls_price > 0").select(
        *columns
    )
    quartiles_df = exact_quantiles(
        valid_df,
        ["sls_prd_key"],
        "sls_price",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    eligible_df = materialize(
        quartiles_df.filter(F.col("rows") >= MIN_PRICE_SAMPLES).drop("rows"),
        "quartiles",
    )

    price = F.col("sls_price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    tolerance = OUTLIER_IQR_MULTIPLIER * F.greatest(
        q3 - q1, ceil_div(q3, MIN_IQR_DIVISOR)
    )
    side = F.when(price < q1 - tolerance, "low").when(price > q3 + tolerance, "high")
    joined_df = lookup_join(valid_df, eligible_df, ["sls_prd_key"])
    return joined_df.select(*columns, q1, q3, side.alias("side")).dropna(
        subset=["side"]
    )
