"""Streaming jobs that update the sales tables as sales lines arrive.

Late data is always accepted, so none of these jobs sets a watermark. Each ``start_`` function
accepts a stream from any source; the corresponding ``stream_`` job replays a stored table through
it (see ``Replay``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.amounts import violates_amount_rule
from starloom.functions.measures import any_of, total
from starloom.incremental.sales import MONTHLY_TOTALS
from starloom.operators.conform import LOAD_TIMESTAMP, add_load_timestamp
from starloom.operators.joins import lookup_join
from starloom.operators.quality import is_implausible_int_date, is_out_of_order
from starloom.plans.cleansing import SALES_FIGURES, cleanse_sales
from starloom.plans.dataset import Dataset
from starloom.plans.gold import (
    STORED_FACT_SCHEMA,
    append_facts,
    create_fact,
    store_missing_dimensions,
)
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    EXTRACT_LINES,
    FACT_SALES,
    FEED_SCHEMAS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from starloom.plans.silver import STORED_SCHEMAS
from starloom.plans.star import FACT_COLUMNS
from starloom.quality.rules import SALES_DATE_ORDER
from starloom.sources.extracts import LINE_PROVENANCE_COLUMNS, data_lines, parse_lines
from starloom.sources.layers import Update, Warehouse, side_table_name
from starloom.sources.scratch import materialize, staged
from starloom.streaming.replay import Replay
from starloom.streaming.sinks import TableSink

DAILY_SALES = "daily_sales"
DAILY_SCHEMA = (
    "sls_order_dt DATE, line_count BIGINT, quantity BIGINT, sales_amount BIGINT"
)

EXTRACT_SCORES = "extract_scores"
EXTRACT_FINDINGS = side_table_name(EXTRACT_SCORES, "findings")
SCORE_SCHEMA = (
    "extracted_at TIMESTAMP_NTZ, line_count BIGINT, bad_due_dates BIGINT, bad_date_order BIGINT,"
    " bad_amounts BIGINT, unknown_products BIGINT, bad_lines BIGINT"
)


def start_sales_files(
    lines: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append lines from ``read_line_stream`` to the cleansed sales, quarantining invalid ones.

    The load timestamp is ``as_of`` if given, otherwise the micro-batch's processing time.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        incoming = data_lines(batch_df).withColumn("source_table", F.lit(SALES))
        cleansed = cleanse_sales(parse_lines(incoming, BRONZE_SCHEMAS[SALES]))
        timestamped = add_load_timestamp(cleansed, as_of or datetime.now())
        update.append_screened(SALES, timestamped, LINE_PROVENANCE_COLUMNS)
        # The monthly totals are now stale; the next refresh rebuilds them from scratch.
        update.drop(MONTHLY_TOTALS)

    return TableSink(warehouse.silver, SALES, STORED_SCHEMAS[SALES]).start(
        lines, process_batch, interval
    )


def stream_sales_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the archived sales CSV files as a file stream and return the silver sales table."""
    dataset = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    archived = dataset.raw(EXTRACT_LINES).filter(F.col("source_table") == SALES)
    replay = Replay(warehouse.silver, SALES, [archived], restart)
    lines = replay.files(archived)
    replay.run(lambda: start_sales_files(lines, warehouse, dataset.as_of))
    return warehouse.silver.read(SALES).drop(LOAD_TIMESTAMP)


def start_fact_sales(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Cleanse raw lines and append them to the fact table with keys from the stored dimensions."""
    sink = TableSink(warehouse.gold, FACT_SALES, STORED_FACT_SCHEMA)
    return sink.start(cleanse_sales(sales), append_facts, interval)


def stream_fact_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    restart: bool = False,
) -> DataFrame:
    """Store any missing dimensions, replay the sales lines into the fact table and return it."""
    dataset = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse.gold, FACT_SALES, [dataset.raw(SALES)], restart)
    with warehouse.gold.update() as update:
        store_missing_dimensions(update, dataset.cleansed)
        if FACT_SALES not in update:
            create_fact(update)
    sales = replay.rows(dataset.raw(SALES), BRONZE_SCHEMAS[SALES])
    replay.run(lambda: start_fact_sales(sales, warehouse))
    return warehouse.gold.read(FACT_SALES).select(*FACT_COLUMNS)


def start_daily_sales(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate line count, quantity and revenue by order date, with one state row per date."""
    totals = (
        cleanse_sales(sales)
        .groupBy("sls_order_dt")
        .agg(
            F.count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        update.overwrite(DAILY_SALES, batch_df)

    sink = TableSink(warehouse.gold, DAILY_SALES, DAILY_SCHEMA)
    return sink.start(totals, process_batch, interval, output_mode="complete")


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the sales lines into daily totals; late-arriving lines update past dates."""
    dataset = Dataset.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse.gold, DAILY_SALES, [dataset.raw(SALES)], restart)
    sales = replay.rows(dataset.raw(SALES), BRONZE_SCHEMAS[SALES])
    replay.run(lambda: start_daily_sales(sales, warehouse))
    return warehouse.gold.read(DAILY_SALES)


def start_quality_monitor(
    delta: DataFrame,
    product_keys: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Count data quality violations per nightly extract and store the lines that fail any check.

    ``product_keys`` must have a single column that lists each known product once.
    """
    known_products = product_keys.toDF("sls_prd_key").withColumn(
        "is_known", F.lit(True)
    )
    violations = {
        "bad_due_dates": is_implausible_int_date("stated_due_dt"),
        "bad_date_order": is_out_of_order(SALES_DATE_ORDER),
        "bad_amounts": violates_amount_rule(*map(F.col, SALES_FIGURES)),
        "unknown_products": F.isnull("is_known"),
    }
    violations["bad_lines"] = any_of(violations.values())
    counts = [
        F.count("*").alias("line_count"),
        *[F.count_if(name).alias(name) for name in violations],
    ]
    sums = [F.sum(name).alias(name) for name in ("line_count", *violations)]

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        cleansed = cleanse_sales(
            batch_df.withColumn("stated_due_dt", F.col("sls_due_dt"))
        )
        flagged = lookup_join(cleansed, known_products, ["sls_prd_key"]).withColumns(
            violations
        )
        with staged(
            update.spark, flagged.select(*cleansed.columns, *violations)
        ) as lines:
            scores = (
                lines.groupBy("extracted_at")
                .agg(*counts)
                .union(update.read(EXTRACT_SCORES))
            )
            update.overwrite(EXTRACT_SCORES, scores.groupBy("extracted_at").agg(*sums))
            update.append(EXTRACT_FINDINGS, lines.filter("bad_lines").drop("bad_lines"))

    return TableSink(warehouse.quality, EXTRACT_SCORES, SCORE_SCHEMA).start(
        delta, process_batch, interval
    )


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the nightly extracts through the quality checks and return each extract's score."""
    dataset = Dataset.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    product_keys = materialize(
        dataset.cleansed(PRODUCTS).select("prd_key").distinct(), "products"
    )
    replay = Replay(
        warehouse.quality,
        EXTRACT_SCORES,
        [dataset.raw(SALES_DELTA), product_keys],
        restart,
    )
    delta = replay.rows(dataset.raw(SALES_DELTA), FEED_SCHEMAS[SALES_DELTA])
    replay.run(lambda: start_quality_monitor(delta, product_keys, warehouse))
    return warehouse.quality.read(EXTRACT_SCORES)
