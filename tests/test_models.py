"""Tests that models produce valid output, beat baselines on held-out data and avoid leakage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import chain

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models import (
    anomalies,
    categories,
    forecast,
    repeat_purchase,
    segments,
)
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    DIM_PRODUCTS,
    GOLD_SCHEMAS,
    PRODUCTS,
    SALES,
    column_names,
)
from tests.compare import assert_rows, connect, rows, run_statement, values
from tests.tables import (
    date_to_int,
    generate_edge_case_tables,
    make_sales_row,
    write_tables,
)


def weekly_units(source_dir):
    return {
        row[:2]: row[2] for row in run_statement("weekly_category_units", source_dir)
    }


def area_under_curve(scores, labels):
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def converged_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(150):
        centroids = compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_or_close_distinct_points_get_separate_segments(spark, distinct):
    spends = [0, 100_000, 100_001, 100_002, 100_003][:distinct]
    df = spark.createDataFrame(
        [(spend, 7) for spend in spends * 3], "spend INT, constant INT"
    )
    assignments = set(segments.assign_segments(df, df.columns, 5).collect())
    assert len(assignments) == distinct
    assert {row.segment for row in assignments} == set(range(distinct))


def assert_beats_recency_and_constant_baselines(predictions):
    _, last_order_dates, labels, probabilities = map(list, zip(*predictions))
    recency_auc = area_under_curve(
        [day.toordinal() for day in last_order_dates], labels
    )
    assert area_under_curve(probabilities, labels) > recency_auc
    assert np.mean((np.array(probabilities) - labels) ** 2) < np.var(labels)


def test_repeat_purchase_probabilities_are_valid_and_beat_baselines(spark, any_dir):
    predictions_df = repeat_purchase.repeat_purchase_model(spark, any_dir)
    assert_rows(
        predictions_df.drop("probability"),
        run_statement("repeat_purchase_outcomes", any_dir),
    )
    predictions = predictions_df.collect()
    assert all(0 <= row.probability <= 1 for row in predictions)
    if len(predictions) >= 1000:
        assert_beats_recency_and_constant_baselines(predictions)


def test_forecast_covers_every_category_with_sales_history(spark, odd_dir, empty_dir):
    units_sold = weekly_units(odd_dir)
    weeks = [forecast.CUTOFF + timedelta(weeks=n) for n in range(12)]
    known_categories = {
        category for category, week in units_sold if week < forecast.CUTOFF
    }
    forecast_df = forecast.sales_forecast(spark, odd_dir)
    expected = [
        (name, week, units_sold.get((name, week), 0))
        for name in known_categories
        for week in weeks
    ]
    assert_rows(forecast_df.drop("forecast_quantity"), expected)
    assert all(0 <= row.forecast_quantity < np.inf for row in forecast_df.collect())
    assert forecast.sales_forecast(spark, empty_dir).isEmpty()


def assert_beats_moving_average_baseline(spark, source_dir):
    units_sold = weekly_units(source_dir)
    trailing_weeks = [forecast.CUTOFF - timedelta(weeks=n) for n in range(1, 13)]
    errors = Counter()
    for category, _, actual, predicted in forecast.sales_forecast(
        spark, source_dir
    ).collect():
        baseline = np.mean(
            [units_sold.get((category, week), 0) for week in trailing_weeks]
        )
        errors.update(model=abs(predicted - actual), mean=abs(baseline - actual))
    assert errors["model"] < errors["mean"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_seasonal_forecast_beats_moving_average(spark, data_dir, scale):
    assert_beats_moving_average_baseline(spark, str(data_dir / scale))


@pytest.mark.parametrize(
    "change",
    [
        "if(hash(sls_ord_num) % 3 = 0, 20231124, sls_order_dt) AS sls_order_dt",
        "if(hash(sls_ord_num) % 40 = 0, 20231124, sls_order_dt) AS sls_order_dt",
        "if(sls_quantity BETWEEN 1 AND 100, sls_quantity * 200, sls_quantity) AS sls_quantity",
    ],
    ids=["filler date", "peak day", "large units"],
)
def test_models_are_robust_to_date_spikes_and_large_quantities(
    spark, data_dir, tmp_path, change
):
    conn = connect(data_dir / "sf0.01")
    source_dir = write_tables(
        tmp_path,
        crm_sales_details=conn.execute(
            f"SELECT * REPLACE ({change}) FROM {SALES}"
        ).fetchall(),
        **{table: conn.table(table).fetchall() for table in (PRODUCTS, CATEGORIES)},
    )
    assert_beats_moving_average_baseline(spark, source_dir)
    predictions_df = repeat_purchase.repeat_purchase_model(spark, source_dir)
    assert_rows(
        predictions_df.drop("probability"),
        run_statement("repeat_purchase_outcomes", source_dir),
    )
    assert_beats_recency_and_constant_baselines(predictions_df.collect())


def test_forecast_uses_old_seasonal_history_and_scales_with_quantity(spark):
    # Demand doubled during the 12-week forecast window nine and ten years ago; data resumes this year.
    demand = {
        week - 52 * years: 1 + (week >= -1)
        for years in (9, 10)
        for week in range(-26, 13)
    }
    demand |= dict.fromkeys(range(-26, 0), 3)
    lines = [
        ("P", forecast.CUTOFF + timedelta(weeks=week), 10**6 * n)
        for week, n in demand.items()
    ]
    sales_df = spark.createDataFrame(
        lines, "sls_prd_key STRING, sls_order_dt DATE, sls_quantity INT"
    )
    products_df = spark.createDataFrame(
        [("P", "Tents")], "product_number STRING, category STRING"
    )
    forecast_df = forecast.forecast_categories(
        sales_df, products_df, forecast.CUTOFF, 12
    )
    assert values(forecast_df, "forecast_quantity") == [6 * 10**6] * 12


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (repeat_purchase.repeat_purchase_model, repeat_purchase.CUTOFF, "bought_again"),
        (forecast.sales_forecast, forecast.CUTOFF, "actual_quantity"),
    ],
)
def test_post_cutoff_sales_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, cutoff, outcome
):
    tables = generate_edge_case_tables()
    cutoff_day = date_to_int(cutoff)
    pre_cutoff_sales = [line for line in tables[SALES] if (line[3] or 0) < cutoff_day]
    tables[SALES] = pre_cutoff_sales + [
        make_sales_row(customer=customer, day=cutoff_day) for customer in range(60)
    ]
    modified_dir = write_tables(tmp_path, **tables)
    original, modified = (
        sorted(job(spark, path).drop(outcome).collect())
        for path in (odd_dir, modified_dir)
    )
    assert [row[:-1] for row in original] == [row[:-1] for row in modified]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in modified], rel=1e-9
    )


def test_category_predictions_beat_majority_class_baseline(spark, any_dir):
    predictions = categories.predict_product_category(spark, any_dir).collect()
    category_index = column_names(GOLD_SCHEMAS[DIM_PRODUCTS]).index("category")
    products = [
        (row[0], row[category_index]) for row in run_statement(DIM_PRODUCTS, any_dir)
    ]
    assert sorted(row[:2] for row in predictions) == sorted(products)
    train_labels = {row.category for row in predictions if row.split == "train"}
    assert all(row.predicted_category in train_labels for row in predictions)
    assert all(
        (row.split == "unlabelled") == (row.category is None) for row in predictions
    )
    held_out = [row for row in predictions if row.split == "test"]
    assert all(row.product_key % 5 == 0 for row in held_out)
    if len(held_out) >= 100:
        majority_count = max(Counter(row.category for row in held_out).values())
        error_count = sum(row.predicted_category != row.category for row in held_out)
        assert error_count <= (len(held_out) - majority_count) / 2


@pytest.mark.parametrize("labels", [[], [""], ["", " Tents"]])
def test_predictions_preserve_training_labels_verbatim(spark, labels):
    labelled_rows = [(f"thing{i}", "Road", -1, label) for i, label in enumerate(labels)]
    schema = "product_name STRING, product_line STRING, cost INT, category STRING"
    products_df = spark.createDataFrame(
        [*labelled_rows, (None, None, None, None)], schema
    )
    *labelled, unlabelled = categories.predict_categories(
        products_df, F.isnotnull("category")
    ).collect()
    assert [row.predicted_category for row in labelled] == labels
    assert unlabelled.predicted_category in (labels or [None])


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    normal_rows = [
        make_sales_row(
            f"SO{n}", f"P-{n % 7}", n % 20, quantity=1 + n % 3, price=100 - n % 11
        )
        for n in range(400)
    ]
    outliers = {
        "price": [make_sales_row("price", "P-1", 30, price=10)],
        "quantity": [make_sales_row("quantity", "P-2", 31, quantity=90, price=100)],
        "value": [make_sales_row("value", "P-yacht", 3, price=900_000)],
        "size": [
            make_sales_row("size", f"P-screw-{n}", 4, quantity=1, price=4)
            for n in range(40)
        ],
    }
    invalid_rows = [
        make_sales_row("negative", quantity=-900),
        make_sales_row("undated", day=0, quantity=900),
        make_sales_row(None),
    ]
    multi_customer_rows = [
        make_sales_row("shared", "P-1", customer, price=100) for customer in (1, 2)
    ]
    lines = [
        *normal_rows,
        *invalid_rows,
        *multi_customer_rows,
        *chain(*outliers.values()),
    ]
    scored_df = anomalies.score_orders(
        spark.createDataFrame(lines, BRONZE_SCHEMAS[SALES])
    )
    ranked = scored_df.orderBy("anomaly_rank").collect()
    assert len(ranked) == len(normal_rows) + len(outliers)
    assert {row.sls_ord_num: row.reason for row in ranked[:4]} == {
        name: name for name in outliers
    }


def test_anomaly_ranks_are_ordered_by_descending_score(spark, any_dir):
    ranked = (
        anomalies.order_anomaly_scores(spark, any_dir).orderBy("anomaly_rank").collect()
    )
    scores = [row.anomaly_score for row in ranked]
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    assert len({row.sls_ord_num for row in ranked}) == len(ranked)
