"""Tests for the point-in-time join of sales to SCD Type 2 customer versions."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from starloom.incremental.history import with_customer_version
from starloom.session import clone_session
from tests.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_sales_match_customer_version_and_shuffle_only_without_broadcast(
    spark, may_broadcast
):
    threshold = "1" if may_broadcast else "-1"
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    jan_3 = datetime(2025, 1, 3, 12)
    jan_5 = datetime(2025, 1, 5, 12)
    history_rows = [
        (1, 1, None, jan_3),
        (1, 2, jan_3, jan_5),
        (2, 1, jan_3, None),
        (3, 1, None, None),
    ]
    expected_versions = {
        1: (1, 2, None),
        2: (None, 1, 1),
        3: (1, 1, 1),
        4: [None] * 3,
        None: [None] * 3,
    }
    expected = [(3, None, None)] + 2 * [
        (customer, date(2025, 1, day), version)
        for customer, daily_versions in expected_versions.items()
        for day, version in zip((2, 3, 5), daily_versions)
    ]
    history_schema = "cst_id BIGINT, version_no INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    sales_rows = [row[:2] for row in expected]
    actual_df = with_customer_version(
        session.createDataFrame(sales_rows, "sls_cust_id BIGINT, sls_order_dt DATE"),
        session.createDataFrame(history_rows, history_schema),
    )
    assert bool(re.search(r"\bExchange", get_physical_plan(actual_df))) != may_broadcast
    assert_rows(actual_df, expected)
