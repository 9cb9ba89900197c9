"""Small test cases with hand-calculated expected results. All people and orders are fictional."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from starloom.incremental.history import sales_by_customer_version
from starloom.operators.quality import profile_domain
from starloom.plans.calendar import dim_date
from starloom.plans.schemas import PRODUCTS
from starloom.plans.steps import products_from_files
from starloom.quality.checks import check_daily_volumes
from starloom.quality.duplicates import customer_golden_records
from starloom.quality.integration import suggest_key_repairs
from starloom.quality.profiles import cleansing_impact
from starloom.reports.orders import fact_orders, open_order_backlog
from starloom.reports.products import revenue_bridge
from starloom.sources.layers import quarantine_table_name
from tests.compare import assert_rows, values
from tests.tables import date_to_int, make_sales_row, write_tables


def january(day):
    return date(2024, 1, day)


def make_shipped_sales_row(order_number, customer_id, order_day, ship_day, due_day):
    date_keys = [
        day and date_to_int(january(day)) for day in (order_day, ship_day, due_day)
    ]
    return (order_number, "P-1", customer_id, *date_keys, 50, 2, 25)


def test_dim_date_covers_full_years_with_iso_weeks(spark, tmp_path):
    dates_df = dim_date(
        spark,
        write_tables(
            tmp_path, crm_sales_details=[make_sales_row(), make_sales_row(day=0)]
        ),
    )
    assert dates_df.count() == 366
    assert_rows(
        dates_df.filter("date_key IN (20240229, 20241229, 20241230)"),
        [
            (20240229, date(2024, 2, 29), 2024, 1, 2, 2024, 9, 4, False),
            (20241229, date(2024, 12, 29), 2024, 4, 12, 2024, 52, 7, True),
            (20241230, date(2024, 12, 30), 2024, 4, 12, 2025, 1, 1, False),
        ],
    )


def test_fact_orders_classifies_orders_as_on_time_late_or_unknown(spark, tmp_path):
    lines = [
        *(make_shipped_sales_row("kept", 1, 1, ship_day, 9) for ship_day in (3, 9)),
        *(
            make_shipped_sales_row("late", customer_id, 2, ship_day, 9)
            for customer_id, ship_day in ((1, 10), (2, 0))
        ),
        *(make_shipped_sales_row("open", 1, 3, ship_day, 9) for ship_day in (4, 0)),
        make_shipped_sales_row(None, 1, 1, 1, 1),
    ]
    assert_rows(
        fact_orders(spark, write_tables(tmp_path, crm_sales_details=lines)),
        [
            ("kept", 1, 2, 4, 100, january(1), january(3), january(9), True),
            ("late", None, 2, 4, 100, january(2), january(10), None, False),
            ("open", 1, 2, 4, 100, january(3), january(4), None, None),
        ],
    )


def test_backlog_increases_with_orders_and_decreases_with_shipments(spark, tmp_path):
    day_ranges = [(1, 5), (1, 3), (3, 3), (4, 2), (4, 0)]
    lines = [
        make_shipped_sales_row("SO1", 1, order_day, ship_day, 9)
        for order_day, ship_day in day_ranges
    ]
    assert_rows(
        open_order_backlog(spark, write_tables(tmp_path, crm_sales_details=lines)).drop(
            "category"
        ),
        [
            (january(1), 2, 0, 2, 100),
            (january(3), 1, 2, 1, 50),
            (january(5), 0, 1, 0, 0),
        ],
    )


def test_revenue_bridge_splits_change_into_new_lost_volume_and_price_effects(
    spark, tmp_path
):
    lines = [
        make_sales_row(product="stays", day=20230601, quantity=10, price=20),
        make_sales_row(product="stays", day=20240601, quantity=15, price=22),
        make_sales_row(product="goes", day=20230601, quantity=1, price=70),
        make_sales_row(product="comes", day=20240601, quantity=1, price=45),
    ]
    bridge_df = revenue_bridge(spark, write_tables(tmp_path, crm_sales_details=lines))
    assert_rows(bridge_df, [(2024, 270, 45, -70, 5 * 20, 15 * 2, 375)])


def test_golden_record_fills_missing_values_from_superseded_records(spark, tmp_path):
    records = [
        (1, "KD1", "Anna", "Lind", "S", "F", datetime(2020, 1, 1)),
        (1, "KD1", "Anna", "Lind", "M", None, datetime(2021, 1, 1)),
        (1, "KD1", "Ana", "Lind", None, None, datetime(2022, 1, 1, 15)),
        (2, "kd1 ", "Zoe", " ", "?", None, datetime(2022, 1, 1, 9)),
    ]
    source_dir = write_tables(
        tmp_path, crm_cust_info=records, erp_loc_a101=[("KD-1", "DE")]
    )
    assert_rows(
        customer_golden_records(spark, source_dir),
        [(1, 2, "Ana", "Lind", "Germany", "Married", "Female", None, date(2020, 1, 1))],
    )


def test_key_repair_is_suggested_only_for_unambiguous_match(spark, tmp_path):
    products = [
        (1, f"AA-AA-{key}", "Tent", 5, "M", None, None) for key in ("P-1", "Q-1", "Q1")
    ]
    lines = [
        make_sales_row(product=key) for key in ("P-1", " p1", " p1", "q 1", "P-2", None)
    ]
    source_dir = write_tables(tmp_path, crm_prd_info=products, crm_sales_details=lines)
    assert_rows(
        suggest_key_repairs(spark, source_dir), [("sales_product", " p1", 2, "P-1")]
    )


def test_daily_volume_check_flags_missing_days_and_spikes_on_inactive_days(
    spark, tmp_path
):
    volumes = {
        january(1) + timedelta(weeks=week): 30 for week in range(12) if week != 5
    }
    volumes |= {january(14): 50, january(21): 3, date(1900, 1, 1): 25}
    lines = [
        make_sales_row(day=date_to_int(day))
        for day, count in volumes.items()
        for _ in range(count)
    ]
    assert_rows(
        check_daily_volumes(spark, write_tables(tmp_path, crm_sales_details=lines)),
        [
            (date(2024, 2, 5), 0, 30, "low"),
            (january(14), 50, 0, "high"),
            (date(1900, 1, 1), 25, 0, "high"),
        ],
    )


def test_sales_line_joins_customer_version_as_of_end_of_order_day(spark, tmp_path):
    def make_change_row(change_id, operation, day, hour, name):
        return (
            change_id,
            operation,
            datetime(2025, 1, day, hour),
            1,
            "KD1",
            name,
            *[None] * 4,
        )

    source_dir = write_tables(
        tmp_path,
        crm_cust_info=[(1, "KD1", "Ana", None, None, None, None)],
        crm_cust_changes=[
            make_change_row(1, "U", 5, 9, "Bo"),
            make_change_row(2, "U", 5, 23, "Cy"),
            make_change_row(3, "D", 9, 9, None),
        ],
        crm_sales_details=[
            make_sales_row(f"SO{day}", day=20250100 + day) for day in (4, 5, 8, 9)
        ],
    )
    result_df = sales_by_customer_version(spark, source_dir).select(
        "sls_ord_num", "version_no"
    )
    assert_rows(result_df, [("SO4", 1), ("SO5", 3), ("SO8", 3), ("SO9", None)])


def test_cleansing_impact_depends_on_as_of_time(spark, tmp_path):
    birthdate_rows = [("KD1", date(year, 1, 1), "F") for year in (1970, 1990, 2030)]
    source_dir = write_tables(tmp_path, erp_cust_az12=birthdate_rows)
    for as_of, expected_nulled in ((None, 1), (datetime(1980, 1, 1), 2)):
        impact_df = cleansing_impact(spark, source_dir, as_of).filter(
            "column_name = 'bdate'"
        )
        assert values(impact_df, "nulled_rows") == [expected_nulled]


def test_malformed_lines_are_quarantined_in_given_warehouse(spark, warehouse, tmp_path):
    lines = ["header", "1,AA-AA-P-1,Tent,5,M,,", "2,cut off"]
    archived_rows = [
        (1, line_number, PRODUCTS, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    source_dir = write_tables(tmp_path / "source", extract_lines=archived_rows)
    assert values(products_from_files(spark, source_dir, warehouse.path), "prd_id") == [
        1
    ]
    assert values(
        warehouse.bronze.read(quarantine_table_name(PRODUCTS)), "line_text"
    ) == ["2,cut off"]


def test_profile_domain_returns_sorted_distinct_values(cluster_like):
    codes_df = cluster_like.createDataFrame(
        [(code,) for code in [*"qdbéZad", None]], "code STRING"
    )
    assert values(profile_domain(codes_df, "code"), "code") == [None, *"Zabdqé"]
