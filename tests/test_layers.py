"""Test staging, the validity split, the fact table, marts and data quality checks against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.operators import checks, marts
from flagfall.operators.fact import fact_trips
from flagfall.operators.staging import quarantined_trips, valid_trips
from tests.compare import collect_rows, collect_sorted_values
from tests.tables import lookups, staged_frame, trip, zone_frame

# The upper bound on pickup time is one month after the run date, clamped to 2026-02-28.
RUN_DATE = date(2026, 1, 31)


def payment_fields(fare, tip, total):
    return {
        "fare_amount": float(fare),
        "tip_amount": float(tip),
        "total_amount": float(total),
    }


FACT_CASES = {
    "one second across a minute": trip(
        "2024-01-05 10:00:59", 1, **payment_fields(10, 2, 12)
    ),
    "59 seconds, no fare": trip("2024-01-05 10:00:00", 59, **payment_fields(0, 5, 5)),
    "earliest pickup, placeholder zones": trip(
        "2020-01-01", 1200, pu=264, do=265, **payment_fields(100, 10, 110)
    ),
    "no duration, refunded": trip(
        "2024-01-05 10:30:00", 0, vendorid=7, **payment_fields(-8, 0, -8)
    ),
    "last valid instant": trip(
        "2026-02-27 23:59:59.999999",
        "2026-02-28 00:05:00",
        vendorid=2,
        **payment_fields(0, 0, 1)
    ),
    "unknown vendor": trip(vendorid=5, **payment_fields(20, 0, 20)),
}
VALID_NON_FACT_CASES = {
    "unknown dropoff zone": trip(do=999),
    "null pickup zone": trip(pu=None),
}
QUARANTINED_CASES = {
    "reversed": trip(dropoff=-1),
    "too old": trip("2019-12-31 23:59:59"),
    "on the upper bound": trip("2026-02-28"),
    "too old, no dropoff": trip("2009-01-01", None),
}
NULL_TIMESTAMP_CASES = {
    "no dropoff": trip(dropoff=None),
    "no pickup": trip(None, "2024-01-05 10:00:00"),
}


def stage_cases(spark, cases):
    return staged_frame(
        spark, [row | {"store_and_fwd_flag": label} for label, row in cases.items()]
    )


def get_case_labels(trips_df):
    return collect_sorted_values(trips_df, "store_and_fwd_flag")


def split(staged):
    return staged, valid_trips(staged, RUN_DATE), quarantined_trips(staged, RUN_DATE)


@pytest.fixture(scope="module")
def staged(spark):
    return stage_cases(
        spark,
        FACT_CASES | VALID_NON_FACT_CASES | QUARANTINED_CASES | NULL_TIMESTAMP_CASES,
    )


@pytest.fixture(scope="module")
def fact(spark, staged):
    return fact_trips(valid_trips(staged, RUN_DATE), zone_frame(spark))


def test_staging_adds_source_file_date_range(staged):
    assert collect_rows(staged, "file_start_date", "file_end_date") == {
        (date(2024, 1, 1), date(2024, 2, 1)): 14
    }


def test_trips_are_routed_to_valid_quarantine_and_fact_tables(staged, fact):
    _, valid_df, quarantined_df = split(staged)
    assert get_case_labels(valid_df) == sorted(FACT_CASES | VALID_NON_FACT_CASES)
    assert get_case_labels(quarantined_df) == sorted(QUARANTINED_CASES)
    assert get_case_labels(fact) == sorted(FACT_CASES)


def test_revenue_mart(fact):
    assert sorted(marts.revenue_by_borough_hour(fact).collect()) == [
        ("Harbour", 10, 4, 29.0),
        ("Harbour", 23, 1, 1.0),
        ("Unknown", 0, 1, 110.0),
    ]


def test_vendor_mart(spark, fact):
    assert sorted(marts.vendor_performance(fact, lookups(spark).vendors).collect()) == [
        (1, "Alpha Meters", 7.0, 15.0),
        (2, "Beta & Co", 6.0, None),
        (7, "Gamma Zähler", 0.0, 0.0),
    ]


def test_null_timestamps_fail_quality_checks(staged):
    assert checks.reconcile_split(*split(staged)).collect() == [(14, 8, 4, 12)]
    failed = {
        (c.check_name, c.column_name): c.failed_rows
        for c in checks.run_checks(*split(staged))
        if not c.passed
    }
    assert failed == {
        ("not_null", "pickup_datetime"): 1,
        ("not_null", "dropoff_datetime"): 2,
        ("split_adds_up", None): 2,
    }


def test_complete_trips_pass_quality_checks(spark):
    outputs = split(
        stage_cases(spark, FACT_CASES | {"reversed": QUARANTINED_CASES["reversed"]})
    )
    assert checks.reconcile_split(*outputs).collect() == []
    assert [check.passed for check in checks.run_checks(*outputs)] == [True] * 10


def test_reconcile_split_detects_incorrect_quarantine_filter(spark):
    staged_df, valid_df, quarantined_df = split(
        stage_cases(spark, FACT_CASES | QUARANTINED_CASES)
    )
    negative_duration_df = quarantined_df.filter(
        F.col("dropoff_datetime") < F.col("pickup_datetime")
    )
    assert checks.reconcile_split(
        staged_df, valid_df, negative_duration_df
    ).collect() == [(10, 6, 1, 7)]
