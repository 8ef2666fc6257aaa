"""Tests for audit reports on small inputs with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from flagfall.audits import charges, deliveries, incoming, profiles, validity
from flagfall.cluster import create_local_df
from flagfall.functions.months import landing_path
from flagfall.schemas import LANDING_INVENTORY_SCHEMA, LOAD_HISTORY_SCHEMA
from flagfall.sources.versions import expirable_versions, restore_plan
from tests.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    RUN_DATE,
    fact_frame,
    raw_frame,
    staged_frame,
    trip,
    zone_frame,
)


def collect_row_set(df, *columns) -> set:
    return set(map(tuple, df.select(*columns or df.columns).collect()))


def make_trip_for_file_month(month, *args, **fields) -> dict:
    return trip(*args, _source_file=landing_path(month), **fields)


def test_file_month_mismatches_counts_trips_outside_file_month(spark):
    pickups = [
        "2024-01-31 23:59:59",
        "2024-02-01",
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-02",
        None,
    ]
    trips = [
        *(make_trip_for_file_month(FEBRUARY, pickup, None) for pickup in pickups),
        trip(_source_file="raw/no month.parquet"),
    ]
    report_df = deliveries.file_month_mismatches(staged_frame(spark, trips))
    assert collect_row_set(report_df) == {
        (landing_path(FEBRUARY), FEBRUARY, 6, 1, 2, 3)
    }


def test_zone_join_loss_counts_trip_with_two_unmatched_zones_once(spark):
    trips = [
        trip(),
        trip(pu=264, do=265),
        trip(pu=999),
        trip(pu=999, do=None),
        trip(do=0),
    ]
    report_df = validity.zone_join_loss(staged_frame(spark, trips), zone_frame(spark))
    causes = [
        ("pickup", 999, 2),
        ("dropoff", None, 1),
        ("dropoff", 0, 1),
        ("either", None, 3),
    ]
    assert collect_row_set(report_df) == {(*cause, 5, 2) for cause in causes}


def test_vendor_profile_flags_vendors_that_never_record_duration_or_tip(spark):
    trips = [
        *[trip(vendorid=7, dropoff=0)] * 2,
        *(trip(vendorid=6, tip_amount=0.0, fare_amount=fare) for fare in (3.0, 4.0)),
        trip(dropoff=0, tip_amount=0.0),
        trip(dropoff=1, tip_amount=None),
    ]
    assert collect_row_set(
        profiles.vendor_metric_profile(fact_frame(spark, trips))
    ) == {
        (7, 2, 2, 0, 10.0, True, False),
        (6, 2, 0, 2, 3.5, False, True),
        (1, 2, 1, 1, 10.0, False, False),
    }


def test_fare_anomalies_flags_negative_and_zero_distance_fares(spark):
    cases = [
        (-5.0, 2.0),
        (-5.0, 0.0),
        (-5.0, None),
        (5.0, 0.0),
        (0.0, 0.0),
        (None, 0.0),
        (5.0, None),
    ]
    report_df = charges.fare_anomalies(
        staged_frame(spark, [trip(fare_amount=f, trip_distance=d) for f, d in cases])
    )
    assert collect_row_set(
        report_df, "fare_amount", "trip_distance", "negative_fare", "zero_distance_fare"
    ) == {
        (-5.0, 2.0, True, False),
        (-5.0, 0.0, True, True),
        (-5.0, None, True, False),
        (5.0, 0.0, False, True),
    }


def test_each_charge_matches_at_most_one_reversal(spark):
    trips = [
        trip(total_amount=amount)
        for amount in (12.0, 12.0, -12.0, -12.0, -12.0, -7.0, 8.0)
    ]
    trips += [trip(vendorid=None, total_amount=amount) for amount in (3.0, -3.0)]
    assert collect_row_set(
        charges.fare_reversal_matching(staged_frame(spark, trips))
    ) == {(JANUARY, 5, 2, 3, 24.0, 22.0)}


def test_fare_distribution_drift_between_months(spark):
    # The cumulative share of fares at or below $10 is 75% in January and 20% in March.
    fares = {
        JANUARY: (5.0, 10.0, 10.0, 30.0, None),
        MARCH: (10.0, 10.01, 20.0, 20.0, 40.0),
    }
    trips = [
        make_trip_for_file_month(month, fare_amount=fare)
        for month in fares
        for fare in fares[month]
    ]
    [row] = profiles.fare_distribution_drift(staged_frame(spark, trips)).collect()
    assert row == (MARCH, JANUARY, 5, 4, pytest.approx(0.55))


def test_reversed_trip_causes_classifies_negative_durations(spark):
    # Six miles take half an hour at 12 mph, and 58 minutes at 6 mph. Two minutes would need 180 mph.
    minutes_early = {1: 2, 2: 58, 3: 30, 4: 6000}
    trips = [
        trip(dropoff=-60 * mins, vendorid=vendor, trip_distance=6.0)
        for vendor, mins in minutes_early.items()
    ]
    report_df = validity.reversed_trip_causes(
        staged_frame(spark, [*trips, trip(dropoff=0)])
    )
    assert collect_row_set(report_df, "vendor_id", "cause") == set(
        enumerate(["hour_behind", "swapped", "either", "unexplained"], 1)
    )


def test_revision_reports_row_diff_and_revenue_impact(spark):
    raw_df = raw_frame(
        spark,
        [
            trip(),
            trip(),
            trip(pu=4, total_amount=20.0),
            trip(pu=6),
            make_trip_for_file_month(MARCH),
        ],
    )
    revised_df = raw_frame(
        spark, [trip(), trip(pu=4, total_amount=25.0), trip(pu=6), trip(dropoff=-1)]
    )
    files = {
        landing_path(JANUARY): revised_df,
        landing_path(FEBRUARY): raw_frame(spark, [trip("2024-02-01 07:00:00")]),
    }

    assert collect_row_set(incoming.source_revision_diff(raw_df, files)) == {
        (JANUARY, 4, 4, 2, 2, 2, 56.0, 61.0)
    }
    assert collect_row_set(
        incoming.revision_revenue_impact(raw_df, files, zone_frame(spark), RUN_DATE)
    ) == {
        ("Harbour", 10, -1, -12.0),
        ("Hills", 10, 0, 5.0),
        ("Harbour", 7, 1, 12.0),
    }


def test_delivery_timeliness_includes_revised_empty_and_fully_quarantined_files(spark):
    loads = [(JANUARY, 4, 15), (JANUARY, 9, 1), (FEBRUARY, 5, 16), (MARCH, 6, 1)]
    history = [
        (landing_path(file_month), datetime(2024, *load_month_day, 6))
        for file_month, *load_month_day in loads
    ]
    trips = [
        trip(pickup, _ingested_at=datetime(2024, 9, 1))
        for pickup in ("2024-01-06 23:00:00", "2024-01-16")
    ]
    staged_df = staged_frame(
        spark, [*trips, make_trip_for_file_month(MARCH, dropoff=-1)]
    )
    report_df = deliveries.delivery_timeliness(
        create_local_df(spark, history, LOAD_HISTORY_SCHEMA), staged_df, RUN_DATE
    )
    assert collect_row_set(report_df.drop("source_file", "due_date")) == {
        (JANUARY, date(2024, 4, 15), 14, False, 2, 95.0, 100),
        (FEBRUARY, date(2024, 5, 16), 15, True, 0, None, None),
        (MARCH, date(2024, 6, 1), 0, False, 0, None, None),
    }


def test_identifies_versions_to_expire_and_restore(spark):
    # Each path's versions, by the month of 2026 in which they were written. A negative month is a delete marker.
    months = {
        "raw/loaded": (1, 2, 5),
        "raw/deleted": (1, -5),
        "raw/new": (5,),
        "raw/calm": (1,),
        "_tmp/old": (1,),
    }
    versions = [(path, month) for path in months for month in months[path]]
    listing = [
        (n, path, datetime(2026, abs(month), 1), 100 + n, month < 0)
        for n, (path, month) in enumerate(versions)
    ]
    inventory_df = create_local_df(spark, listing, LANDING_INVENTORY_SCHEMA)
    loads = [("raw/loaded", datetime(2026, 2, 1)), ("raw/new", datetime(2026, 6, 1))]
    loads = create_local_df(spark, loads, LOAD_HISTORY_SCHEMA)

    assert collect_row_set(
        expirable_versions(inventory_df, loads, datetime(2026, 10, 1)),
        "version_id",
        "reason",
        "expired_at",
    ) == {
        (0, "superseded", datetime(2026, 3, 3)),
        (3, "superseded", datetime(2026, 5, 31)),
        (4, "orphan_marker", None),
        (7, "temporary", datetime(2026, 1, 2)),
    }
    assert collect_row_set(restore_plan(inventory_df, loads, datetime(2026, 4, 1))) == {
        ("raw/loaded", "restore", 1, 101, 2, 1, False),
        ("raw/deleted", "restore", 3, 103, None, None, False),
        ("raw/new", "withdraw", None, None, 5, 5, True),
    }
