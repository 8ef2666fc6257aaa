"""Test edge cases of the fleet timeline analyses against hand-computed results."""

from datetime import date, datetime

import pytest

from flagfall.analytics import fleet
from flagfall.dataset import Dataset
from tests.tables import fact_frame, trip


def test_peak_concurrency_at_interval_boundaries(spark):
    trips = [
        trip("2024-01-01 10:00:00", "2024-01-01 11:00:00"),
        trip("2024-01-01 11:00:00", "2024-01-04 06:00:00"),
        trip("2024-01-01 12:00:00", 0),
        trip("2024-01-03 23:00:00", "2024-01-04 01:00:00"),
        trip("2024-01-04 05:00:00", "2024-01-05 00:00:00"),
        trip("2024-01-05 09:00:00", 1),
    ]
    assert sorted(fleet.concurrent_trips_peak(fact_frame(spark, trips)).collect()) == [
        (date(2024, 1, 1), 2, 1, datetime(2024, 1, 1, 10)),
        (date(2024, 1, 3), 1, 2, datetime(2024, 1, 3, 23)),
        (date(2024, 1, 4), 1, 2, datetime(2024, 1, 4)),
        (date(2024, 1, 5), 1, 1, datetime(2024, 1, 5, 9)),
    ]


def test_multi_century_trip_is_allocated_to_24_hourly_buckets(spark):
    start = datetime(2024, 1, 1, 10, 30)
    end = datetime(2924, 1, 1, 10, 45)
    days = (end - start).days
    rows = fleet.occupied_time_by_hour(fact_frame(spark, [trip(start, end)])).collect()
    assert {row.hour_of_day: row.occupied_hours for row in rows} == dict.fromkeys(
        range(24), days
    ) | {10: days + 0.25}
    assert sum(row.revenue for row in rows) == pytest.approx(12.0)


def test_next_pickup_wait_requires_strictly_later_pickup_within_one_hour(spark):
    def make_arrival(zone, timestamp):
        return trip("2024-01-01", timestamp, pu=6, do=zone)

    def make_departure(zone, timestamp):
        return trip(timestamp, "2024-02-01", pu=zone, do=6)

    trips = [
        *[make_arrival(1, "2024-01-05 10:00:00")] * 2,
        make_departure(1, "2024-01-05 10:00:00"),
        make_departure(1, "2024-01-05 11:00:00"),
        make_arrival(2, "2024-01-05 10:00:00"),
        make_departure(2, "2024-01-05 11:00:00.000001"),
        make_arrival(3, "2024-01-05 10:59:59.5"),
        make_departure(3, "2024-01-05 11:00:00"),
    ]
    assert sorted(fleet.next_pickup_wait(fact_frame(spark, trips)).collect()) == [
        (1, 2, 2, 3600.0),
        (2, 1, 0, None),
        (3, 1, 1, 0.5),
        (6, 4, 0, None),
    ]


@pytest.mark.parametrize("slot_events", [1, 700])
def test_next_pickup_wait_is_independent_of_slot_size_on_skewed_data(
    spark, awkward_dir, slot_events
):
    fact_df = Dataset(spark, awkward_dir).fact
    expected = [
        pytest.approx(tuple(row))
        for row in sorted(fleet.next_pickup_wait(fact_df).collect())
    ]
    assert (
        sorted(
            map(
                tuple,
                fleet.next_pickup_wait(fact_df, slot_events=slot_events).collect(),
            )
        )
        == expected
    )
