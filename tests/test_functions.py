"""Test wall-clock arithmetic, the monthly delivery schedule and logarithmic binning."""

import random
import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df
from flagfall.functions import clock, months
from flagfall.functions.measures import log_band

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto", "Australia/Lord_Howe"])
def test_clock_arithmetic_ignores_session_time_zone(spark, session_setting, zone):
    session_setting("spark.sql.session.timeZone", zone)
    rng = random.Random(1)
    dst_transitions = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1),
        datetime(2024, 10, 6, 2),
    ]
    pairs = [
        tuple(anchor + rng.randrange(-(10**10), 10**10) * MICROSECOND for _ in range(2))
        for anchor in [*dst_transitions, datetime(2024, 3, 1), EPOCH]
        for _ in range(40)
    ] + [(datetime(2020, 1, 1), datetime.max)]
    start, end = F.col("start"), F.col("end")

    actual_df = create_local_df(
        spark, pairs, "start timestamp_ntz, end timestamp_ntz"
    ).select(
        clock.elapsed_micros(start, end),
        clock.minute_boundaries_crossed(start, end),
        clock.epoch_micros(start),
        clock.from_epoch_micros(clock.epoch_micros(start)),
        clock.month_of(start),
    )

    def to_minutes(timestamp):
        return (timestamp - EPOCH) // timedelta(minutes=1)

    assert actual_df.collect() == [
        (
            (b - a) // MICROSECOND,
            to_minutes(b) - to_minutes(a),
            (a - EPOCH) // MICROSECOND,
            a,
            a.date().replace(day=1),
        )
        for a, b in pairs
    ]


def test_nanoseconds_read_as_microseconds_do_not_overflow(spark):
    nanos = 1_700_000_000_123_456_789
    assert (
        spark.range(1)
        .select(clock.epoch_micros(clock.from_epoch_micros(F.lit(nanos))))
        .first()[0]
        == nanos
    )


@pytest.mark.parametrize(
    ("day", "step", "expected"),
    [
        (date(2027, 1, 31), 1, date(2027, 2, 28)),
        (date(2024, 1, 31), 1, date(2024, 2, 29)),
        (date(2025, 12, 15), 1, date(2026, 1, 15)),
        (date(2026, 2, 1), -3, date(2025, 11, 1)),
    ],
)
def test_add_months_clamps_to_month_end_and_crosses_year_boundary(day, step, expected):
    assert months.add_months(day, step) == expected


def test_due_months_account_for_publication_lag():
    assert months.due_months(date(2025, 10, 1), date(2026, 2, 14)) == [
        date(2025, 10, 1),
        date(2025, 11, 1),
    ]
    assert months.due_months(date(2026, 1, 1), date(2026, 2, 14)) == []


def test_file_month_uses_first_exact_match(spark):
    expected = {
        months.landing_path(date(2024, 6, 1)): date(2024, 6, 1),
        "yellow_tripdata_2025-02_not_yellow_tripdata_2025-01": date(2025, 2, 1),
        "yellow_tripdata_latest/yellow_tripdata_2025-123": date(2025, 12, 1),
        "yellow_tripdata_2025-13_yellow_tripdata_2025-01": None,
        "yellow_tripdata_2025-00": None,
        "YELLOW_TRIPDATA_2024-08": None,
        "yellow_tripdata_２０２４-08": None,
        "": None,
    }
    paths_df = create_local_df(spark, [(path,) for path in expected], "path string")
    assert (
        dict(paths_df.select("path", months.file_month("path")).collect()) == expected
    )


def test_log_band_is_monotonic(spark):
    rng = random.Random(2)
    magnitudes = [
        0.0,
        1e-300,
        0.01,
        sys.float_info.max,
        *(10 ** rng.uniform(-3, 9) for _ in range(500)),
    ]
    values = sorted(sign * magnitude for magnitude in magnitudes for sign in (-1, 1))
    df = create_local_df(spark, [(value,) for value in values], "value double")
    bands = [band for (band,) in df.select(log_band(F.col("value"), 64)).collect()]
    assert bands == sorted(bands)
    assert bands[values.index(0.0)] == 0 < bands[values.index(0.01)]
