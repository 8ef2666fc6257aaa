"""Test exact percentiles against a sort-based reference and approximate queries against their error bounds."""

import random
from math import sqrt

import numpy as np
import pytest

from flagfall.analytics import estimates, queries
from flagfall.cluster import create_local_df
from flagfall.operators.percentiles import exact_percentiles
from tests.compare import select
from tests.tables import fact_frame, trip


@pytest.mark.parametrize("sorted_rows", [100_000, 1])
def test_exact_percentiles_match_sort_based_reference(spark, sorted_rows):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "even": [1.0, 2.0, 3.0, 4.0],
        "mostly one value": [7.0] * 500 + [rng.uniform(0, 20) for _ in range(100)],
        "mostly zero": [0.0, 0.0, 0.0, 5.0],
        "within one band": [1000 + rng.random() for _ in range(300)],
        "both signs": [0.0, -1e300, 1e300] + [rng.gauss(0, 1e4) for _ in range(298)],
    }
    percents = {f"p{percent}": percent for percent in (1, 50, 90, 99, 100)}
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("even", None), ("mostly zero", None), ("only nulls", None), (None, 1.0)]

    df = create_local_df(spark, rows, "name string, value double")
    actual_df = exact_percentiles(df, ["name"], "value", percents, sorted_rows)

    assert sorted(actual_df.collect()) == [
        (
            name,
            len(values),
            *(
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in percents.values()
            ),
        )
        for name, values in sorted(groups.items())
    ]


def test_exact_percentiles_avoid_single_task_sort_of_skewed_band(spark):
    df = spark.range(600_000_000, 601_000_000).selectExpr(
        "'route' AS name", "id AS micros"
    )
    result_df = exact_percentiles(df, ["name"], "micros", {"median": 50, "tail": 99})
    assert result_df.collect() == [("route", 1_000_000, 600_499_999, 600_989_999)]
    sorted_bands_df = spark.read.parquet(*result_df.inputFiles())
    assert max(band.in_band for band in sorted_bands_df.collect()) < 10_000


def test_approx_fare_quantiles_are_within_rank_error_bound(spark, any_dir):
    fares = select(
        any_dir,
        "SELECT pickup_month, fare_amount FROM trips WHERE fare_amount IS NOT NULL",
    )
    groups = {month: rows.fare_amount for month, rows in fares.groupby("pickup_month")}
    groups |= {None: fares.fare_amount} if groups else {}
    quantiles = queries.approx_fare_quantiles(spark, any_dir).collect()

    assert len({row[:2] for row in quantiles}) == len(quantiles) == 6 * len(groups)
    for month, percent, size, fare in quantiles:
        rank = percent / 100 * size
        tolerance = 0.001 * size + 1
        assert size == len(groups[month])
        assert (groups[month] < fare).sum() <= rank + tolerance and (
            groups[month] <= fare
        ).sum() >= rank - tolerance


def test_approx_heavy_routes_match_exact_heavy_hitters(spark, any_dir):
    expected = select(
        any_dir,
        """SELECT pu_location_id, do_location_id, count(*) AS trips, (SELECT count(*) FROM fact) AS all_trips
           FROM fact GROUP BY pu_location_id, do_location_id HAVING trips * 500 >= all_trips""",
    )
    assert sorted(queries.approx_heavy_routes(spark, any_dir).collect()) == sorted(
        expected.itertuples(index=False)
    )


def test_sampled_estimates_are_within_six_standard_errors(spark, any_dir):
    trips = select(
        any_dir, "SELECT pu_borough, coalesce(total_amount, 0) AS amount FROM fact"
    )
    amounts = {borough: rows.amount for borough, rows in trips.groupby("pu_borough")}
    rows = queries.sampled_revenue_estimate(spark, any_dir).collect()

    assert {row.pu_borough: row.trip_count for row in rows} == {
        name: len(values) for name, values in amounts.items()
    }
    for row in rows:
        assert row.estimated_trips % 10 == 0
        assert abs(row.estimated_trips - row.trip_count) <= 18 * sqrt(row.trip_count)
        true_amounts = amounts[row.pu_borough]
        assert abs(row.estimated_revenue - true_amounts.sum()) <= 18 * np.linalg.norm(
            true_amounts
        )


def test_duplicate_trips_are_sampled_independently(spark):
    assert (
        140 < estimates.sample_trips(fact_frame(spark, [trip()] * 2000)).count() < 260
    )
