"""Test the models against least-squares references, holdout trips and injected anomalies."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from flagfall.dataset import Dataset
from flagfall.functions.clock import wall_clock_literal
from flagfall.models import (
    anomalies,
    clusters,
    durations,
    forecast,
    queries,
    tariffs,
    tips,
)
from flagfall.models.additive import fit_additive_model
from tests.compare import select
from tests.tables import fact_frame, lookups, staged_frame, trip, zone_frame

PLAUSIBLE_TRIP_FILTER = (
    "trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_row_multiset(pdf: pd.DataFrame) -> Counter:
    return Counter(pdf.fillna(-1).itertuples(index=False, name=None))


def test_tariff_fit_matches_least_squares(spark, data_dir):
    metered_trips = select(
        data_dir,
        f"""SELECT vendor_id, year(pickup_date) AS year, 1 AS base, trip_distance, seconds / 60 AS minutes, fare_amount
            FROM trips SEMI JOIN vendor_lookup USING (vendor_id)
            WHERE rate_code_id = 1 AND fare_amount > 0 AND fare_amount <= 250 AND {PLAUSIBLE_TRIP_FILTER}""",
    )
    expected = []
    for key, rows in metered_trips.groupby(["vendor_id", "year"]):
        if len(rows) >= 10:
            coefficients, [rss], *_ = np.linalg.lstsq(
                rows[["base", "trip_distance", "minutes"]], rows.fare_amount
            )
            expected.append(
                pytest.approx(
                    (*key, len(rows), *coefficients, np.sqrt(rss / len(rows))), rel=1e-8
                )
            )
    assert (
        sorted(map(tuple, queries.fare_tariff_fit(spark, data_dir).collect()))
        == expected
    )


def test_tariff_fit_is_null_for_collinear_features(spark):
    def make_trips(vendor, miles_and_minutes):
        return [
            trip(
                dropoff=60 * minutes,
                vendorid=vendor,
                trip_distance=miles,
                fare_amount=3 + 2.5 * miles + minutes / 2,
            )
            for miles, minutes in miles_and_minutes
        ]

    steps = range(1, 13)
    trips = (
        make_trips(1, [(n * 0.7, n * n) for n in steps])
        + make_trips(2, [(0.1, n) for n in steps])
        + make_trips(7, [(n * 0.1, 3 * n + 2) for n in steps])
        + make_trips(9, [(n * 0.7, n * n) for n in steps[:9]])
    )
    fits = sorted(
        tariffs.fit_tariffs(fact_frame(spark, trips), lookups(spark).vendors).collect()
    )
    assert [fit[3:] for fit in fits] == [
        pytest.approx((3, 2.5, 0.5, 0), abs=1e-6),
        (None,) * 4,
        (None,) * 4,
    ]


def test_duration_model_outperforms_median_baseline(spark, small_dir):
    trips = select(
        small_dir,
        f"SELECT *, seconds / 60 AS minutes FROM trips WHERE {PLAUSIBLE_TRIP_FILTER}",
    )
    is_holdout = trips.pickup_datetime >= "2026-01-01"
    scored = queries.trip_duration_model(spark, small_dir).toArrow().to_pandas()

    input_cols = list(scored.columns[:4])
    assert to_row_multiset(scored[input_cols]) == to_row_multiset(
        trips[is_holdout][input_cols]
    )
    assert sorted(scored.actual_minutes) == pytest.approx(
        sorted(trips.minutes[is_holdout])
    )
    baseline_mae = (
        (scored.actual_minutes - trips.minutes[~is_holdout].median()).abs().mean()
    )
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() < 0.4 * baseline_mae


@pytest.mark.parametrize(
    "history",
    [
        [],
        [trip()],
        [trip(dropoff=60)] * 2,
        [trip(), trip(dropoff=9000, trip_distance=2.1, pu=4)],
    ],
    ids=["none", "one trip", "one minute each", "steep"],
)
def test_predicted_durations_are_positive_and_finite_with_sparse_history_and_unseen_zones(
    spark, history
):
    model = durations.fit_duration_model(fact_frame(spark, history), zone_frame(spark))
    unseen_trips = [
        trip("2026-02-01 03:00:00", seconds, pu=6, do=265, trip_distance=miles)
        for miles in (0.001, 100.0, None, -5.0)
        for seconds in (60, 9000)
    ]
    scored_df = durations.predict_durations(
        model, fact_frame(spark, unseen_trips), zone_frame(spark)
    )
    predictions = scored_df.select("trip_distance", "predicted_minutes").collect()
    assert len(predictions) == 8 and len(set(predictions)) == 4
    assert all(0 < minutes < np.inf for _, minutes in predictions)


def test_predicted_duration_is_not_capped_at_three_hours(spark):
    model = durations.fit_duration_model(fact_frame(spark, []), zone_frame(spark))
    scored_df = durations.predict_durations(
        model, fact_frame(spark, [trip(trip_distance=99.0)]), zone_frame(spark)
    )
    assert scored_df.first().predicted_minutes == pytest.approx(500)


def test_masked_durations_are_imputed(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    dropoff = F.when(F.col("vendor_id") == 1, F.col("pickup_datetime")).otherwise(
        F.col("dropoff_datetime")
    )
    expected = select(
        medium_dir,
        f"SELECT seconds / 60 AS minutes FROM trips WHERE vendor_id = 1 AND {PLAUSIBLE_TRIP_FILTER}",
    )

    masked_df = dataset.fact.withColumn("dropoff_datetime", dropoff)
    estimates_df = durations.estimate_unrecorded_durations(
        masked_df, dataset.zones, dataset.vendors
    )
    rows_by_vendor = {row.vendor_id: row for row in estimates_df.collect()}

    assert rows_by_vendor[1].estimated_trip_minutes == pytest.approx(
        expected.minutes.mean(), rel=0.05
    )
    assert not rows_by_vendor[1].records_durations
    assert (
        rows_by_vendor[2].records_durations
        and rows_by_vendor[2].estimated_trip_minutes is None
    )


def test_duration_estimates_leave_vendor_mart_unchanged(spark, small_dir):
    recorded_averages = select(
        small_dir,
        """SELECT vendor_id, avg(date_diff('minute', pickup_datetime, dropoff_datetime))
           FROM fact SEMI JOIN vendor_lookup USING (vendor_id) GROUP BY ALL""",
    )
    rows = queries.estimate_unrecorded_durations(spark, small_dir).collect()
    assert {row.vendor_id: row.avg_trip_minutes for row in rows} == pytest.approx(
        dict(recorded_averages.values)
    )
    assert all(
        (row.avg_trip_minutes == 0) == (row.estimated_trip_minutes is not None)
        for row in rows
    )


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    holdout_trips = select(
        medium_dir,
        """SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, fare_amount, tip_amount > 0 FROM fact
           WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AND pickup_datetime >= '2026-01-01'""",
    )
    scored = queries.card_tip_model(spark, medium_dir).toArrow().to_pandas()

    assert to_row_multiset(scored.drop(columns="tip_probability")) == to_row_multiset(
        holdout_trips
    )
    n_tipped = scored.tipped.sum()
    n_untipped = (~scored.tipped).sum()
    roc_auc = (
        scored.tip_probability.rank()[scored.tipped].mean() - (n_tipped + 1) / 2
    ) / n_untipped
    assert roc_auc > 0.76
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.02
    )


def test_tip_model_stays_calibrated_with_heavily_duplicated_record(spark):
    varied_trips = [
        trip(datetime(2024, 1, 5, n % 24), do=1 + n % 5, tip_amount=float(n % 7 > 0))
        for n in range(8000)
    ]
    trips_df = tips.card_trips(
        fact_frame(spark, varied_trips + [trip(tip_amount=0.0)] * 4000)
    )
    scored_df = tips.predict_tips(tips.fit_tip_model(trips_df), trips_df)
    assert scored_df.agg(F.avg("tip_probability")).first()[0] == pytest.approx(
        2 / 3 * 6 / 7, abs=0.005
    )


def test_additive_model_fits_weight_per_category_at_high_cardinality(spark):
    training_df = spark.range(4200).withColumns(
        {"label": (F.col("id") % 2).cast("double"), "trips": F.lit(100)}
    )
    model = fit_additive_model(
        training_df, ["id"], [], LinearRegression(solver="auto"), prior_trips=1
    )
    assert len(model.weights["id"]) == 4200
    assert training_df.where(
        F.abs(model.score(training_df) - F.col("label")) > 0.05
    ).isEmpty()


@pytest.mark.parametrize(
    "amounts",
    [[], [2.0], [0.0], [0.0, 2.0]],
    ids=["none", "all tip", "none tips", "mixed"],
)
def test_tip_probabilities_are_valid_for_null_and_unseen_inputs(spark, amounts):
    model = tips.fit_tip_model(
        tips.card_trips(
            fact_frame(spark, [trip(tip_amount=amount) for amount in amounts])
        )
    )
    unseen_df = fact_frame(
        spark, [trip(vendorid=None, pu=6), trip(vendorid=10**15, fare_amount=1e300)]
    )
    assert [
        0 <= row.tip_probability <= 1
        for row in tips.predict_tips(model, unseen_df).collect()
    ] == [True, True]


def test_forecast_covers_every_hour_with_correct_counts(spark, data_dir):
    pickups = to_row_multiset(
        select(
            data_dir, "SELECT pu_borough, date_trunc('hour', pickup_datetime) FROM fact"
        )
    )
    start = datetime(2026, 5, 1)
    expected = [
        (
            borough,
            hour,
            pickups[borough, hour],
            pickups[borough, start + timedelta(hours=hour_index % 168 - 168)],
        )
        for borough in sorted({borough for borough, hour in pickups if hour < start})
        for hour_index, hour in enumerate(pd.date_range(start, periods=744, freq="h"))
    ]
    rows = sorted(queries.borough_demand_forecast(spark, data_dir).collect())
    assert [row[:4] for row in rows] == expected
    assert all(0 <= row.forecast_trips < np.inf for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(
    spark, medium_dir
):
    month = date(2026, 5, 1)
    fact_df = Dataset(spark, medium_dir).fact
    full_data_result, history_only_result = (
        forecast.forecast_hourly_pickups(trips_df, month)
        .orderBy("pu_borough", "hour_start")
        .toArrow()
        .to_pandas()
        for trips_df in (
            fact_df,
            fact_df.where(F.col("pickup_datetime") < wall_clock_literal(month)),
        )
    )
    assert list(full_data_result.forecast_trips) == pytest.approx(
        list(history_only_result.forecast_trips)
    )
    naive_error = np.linalg.norm(
        full_data_result.naive_trips - full_data_result.actual_trips
    )
    assert (
        np.linalg.norm(full_data_result.forecast_trips - full_data_result.actual_trips)
        < 0.85 * naive_error
    )


@pytest.mark.parametrize(
    ("extra_hours_ago", "expected"),
    [
        pytest.param([240] * 600, 1, id="one burst"),
        pytest.param(list(range(1, 169)) * 2, 3, id="a lasting rise"),
    ],
)
def test_forecast_tracks_level_shift_and_ignores_spike(
    spark, extra_hours_ago, expected
):
    start = datetime(2024, 3, 1)
    trips = [
        trip(start - timedelta(hours=hours))
        for hours in [*range(1, 6 * 168 + 1), *extra_hours_ago]
    ]
    rows = forecast.forecast_hourly_pickups(
        fact_frame(spark, trips), start.date()
    ).collect()
    assert [row.forecast_trips for row in rows] == pytest.approx(
        [expected] * 744, abs=0.2
    )


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    pickups = select(data_dir, "SELECT pu_location_id, pickup_hour FROM trips")
    counts = pd.crosstab(pickups.pu_location_id, pickups.pickup_hour).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = (
        queries.zone_demand_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("location_id")
        .sort_index()
    )

    assert zones.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert all(
        cluster == members.index.min()
        for cluster, members in zones.groupby("cluster_id")
    )
    centroids = profiles.groupby(zones.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[zones.cluster_id].values, axis=1
    )
    min_dist = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2).min(
        axis=1
    )
    assert len(centroids.drop_duplicates()) == 4
    assert list(zones.distance) == pytest.approx(
        assigned_dist
    ) and assigned_dist == pytest.approx(min_dist, abs=1e-6)


@pytest.mark.parametrize(
    ("hours", "expected"),
    [([8, 8, 8], [1, 1, 1]), ([8, 22, 8, 22, 3], [1, 2, 1, 2, 5])],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, expected):
    trips = [
        trip(datetime(2024, 1, 5, hour), pu=zone)
        for zone, hour in enumerate(hours, 1)
        for _ in range(19 + zone)
    ]
    rows = sorted(
        clusters.cluster_zones(
            clusters.hourly_profiles(fact_frame(spark, trips))
        ).collect()
    )
    assert [(row.cluster_id, row.distance) for row in rows] == [
        (cluster, 0.0) for cluster in expected
    ]


def test_injected_anomalies_score_highest_with_correct_main_signal(spark):
    rng = random.Random(5)

    def make_trip(miles, **overrides):
        fare = 3 + 3 * miles
        defaults = dict(
            dropoff=240 * miles,
            do=2 if miles < 5 else 6,
            fare_amount=fare,
            tip_amount=fare / 5,
        )
        return trip(trip_distance=miles, **defaults | overrides)

    normal_trips = [
        make_trip(rng.uniform(*rng.choice([(1.5, 2.5), (15, 20)]))) for _ in range(3000)
    ]
    # Each value is common on its own; only the combinations are anomalous.
    anomaly_cases = {
        "fare": make_trip(2.0, fare_amount=55.0, tip_amount=11.0),
        "duration": make_trip(17.0, dropoff=480),
        "tip": make_trip(2.0, tip_amount=11.0),
        "distance": make_trip(17.0, do=2),
        "route": make_trip(2.0, do=None),
    }
    anomalous_trips = [
        row | {"_source_file": signal} for signal, row in anomaly_cases.items()
    ]

    scored_df = anomalies.score_trips(
        staged_frame(spark, normal_trips + anomalous_trips), zone_frame(spark)
    )

    top_rows = scored_df.orderBy(F.desc("anomaly_score")).take(len(anomaly_cases))
    assert {row.source_file: row.main_signal for row in top_rows} == {
        signal: signal for signal in anomaly_cases
    }


def test_every_valid_trip_has_anomaly_score(spark, data_dir):
    scores = queries.trip_anomaly_scores(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == len(select(data_dir, "SELECT 1 FROM judged WHERE plausible"))
    assert (
        scores.anomaly_score.between(0, 100).all() and scores.main_signal.notna().all()
    )
