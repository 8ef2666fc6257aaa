"""Test audit behaviour that plain SQL cannot express: sampling, approximate counts and detection of a faulty split."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flagfall.audits import incoming, queries, repeats, validity
from flagfall.cluster import create_local_df
from flagfall.dataset import Dataset
from flagfall.functions.validity import quarantine_reason
from flagfall.operators.staging import RECORD_COLUMNS
from tests.compare import collect_rows, select
from tests.tables import JANUARY, RUN_DATE, raw_frame, staged_frame, trip

OUTPUT_COLUMNS = [
    "source_file",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "total_amount",
]


def test_duplicate_record_does_not_mask_missing_record(spark):
    duplicated = trip(passenger_count=None)
    missing = trip(store_and_fwd_flag="n")
    invalid = trip(dropoff=-1)
    dfs = [
        staged_frame(spark, trips)
        for trips in (
            [duplicated, missing, invalid],
            [duplicated, duplicated],
            [invalid],
        )
    ]
    assert validity.split_row_audit(*dfs).drop("source_file").collect() == [
        (3, 2, 1, 1, 1)
    ]


def test_split_audit_matches_multiset_comparison(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    # Deliberately corrupt the split by dropping, modifying and duplicating records.
    flag = F.when(F.col("vendor_id") == 3, "?").otherwise(F.col("store_and_fwd_flag"))
    valid = dataset.valid.filter("pu_location_id != 4").withColumn(
        "store_and_fwd_flag", flag
    )
    quarantined = dataset.quarantined.unionByName(dataset.valid.filter("vendor_id = 7"))

    def count_by_file(rows):
        return Counter(
            row[dataset.staged.columns.index("source_file")] for row in rows.elements()
        )

    before = collect_rows(dataset.staged)
    after = collect_rows(valid) + collect_rows(quarantined)
    expected = [
        count_by_file(rows)
        for rows in (
            before,
            collect_rows(valid),
            collect_rows(quarantined),
            before - after,
            after - before,
        )
    ]
    assert sorted(
        validity.split_row_audit(dataset.staged, valid, quarantined).collect()
    ) == [
        (path, *(counts[path] for counts in expected)) for path in sorted(expected[0])
    ]


def test_quarantine_sample_is_subset_with_exact_size_per_reason(spark, any_dir):
    sample = queries.quarantine_audit_sample(spark, any_dir).collect()
    staged = Dataset(spark, any_dir).staged
    population = collect_rows(
        staged.select(quarantine_reason(RUN_DATE), *OUTPUT_COLUMNS)
    )
    reason_counts = Counter(reason for reason, *_ in population.elements() if reason)

    assert sorted(row[:3] for row in sample) == [
        (reason, i + 1, count)
        for reason, count in sorted(reason_counts.items())
        for i in range(min(count, 20))
    ]
    assert Counter((row.reason, *row[3:]) for row in sample) <= population


def test_quarantine_sample_is_uniform_over_rows(spark):
    duplicate_trips = [trip(dropoff=-1)] * 500
    unique_trips = [trip(dropoff=-1, total_amount=100.0 + n) for n in range(500)]
    sample = validity.quarantine_sample(
        staged_frame(spark, duplicate_trips + unique_trips), RUN_DATE, per_reason=400
    )
    assert sample.filter("total_amount < 100").count() == pytest.approx(200, abs=35)


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact = select(
        any_dir,
        f"""SELECT source_file, count(*), count(DISTINCT ({", ".join(RECORD_COLUMNS)})),
                   count(DISTINCT (pu_location_id, do_location_id)) FILTER (pu_location_id + do_location_id IS NOT NULL)
            FROM staged GROUP BY ROLLUP (source_file)""",
    )
    estimates = {
        path: counts
        for path, *counts in queries.approx_distinct_trips(spark, any_dir).collect()
    }
    assert estimates == {
        path: [
            n_rows,
            pytest.approx(n_records, rel=0.05, abs=2),
            pytest.approx(n_routes, rel=0.05, abs=2),
        ]
        for path, n_rows, n_records, n_routes in exact.itertuples(index=False)
    }


def test_approx_distinct_counts_distinguish_nulls_in_different_columns(spark):
    trips = [
        trip(pu=None, do=5),
        trip(pu=5, do=None),
        trip(pu=None, extra=0.0),
        trip(pu=None, extra=-0.0),
    ]
    assert collect_rows(
        repeats.approx_distinct_trips(staged_frame(spark, trips)).drop("source_file")
    ) == {(4, 3, 0): 2}


def test_schema_drift_ignores_case_and_handles_special_characters(spark):
    matching_df = raw_frame(spark, [trip(), trip()]).drop(
        "_ingested_at", "_source_file"
    )
    drifted_df = matching_df.withColumnRenamed("vendorid", "VendorID").withColumn(
        "Meter.`v2`", F.lit(1)
    )
    assert incoming.detect_schema_drift(
        spark, {"exact": matching_df, "odd": drifted_df}
    ).collect() == [("odd", "meter.`v2`", "unknown", "int", None, 2)]


def test_epoch_repair_converts_nanoseconds_and_skips_implausible_values(spark):
    source_df = create_local_df(
        spark,
        [
            (JANUARY, 1, 1_704_067_200_000_001_999, 1_704_067_800, 9.0),
            (JANUARY, 1, 5, 6, 9.0),
        ],
        "file_month date, vendorid long, tpep_pickup_datetime long, tpep_dropoff_datetime long, total_amount double",
    )
    [row] = incoming.epoch_repair_preview(source_df, RUN_DATE).collect()
    assert row[2:6] == (
        "nanoseconds",
        "seconds",
        datetime(2024, 1, 1, microsecond=1),
        datetime(2024, 1, 1, 0, 10),
    )
    assert (row.verdict_as_sent, row.verdict_if_repaired) == ("quarantined", "valid")
