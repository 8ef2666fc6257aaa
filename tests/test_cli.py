"""End-to-end CLI tests, from an empty warehouse to a report."""

import shlex
from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagfall.cli import main
from flagfall.streaming.live_tables import LiveTable
from tests.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    new_layout,
    write_source_month,
    old_layout,
    to_raw_arrow_table,
    trip,
    write_file,
)


@pytest.fixture
def run(spark, tmp_path, request):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Harbour,Pier,Core\n2,Hills,Top,Outer"
    )
    (tmp_path / "vendors.csv").write_text("vendor_id,vendor_name\n1,Alpha Meters")
    write_source_month(
        tmp_path / "source", JANUARY, old_layout([trip(), trip(dropoff=-1)])
    )
    placeholders = {
        "at": f"--warehouse {tmp_path}/warehouse --prefix {request.node.name}_",
        "source": f"--source {tmp_path}/source",
        "lookups": f"--zones {tmp_path}/zones.csv --vendors {tmp_path}/vendors.csv",
        "tmp": tmp_path,
    }
    return lambda command: main(shlex.split(command.format(**placeholders)))


def test_scheduled_jobs_report_status_via_exit_code(run, tmp_path):
    monthly_cmd = "monthly {at} {source} {lookups} --run-date "
    assert [
        run(monthly_cmd + run_date)
        for run_date in ("2024-04-01", "2024-04-01", "2024-05-01")
    ] == [0, 99, 75]

    write_source_month(tmp_path / "source", MARCH, new_layout([trip()]))
    backfill_cmd = "backfill {at} {source} {lookups} --run-date 2024-06-01"
    assert run(backfill_cmd) == 75
    write_source_month(
        tmp_path / "source", FEBRUARY, new_layout([trip(total_amount=None)])
    )
    assert [
        run(monthly_cmd + "2024-05-01"),
        run(backfill_cmd),
        run(backfill_cmd + " --no-gate"),
    ] == [1, 1, 0]


def test_individual_commands_produce_report(spark, run, tmp_path, capsys, request):
    january_args = " {at} {source} --year 2024 --month 1"
    assert [
        run("land" + january_args),
        run("land" + january_args),
        run("watch {at}"),
        run("load {at}"),
    ] == [0, 99, 0, 99]
    write_source_month(
        tmp_path / "source", JANUARY, new_layout([trip(), trip(), trip(dropoff=-1)])
    )
    for command in (
        "revise" + january_args,
        "reload {at}",
        "build {at} {lookups}",
        "refresh {at} {lookups}",
    ):
        assert run(command) == 0

    assert (
        run("query borough_flow_matrix --data {tmp}/warehouse --output {tmp}/flows")
        == 0
    )
    assert pq.read_table(tmp_path / "flows")["trip_count"].to_pylist() == [2]
    mart = spark.table(f"{request.node.name}_incremental.mart_revenue_by_borough_hour")
    assert mart.collect() == [("Harbour", 10, 2, 24.0)]

    sql_cmd = (
        f"sql {{at}} 'SELECT * FROM {request.node.name}_marts.mart_vendor_performance'"
    )
    for command in (
        "query quarantine_summary --data {tmp}/warehouse",
        sql_cmd,
        "unused {at}",
        "queries",
    ):
        assert run(command) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "reversed",
            "Alpha Meters",
            "/raw/trips/write=000001-",
            "zone_flow_rank",
        )
    )


def test_audits_and_models_run_against_warehouse_and_source(run, tmp_path):
    def run_query(query, *columns):
        output = tmp_path / uuid4().hex
        assert run(f"query {query} --data {{tmp}}/warehouse --output {output}") == 0
        return {
            tuple(row.values())
            for row in pq.read_table(output, columns=list(columns)).to_pylist()
        }

    assert run("monthly {at} {source} {lookups} --run-date 2024-04-01") == 0
    # Republish January with one new trip, plus one whose timestamps are in seconds instead of microseconds.
    wrong_unit_trip = trip("1970-01-01 00:28:24.448800", 0.0006)
    write_source_month(
        tmp_path / "source",
        JANUARY,
        old_layout([trip(), trip(total_amount=30.0), wrong_unit_trip]),
    )

    assert run_query("load_history_audit", "status", "raw_rows") == {("ok", 2)}
    assert ("cbd_congestion_fee", "missing") in run_query(
        "layout_drift_report {source}", "field", "change"
    )
    assert run_query("epoch_unit_audit", "unit", "row_count") == {("microseconds", 2)}
    assert run_query("epoch_unit_audit {source}", "unit", "row_count") == {
        ("microseconds", 2),
        ("seconds", 1),
    }
    assert run_query("epoch_repair_preview {source}", "pickup_datetime") == {
        (datetime(2024, 1, 5, 10),)
    }
    assert run_query(
        "source_revision_diff {source}", "unchanged_rows", "removed_rows", "added_rows"
    ) == {(1, 1, 2)}
    assert run_query(
        "revision_revenue_impact {source}", "trip_change", "revenue_change"
    ) == {(1, 30.0)}

    assert (
        len(
            run_query(
                "borough_demand_forecast --forecast-month 2024-02-01", "hour_start"
            )
        )
        == 29 * 24
    )
    assert run_query("card_tip_model --scored-from 2024-01-01", "tip_probability") == {
        (0.5,)
    }
    with pytest.raises(SystemExit, match="takes no scored_from"):
        run_query("fare_anomalies --scored-from 2024-01-01")


def test_streams_run_as_one_job_and_propagate_errors(spark, run, tmp_path):
    write_file(
        tmp_path / "inbox/first.parquet",
        to_raw_arrow_table([trip(), trip(dropoff=-1), trip("2024-05-15 10:00:00")]),
    )
    stream_cmd = "stream --inbox {tmp}/inbox --tables {tmp}/live {lookups} --as-of "
    assert run(stream_cmd + "2024-04-01") == 0
    for name in ("revenue", "vendors", "demand", "alerts"):
        assert LiveTable(spark, f"{tmp_path}/live/{name}").read().count() == 1

    write_file(tmp_path / "inbox/second.parquet", to_raw_arrow_table([trip()]))
    with pytest.raises(ValueError, match="made for 2024-04-01"):
        run(stream_cmd + "2024-05-01")
    assert spark.streams.active == []
    assert run("requalify --tables {tmp}/live --run-date 2024-05-01") == 0
    for _ in range(2):
        assert run(stream_cmd + "2024-05-01") == 0
        assert LiveTable(spark, f"{tmp_path}/live/revenue").read().collect() == [
            ("Harbour", 10, 3, 36.0)
        ]
    assert LiveTable(spark, f"{tmp_path}/live/demand").read().count() == 2

    # This file is deliberately corrupt.
    (tmp_path / "inbox/third.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException, match="third.parquet"):
        run(stream_cmd + "2024-05-01")
    assert spark.streams.active == []


def test_out_of_range_month_is_usage_error(run):
    with pytest.raises(SystemExit):
        run("land {at} {source} --year 2024 --month 13")
