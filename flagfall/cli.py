"""Command-line interface for running warehouse jobs and queries from a shell or a scheduler."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import queries as analytics_queries
from flagfall.audits import queries as audit_queries
from flagfall.dataset import default_run_date
from flagfall.functions.months import FIRST_MONTH, PUBLICATION_LAG_MONTHS
from flagfall.incremental import queries as incremental_queries
from flagfall.incremental.refresh import refresh_warehouse
from flagfall.incremental.split import StoredSplit
from flagfall.incremental.vendors import backfill_unlisted_vendors
from flagfall.models import queries as model_queries
from flagfall.operators import queries as check_queries
from flagfall.plans import queries as warehouse_queries
from flagfall.plans.monthly import MonthStatus, RunStatus, backfill, run_month
from flagfall.plans.warehouse import Warehouse
from flagfall.sources import queries as source_queries
from flagfall.sources.ingestion import NOTHING_NEW_EXIT_CODE, land_month, replace_months
from flagfall.sources.lookups import Lookups, read_vendor_lookup, read_zone_lookup
from flagfall.sources.publisher import FolderPublisher
from flagfall.streaming.jobs import await_all, start_all
from flagfall.streaming.load import start_file_load
from flagfall.streaming.runner import read_raw_stream

EXIT_SUCCESS = 0
FAILED = 1
EXIT_TEMPFAIL = 75

_QUERY_MODULES = (
    warehouse_queries,
    check_queries,
    source_queries,
    incremental_queries,
    audit_queries,
    analytics_queries,
    model_queries,
)

# Options for the `query` subcommand. Each is forwarded to the query parameter of the same name.
_QUERY_OPTIONS = {
    "--run-date": dict(
        type=date.fromisoformat,
        help="by default that of the warehouse's last build, or else today",
    ),
    "--source": dict(
        help="the publisher's folder, for audits of incoming files; else the landed copies are read"
    ),
    "--scored-from": dict(
        type=date.fromisoformat,
        help="the day on which a model's training ends and scoring begins",
    ),
    "--forecast-month": dict(type=date.fromisoformat, help="YYYY-MM-01"),
    "--later-run-date": dict(
        type=date.fromisoformat,
        help="the run date to which a quarantine is requalified",
    ),
    "--restore-point": dict(
        type=datetime.fromisoformat,
        help="the last moment at which the landing store was sound",
    ),
    "--temporary-days": dict(type=float, help="how long temporary objects are kept"),
    "--superseded-days": dict(type=float, help="how long superseded versions are kept"),
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession, a data directory and an optional run date."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    return args.command(args)


def _monthly(args: Namespace) -> int:
    """Land, load, validate and publish the latest due month."""
    report = run_month(
        _warehouse(args),
        _create_publisher(args),
        _read_lookups(args),
        args.run_date,
        lag_months=args.lag,
        resume=args.resume,
    )
    print(f"{report.target_month:%Y-%m}: {report.status}")
    return {
        RunStatus.BUILT: EXIT_SUCCESS,
        RunStatus.SKIPPED: NOTHING_NEW_EXIT_CODE,
        RunStatus.UNAVAILABLE: EXIT_TEMPFAIL,
        RunStatus.FAILED: FAILED,
    }[report.status]


def _backfill(args: Namespace) -> int:
    """Land and load every due month that is missing, then rebuild once."""
    report = backfill(
        _warehouse(args),
        _create_publisher(args),
        _read_lookups(args),
        args.first_month,
        args.run_date,
        gated=not args.no_gate,
        lag_months=args.lag,
    )
    for month, status in report.months.items():
        print(f"{month:%Y-%m}: {status}")
    if report.build and report.build.skipped_tables:
        return FAILED
    return (
        EXIT_TEMPFAIL
        if MonthStatus.UNAVAILABLE in report.months.values()
        else EXIT_SUCCESS
    )


def _land(args: Namespace) -> int:
    """Copy one month into the landing zone if it is not already present."""
    return land_month(
        _create_publisher(args), _warehouse(args).landing, args.year, args.month
    ).exit_code


def _load(args: Namespace) -> int:
    """Append new files from the landing zone to the raw table."""
    warehouse = _warehouse(args)
    return (
        EXIT_SUCCESS
        if warehouse.raw.load_new_files(warehouse.landing)
        else NOTHING_NEW_EXIT_CODE
    )


def _watch(args: Namespace) -> int:
    """Load files as they arrive in the landing zone."""
    warehouse = _warehouse(args)
    start_file_load(
        warehouse.landing, warehouse.raw, every=args.every
    ).awaitTermination()
    return EXIT_SUCCESS


def _reload(args: Namespace) -> int:
    """Overwrite the raw table with a full reload of the landing zone."""
    warehouse = _warehouse(args)
    warehouse.raw.reload_all(warehouse.landing)
    return EXIT_SUCCESS


def _revise(args: Namespace) -> int:
    """Replace one loaded month with the publisher's current version."""
    warehouse = _warehouse(args)
    month = date(args.year, args.month, 1)
    replace_months(_create_publisher(args), warehouse.landing, warehouse.raw, [month])
    return EXIT_SUCCESS


def _build(args: Namespace) -> int:
    """Validate the raw table and rebuild every layer from it."""
    report = _warehouse(args).build(
        _read_lookups(args), args.run_date, gated=not args.no_gate
    )
    return FAILED if report.skipped_tables else EXIT_SUCCESS


def _vendors(args: Namespace) -> int:
    """After a build, add vendor codes missing from the lookup to the vendor dimension and mart."""
    backfill_unlisted_vendors(_warehouse(args))
    return EXIT_SUCCESS


def _refresh(args: Namespace) -> int:
    """Refresh the incremental fact table and marts from the raw table."""
    refresh_warehouse(
        _warehouse(args), _read_lookups(args), args.run_date, datetime.now()
    )
    return EXIT_SUCCESS


def _stream(args: Namespace) -> int:
    """Stream incoming raw trips into the validity split, both marts, hourly demand and alerts."""
    spark = _get_spark_session(args)
    streams = start_all(
        read_raw_stream(spark, args.inbox),
        _read_lookups(args),
        args.run_date,
        args.tables,
        args.every,
    )
    await_all(streams)
    return EXIT_SUCCESS


def _requalify(args: Namespace) -> int:
    """Advance the validity split to a later run date and release newly valid trips. Stop the streams first."""
    released_df = StoredSplit(
        _get_spark_session(args), f"{args.tables}/split"
    ).requalify(args.run_date)
    print(f"Released {released_df.count()} trip(s)")
    return EXIT_SUCCESS


def _unused(args: Namespace) -> int:
    """List paths left by superseded or incomplete writes that are eligible for cleanup."""
    for path in _warehouse(args).unused_paths():
        print(path)
    return EXIT_SUCCESS


def _queries(_: Namespace) -> int:
    """List the available queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return EXIT_SUCCESS


def _query(args: Namespace) -> int:
    """Run a named query and show or write its result."""
    query = all_queries()[args.name]
    param_names = (
        option.removeprefix("--").replace("-", "_") for option in _QUERY_OPTIONS
    )
    query_kwargs = {
        name: getattr(args, name)
        for name in param_names
        if getattr(args, name) is not None
    }
    if unsupported_params := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters
    ):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported_params)}")
    _output_result(
        query(_get_spark_session(args), args.data, **query_kwargs), args.output
    )
    return EXIT_SUCCESS


def _sql(args: Namespace) -> int:
    """Run a SQL statement against the published layers and show or write its result."""
    warehouse = _warehouse(args)
    warehouse.attach()
    _output_result(warehouse.spark.sql(args.statement), args.output)
    return EXIT_SUCCESS


def _output_result(result_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=False)


def _get_spark_session(args: Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName("flagfall")
        .config("spark.ui.enabled", args.spark_ui)
        .getOrCreate()
    )


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(args), args.warehouse, args.prefix)


def _create_publisher(args: Namespace) -> FolderPublisher:
    return FolderPublisher(_get_spark_session(args), args.source)


def _read_lookups(args: Namespace) -> Lookups:
    return Lookups(
        read_zone_lookup(_get_spark_session(args), args.zones),
        read_vendor_lookup(_get_spark_session(args), args.vendors),
    )


def _build_parser() -> ArgumentParser:
    options = {
        "--warehouse": dict(required=True, help="root folder of the warehouse"),
        "--prefix": dict(
            default="", help="prefix of the warehouse's catalog databases"
        ),
        "--source": dict(
            required=True, help="folder in which the publisher offers its monthly files"
        ),
        "--zones": dict(required=True, help="CSV file of the zone lookup"),
        "--vendors": dict(required=True, help="CSV file of the vendor lookup"),
        "--year": dict(required=True, type=int),
        "--month": dict(required=True, type=int, choices=range(1, 13), metavar="1..12"),
        "--run-date": dict(
            type=date.fromisoformat,
            default=default_run_date(),
            help="YYYY-MM-DD; today by default",
        ),
        "--as-of": dict(
            required=True,
            dest="run_date",
            type=date.fromisoformat,
            help="the run date; only requalify moves it",
        ),
        "--first-month": dict(
            type=date.fromisoformat, default=FIRST_MONTH, help="YYYY-MM-01"
        ),
        "--lag": dict(
            type=int,
            default=PUBLICATION_LAG_MONTHS,
            help="months until a month is released",
        ),
        "--resume": dict(
            action="store_true",
            help="finish a run that stopped, even though its month is landed",
        ),
        "--no-gate": dict(
            action="store_true", help="record failed checks, but publish all the same"
        ),
        "--every": dict(
            help="keep running at this interval, such as '5 minutes'; else stop when caught up"
        ),
        "--inbox": dict(
            required=True, help="folder in which Parquet files of raw trips appear"
        ),
        "--tables": dict(
            required=True, help="root folder of the streams' tables and progress"
        ),
        "name": dict(
            choices=sorted(all_queries()),
            metavar="NAME",
            help="see the command 'queries'",
        ),
        "statement": dict(help="such as 'SELECT * FROM marts.mart_vendor_performance'"),
        "--data": dict(
            required=True, help="a warehouse's root, or a folder of exported tables"
        ),
        "--output": dict(
            help="new folder for the whole result as Parquet; else the first rows are shown"
        ),
    }
    warehouse_options = ["--warehouse", "--prefix"]
    month_options = [*warehouse_options, "--source", "--year", "--month"]
    build_options = [*warehouse_options, "--zones", "--vendors", "--run-date"]
    commands = {
        _monthly: [*build_options, "--source", "--lag", "--resume"],
        _backfill: [*build_options, "--source", "--lag", "--first-month", "--no-gate"],
        _land: month_options,
        _load: warehouse_options,
        _watch: [*warehouse_options, "--every"],
        _reload: warehouse_options,
        _revise: month_options,
        _build: [*build_options, "--no-gate"],
        _vendors: warehouse_options,
        _refresh: build_options,
        _stream: ["--inbox", "--tables", "--zones", "--vendors", "--as-of", "--every"],
        _requalify: ["--tables", "--run-date"],
        _unused: warehouse_options,
        _sql: ["statement", *warehouse_options, "--output"],
        _queries: [],
        _query: ["name", "--data", "--output"],
    }

    parser = ArgumentParser(prog="flagfall", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web UI while the job runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    for name, settings in _QUERY_OPTIONS.items():
        subparsers.choices["query"].add_argument(name, **settings)
    return parser
