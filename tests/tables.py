"""Builders for small test tables. All trips, zones and vendors are synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flagfall import schemas
from flagfall.cluster import create_local_df
from flagfall.functions.months import file_name, landing_path
from flagfall.operators.fact import dim_zones, fact_from_raw
from flagfall.operators.staging import stage_trips
from flagfall.sources.lookups import Lookups

RUN_DATE = date(2026, 10, 1)
LOADED_AT = datetime(2026, 10, 1, 6)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

ZONES = [
    (1, "Harbour", "Pier", "Core"),
    (2, "Harbour", "Market, Lower", "Core"),
    (3, "Harbour", "Pier", "Outer"),
    (4, "Hills", ' Old "Mill" ', "Outer"),
    (5, "Hills", "Île Haute", "Outer"),
    (6, "Éastfield", "Airstrip", "Airport"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Elsewhere", "N/A"),
]
VENDORS = [(1, "Alpha Meters"), (2, "Beta & Co"), (7, "Gamma Zähler"), (9, "Idle Cabs")]

_INTEGER_IN_NEW_LAYOUT = ("passenger_count", "ratecodeid", "payment_type")


def trip(pickup="2024-01-05 10:00:00", dropoff=600, pu=1, do=2, **overrides) -> dict:
    """Build a raw trip row. Times are ISO strings, datetimes or None; a numeric `dropoff` is seconds after pickup."""
    pickup = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    if isinstance(dropoff, str):
        dropoff = datetime.fromisoformat(dropoff)
    elif isinstance(dropoff, int | float):
        dropoff = pickup + timedelta(seconds=dropoff)
    defaults = dict.fromkeys(schemas.RAW_SCHEMA.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": pu,
        "dolocationid": do,
        "payment_type": 1.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "_ingested_at": datetime(2024, 4, 1, 6),
        "_source_file": landing_path(JANUARY),
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def raw_frame(spark, trips):
    return create_local_df(
        spark, [list(row.values()) for row in trips], schemas.RAW_SCHEMA
    )


def staged_frame(spark, trips):
    return stage_trips(raw_frame(spark, trips))


def lookups(spark, zones=ZONES, vendors=VENDORS) -> Lookups:
    return Lookups(
        create_local_df(spark, zones, schemas.ZONE_LOOKUP_SCHEMA),
        create_local_df(spark, vendors, schemas.VENDOR_LOOKUP_SCHEMA),
    )


def zone_frame(spark, zones=ZONES):
    return dim_zones(lookups(spark, zones).zones)


def fact_frame(spark, trips):
    return fact_from_raw(raw_frame(spark, trips), zone_frame(spark), RUN_DATE)


def to_raw_arrow_table(trips) -> pa.Table:
    return pa.Table.from_pylist(list(trips), to_arrow_schema(schemas.RAW_SCHEMA))


def old_layout(trips) -> pa.Table:
    """Build a table in the old source schema: integer epoch timestamps and no `cbd_congestion_fee` column."""
    table = (
        to_raw_arrow_table(trips)
        .select(schemas.TRIP_SCHEMA.names)
        .drop_columns("cbd_congestion_fee")
    )
    return table.cast(
        pa.schema(
            f.with_type(pa.int64()) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
    )


def new_layout(trips) -> pa.Table:
    """Build a table in the new source schema: integer codes and one extra column absent from the raw schema."""
    table = to_raw_arrow_table(trips).select(schemas.TRIP_SCHEMA.names)
    target_schema = pa.schema(
        f.with_type(pa.int64()) if f.name in _INTEGER_IN_NEW_LAYOUT else f
        for f in table.schema
    )
    return table.cast(target_schema).append_column(
        "device_note", pa.array(["note"] * len(table), pa.string())
    )


def write_file(path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_source_month(source_dir, month, table: pa.Table) -> None:
    write_file(source_dir / file_name(month), table)


def write_tables(
    output_dir,
    raw=(),
    old=(),
    new=(),
    history=(),
    objects=(),
    versions=(),
    loads=(),
    zones=ZONES,
    vendors=VENDORS,
) -> str:
    """Write a directory of exported Parquet tables. `old` and `new` hold (file month, trip) pairs."""
    tables = {"raw_trips": to_raw_arrow_table(raw)}
    for name, layout, rows in (
        ("source_trips_old", old_layout, old),
        ("source_trips_new", new_layout, new),
    ):
        months = pa.array([month for month, _ in rows], pa.date32())
        tables[name] = layout([row for _, row in rows]).add_column(
            0, "file_month", months
        )
    for name, schema, rows in (
        ("zone_lookup", schemas.ZONE_LOOKUP_SCHEMA, zones),
        ("vendor_lookup", schemas.VENDOR_LOOKUP_SCHEMA, vendors),
        ("load_history", schemas.LOAD_HISTORY_SCHEMA, history),
        ("landing_objects", schemas.LANDING_OBJECTS_SCHEMA, objects),
        ("landing_inventory", schemas.LANDING_INVENTORY_SCHEMA, versions),
        ("inventory_loads", schemas.LOAD_HISTORY_SCHEMA, loads),
    ):
        tables[name] = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
    for name, table in tables.items():
        write_file(output_dir / f"{name}.parquet", table)
    return str(output_dir)


def write_edge_case_tables(output_dir) -> str:
    """Write tables with ties, nulls and boundary values. Duplicates of one record make up a third of the raw rows."""
    rng = random.Random(7)
    paths = [
        landing_path(JANUARY),
        landing_path(MARCH),
        landing_path(date(2024, 11, 1)),
        landing_path(date(2025, 1, 1)),
        "raw/again/yellow_tripdata_2024-03_not_yellow_tripdata_2024-02.parquet",
        "raw/yellow_tripdata_2024-13/yellow_tripdata_2024-04.parquet",
        "raw/it's a süd export.parquet",
    ]
    load_times = [datetime(2025, 3, 9, 2, 30), datetime(2025, 4, 1, 6)]

    def add_load_metadata(row):
        return row | {
            "_source_file": rng.choice(paths),
            "_ingested_at": rng.choice(load_times),
        }

    raw = [add_load_metadata(_edge_case_trip(rng)) for _ in range(1500)]
    raw += [add_load_metadata(row) for row in rng.choices(raw[:60], k=150)]
    raw += [
        add_load_metadata(row | {"total_amount": -(row["total_amount"] or 5.0)})
        for row in rng.choices(raw[:120], k=150)
    ]
    raw += [
        add_load_metadata(trip("2024-03-10 02:15:00", 1800))
        for _ in range(len(raw) // 2)
    ]
    rng.shuffle(raw)

    def make_revision(month):
        unchanged = [
            row
            for row in raw
            if row["_source_file"] == landing_path(month) and rng.random() < 0.8
        ]
        return [
            (month, row)
            for row in unchanged + [_edge_case_trip(rng) for _ in range(40)]
        ]

    clean_month = [
        (date(2023, 12, 1), trip("2023-12-31 23:50:00", 1200, vendorid=n))
        for n in (1, 1, 2, 3)
    ]
    # Epoch seconds or milliseconds fall in January 1970 when parsed as microseconds.
    in_seconds, in_millis = (
        datetime(1970, 1, 1) + timedelta(microseconds=1_706_745_600 * n)
        for n in (1, 1000)
    )
    wrong_unit_trips = [
        trip(in_seconds, 0.0006),
        trip(in_millis, None),
        trip("2024-01-31 23:50:00", in_millis),
    ]
    # The 2025-01 file is in the raw table and available at the source, but missing from the load history.
    history = [
        (path, load_times[0])
        for path in [*paths[:3], *paths[4:], paths[1], "raw/empty.parquet"]
    ]
    keys = [
        *paths[:5],
        "raw/empty.parquet",
        "raw/never.parquet",
        "_tmp/raw/x.parquet",
        "rawhide.parquet",
    ]
    objects = [(key, "v1", load_times[0]) for key in keys] + [
        (paths[2], "v2", load_times[1])
    ]
    return write_tables(
        output_dir,
        raw=raw,
        old=clean_month
        + [(FEBRUARY, row) for row in wrong_unit_trips]
        + make_revision(FEBRUARY)
        + make_revision(MARCH),
        new=make_revision(date(2025, 1, 1)) + make_revision(date(2026, 8, 1)),
        history=history,
        objects=objects,
        **_edge_case_inventory(rng),
    )


def _edge_case_inventory(rng: random.Random) -> dict:
    """Generate versions and loads at and around each cutoff, with many ties. One hot key has a third of the rows."""
    prefixes = ["raw/", "raw/", "raw/", "_tmp/", "_TMP/", "rawhide/"]
    keys = [f"{rng.choice(prefixes)}{number}" for number in range(400)] + [
        "raw/busy"
    ] * 200

    def random_timestamp():
        anchor = rng.choice(
            ["2026-03-08 02:30", "2026-09-01", "2026-09-14", "2026-09-30", "2026-10-01"]
        )
        return datetime.fromisoformat(anchor) + timedelta(
            seconds=rng.choice([0, 0, -1e-6, 1e-6, -3600, 5000])
        )

    versions = [
        (
            2**40 + number,
            rng.choice(keys),
            random_timestamp(),
            rng.choice([None, 0, number]),
            rng.random() < 0.25,
        )
        for number in rng.sample(range(5000), 1500)
    ]
    return {
        "versions": versions,
        "loads": [(rng.choice(keys), random_timestamp()) for _ in range(400)] * 2,
    }


def _edge_case_trip(rng: random.Random) -> dict:
    # Cover DST transitions, a leap day, a year boundary, the congestion fee start date and every validity bound.
    anchors = [
        "2024-03-10 02:00",
        "2024-11-03 01:00",
        "2024-03-01",
        "2024-04-03",
        "2025-01-01",
        "2025-01-05",
    ] * 4
    anchors += [
        "2020-01-01",
        "2026-11-01",
        "2027-02-28",
        "1969-12-31 23:59",
        "2025-03-01",
    ]
    offsets = [
        0,
        0,
        -1e-6,
        1e-6,
        0.5,
        59,
        60,
        1800,
        3600,
        3660,
        -3600,
        -86400,
        -2 * 86400,
    ]
    pickup = datetime.fromisoformat(rng.choice(anchors)) + timedelta(
        seconds=rng.choice(offsets)
    )
    if rng.random() < 0.4:
        pickup = datetime(2024, 1, 1) + timedelta(
            days=rng.randrange(120), minutes=30 * rng.randrange(48)
        )
    duration_seconds = rng.choice(
        [
            0,
            -1,
            1e-6,
            1,
            59.999999,
            60,
            600,
            1800,
            1800,
            3600,
            10800,
            10800.5,
            86400,
            40 * 86400 + 7,
        ]
    )
    row = trip(
        pickup,
        duration_seconds,
        pu=rng.choice([1, 1, 1, 2, 3, 4, 6, 264, 265, 999]),
        do=rng.choice([1, 1, 2, 2, 3, 4, 6, 265, 0]),
        vendorid=rng.choice([1, 2, 2, 2, 7, 3]),
        passenger_count=rng.choice([0.0, 1.0, 2.0]),
        trip_distance=rng.choice([0.0, -0.0, 0.4, 2.0, 7.5, 100.0, 100.01, -1.0]),
        ratecodeid=rng.choice([1.0, 1.0, 1.0, 2.0, 99.0, 0.0, 88.0]),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "y", " N", ""]),
        payment_type=rng.choice([0.0, 1.0, 1.0, 2.0, 9.0]),
        fare_amount=rng.choice(
            [0.0, 0.01, 5.0, 10.0, 10.0, 10.01, 20.0, 20.01, 250.0, -10.0, 90000.5]
        ),
        tip_amount=rng.choice([0.0, -0.0, 2.0, 3.33, -2.0]),
        total_amount=rng.choice([0.0, 12.0, 12.01, 13.33, 22.0, -12.0]),
        airport_fee=rng.choice([0.0, 0.0, 1.75, -1.75]),
        cbd_congestion_fee=rng.choice([None, 0.0, 0.75, -0.75]),
    )
    return row | {
        name: None for name in schemas.TRIP_SCHEMA.names if rng.random() < 0.04
    }
