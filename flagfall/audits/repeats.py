"""Duplicate record audits. Trips have no primary key, so duplicates are reported but never removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import is_small, materialize, union_all
from flagfall.functions.fingerprints import fingerprint
from flagfall.functions.measures import row_count, sum_or_zero, sum_columns, to_cents
from flagfall.operators.fact import ROUTE
from flagfall.operators.staging import RECORD_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8 percent, at no more than 16 KB per sketch.
_SKETCH_BITS = 14


def repeated_trips_audit(staged: DataFrame) -> DataFrame:
    """Report within-file and cross-file duplicates for each file, and the revenue they add.

    A record is attributed to the first loaded file that contains it. A row with a unique fingerprint cannot
    be a duplicate, so the first scan counts rows per fingerprint and per file. If the duplicate fingerprints
    are small enough to broadcast, the second scan compares only their rows on all columns. Otherwise it groups
    all rows, using a second fingerprint instead of the full record: 128 bits are enough to distinguish trillions
    of records. Duplicates are aggregated to one row per record and file, so each window partition has at most
    one row per file.
    """
    hashed = staged.withColumn("fingerprint", fingerprint(RECORD_COLUMNS))
    is_file_total = F.isnull("fingerprint")
    counts = hashed.groupingSets(
        [["fingerprint"], ["source_file"]], "fingerprint", "source_file"
    ).agg(row_count())
    counts = materialize(counts.filter(is_file_total | (F.col("row_count") > 1)))
    if is_small(counts):
        record_keys = ["fingerprint", *RECORD_COLUMNS]
        hashed = hashed.join(
            F.broadcast(counts.select("fingerprint")), "fingerprint", "left_semi"
        )
    else:
        record_keys = ["fingerprint", "second_fingerprint", "total_amount"]
        hashed = hashed.withColumn(
            "second_fingerprint", fingerprint(RECORD_COLUMNS[::-1])
        )
    candidates = hashed.groupBy(*record_keys, "source_file").agg(
        F.count("*").alias("copies"), F.min("ingested_at").alias("first_loaded")
    )

    load_order_window = Window.partitionBy(*record_keys).orderBy(
        "first_loaded", "source_file"
    )
    duplicates = candidates.select(
        "source_file",
        "total_amount",
        (F.col("copies") - 1).alias("within_file"),
        (F.row_number().over(load_order_window) > 1)
        .cast("int")
        .alias("from_elsewhere"),
    )
    duplicate_count = F.col("within_file") + F.col("from_elsewhere")
    return (
        union_all([counts.filter(is_file_total), duplicates])
        .groupBy("source_file")
        .agg(
            *sum_columns("row_count"),
            (F.sum("row_count") - sum_or_zero("within_file")).alias("distinct_records"),
            sum_or_zero("within_file").alias("repeats_within_file"),
            sum_or_zero("from_elsewhere").alias("records_from_elsewhere"),
            to_cents(sum_or_zero(duplicate_count * F.col("total_amount"))).alias(
                "repeated_amount"
            ),
        )
    )


def approx_distinct_trips(staged: DataFrame) -> DataFrame:
    """Estimate distinct record and route counts per file, plus an overall row with a null `source_file`.

    Only HyperLogLog sketches are shuffled, which makes this a cheap check for duplicate deliveries.
    The overall row merges the per-file sketches instead of rescanning the data.
    """
    pickup_zone, dropoff_zone = map(F.col, ROUTE)
    route_hash = F.when(
        pickup_zone.isNotNull() & dropoff_zone.isNotNull(), F.xxhash64(*ROUTE)
    )
    sketch_inputs = {
        "distinct_records": fingerprint(RECORD_COLUMNS),
        "distinct_routes": route_hash,
    }
    per_file = (
        staged.select(
            "source_file", *(value.alias(name) for name, value in sketch_inputs.items())
        )
        .groupBy("source_file")
        .agg(
            row_count(),
            *(
                F.hll_sketch_agg(name, _SKETCH_BITS).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    overall = per_file.agg(
        sum_or_zero("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return union_all([per_file, overall]).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )
