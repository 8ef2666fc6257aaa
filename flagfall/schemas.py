"""Table schemas and code values from the trip data dictionary.

Every field is nullable, so nulls are reported by the data quality checks instead of failing the read.
"""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Passenger count, rate code and payment type are integers in some monthly files and doubles in others,
# so they are stored as the wider type.
TRIP_SCHEMA = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=DoubleType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=DoubleType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    cbd_congestion_fee=DoubleType(),
)
RAW_SCHEMA = StructType(
    [
        *TRIP_SCHEMA,
        *_build_schema(_ingested_at=TimestampNTZType(), _source_file=StringType()),
    ]
)

# Raw trips are partitioned by file month, then by source file. The fact table is partitioned by the same month.
RAW_MONTH = "_file_month"
RAW_PARTITIONS = (RAW_MONTH, "_file_key")
FACT_MONTH = "file_start_date"

ZONE_LOOKUP_SCHEMA = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)
VENDOR_LOOKUP_SCHEMA = _build_schema(vendor_id=LongType(), vendor_name=StringType())
LOAD_HISTORY_SCHEMA = _build_schema(
    source_file=StringType(), loaded_at=TimestampNTZType()
)
LANDING_OBJECTS_SCHEMA = _build_schema(
    object_key=StringType(), version_id=StringType(), last_modified=TimestampNTZType()
)
LANDING_INVENTORY_SCHEMA = _build_schema(
    version_id=LongType(),
    object_key=StringType(),
    last_modified=TimestampNTZType(),
    size_bytes=LongType(),
    is_delete_marker=BooleanType(),
)

# Accepted values for the coded columns, from the data dictionary.
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
STORE_AND_FORWARD_FLAGS = ("Y", "N")
STANDARD_RATE = 1
CARD_PAYMENT = 1
CASH_PAYMENT = 2

# Service zones used in business rules. Placeholder zones represent "unknown" and "outside the city".
AIRPORT_SERVICE = "Airport"
CORE_SERVICE = "Core"
PLACEHOLDER_SERVICE = "N/A"

CONGESTION_FEE_START = date(2025, 1, 5)
