"""Retention and restore planning from the inventory of a versioned landing store. No objects are modified.

An object's versions are ordered by `last_modified`, then `version_id`. The inventory may be heavily
skewed towards one key, so no step sorts all versions of a key in a single task.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup, materialize, union_all
from flagfall.functions.clock import HOURS_PER_DAY, wall_clock_literal
from flagfall.functions.months import LANDING_PREFIX

_VERSION_COLUMNS = ["version_id", "object_key", "last_modified", "size_bytes"]


def expirable_versions(
    inventory_df: DataFrame,
    loads_df: DataFrame,
    now: datetime,
    temp_retention: timedelta = timedelta(days=1),
    superseded_retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return the versions eligible for expiry, each with its `reason` and `expired_at` timestamp.

    The reason is 'temporary' for a stale object under `_tmp/`, 'superseded' for a noncurrent version past its
    retention period, or 'orphan_marker' for a current delete marker with no other retained versions.
    The version read by an object's latest load is required for replay and is always excluded.
    """
    modified = F.col("last_modified")
    temp_expiry = F.when(
        F.col("object_key").startswith("_tmp/"), modified + F.lit(temp_retention)
    )
    superseded_expiry = F.col("next_modified") + F.lit(superseded_retention)
    is_stale = temp_expiry <= wall_clock_literal(now)
    is_superseded = superseded_expiry <= wall_clock_literal(now)
    versions_df = materialize(
        _with_successor_and_load(inventory_df, loads_df).withColumns(
            {
                "reason": F.when(is_stale, "temporary").when(
                    is_superseded, "superseded"
                ),
                "expired_at": F.when(is_stale, temp_expiry).when(
                    is_superseded, superseded_expiry
                ),
            }
        )
    )

    is_marker = F.col("is_delete_marker")
    is_retained = F.isnull("reason")
    was_loadable = ~is_marker & (modified <= F.col("loaded_at"))
    objects_df = versions_df.groupBy("object_key").agg(
        _last_version(was_loadable)["version_id"].alias("needed_id"),
        F.count_if(is_retained).alias("staying"),
        F.max(
            F.when(
                is_retained & is_marker & F.isnull("next_modified"),
                F.struct(*_VERSION_COLUMNS),
            )
        ).alias("marker"),
        F.bool_or(~is_retained).alias("any_expired"),
    )
    objects_df = materialize(
        objects_df.filter(F.col("any_expired") | F.isnotnull("marker"))
    )
    protected_df = objects_df.select(F.col("needed_id").alias("version_id"))
    expired_df = (
        versions_df.filter(~is_retained)
        .join(protected_df, "version_id", "left_anti")
        .select(*_VERSION_COLUMNS, "reason", "expired_at")
    )
    orphan_markers_df = objects_df.filter(
        F.isnotnull("marker") & (F.col("staying") == 1) & F.isnull("needed_id")
    )
    return union_all(
        [
            expired_df,
            orphan_markers_df.select(
                "marker.*", F.lit("orphan_marker").alias("reason")
            ),
        ]
    )


def restore_plan(
    inventory_df: DataFrame, loads_df: DataFrame, restore_point: datetime
) -> DataFrame:
    """Build a point-in-time restore plan for landed files that have changed since `restore_point`.

    Each file is restored to its version at that time, or removed ('withdraw') if it did not exist.
    `load_affected` flags files that need reloading because their latest load read a different version.
    """

    def get_visible_version(condition: Column) -> Column:
        latest_version = _last_version(condition)
        return F.when(~latest_version["is_delete_marker"], latest_version)

    modified = F.col("last_modified")
    restore_id = F.col("restore_version_id")
    landed_df = inventory_df.filter(
        F.col("object_key").startswith(f"{LANDING_PREFIX}/")
    )
    restore_version = get_visible_version(modified <= wall_clock_literal(restore_point))
    changed_df = materialize(
        landed_df.groupBy("object_key")
        .agg(
            restore_version["version_id"].alias("restore_version_id"),
            restore_version["size_bytes"].alias("restore_bytes"),
            get_visible_version(F.lit(True))["version_id"].alias("current_version_id"),
        )
        .filter(~restore_id.eqNullSafe(F.col("current_version_id")))
        .join(_latest_loads(loads_df), "object_key", "left")
    )
    loaded_df = (
        join_lookup(
            landed_df,
            changed_df.select("object_key", "loaded_at").dropna(),
            ["object_key"],
        )
        .groupBy("object_key")
        .agg(
            get_visible_version(modified <= F.col("loaded_at"))["version_id"].alias(
                "loaded_version_id"
            )
        )
    )
    loaded_id = F.col("loaded_version_id")
    return changed_df.join(loaded_df, "object_key", "left").select(
        "object_key",
        F.when(restore_id.isNull(), "withdraw").otherwise("restore").alias("action"),
        restore_id,
        "restore_bytes",
        "current_version_id",
        loaded_id,
        (loaded_id.isNotNull() & ~loaded_id.eqNullSafe(restore_id)).alias(
            "load_affected"
        ),
    )


def _with_successor_and_load(inventory_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Add `next_modified` (the next version's timestamp) and `loaded_at` (the object's latest load time).

    Versions are sorted within hourly buckets to limit skew. The last version in each bucket gets
    `next_modified` from an hourly aggregate.
    """
    modified = F.col("last_modified")
    versions_df = inventory_df.withColumn(
        "hour", F.unix_date(modified.cast("date")) * HOURS_PER_DAY + F.hour(modified)
    )
    hourly_df = (
        versions_df.groupBy("object_key", "hour")
        .agg(F.min(modified).alias("first_modified"))
        .withColumn(
            "after_hour",
            F.lead("first_modified").over(
                Window.partitionBy("object_key").orderBy("hour")
            ),
        )
        .join(_latest_loads(loads_df), "object_key", "left")
    )
    hour_window = Window.partitionBy("object_key", "hour").orderBy(
        modified, "version_id"
    )
    next_modified = F.coalesce(F.lead(modified).over(hour_window), "after_hour")
    return versions_df.join(hourly_df, ["object_key", "hour"]).select(
        *inventory_df.columns, next_modified.alias("next_modified"), "loaded_at"
    )


def _latest_loads(loads_df: DataFrame) -> DataFrame:
    return loads_df.groupBy(F.col("source_file").alias("object_key")).agg(
        F.max("loaded_at").alias("loaded_at")
    )


def _last_version(condition: Column) -> Column:
    return F.max(
        F.when(
            condition,
            F.struct("last_modified", "version_id", "is_delete_marker", "size_bytes"),
        )
    )
