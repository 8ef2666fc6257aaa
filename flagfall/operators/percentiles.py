"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup, materialize
from flagfall.functions.measures import log_band

# Coarse bands have a relative width of about 4%, and fine bands about 0.001%.
_BANDS_PER_DOUBLING = (16, 65_536)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    max_band_rows: int = 100_000,
) -> DataFrame:
    """Return one row per group with `group_size` and a column for each entry of `percentiles`.

    The p-th percentile is the smallest value with at least p percent of the group at or below it,
    so the 50th is the lower median. Rows with a null key or value are excluded.

    Spark's `percentile` and a per-group window both process a whole group in one task. Instead, the first
    scan builds a histogram to locate the band containing each percentile. If any such band has more
    than `max_band_rows` rows, another scan refines the histogram into fine bands. The final scan filters
    to the target bands, so only their distinct values are sorted.
    """
    offset = F.col("before_band")
    band_size = F.col("in_band")
    coarse_keys, fine_keys = (
        [*keys, *band_cols] for band_cols in (["band"], ["band", "fine_band"])
    )

    def assign_band(level: int) -> Column:
        # Nulls are skipped by the counts rather than filtered, as a filter would re-evaluate a derived column.
        return F.zeroifnull(log_band(F.col(value_col), _BANDS_PER_DOUBLING[level]))

    def reaches_rank(row_count: Column, percentile: int) -> Column:
        return row_count * 100 >= F.col("group_size") * percentile

    def select_target_bands(bands: DataFrame) -> DataFrame:
        contains_percentile = (
            ~reaches_rank(offset, p) & reaches_rank(offset + band_size, p)
            for p in percentiles.values()
        )
        return materialize(bands.filter(reduce(or_, contains_percentile)))

    banded_df = df.dropna(subset=list(keys)).select(
        *keys,
        value_col,
        assign_band(0).alias("band"),
        assign_band(1).alias("fine_band"),
    )
    group_window = Window.partitionBy(*keys)
    join_keys, bands = coarse_keys, banded_df.groupBy(coarse_keys).agg(
        F.count(value_col).alias("in_band")
    )
    bands = bands.withColumn(
        "before_band", F.sum(band_size).over(group_window.orderBy("band")) - band_size
    )
    bands = select_target_bands(
        bands.withColumn("group_size", F.sum(band_size).over(group_window))
    )
    if not bands.filter(band_size > max_band_rows).isEmpty():
        fine_groups = join_lookup(banded_df, bands, coarse_keys).groupBy(
            *fine_keys, "group_size", "before_band"
        )
        running_count = F.sum(band_size).over(
            Window.partitionBy(coarse_keys).orderBy("fine_band")
        )
        bands = fine_groups.agg(F.count(value_col).alias("in_band")).withColumn(
            "before_band", offset + running_count - band_size
        )
        join_keys, bands = fine_keys, select_target_bands(bands)

    cumulative_count = offset + F.sum("copies").over(
        Window.partitionBy(join_keys).orderBy(value_col)
    )
    return (
        join_lookup(banded_df, bands, join_keys)
        .groupBy(*join_keys, "group_size", "before_band", value_col)
        .agg(F.count(value_col).alias("copies"))
        .withColumn("at_or_below", cumulative_count)
        .groupBy(*keys, "group_size")
        .agg(
            *(
                F.min(
                    F.when(
                        reaches_rank(F.col("at_or_below"), percentile), F.col(value_col)
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
