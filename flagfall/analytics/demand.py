"""Daily demand per borough. Window functions run over daily aggregates, never over individual trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.measures import pickup_date, trip_count


def daily_pickups(fact: DataFrame) -> DataFrame:
    """Count pickups per borough and date, zero-filling gaps between each borough's first and last date."""
    daily_counts = fact.groupBy("pu_borough", pickup_date()).agg(trip_count())
    next_pickup_date = F.lead("pickup_date").over(
        Window.partitionBy("pu_borough").orderBy("pickup_date")
    )
    gap_days = F.zeroifnull(F.datediff(next_pickup_date, "pickup_date") - 1)
    return (
        daily_counts.withColumn("empty_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "pu_borough",
            F.date_add("pickup_date", "offset").alias("pickup_date"),
            F.when(F.col("offset") == 0, F.col("trip_count"))
            .otherwise(0)
            .alias("trip_count"),
        )
    )


def daily_demand_rolling(fact: DataFrame) -> DataFrame:
    """Return zero-filled daily pickups with 7-day and 28-day rolling means, null until the window is full."""
    date_window = Window.partitionBy("pu_borough").orderBy("pickup_date")

    def rolling_mean(days: int) -> Column:
        mean = F.avg("trip_count").over(date_window.rowsBetween(1 - days, 0))
        return F.when(F.row_number().over(date_window) >= days, mean)

    return daily_pickups(fact).withColumns(
        {"avg_7d": rolling_mean(7), "avg_28d": rolling_mean(28)}
    )


def demand_anomaly_days(
    fact: DataFrame, weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Find dates whose pickups are more than `z_threshold` standard deviations from the baseline mean.

    The baseline is the same weekday over the preceding `weeks` weeks. Small counts often fall exactly on the
    threshold, so the comparison uses integer arithmetic.
    """
    baseline = (
        Window.partitionBy("pu_borough", F.weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-weeks, -1)
    )
    trips = F.col("trip_count").cast("decimal(15,0)")
    with_baseline = (
        daily_pickups(fact)
        .withColumns(
            {
                "weeks": F.count("*").over(baseline),
                "total": F.sum(trips).over(baseline),
                "squares": F.sum(trips * trips).over(baseline),
            }
        )
        .filter(F.col("weeks") == weeks)
    )
    # With n weeks, `scaled_diff` is n times the deviation from the mean; `scaled_var` is n(n - 1) times the variance.
    scaled_diff = weeks * trips - F.col("total")
    scaled_var = weeks * F.col("squares") - F.col("total") * F.col("total")
    is_anomaly = (scaled_var > 0) & (
        scaled_diff * scaled_diff * (weeks - 1) > scaled_var * weeks * z_threshold**2
    )
    return with_baseline.filter(is_anomaly).select(
        "pu_borough",
        "pickup_date",
        "trip_count",
        (F.col("total").cast("double") / weeks).alias("baseline_mean"),
        F.sqrt(scaled_var.cast("double") / (weeks * (weeks - 1))).alias("baseline_sd"),
        F.when(scaled_diff > 0, "spike").otherwise("drop").alias("direction"),
    )
