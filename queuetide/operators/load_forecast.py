"""Forecast deliveries per queue and 5-minute slot, and backtest the forecast on the latest hour.

Traffic has hourly seasonality, so each slot is predicted by its mean over previous hours. The noisier the slot means,
the more they are shrunk towards the queue's overall mean. Shrinkage is capped at ``MAX_SHRINKAGE``; by convexity, the
squared error can then exceed that of the raw slot means by at most that fraction of the overall mean's error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    unix_seconds,
    var_samp,
)

from queuetide.functions import times

SLOT_SECONDS = 5 * times.SECONDS_PER_MINUTE
SLOTS_PER_HOUR = times.SECONDS_PER_HOUR // SLOT_SECONDS
MAX_SHRINKAGE = 0.25


def slot_counts(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count ``n`` per queue, ``hour_start`` and zero-based ``slot`` within the hour."""
    received_at = col("received_at")
    slot = (
        pmod(unix_seconds(received_at), lit(times.SECONDS_PER_HOUR)) / SLOT_SECONDS
    ).cast("int")
    hour = times.floor_time(received_at, times.SECONDS_PER_HOUR)
    return deliveries.groupBy(
        "queue_name", hour.alias("hour_start"), slot.alias("slot")
    ).agg(count("*").alias("n"))


def fit_slots(counts: DataFrame) -> DataFrame:
    """Compute the ``forecast`` per queue and slot, along with the slot mean and queue mean it is based on.

    Every hour with traffic in any queue is used for training; missing slots in those hours count as 0.
    """
    grid = (
        counts.select("queue_name")
        .distinct()
        .withColumn("slot", explode(lit(list(range(SLOTS_PER_HOUR)))))
    )
    sums = counts.groupBy("queue_name", "slot").agg(
        F.sum("n").alias("total"), F.sum(F.pow("n", 2)).alias("squares")
    )
    queue_window = Window.partitionBy("queue_name")
    hours = col("hours")
    slot_mean = col("slot_mean")
    queue_mean = col("queue_mean")
    sampling_var = avg(
        try_divide(col("squares") / hours - slot_mean**2, hours - 1)
    ).over(queue_window)
    shrinkage = greatest(
        lit(0.0),
        least(
            lit(MAX_SHRINKAGE),
            try_divide(sampling_var, var_samp(slot_mean).over(queue_window)),
        ),
    )
    return (
        grid.join(sums, ["queue_name", "slot"], "left")
        .fillna(0)
        .withColumn("hours", counts.agg(count_distinct("hour_start")).scalar())
        .withColumn("slot_mean", col("total") / hours)
        .withColumn("queue_mean", avg(slot_mean).over(queue_window))
        .withColumn("forecast", slot_mean + shrinkage * (queue_mean - slot_mean))
        .select("queue_name", "slot", "forecast", "slot_mean", "queue_mean")
    )


def forecast_next_hour(counts: DataFrame) -> DataFrame:
    """Forecast the hour after the latest in :func:`slot_counts`, training only on hours whose last slot has started."""
    latest_slot_end = F.max(
        times.add_seconds(col("hour_start"), (col("slot") + 1) * SLOT_SECONDS)
    )
    training_cutoff = counts.agg(
        times.floor_time(latest_slot_end, times.SECONDS_PER_HOUR)
    ).scalar()
    slot_start = times.add_seconds(
        counts.agg(F.max("hour_start")).scalar(),
        times.SECONDS_PER_HOUR + col("slot") * SLOT_SECONDS,
    )
    fitted = fit_slots(counts.filter(col("hour_start") < training_cutoff))
    return fitted.select("queue_name", slot_start.alias("slot_start"), "forecast")


def backtest(counts: DataFrame) -> DataFrame:
    """Forecast the latest hour of :func:`slot_counts` from earlier hours and attach the ``actual`` counts."""
    latest_hour = counts.agg(F.max("hour_start")).scalar()
    actual = counts.filter(col("hour_start") == latest_hour).select(
        "queue_name", "slot", col("n").alias("actual")
    )
    return (
        fit_slots(counts.filter(col("hour_start") < latest_hour))
        .join(actual, ["queue_name", "slot"], "left")
        .fillna({"actual": 0})
        .withColumn(
            "slot_start", times.add_seconds(latest_hour, col("slot") * SLOT_SECONDS)
        )
        .select(
            "queue_name", "slot_start", "actual", "forecast", "slot_mean", "queue_mean"
        )
    )


def compute_backtest_errors(predictions: DataFrame) -> DataFrame:
    """Compute holdout errors for the forecast and its two baselines, one row per ``predictor``."""
    error = col("predicted") - col("actual")
    return (
        predictions.unpivot(
            "actual", ["forecast", "slot_mean", "queue_mean"], "predictor", "predicted"
        )
        .groupBy("predictor")
        .agg(
            count("*").alias("slots"),
            F.sum(error**2).alias("squared_error"),
            avg(F.abs(error)).alias("mean_error"),
        )
    )
