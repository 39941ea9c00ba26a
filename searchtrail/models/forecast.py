"""Forecast daily event volumes as a baseline for detecting missing logs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from searchtrail.vocabulary import DOCUMENT_EVENTS

# Number of trailing days of history used to estimate the current traffic level.
LEVEL_WINDOW_DAYS = 28


def forecast_volumes(
    blocks_df: DataFrame, history_from: date, forecast_from: date, forecast_to: date
) -> DataFrame:
    """Return ``(event, event_date, actual_count, forecast)`` for complete blocks on each day of the forecast period.

    The forecast is the weekday's baseline volume, scaled by the ratio of recent volumes to their baselines. Both
    are medians over the days before ``forecast_from``, which makes them robust to holidays and bot traffic.
    """
    event_date = col("event_date")
    actual_count = col("actual_count")
    days_df = blocks_df.sparkSession.range(
        (forecast_to - history_from).days + 1, numPartitions=1
    )
    calendar_df = days_df.select(
        explode(lit(list(DOCUMENT_EVENTS))).alias("event"),
        date_add(lit(history_from), col("id").cast("int")).alias("event_date"),
    )
    volumes_df = (
        blocks_df.filter("complete")
        .groupBy("event", "event_date")
        .agg(count("*").alias("actual_count"))
    )

    is_history = event_date < forecast_from
    is_recent = is_history & (
        event_date >= forecast_from - timedelta(days=LEVEL_WINDOW_DAYS)
    )
    weekday_baseline = median(when(is_history, actual_count)).over(
        Window.partitionBy("event", weekday(event_date))
    )
    level_factor = median(when(is_recent, try_divide(actual_count, "usual"))).over(
        Window.partitionBy("event")
    )
    return (
        calendar_df.join(volumes_df, ["event", "event_date"], "left")
        .fillna(0)
        .withColumn("usual", coalesce(weekday_baseline, lit(0.0)))
        .withColumn("forecast", col("usual") * coalesce(level_factor, lit(1.0)))
        .filter(~is_history)
        .drop("usual")
    )
