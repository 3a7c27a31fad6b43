"""The time dimension, tick ranges and tick selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.timefmt import calendar_parts, is_refresh_tick, tick_sequence


def time_dimension(history: DataFrame, distinct: bool = True) -> DataFrame:
    """Calendar parts of staged availability timestamps.

    ``distinct=True`` gives one row per timestamp, as the dimension's key
    requires; ``distinct=False`` gives one row per staged row, which is what
    loading the time table straight from staging produces.
    """
    times = history.select("date_time")
    if distinct:
        times = times.distinct()
    return times.select("date_time", *calendar_parts(F.col("date_time")))


def tick_range(responses: DataFrame) -> DataFrame:
    """Every 10-minute tick from the smallest to the largest batch_ts of
    ``responses``, whether or not data exists for it.

    The range is generated from one aggregated row with ``sequence``; its size
    is the span in ticks (144 a day), never the size of the data.
    """
    bounds = responses.agg(F.min("batch_ts").alias("lo"), F.max("batch_ts").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(tick_sequence("lo", "hi")).alias("batch_ts"))


def refresh_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that trigger the monthly dimension refresh: day 25 at 03:00:00."""
    return ticks.where(is_refresh_tick(F.col("batch_ts")))


def latest_refresh_tick(frame: DataFrame, column: str = "batch_ts") -> DataFrame:
    """One row (refresh_ts) holding the latest refresh tick among ``frame``'s
    values of ``column``; NULL when there is none."""
    return frame.where(is_refresh_tick(F.col(column))).agg(
        F.max(column).alias("refresh_ts"))


def at_tick(fact: DataFrame, tick: dt.datetime, column: str = "date_time") -> DataFrame:
    """Fact rows whose timestamp equals ``tick`` exactly."""
    return fact.where(F.col(column) == F.lit(tick).cast("timestamp_ntz"))


def fact_time_join(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Attach month and day of the time row with the same timestamp.

    A left join on a dimension with one row per timestamp: no fact row is
    dropped or multiplied; rows without a time row get NULL parts.
    """
    t = time_dim.select(F.col("date_time").alias("_t"), "month", "day")
    return fact.join(t, fact["date_time"] == t["_t"], "left").drop("_t")
