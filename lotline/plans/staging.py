"""Staging: from raw archive rows to the staged tables the warehouse loads.

Functions here take raw DataFrames (read from the archive in a batch job, or
from the landed raw store in a streaming job) and return lazy staged rows, so
batch and streaming loads share one definition of every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline import schemas
from lotline.sources import flatten, landing, responses

STAGED_COLUMNS = ("region", "batch_ts", "date_time", "carpark_id", "lot_type",
                  "lots_available", "total_lots")


def availability_json(availability_responses: DataFrame) -> DataFrame:
    """Selected availability responses flattened, one row per lot entry, at the tick."""
    return flatten.availability(responses.selected_availability(availability_responses))


def json_snapshots(availability_responses: DataFrame) -> DataFrame:
    """(region, batch_ts) of every availability snapshot with a selected response,
    empty ones included."""
    sel = responses.selected_availability(availability_responses)
    return sel.select(F.col("page").alias("region"), "batch_ts")


def availability_history(availability_responses: DataFrame, availability_lines: DataFrame,
                         csv: landing.LandedLoad | None = None) -> DataFrame:
    """Staged availability for every tick and region.

    The JSON archive wins for any (region, batch_ts) where it has a selected
    response, even an empty one; elsewhere the accepted landed file is used.
    Superseded files are dropped as copies, not row by row.
    """
    csv = csv or landing.load(availability_lines)
    json_rows = availability_json(availability_responses).withColumn("source", F.lit("json"))
    copies = csv.accepted.join(json_snapshots(availability_responses), ["region", "batch_ts"], "left_anti")
    csv_rows = csv.rows_of(copies).select(*STAGED_COLUMNS).withColumn("source", F.lit("csv"))
    return json_rows.unionByName(csv_rows)


def availability_history_at(availability_responses: DataFrame, availability_lines: DataFrame,
                            ticks: DataFrame) -> DataFrame:
    """Staged availability of the given ticks only (``ticks``: batch_ts).

    Responses and landed files are narrowed to those ticks before anything is
    parsed: a file's tick comes from its name, so whole files are kept or
    dropped and every kept file is still checked on all of its lines. A job
    that needs a few ticks (a dimension refresh, one scheduled tick) then
    parses only those ticks' data, not the archive's whole history.
    """
    t = ticks.select("batch_ts").distinct()
    responses_t = availability_responses.join(t, "batch_ts", "left_semi")
    return availability_history(responses_t, landing.lines_at(availability_lines, t))


def weather_load(weather_responses: DataFrame, feeds=schemas.FACT_WEATHER_FEEDS) -> DataFrame:
    """Staged weather readings of the given feeds at the payload's reading time."""
    return flatten.readings(responses.selected_weather(weather_responses, feeds))


def availability_fact(history: DataFrame) -> DataFrame:
    """The fact keeps time, car park and free lots; lot types pool together."""
    return history.select("date_time", "carpark_id", "lots_available")


def weather_fact(weather: DataFrame, feed: str) -> DataFrame:
    """temperature_events or rainfall_events: the staged rows of one feed,
    the value named after the feed. No filter and no deduplication."""
    return weather.where(F.col("feed") == feed).select(
        "date_time", "station_id", F.col("value").alias(feed))
