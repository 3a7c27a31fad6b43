"""Lazy access to the raw archive and to everything staged from it.

An :class:`Archive` names each derived table once, so a job that needs the
staged history and the weather readings builds each plan one time. Every
property is a lazy DataFrame, but the verdicts on landed files, one row per
copy, are worked out and stored when first needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import schemas
from lotline.operators import calendar
from lotline.plans import staging
from lotline.sources import flatten, landing, raw, responses


class Archive:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # raw tables
    @cached_property
    def weather_responses(self) -> DataFrame:
        return raw.weather_responses(self.spark, self.data_dir)

    @cached_property
    def availability_responses(self) -> DataFrame:
        return raw.availability_responses(self.spark, self.data_dir)

    @cached_property
    def carpark_info_responses(self) -> DataFrame:
        return raw.carpark_info_responses(self.spark, self.data_dir)

    @cached_property
    def availability_lines(self) -> DataFrame:
        return raw.availability_lines(self.spark, self.data_dir)

    @cached_property
    def feed_catalog(self) -> DataFrame:
        return raw.feed_catalog(self.spark, self.data_dir)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {
            "weather_responses": self.weather_responses,
            "availability_responses": self.availability_responses,
            "availability_lines": self.availability_lines,
            "carpark_info_responses": self.carpark_info_responses,
            "feed_catalog": self.feed_catalog,
        }

    # staged tables
    @cached_property
    def csv(self) -> landing.LandedLoad:
        return landing.load(self.availability_lines, keep=True)

    @cached_property
    def availability_json(self) -> DataFrame:
        return staging.availability_json(self.availability_responses)

    @cached_property
    def json_snapshots(self) -> DataFrame:
        return staging.json_snapshots(self.availability_responses)

    @cached_property
    def history(self) -> DataFrame:
        return staging.availability_history(
            self.availability_responses, self.availability_lines, self.csv)

    def history_at(self, ticks: DataFrame) -> DataFrame:
        """Staged availability of the given ticks, parsing only their data."""
        return staging.availability_history_at(
            self.availability_responses, self.availability_lines, ticks)

    @cached_property
    def weather(self) -> DataFrame:
        return staging.weather_load(self.weather_responses)

    @cached_property
    def availability_fact(self) -> DataFrame:
        return staging.availability_fact(self.history)

    @cached_property
    def temperature_fact(self) -> DataFrame:
        return staging.weather_fact(self.weather, "temperature")

    @cached_property
    def rainfall_fact(self) -> DataFrame:
        return staging.weather_fact(self.weather, "rainfall")

    @cached_property
    def time_dimension(self) -> DataFrame:
        return calendar.time_dimension(self.history)

    @cached_property
    def humidity_stations(self) -> DataFrame:
        """Station metadata of the humidity feed, the feed stations are loaded from."""
        return flatten.stations(responses.selected_weather(self.weather_responses, ("humidity",)))

    @cached_property
    def all_feed_stations(self) -> DataFrame:
        return flatten.stations(
            responses.selected_weather(self.weather_responses, schemas.WEATHER_FEEDS))

    @cached_property
    def carpark_records(self) -> DataFrame:
        return flatten.carpark_records(responses.selected_catalog(self.carpark_info_responses))

    def humidity_stations_at(self, tick: Column) -> DataFrame:
        """As ``humidity_stations``, parsing only the responses of one tick."""
        return flatten.stations(responses.selected_weather(
            self.weather_responses.where(F.col("batch_ts") == tick), ("humidity",)))

    def carpark_records_at(self, tick: Column) -> DataFrame:
        """As ``carpark_records``, parsing only the responses of one tick."""
        return flatten.carpark_records(responses.selected_catalog(
            self.carpark_info_responses.where(F.col("batch_ts") == tick)))

    @cached_property
    def catalog_refresh(self) -> DataFrame:
        """One row: the latest catalog fetch tick on day 25 at 03:00:00."""
        return calendar.latest_refresh_tick(self.carpark_info_responses)

    @cached_property
    def span_ticks(self) -> DataFrame:
        """Every tick of the span, from the weather archive's first to last tick."""
        return calendar.tick_range(self.weather_responses.select("batch_ts"))

    def staged_weather(self, feed: str) -> DataFrame:
        return self.weather.where(F.col("feed") == feed)
