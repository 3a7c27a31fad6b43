"""Daily summaries, calendar parts and dimensions on small staged inputs."""

import pytest

from lotline.operators import calendar, dimensions

from .builders import t

STAGED = "region INT, batch_ts TIMESTAMP_NTZ, date_time TIMESTAMP_NTZ, carpark_id STRING, lot_type STRING, lots_available INT, total_lots INT"


@pytest.fixture(scope="module")
def staged(spark):
    rows = [
        (0, t("2019-08-25 03:00"), t("2019-08-25 03:00"), "CP1", "C", 10, 100),
        (0, t("2019-08-25 03:00"), t("2019-08-25 03:00"), "CP1", "Y", 2, 20),
        (0, t("2019-08-25 03:00"), t("2019-08-25 03:00"), "CP2", "C", 5, 50),
        (0, t("2019-08-25 03:10"), t("2019-08-25 03:10"), "CP1", "C", 21, 100),
        (0, t("2020-08-25 03:00"), t("2020-08-25 03:00"), "CP1", "C", 40, 100),
    ]
    return spark.createDataFrame(rows, STAGED)


def _fact(df):
    return df.select("date_time", "carpark_id", "lots_available")


def test_time_dimension_calendar_edges(spark):
    rows = [(t("2019-12-30 00:00"),), (t("2021-01-01 00:00"),), (t("2019-08-25 03:00"),), (t("2019-08-25 03:00"),)]
    df = spark.createDataFrame(rows, "date_time TIMESTAMP_NTZ")
    got = {r.date_time: (r.hour, r.day, r.week, r.month, r.year, r.weekday)
           for r in calendar.time_dimension(df).collect()}
    assert got[t("2019-12-30 00:00")] == (0, 30, 1, 12, 2019, 1)
    assert got[t("2021-01-01 00:00")] == (0, 1, 53, 1, 2021, 5)
    assert got[t("2019-08-25 03:00")] == (3, 25, 34, 8, 2019, 0)
    assert calendar.time_dimension(df, distinct=False).count() == 4


def test_fact_time_join_keeps_every_row(spark, staged):
    temps = spark.createDataFrame([(t("2019-08-25 03:00"), "S1", 27.0), (t("2019-08-25 02:55"), "S1", 26.0),
                                   (t("2019-08-25 03:00"), "S1", 27.0)],
                                  "date_time TIMESTAMP_NTZ, station_id STRING, temperature DOUBLE")
    out = calendar.fact_time_join(temps, calendar.time_dimension(staged)).collect()
    assert sorted((r.date_time, r.month, r.day) for r in out) == [
        (t("2019-08-25 02:55"), None, None), (t("2019-08-25 03:00"), 8, 25), (t("2019-08-25 03:00"), 8, 25)]


def test_refresh_ticks_from_a_generated_range(spark):
    df = spark.createDataFrame([(t("2024-01-24 23:50"),), (t("2024-02-26 00:00"),)], "batch_ts TIMESTAMP_NTZ")
    ticks = calendar.tick_range(df)
    assert ticks.count() == (32 * 144) + 2  # 32 days and 10 minutes, both ends included
    assert [r.batch_ts for r in calendar.refresh_ticks(ticks).orderBy("batch_ts").collect()] == [
        t("2024-01-25 03:00"), t("2024-02-25 03:00")]


RECORDS = "batch_ts TIMESTAMP_NTZ, page_offset INT, record_id BIGINT, carpark_id STRING, carpark_location STRING, carpark_latitude DOUBLE, carpark_longitude DOUBLE"


def test_carpark_dimension_and_literal_fan_out(spark, staged):
    tick = t("2019-08-25 03:00")
    recs = spark.createDataFrame([(tick, 0, 1, "CP1", "A", 1.0, 2.0), (tick, 0, 2, "CP2", "B", 1.0, 2.0),
                                  (tick, 0, 3, "CP3", "C", 1.0, 2.0)], RECORDS)
    dim = {r.carpark_id: r.total_lots for r in dimensions.carpark_dimension(recs, staged).collect()}
    assert dim == {"CP1": 120, "CP2": 50, "CP3": None}
    literal = sorted((r.carpark_id, r.total_lots or 0) for r in
                     dimensions.carpark_dimension_per_lot_type(recs, staged).collect())
    assert literal == [("CP1", 20), ("CP1", 100), ("CP2", 50), ("CP3", 0)]


def test_record_choice_upsert_and_changes(spark):
    a, b = t("2024-01-01 00:00"), t("2024-01-25 03:00")
    recs = spark.createDataFrame([
        (a, 0, 1, "P1", "old", 1.0, 1.0), (a, 100, 101, "P1", "boundary", 1.0, 1.0),
        (a, 0, 2, "P2", "same", 2.0, 2.0), (a, 0, 3, "P3", "gone", 3.0, 3.0),
        (b, 0, 1, "P1", "new", 1.0, 1.0), (b, 0, 2, "P2", "same", 2.0, 2.0), (b, 0, 4, "P4", "added", None, None),
    ], RECORDS)
    empty = spark.createDataFrame([], STAGED)
    dim = dimensions.carpark_dimension(recs, empty)
    assert {(r.batch_ts, r.carpark_id): r.carpark_location for r in dim.collect()}[(a, "P1")] == "boundary"
    up = {r.carpark_id: (r.carpark_location, r.loaded_from) for r in dimensions.dimension_upsert(dim).collect()}
    assert up == {"P1": ("boundary", a), "P2": ("same", a), "P3": ("gone", a), "P4": ("added", b)}
    changes = {(r.carpark_id, r.change) for r in dimensions.catalog_changes(dim.drop("total_lots")).collect()}
    assert changes == {("P1", "changed"), ("P3", "removed"), ("P4", "added")}


def test_station_dimension_winners(spark):
    rows = [("humidity", 1, t("2024-03-25 03:00"), "S1", "low region", 1.0, 1.0),
            ("humidity", 2, t("2024-03-25 03:00"), "S1", "high region", 1.0, 1.0),
            ("rainfall", 1, t("2024-03-25 03:00"), "S9", "rain only", 1.0, 1.0),
            ("humidity", 1, t("2024-03-24 03:00"), "S7", "not at refresh", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "feed STRING, region INT, batch_ts TIMESTAMP_NTZ, station_id STRING, station_location STRING, station_latitude DOUBLE, station_longitude DOUBLE")
    hum = {r.station_id: r.station_location for r in dimensions.station_dimension(df.where("feed = 'humidity'")).collect()}
    assert hum == {"S1": "high region"}
    allf = {r.station_id: r.station_location for r in dimensions.station_dimension_all_feeds(df).collect()}
    assert allf == {"S1": "low region", "S9": "rain only"}
