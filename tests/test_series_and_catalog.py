"""Series, the board of latest counts, catalog pages, gated loads and landed
files, with results worked out by hand. All names and readings are made up."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from lotline import jobs, schemas
from lotline.plans.warehouse import Warehouse
from lotline.session import run_dir
from lotline.sources import fetch, files, landing, responses

from .builders import RAW_DDL, availability_body, catalog_body, lines_rows, t, weather_body, write_archive

FIRST, SECOND, THIRD = t("2024-03-25 03:00"), t("2024-03-25 03:10"), t("2024-03-25 03:20")
HEADER = "timestamp,carpark_number,lot_type,lots_available,total_lots"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    near, far = ("S1", "Hill", 1.3, 103.8), ("S2", "Bay", 1.4, 104.0)
    return write_archive(spark, str(tmp_path_factory.mktemp("archive")), {
        "availability_responses": [
            (1, FIRST, 0, FIRST, 200, availability_body("2024-03-25T03:00:00+08:00", [
                ("CP1", [("C", "10", "100"), ("c", "12", "100")]), ("CP2 ", [("C", "5", "50"), ("Y", "-1", "9")])])),
            (2, THIRD, 0, THIRD, 200, availability_body("2024-03-25T03:20:00+08:00", [("CP1", [("C", "20", None)])]))],
        "availability_lines": lines_rows("zone00/carpark_20240325T031000.csv", "2024-03-25 03:11", [HEADER], 1),
        "weather_responses": [
            (1, "temperature", FIRST, 1, FIRST, 200, weather_body("", [("S1", 30.0)], [near, far])),
            (2, "temperature", SECOND, 1, SECOND, 200, weather_body("2024-03-25T03:10:00+08:00", [], [near, far])),
            (3, "rainfall", FIRST, 1, FIRST, 200, weather_body("2024-03-25T03:00:00+08:00", [("S1", 2.0), ("S2", 9.0)], [near, far]))],
        "carpark_info_responses": [(1, FIRST, 0, FIRST, 200, catalog_body(
            [(1, "CP1", "1 HILL ST", "24301.642", "31372.072"), (2, "CP2", "9 BAY RD", "0", "0")]))],
        "feed_catalog": [("rainfall", "/rain", "staging_rainfall", "rainfall_events", "rainfall", "mm"),
                         ("carpark_info", "/catalog", "staging_carpark_info", "carpark", None, None)],
    })


def test_series_repeats_the_last_count_until_the_latest_tick(spark, archive):
    assert rows(jobs.availability_regular_series(spark, archive)) == Counter([
        (0, "CP1", "C", FIRST, 22, 0), (0, "CP1", "C", SECOND, 22, 10), (0, "CP1", "C", THIRD, 20, 0),
        (0, "CP2", "C", FIRST, 5, 0), (0, "CP2", "C", SECOND, 5, 10), (0, "CP2", "C", THIRD, 5, 20)])


def test_rainfall_comes_from_the_nearest_station(spark, archive):
    got = {r.carpark_id: r for r in jobs.carpark_local_rainfall(spark, archive).collect()}
    one, two = got["CP1"], got["CP2"]
    assert (one.hour_start, one.station_id, one.free_lots, one.rainfall) == (FIRST, "S1", 21.0, 2.0)
    assert one.distance_m == pytest.approx(math.hypot(
        28001.642 + 111288 * (103.8 - 103.8333333) - 24301.642, 38744.572 + 110575 * (1.3 - 1.3666667) - 31372.072))
    assert (two.station_id, two.distance_m, two.free_lots, two.rainfall) == (None, None, 5.0, None)


def test_failed_batches_are_held_back(spark, archive):
    assert rows(jobs.gated_fact_publish(spark, archive)) == Counter([
        ("carpark_availability", 0, FIRST, 4, 4, None), ("carpark_availability", 0, SECOND, 0, 0, None),
        ("carpark_availability", 0, THIRD, 1, 1, None), ("temperature_events", 1, FIRST, 1, 0, "null_time"),
        ("temperature_events", 1, SECOND, 0, 0, "empty"), ("rainfall_events", 1, FIRST, 2, 2, None)])


def test_catalog_pages_that_a_response_calls_for(spark):
    def body(**told):
        return json.dumps({"result": {**told, "records": [{"_id": 1}, {"_id": 1}]}})
    catalog = spark.createDataFrame([
        (1, FIRST, 2, FIRST, 200, body(offset=2, limit=2, total=5)), (2, FIRST, 4, FIRST, 500, None),
        (3, FIRST, 4, SECOND, 500, None), (4, SECOND, 0, SECOND, 200, body(offset=0, limit=0, total=9))],
        RAW_DDL["carpark_info_responses"])
    pages = responses.catalog_pages(catalog)
    assert rows(pages) == Counter([
        (FIRST, 0, 0, False, None, 2), (FIRST, 2, 1, True, 2, 2), (FIRST, 4, 2, False, None, 2), (SECOND, 0, 1, True, 2, None)])
    assert {r.params for r in fetch.catalog_requests(pages, "/catalog").collect()} == {"offset=0&limit=2", "offset=4&limit=2"}


def test_catalog_job_drops_the_page_size(spark, archive):
    assert rows(jobs.catalog_page_fetch(spark, archive)) == Counter([(FIRST, 0, 1, True, 2)])


def test_recreated_tables_are_empty(spark, archive):
    listed = jobs.create_schema(spark, archive).collect()
    assert len({r.table_name for r in listed}) == 11 and len(listed) == 44
    of = {(r.table_name, r.column_name): r for r in listed}
    assert (of["carpark", "total_lots"].position, of["carpark", "total_lots"].data_type, of["carpark", "total_lots"].feed) == (5, "int", "carpark_info")
    assert of["time", "hour"].feed is None
    wh = Warehouse(spark, run_dir(spark, "recreated"))
    wh.recreate()
    wh.insert_rows("rainfall_events", [(FIRST, "S1", 1.0, 0, FIRST, FIRST.date())])
    wh.insert_rows("weather_stations", [("S1", "Hill", 1.3, 103.8)])
    wh.recreate()
    assert all(wh.spark.read.schema(wh_schema).parquet(wh.path(name)).isEmpty() for name, wh_schema in schemas.DECLARED.items())


def test_tick_without_rows_gets_a_file_with_its_header(spark, tmp_path):
    staged = spark.createDataFrame([(1, FIRST, FIRST, 'A "1", x', "C", None, 3)] * 2, schemas.STAGED_AVAILABILITY)
    ticks = spark.createDataFrame([(1, FIRST), (1, SECOND)], "region INT, batch_ts TIMESTAMP_NTZ")
    files.write_availability_csv(staged, str(tmp_path / "csv"), ticks)
    text = {p.parent.name: p.read_text().splitlines() for p in Path(tmp_path).rglob("part-*")}
    line = '2024-03-25 03:00:00,"A ""1"", x",C,,3'
    assert text == {"tick=20240325T030000": [HEADER, line, line], "tick=20240325T031000": [HEADER]}
    assert rows(files.read_availability_csv(spark, str(tmp_path / "csv"))) == rows(staged)


def test_very_long_quoted_field_is_read(spark):
    name = "x" * 200_000 + '""' * 50_000
    lines = lines_rows("zone01/carpark_20240101T000000.csv", "2024-01-01 00:01:00",
                       [HEADER, f'2024-01-01 00:00:00,"{name}",C,1,2', '2024-01-01 00:00:00,"a""b",C,1,2'], 1)
    got = landing.load(spark.createDataFrame(lines, RAW_DDL["availability_lines"])).rows.collect()
    assert sorted(r.carpark_id for r in got) == ['a"b', name.replace('""', '"')]


def test_refetching_one_tick_keeps_the_days_other_responses(spark, tmp_path):
    def attempt(tick):
        return spark.createDataFrame([("rainfall", 1, tick, "u", tick, 200, "{}")], fetch.FETCHED_SCHEMA)
    fetch.land(attempt(FIRST), str(tmp_path / "landed"))
    assert fetch.land(attempt(SECOND), str(tmp_path / "landed")).count() == 2


def test_object_store_is_no_mounted_folder():
    with pytest.raises(ValueError):
        fetch.FolderFetcher("s3a://bucket/mirror")
