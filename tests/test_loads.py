"""Warehouse loads, file round trips and streaming ingest on the smallest archive."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotline import jobs
from lotline.plans.archive import Archive
from lotline.plans.warehouse import Warehouse
from lotline.sources import files, flatten, responses

TABLES = ("carpark_availability", "temperature_events", "rainfall_events", "time",
          "daily_carpark_stats", "staging_carpark_availability", "staging_weather")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def snapshot(wh):
    return {name: bag(wh.read(name)) for name in TABLES if wh.exists(name)}


def test_csv_and_json_round_trips(spark, sf_small, tmp_path):
    a = Archive(spark, sf_small)
    files.write_availability_csv(a.history, str(tmp_path / "csv"))
    back = files.read_availability_csv(spark, str(tmp_path / "csv"))
    expected = a.history.drop("source").withColumn(
        "carpark_id", F.when(F.col("carpark_id") != "", F.col("carpark_id"))).withColumn(
        "lot_type", F.when(F.col("lot_type") != "", F.col("lot_type")))
    assert bag(back) == bag(expected)
    files.write_weather_csv(a.weather, str(tmp_path / "weather"))
    assert bag(files.read_weather_csv(spark, str(tmp_path / "weather"))) == bag(
        a.weather.withColumn("station_id", F.when(F.col("station_id") != "", F.col("station_id"))))
    sel = responses.selected_availability(a.availability_responses)
    files.write_json_snapshots(sel, str(tmp_path / "json"))
    scanned = flatten.availability(files.read_json_snapshots(spark, str(tmp_path / "json")))
    assert bag(scanned) == bag(a.availability_json)


def test_create_schema_and_insert_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    created = wh.create_schema()
    assert "carpark_availability" in created and "time" in created
    assert wh.create_schema() == []  # existing tables are left alone
    assert wh.read("temperature_events").count() == 0
    import datetime as dt
    # one literal row, as a notebook would insert it
    wh.insert_rows("temperature_events",
                   [(dt.datetime(2004, 10, 19, 10, 23, 54), "S21", 33.1, None, None, dt.date(2004, 10, 19))])
    row = wh.read("temperature_events").collect()
    assert [(r.station_id, r.temperature) for r in row] == [("S21", 33.1)]
    assert spark.table("temperature_events").count() == 1


@pytest.fixture(scope="module")
def in_folders(spark, sf_small, tmp_path_factory):
    """The archive with every table as a folder of files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for table in ("availability_lines", "availability_responses", "weather_responses", "carpark_info_responses"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(2).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", [jobs.incremental_daily_stats, jobs.stream_quarantine, jobs.tick_ingest])
def test_streams_read_tables_stored_as_folders(spark, sf_small, in_folders, job):
    expected = bag(job(spark, sf_small))
    assert expected and bag(job(spark, in_folders)) == expected


def test_row_check_reads_stored_facts(spark, sf_small):
    assert not any("availability_lines" in f for f in jobs.has_rows(spark, sf_small).inputFiles())


def test_export_reads_stored_history(spark, sf_small, monkeypatch):
    seen = []
    write = files.write_availability_csv
    monkeypatch.setattr(files, "write_availability_csv", lambda staged, *a: seen.append(staged) or write(staged, *a))
    jobs.availability_csv_export(spark, sf_small)
    assert not any("availability_lines" in f for f in seen[0].inputFiles())


def test_files_are_written_by_several_tasks(spark, tmp_path):
    hours = F.expr("timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01 00:00:00')")
    readings = spark.range(40).select(
        F.lit(1).alias("region"), F.lit("rainfall").alias("feed"), hours.alias("batch_ts"), hours.alias("date_time"),
        F.lit("S1").alias("station_id"), F.col("id").cast("double").alias("value"))
    files.write_weather_csv(readings, str(tmp_path / "weather"))
    written = [p.name for p in (tmp_path / "weather").rglob("part-*.csv")]
    assert len(written) == 40 and len({name.split("-")[1] for name in written}) > 1
    assert files.read_weather_csv(spark, str(tmp_path / "weather")).count() == 40
