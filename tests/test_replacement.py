"""Loads replace exactly what they load. All car parks and counts are made up."""

import datetime as dt

import pytest

from lotline import jobs

from .builders import  lines_rows, t, weather_body, write_archive

HEADER = "timestamp,carpark_number,lot_type,lots_available,total_lots"


def landed(tick: str, when: str, count: str, first_id: int, region: int = 0):
    stamp = dt.datetime.strptime(tick, "%Y%m%dT%H%M%S")
    return lines_rows(f"zone{region:02}/carpark_{tick}.csv", when, [HEADER, f"{stamp},AB1,C,{count},100"], first_id)


def loaded(df):
    return sorted((r.region, r.batch_ts, r.lots_available) for r in df.collect())


def test_hourly_series_and_gaps(spark, tmp_path):
    rows = [*landed("20240301T000000", "2024-03-01 00:01", "20", 1), *landed("20240301T001000", "2024-03-01 00:11", "40", 10),
            *landed("20240301T002000", "2024-03-01 00:21", "-1", 20)]
    tick = t("2024-03-01 00:00")
    weather = [(1, "rainfall", tick, 0, tick, 200, weather_body("2024-03-01T00:00:00+08:00", [("S1", 1), ("S2", 2)], [("S1", "P", 1.0, 2.0)]))]
    archive = write_archive(spark, str(tmp_path / "a"), {"availability_lines": rows, "weather_responses": weather})
    assert [tuple(r) for r in jobs.carpark_occupancy_rate(spark, archive).collect()] == [("AB1", tick, 2, 0.7)]
    assert [tuple(r) for r in jobs.weather_availability_hourly(spark, archive).collect()] == [(0, tick, 30.0, 1.5)]
    assert [tuple(r) for r in jobs.station_coverage_gaps(spark, archive).collect()] == [(tick.date(), "rainfall", 0, "S2", 1)]


def test_hand_entered_readings_are_checked_then_added(spark, tmp_path):
    archive = write_archive(spark, str(tmp_path / "a"), {})
    row = (t("2004-10-19 10:23:54"), None, 33.1)
    assert [tuple(r) for r in jobs.insert_rows(spark, archive, [row, row]).collect()] == [row, row]
    with pytest.raises(ValueError):
        jobs.insert_rows(spark, archive, [row, (None, "S21", 1.0)])
