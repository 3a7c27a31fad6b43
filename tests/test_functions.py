"""Column helpers: CSV splitting, strict numbers, ticks and wall-clock times."""

import datetime as dt

from pyspark.sql import functions as F

from lotline.functions.text import (
    csv_split, csv_value, csv_well_formed, is_bad_int, loose_number, strict_int,
)
from lotline.functions.timefmt import (
    calendar_parts, csv_time_text, parse_tick, strict_landed_time, tick_text, wall_clock,
)


def _one(spark, expr, values, ddl="s STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_csv_split_counts_every_field(spark):
    lines = ["a,b,c", "", ",", "a,,c", 'x,"y,z",w', '"q ""r""",s', 'a,b,c,d,e,', '"ab"x,c', 'x"y,b']
    df = spark.createDataFrame([(v,) for v in lines], "line STRING")
    raw = csv_split(F.col("line"))
    rows = df.select("line", F.transform(raw, csv_value).alias("v"),
                     csv_well_formed(F.col("line"), raw).alias("ok")).collect()
    got = {r.line: (r.v, r.ok) for r in rows}
    assert got["a,b,c"] == (["a", "b", "c"], True)
    assert got[""] == ([None], True)
    assert got[","] == ([None, None], True)
    assert got["a,,c"] == (["a", None, "c"], True)
    assert got['x,"y,z",w'] == (["x", "y,z", "w"], True)
    assert got['"q ""r""",s'] == (['q "r"', "s"], True)
    assert len(got["a,b,c,d,e,"][0]) == 6
    assert got['"ab"x,c'][1] is False and got['x"y,b'][1] is False


def test_strict_and_loose_numbers(spark):
    assert _one(spark, strict_int(F.col("s")), ["12", "-3", "+4", " 5", "1.0", "NA", "99999999999", None]) == \
        [12, -3, 4, None, None, None, None, None]
    assert _one(spark, is_bad_int(F.col("s")), ["12", "NA", None, ""]) == [False, True, False, True]
    assert _one(spark, loose_number(F.col("s")), ["27.5", "28", "-1e2", ".5", "n/a", "NaN", None]) == \
        [27.5, 28.0, -100.0, 0.5, None, None, None]


def test_ticks_and_times(spark):
    assert _one(spark, parse_tick(F.col("s")), ["20240325T030000", "20241301T000000", "2024-03-25", None]) == \
        [dt.datetime(2024, 3, 25, 3, 0), None, None, None]
    ts = dt.datetime(2024, 3, 25, 3, 0, 5)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP_NTZ")
    assert df.select(tick_text("t"), csv_time_text("t")).collect()[0] == ("20240325T030005", "2024-03-25 03:00:05")
    assert _one(spark, wall_clock(F.col("s")), ["2024-03-25T03:00:00+08:00", "2024-03-25T03:00:00Z", "bad"]) == \
        [dt.datetime(2024, 3, 25, 3, 0), dt.datetime(2024, 3, 25, 3, 0), None]
    assert _one(spark, strict_landed_time(F.col("s")), [
        "2024-03-25 03:00:00", "2024-03-25T03:00:00+08:00", "2024-03-25 03:00", "2024-03-25 03:00:00+08:00",
        "2024-02-30 00:00:00"]) == [dt.datetime(2024, 3, 25, 3, 0), dt.datetime(2024, 3, 25, 3, 0), None, None, None]


def test_calendar_parts_use_iso_week_and_sunday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 29, 23, 0),)], "t TIMESTAMP_NTZ")
    assert tuple(df.select(calendar_parts("t")).collect()[0]) == (23, 29, 52, 12, 2019, 0)
