"""Jobs over a tiny archive, with results worked out by hand. Car parks,
stations and readings are made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from lotline import jobs

from .builders import availability_body, catalog_body, t, weather_body, write_archive

FIRST, SECOND = t("2024-03-25 03:00"), t("2024-03-25 03:10")
DAY = dt.date(2024, 3, 25)


def stamp(tick: dt.datetime) -> str:
    return f"{tick.isoformat()}+08:00"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    station = [("S1", "Hill", 1.3, 103.8)]
    lots = [("CP1", [("C", "10", "100"), ("Y", "2", "20"), ("C", "12", "100")]), ("CP2", [("C", "5", "50")])]
    return write_archive(spark, str(tmp_path_factory.mktemp("archive")), {
        "availability_responses": [
            (1, FIRST, 0, FIRST, 200, availability_body(stamp(FIRST), lots)),
            (2, SECOND, 0, SECOND, 200, availability_body(stamp(SECOND), [("CP1", [("C", "20", "100")])]))],
        "weather_responses": [
            (1, "temperature", FIRST, 1, FIRST, 200, weather_body(stamp(FIRST), [("S1", 30.0), ("S2", 28.0)], station)),
            (2, "temperature", SECOND, 1, SECOND, 200, weather_body(stamp(SECOND), [("S1", 31.0)], station)),
            (3, "humidity", FIRST, 1, FIRST, 200, weather_body(stamp(FIRST), [("S1", 80.0)], station)),
            (4, "rainfall", FIRST, 1, FIRST, 500, None)],
        "carpark_info_responses": [
            (1, FIRST, 0, FIRST, 200, catalog_body([(1, "CP1", "1 HILL ST", "1.5", "2.5"), (2, "CP9", "9 BAY RD", "", "")]))],
    })


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


EXPECTED = {
    "carpark_capacity": [(FIRST, "CP1", 220, 3), (FIRST, "CP2", 50, 1), (SECOND, "CP1", 100, 1)],
    "clustered_fact_write": [(DAY, FIRST, "CP1", 10), (DAY, FIRST, "CP1", 2), (DAY, FIRST, "CP1", 12),
                             (DAY, FIRST, "CP2", 5), (DAY, SECOND, "CP1", 20)],
    "count_distinct_keys": [("carpark", DAY, 2), ("station", DAY, 2)],
    "count_rows": [("availability_responses", 2), ("weather_responses", 4), ("carpark_info_responses", 1),
                   ("availability_lines", 0), ("feed_catalog", 0)],
    "daily_weather_stats": [("temperature", 3, 25, "S1", 31.0, 30.0, 30.5), ("temperature", 3, 25, "S2", 28.0, 28.0, 28.0)],
    # Every weather feed is expected for each region that any of them reports.
    "missing_ticks": [("humidity", 1, SECOND), *[(feed, 1, tick) for feed in ("rainfall", "wind_direction", "wind_speed")
                                                 for tick in (FIRST, SECOND)]],
    "monthly_dimension_refresh": [("CP1", "1 HILL ST", 2.5, 1.5, 220), ("CP9", "9 BAY RD", None, None, None)],
    "preview": [(FIRST, "CP1", 2), (FIRST, "CP1", 10), (FIRST, "CP1", 12), (FIRST, "CP2", 5), (SECOND, "CP1", 20)],
    "repeated_reading_audit": [(FIRST, "CP1", "C", 2, 2)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_known_answer(spark, archive, name):
    assert rows(getattr(jobs, name)(spark, archive)) == Counter(EXPECTED[name])


def test_missing_bodies_are_not_counted(spark, archive):
    got = {(r.table_name, r.column_name): r.non_null for r in jobs.count_non_null(spark, archive).collect()}
    assert got["weather_responses", "body"] == 3 and got["weather_responses", "status"] == 4
    assert got["availability_lines", "line"] == 0


def test_outcomes_per_feed_and_day(spark, archive):
    got = {(r.feed, r.load_date, r.outcome): r.attempts for r in jobs.response_outcome_summary(spark, archive).collect()}
    assert got == {("temperature", DAY, "ok"): 2, ("humidity", DAY, "ok"): 1, ("rainfall", DAY, "http_error"): 1,
                   ("carpark_availability", DAY, "ok"): 2, ("carpark_info", DAY, "ok"): 1}
