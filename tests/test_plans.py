"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

import pytest

from lotline import jobs
from lotline.operators import calendar
from lotline.plans.warehouse import Warehouse, with_load_date


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact_table(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("facts"))
    wh = Warehouse(spark, root)
    hist = with_load_date(jobs.availability_history(spark, sf_small))
    wh.write_days("carpark_availability", hist.select(
        "date_time", "carpark_id", "lots_available", "region", "batch_ts", "load_date"))
    return wh


def test_tick_filter_pushes_to_the_scan_and_prunes_days(spark, fact_table):
    fact = fact_table.read("carpark_availability").where("load_date = date'2024-03-26'")
    df = calendar.at_tick(fact, dt.datetime(2024, 3, 26, 3, 0))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(date_time), EqualTo(date_time" in text
    assert "PartitionFilters: [isnotnull(load_date" in text


def test_no_python_evaluation_in_batch_jobs(spark, sf_small):
    for name in ("availability_history", "weather_load", "daily_stats", "payload_checks",
                 "carpark_dimension", "reconcile_facts", "source_overlap_audit"):
        text = plan_text(getattr(jobs, name)(spark, sf_small))
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text, name


def test_results_do_not_depend_on_the_session_zone(spark, sf_small):
    base = sorted(tuple(r) for r in jobs.time_dimension(spark, sf_small).collect())
    flat = sorted(tuple(r) for r in jobs.flatten_availability_event_time(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in jobs.time_dimension(spark, sf_small).collect()) == base
        assert sorted(tuple(r) for r in jobs.flatten_availability_event_time(spark, sf_small)
                      .collect()) == flat
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
