"""Fetching until nothing is missing. The source, its pages and its failures are made up."""

import json

from pyspark.sql import functions as F

from lotline.sources import complete

from .builders import catalog_body, t, weather_body

TICK = t("2024-03-25 03:00")
ENDPOINTS = [("carpark_info", "/info"), ("temperature", "/temperature")]


def page(offset: int, total: int = 250) -> str:
    body = json.loads(catalog_body([(1, f"AB{offset}", "STREET", "1", "2")], offset))
    body["result"]["total"] = total
    return json.dumps(body)


class Source:
    """Answers from a list of bodies per request; a missing body is a failure, and so is every later try."""

    def __init__(self, spark, bodies):
        self.spark, self.bodies, self.asked = spark, bodies, []

    def __call__(self, requests):
        rows = []
        for r in requests.orderBy("feed", "page").collect():
            self.asked.append((r.feed, r.page, r.nth))
            found = self.bodies.get((r.feed, r.page), [])
            if r.nth <= len(found):
                body = found[r.nth - 1]
                rows.append((r.feed, r.page, r.batch_ts, r.nth, 10 * r.page + r.nth, TICK, 200 if body else 500, body))
        return self.spark.createDataFrame(rows, complete.ANSWER)


def first_page(spark):
    endpoints = spark.createDataFrame(ENDPOINTS, "feed string, endpoint string")
    pages = spark.createDataFrame([(TICK, 0, None)], "batch_ts timestamp_ntz, page int, limit long")
    return complete.catalog_requests(pages, endpoints), endpoints


def test_a_catalog_with_a_failing_page_ends_complete(spark, tmp_path):
    first, endpoints = first_page(spark)
    source = Source(spark, {("carpark_info", 0): [page(0)], ("carpark_info", 100): [None, page(100)[:90], page(100)],
                            ("carpark_info", 200): [page(200)]})
    out = complete.fetch_until_complete(spark, str(tmp_path), first, endpoints, source, wait=0)
    assert sorted((r.page, r.tries, r.response_id) for r in out.collect()) == [(0, 1, 1), (100, 3, 1003), (200, 1, 2001)]
    asked = [(p, n) for _, p, n in source.asked]
    assert asked == [(0, 1), (100, 1), (200, 1), (100, 2), (100, 3)]
    sent = spark.read.parquet(f"{tmp_path}/requests").where("page = 200").select("endpoint", "params").distinct().collect()
    assert [tuple(r) for r in sent] == [("/info", "offset=200&limit=100")]


def test_a_restart_asks_only_for_what_is_missing(spark, tmp_path):
    first, endpoints = first_page(spark)
    bodies = {("carpark_info", 0): [page(0)], ("carpark_info", 100): [], ("carpark_info", 200): [None, page(200)]}

    class Stopping(Source):
        def __call__(self, requests):
            if len(self.asked) == 3:
                raise InterruptedError
            return super().__call__(requests)

    stopped = Stopping(spark, bodies)
    try:
        complete.fetch_until_complete(spark, str(tmp_path), first, endpoints, stopped, tries=3, wait=0)
    except InterruptedError:
        pass
    again = Source(spark, bodies)
    out = complete.fetch_until_complete(spark, str(tmp_path), first, endpoints, again, tries=3, wait=0)
    assert sorted((r.page, r.tries, r.response_id) for r in out.collect()) == [(0, 1, 1), (100, 3, None), (200, 2, 2002)]
    assert stopped.asked == [("carpark_info", 0, 1), ("carpark_info", 100, 1), ("carpark_info", 200, 1)]
    assert again.asked == [("carpark_info", 100, 2), ("carpark_info", 200, 2), ("carpark_info", 100, 3)]
    idle = Source(spark, bodies)
    complete.fetch_until_complete(spark, str(tmp_path), first, endpoints, idle, tries=3, wait=0)
    assert idle.asked == []
    assert spark.read.parquet(f"{tmp_path}/answers").count() == 3  # every raw answer once


class Flaky:
    """A fetcher that fails on every first try of an odd page, as seen by its own task."""

    def __init__(self, path):
        self.path = path

    def __call__(self, request):
        import os
        mark = f"{self.path}/{request['page']}"
        if request["page"] % 2 and not os.path.exists(mark):
            open(mark, "w").close()
            return 503, None
        return 200, weather_body("2024-03-25T03:00:00+08:00", [("S1", 1)])


def test_requests_go_to_a_live_source(spark, tmp_path):
    _, endpoints = first_page(spark)
    attempts = spark.createDataFrame([("temperature", p, TICK) for p in range(3)], "feed string, page int, batch_ts timestamp_ntz")
    requests = complete.snapshot_requests(attempts, endpoints)
    assert {r.params for r in requests.collect()} == {f"date_time=2024-03-25T03%3A00%3A00&page={p}" for p in range(3)}
    marks = tmp_path / "marks"
    marks.mkdir()
    ask = complete.from_source(Flaky(str(marks)), partitions=2)
    out = complete.fetch_until_complete(spark, str(tmp_path / "run"), requests, endpoints, ask, wait=0)
    assert sorted((r.page, r.tries) for r in out.where(F.col("response_id").isNotNull()).collect()) == [(0, 1), (1, 2), (2, 1)]
