"""Fetching until nothing is missing.

A source fails now and then: it answers with an error, half a document or no
records. :func:`fetch_until_complete` asks again for what failed, in rounds,
until every request has a usable answer or has used up its tries. A catalog
answer may tell of further pages, which then join the requests.

Everything a run knows stands in three folders under its root: ``requests``,
``answers`` (every raw answer, once) and ``verdicts`` (which of them are
usable), each with one folder per round. A run that starts again reads them
and goes on with the next round, so it repeats no request that has landed or was given up.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline import schemas
from lotline.functions.timefmt import tick_sequence
from lotline.plans.warehouse import Warehouse
from lotline.sources import fetch, raw, responses

KEY = ["feed", "page", "batch_ts"]
REQUEST = "feed STRING, page INT, batch_ts TIMESTAMP_NTZ, endpoint STRING, params STRING"
ANSWER = ("feed STRING, page INT, batch_ts TIMESTAMP_NTZ, nth INT, response_id BIGINT,"
          " fetched_at TIMESTAMP_NTZ, status INT, body STRING")
VERDICT = "feed STRING, page INT, batch_ts TIMESTAMP_NTZ, nth INT, response_id BIGINT, passed BOOLEAN"
TRIES = 6  # the first one and five more
WAIT = 900  # seconds before a failed request is sent again

# Answers the requests of a round (REQUEST and nth, the number of the try); a request without an answer has failed.
Ask = Callable[[DataFrame], DataFrame]


def from_source(fetcher: fetch.Fetcher, partitions: int) -> Ask:
    """Answers requests with ``fetcher``, at most ``partitions`` at a time."""
    def ask(requests: DataFrame) -> DataFrame:
        got = fetch.fetch(requests, fetcher, partitions)
        return (got.join(requests.select(*KEY, "nth"), KEY)
                .withColumn("response_id", F.xxhash64(*KEY, "fetched_at", "url")))
    return ask


def from_archive(attempts: DataFrame, path: str) -> Ask:
    """Answers the nth try of a request with its nth stored attempt, as if the archive were
    the source. ``path`` is a folder for the attempts by number, so that a round reads only its own."""
    order = Window.partitionBy(*KEY).orderBy("fetched_at", "response_id")
    (attempts.withColumn("nth", F.row_number().over(order)).select(*KEY, "nth", "response_id", "fetched_at", "status", "body")
     .write.partitionBy("nth").parquet(path))
    stored = attempts.sparkSession.read.schema(ANSWER).parquet(path)

    def ask(requests: DataFrame) -> DataFrame:
        tries = [r.nth for r in requests.select("nth").distinct().collect()]  # TRIES values at most
        return stored.where(F.col("nth").isin(tries)).join(requests.select(*KEY, "nth"), [*KEY, "nth"], "left_semi")
    return ask


def snapshot_requests(attempts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """A request for every tick of every feed and page in ``attempts``, from its first to its last
    ``batch_ts``. ``endpoints`` has ``feed, endpoint``."""
    bounds = attempts.agg(F.min("batch_ts").alias("lo"), F.max("batch_ts").alias("hi")).where("lo is not null")
    grid = (attempts.select("feed", "page").distinct().crossJoin(F.broadcast(bounds))  # one row
            .select("feed", "page", F.explode(tick_sequence("lo", "hi")).alias("batch_ts")))
    return with_address(grid, endpoints, F.concat(F.lit("date_time="), F.url_encode(
        F.regexp_replace(F.substring(F.col("batch_ts").cast("string"), 1, 19), " ", "T")), F.lit("&page="), F.col("page").cast("string")))


def with_address(requests: DataFrame, endpoints: DataFrame, params) -> DataFrame:
    return requests.withColumn("params", params).join(endpoints, "feed", "left").select(*KEY, "endpoint", "params")


def catalog_requests(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """A request for every catalog page in ``pages`` (batch_ts, page, limit; limit may be missing)."""
    limit = F.coalesce(F.concat(F.lit("&limit="), F.col("limit").cast("string")), F.lit(""))
    named = pages.select(F.lit(schemas.CATALOG_FEED).alias("feed"), F.col("page").cast("int").alias("page"), "batch_ts", "limit")
    return with_address(named, endpoints, F.concat(F.lit("offset="), F.col("page").cast("string"), limit))


class Run:
    """The stored state of one run and what follows from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, Warehouse(spark, root)

    def read(self, name: str, schema: str) -> DataFrame:
        if not self.store.exists(name):
            return self.spark.createDataFrame([], schema + ", round INT")
        return self.spark.read.schema(schema + ", round INT").parquet(self.store.path(name))

    def write(self, name: str, schema: str, k: int, rows: DataFrame) -> None:
        columns = self.spark.createDataFrame([], schema).columns
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.store.path(name)}/round={k}")

    def last(self, name: str) -> int:
        """The last round that ``name`` holds in full; -1 if there is none."""
        k = -1
        while self.store.exists(f"{name}/round={k + 1}/_SUCCESS"):
            k += 1
        return k

    def requests(self) -> DataFrame:
        """Every request once, with the tries made, and the usable answer if it has one."""
        verdicts = self.read("verdicts", VERDICT).groupBy(*KEY).agg(
            F.max("nth").alias("tries"), F.min(F.when(F.col("passed"), F.col("response_id"))).alias("response_id"))
        asked = self.read("requests", REQUEST).groupBy(*KEY).agg(F.min("endpoint").alias("endpoint"), F.max("params").alias("params"))
        return asked.join(verdicts, KEY, "left").withColumn("tries", F.coalesce("tries", F.lit(0)))

    def judge(self, k: int, endpoints: DataFrame) -> None:
        """Label the answers of round ``k`` and add the catalog pages that they call for."""
        open_ = self.read("asked", REQUEST + ", nth INT").where(F.col("round") == k)
        answers = self.read("answers", ANSWER).where(F.col("round") == k)
        kinds = {responses.WEATHER: F.col("feed").isin(*schemas.WEATHER_FEEDS),
                 responses.AVAILABILITY: F.col("feed") == schemas.AVAILABILITY_FEED,
                 responses.CATALOG: F.col("feed") == schemas.CATALOG_FEED}
        parts = []
        for kind, own in kinds.items():
            labelled = responses.label(answers.where(own), kind)
            pages = responses.called_pages("page", "payload") if kind is responses.CATALOG else F.lit(None)
            passed = responses.passed(F.col("outcome"), F.col("feed"))
            parts.append(labelled.select(*KEY, "response_id", passed.alias("passed"),
                                         F.when(passed, pages).cast("array<struct<page:bigint,limit:bigint>>").alias("pages")))
        judged = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)
        called = judged.where("pages is not null").select("batch_ts", F.inline("pages")).groupBy("batch_ts", "page").agg(F.max("limit").alias("limit"))
        self.write("requests", REQUEST, k + 1, catalog_requests(called, endpoints))
        self.write("verdicts", VERDICT, k, open_.select(*KEY, "nth").join(judged.drop("pages"), KEY, "left")
                   .withColumn("passed", F.coalesce("passed", F.lit(False))))


def fetch_until_complete(spark: SparkSession, root: str, first: DataFrame, endpoints: DataFrame, ask: Ask,
                         tries: int = TRIES, wait: float = WAIT) -> DataFrame:
    """Send the requests ``first`` (see :data:`REQUEST`) and all that their answers call for.

    A failed request is sent again after ``wait`` seconds, ``tries`` times in
    all. Returns ``feed, page, batch_ts, tries, response_id`` of every
    request; those given up have no ``response_id``. Run it again with the same ``root``
    to go on after a stop. A round that was cut short is sent again.
    """
    run = Run(spark, root)
    if run.last("requests") < 0:
        run.write("requests", REQUEST, 0, first)
    k = run.last("verdicts")
    while True:
        k += 1
        if run.last("answers") < k:
            open_ = run.requests().where(F.col("response_id").isNull() & (F.col("tries") < tries))
            run.write("asked", REQUEST + ", nth INT", k, open_.withColumn("nth", (F.col("tries") + 1).cast("int")))
            asked = run.read("asked", REQUEST + ", nth INT").where(F.col("round") == k)
            again = asked.agg(F.max("nth")).first()[0]
            if again is None:
                break
            if again > 1 and wait:
                time.sleep(wait)
            run.write("answers", ANSWER, k, ask(asked))
        run.judge(k, endpoints)
    return run.requests().select(*KEY, F.col("tries").cast("int").alias("tries"), "response_id")


def archived_fetch(spark: SparkSession, root: str, weather: DataFrame, availability: DataFrame, catalog: DataFrame,
                   endpoints: DataFrame) -> DataFrame:
    """:func:`fetch_until_complete` for all feeds of an archive, whose stored attempts answer the requests."""
    stored = raw.responses(weather, availability, catalog)
    snapshots = [snapshot_requests(raw.responses(**{name: df}), endpoints)
                 for name, df in (("weather", weather), ("availability", availability))]
    pages = catalog.select("batch_ts", F.col("page_offset").alias("page"), F.lit(None).cast("long").alias("limit")).distinct()
    first = reduce(DataFrame.unionByName, [*snapshots, catalog_requests(pages, endpoints)])
    return fetch_until_complete(spark, f"{root}/run", first, endpoints, from_archive(stored, f"{root}/source"), wait=0)
