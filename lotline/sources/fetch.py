"""Fetching feed snapshots as a Spark job.

A backfill needs one request per feed, region and tick (a day of five weather
metrics and availability is 864 requests per region). The requests are a
DataFrame, spread over a bounded number of partitions, which bounds the
number of requests in flight; each partition fetches its requests in order
through ``mapInPandas`` and returns one raw row per attempt, shaped like the
archive's response tables. The rows are landed once, as Parquet, and the
landed table is what later jobs read: a fetch is a side effect, so nothing
downstream may recompute it.

The fetcher is injected. :class:`HttpFetcher` calls the feed's HTTP API;
:class:`FolderFetcher` serves requests from a folder of saved bodies (one
folder per feed, page and day), for replays and runs without network.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.timefmt import tick_sequence, tick_text

# The fetchers run inside Python workers. Shipping this module's code with the
# task (rather than a reference to it) means executors need only the standard
# library and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_COLUMNS = ("feed", "endpoint", "page", "batch_ts", "params")
CLOCK = dt.timezone(dt.timedelta(hours=8))  # the feeds' wall clock
FETCHED_SCHEMA = (
    "feed STRING, page INT, batch_ts TIMESTAMP_NTZ, url STRING, fetched_at TIMESTAMP_NTZ,"
    " status INT, body STRING"
)

Fetcher = Callable[[dict], "tuple[int, str | None]"]


class HttpFetcher:
    """GET ``base_url + endpoint + ?params``; returns (status, body text)."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def url(self, request: dict) -> str:
        return f"{self.base_url}{request['endpoint']}?{request['params']}"

    def __call__(self, request: dict) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(self.url(request), timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 599, None


class FolderFetcher:
    """Serves requests from saved bodies: ``<root>/feed=<f>/page=<p>/day=<yyyy-MM-dd>/``
    holds JSON lines ``{"tick": <yyyyMMddTHHmmss>, "body": <text>}``. A tick
    absent from its day is a 404. A day's bodies are kept until a request asks
    for another day. The folder must be mounted on every executor; addresses
    of object stores are refused, as their files would all seem absent."""

    def __init__(self, root: str):
        if root.startswith("file:"):
            root = urllib.parse.urlparse(root).path
        if "://" in root:
            raise ValueError(f"not a mounted folder: {root}")
        self.root = root.rstrip("/")
        self._day: tuple[str, dict] = ("", {})

    def url(self, request: dict) -> str:
        return f"{self._folder(request)}#{request['tick']}"

    def _folder(self, request: dict) -> str:
        t = request["tick"]
        return (f"{self.root}/feed={request['feed']}/page={request['page']}/"
                f"day={t[0:4]}-{t[4:6]}-{t[6:8]}")

    def _bodies(self, folder: str) -> dict:
        if folder != self._day[0]:
            bodies = {}
            for path in sorted(glob.glob(os.path.join(folder, "*"))):
                if os.path.basename(path).startswith(("_", ".")):
                    continue
                with open(path, encoding="utf-8") as fh:
                    for line in fh:
                        if line.strip():
                            rec = json.loads(line)
                            bodies[rec["tick"]] = rec.get("body")
            self._day = folder, bodies
        return self._day[1]

    def __call__(self, request: dict) -> tuple[int, str | None]:
        bodies = self._bodies(self._folder(request))
        if request["tick"] not in bodies:
            return 404, None
        return 200, bodies[request["tick"]]


def request_grid(feeds: list[tuple[str, str]], bounds: DataFrame) -> DataFrame:
    """Requests for every (feed, page, tick) of a span.

    ``feeds`` is a short literal list of (feed, endpoint); ``bounds`` is a
    one-row frame (lo, hi, pages) holding the span's first and last tick and
    the array of pages. The grid is generated by exploding arrays, so its
    size is feeds x pages x ticks with no join.
    """
    feed_array = F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(e).alias("endpoint"))
                           for f, e in feeds])
    g = (bounds.select("lo", "hi", "pages", F.explode(feed_array).alias("f"))
         .select("lo", "hi", "f.feed", "f.endpoint", F.explode("pages").alias("page"))
         .select("feed", "endpoint", "page",
                 F.explode(tick_sequence("lo", "hi")).alias("batch_ts")))
    when = F.regexp_replace(F.substring(F.col("batch_ts").cast("string"), 1, 19), " ", "T")
    return g.select(
        "feed", "endpoint", "page", "batch_ts",
        F.concat(F.lit("date_time="), F.url_encode(when), F.lit("&page="),
                 F.col("page").cast("string")).alias("params"))


def day_requests(feeds: list[tuple[str, str]], days: DataFrame) -> DataFrame:
    """One request per feed, page and day (``days``: page, day), asking for all
    of the day's snapshots with the API's ``date`` parameter."""
    feed_array = F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(e).alias("endpoint"))
                           for f, e in feeds])
    g = days.select("page", "day", F.explode(feed_array).alias("f"))
    return g.select(
        "f.feed", "f.endpoint", "page", F.col("day").cast("timestamp_ntz").alias("batch_ts"),
        F.concat(F.lit("date="), F.col("day").cast("string"), F.lit("&page="),
                 F.col("page").cast("string")).alias("params"))


def catalog_requests(pages: DataFrame, endpoint: str) -> DataFrame:
    """One request, with offset and limit, for each catalog page that has not
    landed. ``pages`` comes from :func:`lotline.sources.responses.catalog_pages`;
    a page whose size no response tells is asked for without a limit."""
    limit = F.concat(F.lit("&limit="), F.col("page_limit").cast("string"))
    return pages.where(~F.col("landed")).select(
        F.lit("carpark_info").alias("feed"), F.lit(endpoint).alias("endpoint"),
        F.col("page_offset").alias("page"), "batch_ts",
        F.concat(F.lit("offset="), F.col("page_offset").cast("string"), F.coalesce(limit, F.lit(""))).alias("params"))


def _fetch_batches(fetcher: Fetcher):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                status, body = fetcher(r)
                url = fetcher.url(r) if hasattr(fetcher, "url") else r["params"]
                out.append((r["feed"], r["page"], r["batch_ts"], url,
                            dt.datetime.now(CLOCK).replace(microsecond=0, tzinfo=None), status, body))
            yield pd.DataFrame(out, columns=["feed", "page", "batch_ts", "url", "fetched_at",
                                             "status", "body"])
    return run


def fetch(requests: DataFrame, fetcher: Fetcher, partitions: int) -> DataFrame:
    """Fetch every request; ``partitions`` bounds the requests in flight."""
    req = requests.select(*REQUEST_COLUMNS, tick_text("batch_ts").alias("tick"))
    # a day's requests of one feed and page stay together and in time order, so a
    # fetcher that reads a day at a time reads each day once
    req = (req.repartition(partitions, "feed", "page", F.to_date("batch_ts"))
           .sortWithinPartitions("feed", "page", "batch_ts"))
    return req.mapInPandas(_fetch_batches(fetcher), FETCHED_SCHEMA)


def land(fetched: DataFrame, root: str) -> DataFrame:
    """Add fetched attempts to those landed before (one folder per day of tick)
    and return all of them, with a response_id derived from the attempt's identity."""
    (fetched.withColumn("load_date", F.to_date("batch_ts"))
     .write.mode("append").partitionBy("load_date").parquet(root))
    landed = fetched.sparkSession.read.schema(FETCHED_SCHEMA + ", load_date DATE").parquet(root)
    rid = F.xxhash64("feed", "page", "batch_ts", "fetched_at", "url")
    return landed.select(rid.alias("response_id"), "feed", "batch_ts", "page", "fetched_at",
                         "status", "body")
