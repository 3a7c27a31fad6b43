"""The feeds as a Spark data source, for batch reads and for streams.

::

    spark.dataSource.register(snapshot_source(HttpFetcher(base_url)))
    options = {"feeds": '{"rainfall": "/rainfall"}', "pages": "0,1", "start": "20240325T000000"}
    spark.readStream.format("feed_snapshots").options(**options).load()

A row is the last answer to one request, for a feed, page and tick; what failed is
asked for again first. A stream's offset is the time from which ticks are still to be
fetched, so a restarted stream asks for none that has landed.

Options: ``feeds`` (JSON: feed to endpoint), ``pages`` (comma-separated), ``start``
and ``end`` (ticks; ``end`` itself is not read; by default, all ticks until now), ``tries`` (6) and
``wait`` (seconds between tries, 900).
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from lotline.sources.fetch import CLOCK, FETCHED_SCHEMA, Fetcher

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy

TICK = dt.timedelta(minutes=10)
TEXT = "%Y%m%dT%H%M%S"


@dataclass
class Span(InputPartition):
    """Ticks of one feed, page and day, from ``start`` until before ``end``."""

    feed: str
    endpoint: str
    page: int
    start: dt.datetime
    end: dt.datetime


class Requests:
    """What the options ask for, and how a task fetches its part of it."""

    def __init__(self, fetcher: Fetcher, options: dict):
        self.fetcher = fetcher
        self.feeds = json.loads(options["feeds"])
        self.pages = [int(p) for p in options.get("pages", "0").split(",")]
        self.start = dt.datetime.strptime(options["start"], TEXT)
        self.last = dt.datetime.strptime(options["end"], TEXT) if "end" in options else None
        self.tries, self.wait = int(options.get("tries", 6)), float(options.get("wait", 900))

    def until(self) -> dt.datetime:
        """The first tick that can't be asked for yet."""
        now = dt.datetime.now(CLOCK).replace(tzinfo=None)
        due = self.start + ((now - self.start) // TICK + 1) * TICK
        return max(self.start, min(due, self.last or due))

    def spans(self, start: dt.datetime, end: dt.datetime) -> list[Span]:
        days = []
        while start < end:
            midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
            stop = min(end, start + -((start - midnight) // TICK) * TICK)
            days.append((start, stop))
            start = stop
        return [Span(feed, endpoint, page, *day) for feed, endpoint in self.feeds.items() for page in self.pages for day in days]

    def fetch(self, span: Span) -> Iterator[tuple]:
        tick = span.start
        while tick < span.end:
            params = urllib.parse.urlencode({"date_time": tick.isoformat(), "page": span.page})
            request = {"feed": span.feed, "endpoint": span.endpoint, "page": span.page, "batch_ts": tick,
                       "tick": tick.strftime(TEXT), "params": params}
            for k in range(self.tries):
                if k:
                    time.sleep(self.wait)
                status, body = self.fetcher(request)
                if status == 200:
                    break
            url = self.fetcher.url(request) if hasattr(self.fetcher, "url") else params
            fetched_at = dt.datetime.now(CLOCK).replace(microsecond=0, tzinfo=None)
            yield span.feed, span.page, tick, url, fetched_at, status, body
            tick += TICK


class Reader(DataSourceReader):
    def __init__(self, requests: Requests):
        self.requests = requests

    def partitions(self) -> list[Span]:
        return self.requests.spans(self.requests.start, self.requests.until())

    def read(self, partition: Span) -> Iterator[tuple]:
        return self.requests.fetch(partition)


class StreamReader(DataSourceStreamReader):
    def __init__(self, requests: Requests):
        self.requests = requests

    def initialOffset(self) -> dict:
        return {"tick": self.requests.start.strftime(TEXT)}

    def latestOffset(self) -> dict:
        return {"tick": self.requests.until().strftime(TEXT)}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        return self.requests.spans(*(dt.datetime.strptime(offset["tick"], TEXT) for offset in (start, end)))

    def read(self, partition: Span) -> Iterator[tuple]:
        return self.requests.fetch(partition)


def snapshot_source(fetcher: Fetcher) -> type[DataSource]:
    """A data source ``feed_snapshots`` that asks ``fetcher``; register it with the session."""

    class Snapshots(DataSource):
        @classmethod
        def name(cls) -> str:
            return "feed_snapshots"

        def schema(self) -> str:
            return FETCHED_SCHEMA

        def reader(self, schema) -> Reader:
            return Reader(Requests(fetcher, self.options))

        def streamReader(self, schema) -> StreamReader:
            return StreamReader(Requests(fetcher, self.options))

    return Snapshots
