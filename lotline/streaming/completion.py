"""Watching the feeds of each tick arrive.

A tick is complete once all its feeds have a usable item, and given up when
its retries have run out. Each is reported once, as soon as nothing that may
still arrive can change its row.

One stateful operator holds the open ticks of every region. Its clock is the
watermark on arrival times: the earliest of the times that the sources have
been read up to. Everything that arrived before it has been seen, so results don't depend
on how the input is cut into batches. A timer wakes a region when its next tick
can be settled, even if nothing arrives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from lotline import schemas
from lotline.plans.warehouse import Warehouse
from lotline.sources import landing, raw, responses
from lotline.streaming.ingest import Source, read_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy

NEEDED = (*schemas.FACT_WEATHER_FEEDS, schemas.AVAILABILITY_FEED)
SECOND = 1_000_000  # all times are microseconds
TICK, RETRIES = 600 * SECOND, 75 * 60 * SECOND  # five retries, 15 minutes apart
REPORTED = "reported"  # stands for a feed in the row that marks a reported tick

# ``feed`` is NULL for an unusable answer, which only shows that its tick was asked for.
# A landed file is bad if any of its lines is.
ITEM = "region INT, tick BIGINT, feed STRING, file STRING, arrived BIGINT, bad BOOLEAN"
STATE = "tick BIGINT, feed STRING, file STRING, arrived BIGINT, bad BOOLEAN"
FIELDS = ["tick", "feed", "file", "arrived", "bad"]
WATCHED = "region INT, batch_ts TIMESTAMP_NTZ, arrived INT, completed_at TIMESTAMP_NTZ"
END = "2200-01-01"  # when everything has arrived
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def micros(time: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows once per batch: a file's many lines become a row or two before the shuffle."""
    for b in batches:
        yield from pa.Table.from_batches([b]).group_by(b.schema.names).aggregate([]).to_batches()


def answers(attempts: DataFrame, kind: responses.PayloadKind) -> DataFrame:
    labelled = responses.label(attempts.where(F.col("feed").isin(*NEEDED)), kind)
    usable = F.when(responses.passed(F.col("outcome"), F.col("feed")), F.col("feed"))
    return labelled.select(F.col("page").alias("region"), micros("batch_ts").alias("tick"), usable.alias("feed"),
                           F.lit("").alias("file"), micros("fetched_at").alias("arrived"), F.lit(False).alias("bad"))


def landed(lines: DataFrame) -> DataFrame:
    named = landing.judged_lines(lines).select(
        landing.name_region(F.col("file_name")).alias("region"), micros(landing.name_tick(F.col("file_name"))).alias("tick"),
        F.lit(schemas.AVAILABILITY_FEED).alias("feed"), F.col("file_name").alias("file"),
        micros("landed_at").alias("arrived"), "bad")
    return named.where("region is not null and tick is not null").mapInArrow(once, ITEM)


class TickWatch(StatefulProcessor):
    """Holds one region's open ticks. All ticks from ``first`` up to ``open`` have been reported."""

    def init(self, handle) -> None:
        self.handle = handle
        self.span = handle.getValueState("span", "first BIGINT, last BIGINT, open BIGINT")
        self.items = handle.getListState("items", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[FIELDS].drop_duplicates() for part in rows])
        yield from self.settle(key[0], new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.settle(key[0], pd.DataFrame(columns=FIELDS), timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass

    def settle(self, region: int, new: pd.DataFrame, now: int) -> Iterator[pd.DataFrame]:
        """Report every open tick whose row is final, given all that arrived until ``now``."""
        kept = pd.DataFrame([tuple(r) for r in self.items.get()], columns=FIELDS)
        ticks = new["tick"].astype("int64")
        if self.span.exists():
            first, last, open_ = self.span.get()
            earliest, last = min([first, *ticks]), max([last, *ticks])
        else:
            earliest, last = ticks.min(), ticks.max()
            earliest = first = open_ = -(-earliest // TICK) * TICK
        earliest = -(-earliest // TICK) * TICK
        items = pd.concat([part for part in (kept, new[new["feed"].notna()]) if len(part)] or [kept])
        items = items.groupby(["tick", "feed", "file", "arrived"], as_index=False)["bad"].max()
        told = items.loc[items["feed"] == REPORTED, "tick"]
        counts = items[(items["feed"] != REPORTED) & ~items["bad"].astype(bool) & (items["arrived"] <= items["tick"] + RETRIES)]
        feeds = counts.groupby(["tick", "feed"])["arrived"].min().groupby("tick").agg(["size", "max"])

        of = np.concatenate([np.arange(earliest, first, TICK), np.arange(open_, last + 1, TICK)]).astype(np.int64)
        row = feeds.reindex(of[~np.isin(of, told)])
        tick, n = row.index.to_numpy(np.int64), row["size"].fillna(0).to_numpy(np.int32)
        complete = n == len(NEEDED)
        final = np.where(complete, row["max"].fillna(0).to_numpy(np.int64), tick + RETRIES)
        done = final <= now
        if done.any():
            at = pd.Series(np.where(complete, final, 0)[done]).where(complete[done])
            yield pd.DataFrame({"region": np.int32(region), "batch_ts": pd.to_datetime(tick[done], unit="us"),
                                "arrived": n[done], "completed_at": pd.to_datetime(at, unit="us")})
        if not done.all():
            self.handle.registerTimer(int(-(-final[~done].min() // 1000)))
        # Ticks whose retries have run out need no mark: they lie before ``open``.
        open_ = max(open_, min((now - RETRIES) // TICK * TICK, last // TICK * TICK) + TICK)
        self.span.update((int(min(first, earliest)), int(last), int(open_)))
        marks = pd.DataFrame({"tick": [*told, *tick[done]], "feed": REPORTED, "file": "", "arrived": 0, "bad": False})
        left = pd.concat([items[~items["tick"].isin(marks["tick"])], marks]) if len(marks) else items
        left = left[left["tick"] >= open_]
        if len(left):
            self.items.put([(int(t), f, p, int(a), bool(b)) for t, f, p, a, b in left[FIELDS].itertuples(index=False)])
        else:
            self.items.clear()


def start_watch(spark: SparkSession, sources: dict[str, Source], root: str, available_now: bool = True,
                processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the watch over weather and availability responses and landed lines.

    Each source must be read in order of arrival. Reported ticks (:data:`WATCHED`) are added
    under ``root``, which also holds the checkpoint; started again there, the watch goes on.
    """
    ends = f"{root}/ends"
    if not Warehouse(spark, root).exists("ends"):
        spark.createDataFrame([], "seen TIMESTAMP").write.parquet(ends)
    read = {name: read_stream(spark, name, source, max_files_per_trigger) for name, source in sources.items()}
    parts = [answers(raw.responses(weather=read["weather_responses"]), responses.WEATHER),
             answers(raw.responses(availability=read["availability_responses"]), responses.AVAILABILITY),
             landed(read["availability_lines"])]
    items = None
    for part in parts:  # each with a watermark of its own: the slowest source sets the clock
        end = spark.readStream.schema("seen TIMESTAMP").parquet(ends)
        timed = part.withColumn("seen", F.timestamp_micros("arrived")).unionByName(end, allowMissingColumns=True)
        timed = timed.withWatermark("seen", "1 second").where(F.col("seen") < F.lit(END).cast("timestamp"))
        items = timed if items is None else items.unionByName(timed)
    watched = items.groupBy("region").transformWithStateInPandas(TickWatch(), WATCHED, "append", "eventTime")
    w = (watched.writeStream.format("parquet").outputMode("append").option("path", f"{root}/ticks")
         .option("checkpointLocation", f"{root}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)  # the query keeps the settings that it starts with
    try:
        return w.start()
    finally:
        spark.conf.set(PROVIDER, before)


def end_input(spark: SparkSession, root: str) -> None:
    """Tell the watch that nothing more will arrive, so that its next run closes all open ticks."""
    spark.sql(f"SELECT TIMESTAMP '{END}' AS seen").write.mode("append").parquet(f"{root}/ends")


def reported(spark: SparkSession, root: str) -> DataFrame:
    """The ticks reported so far."""
    return spark.read.schema(WATCHED).parquet(f"{root}/ticks")
