"""Named jobs over an archive folder: each takes (spark, data_dir) and returns
a lazy DataFrame with the job's documented columns.

``data_dir`` holds the raw archive tables as Parquet (``weather_responses``,
``availability_responses``, ``availability_lines``, ``carpark_info_responses``,
``feed_catalog``). Jobs that write tables (loads, exports, streams) write
under a fresh folder of the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import schemas
from lotline.llm.tables import saved
from lotline.operators import calendar, dimensions, places, quality, series, stats
from lotline.plans import loads
from lotline.plans.archive import Archive
from lotline.plans.staging import STAGED_COLUMNS
from lotline.plans.warehouse import Warehouse, fact_rows, with_load_date
from lotline.session import run_dir, shared_dir
from lotline.sources import complete, fetch, files, flatten, landing, responses
from lotline.streaming import completion, ingest, quarantine

REFRESH_TICK = dt.datetime(2024, 3, 25, 3, 0, 0)
FACT_TABLES = ("carpark_availability", "temperature_events", "rainfall_events")


# ---------------------------------------------------------------- responses

def payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every fetch attempt ok, http_error, malformed or empty, and
    whether that outcome is acceptable for its feed."""
    a = Archive(spark, data_dir)
    return responses.payload_checks(
        a.weather_responses, a.availability_responses, a.carpark_info_responses)


def snapshot_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, page and tick: attempts, the response the loads use, its state."""
    a = Archive(spark, data_dir)
    return responses.snapshot_selection(
        a.weather_responses, a.availability_responses, a.carpark_info_responses)


def response_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attempts per feed and outcome, to watch the source's health."""
    return quality.response_outcome_summary(payload_checks(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and responses that arrived more than one tick after their tick."""
    a = Archive(spark, data_dir)
    copies = landing.file_copies(a.availability_lines).select(
        F.lit("availability_lines").alias("source"), F.col("file_name").alias("item"),
        F.col("landed_at").alias("arrived_at"), "batch_ts")
    parts = [copies]
    for name, df in (("weather_responses", a.weather_responses),
                     ("availability_responses", a.availability_responses),
                     ("carpark_info_responses", a.carpark_info_responses)):
        parts.append(df.select(F.lit(name).alias("source"),
                               F.col("response_id").cast("string").alias("item"),
                               F.col("fetched_at").alias("arrived_at"), "batch_ts"))
    arrivals = parts[0]
    for p in parts[1:]:
        arrivals = arrivals.unionByName(p)
    return quality.late_arrivals(arrivals)


def missing_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, region, tick) of the span with no usable data, to refetch."""
    a = Archive(spark, data_dir)
    tagged = a.weather_responses.select(
        F.lit(True).alias("_w"), "page", "batch_ts").unionByName(
        a.availability_responses.select(F.lit(False).alias("_w"), "page",
                                        F.lit(None).cast("timestamp_ntz").alias("batch_ts")))
    grid = tagged.agg(
        F.min("batch_ts").alias("lo"), F.max("batch_ts").alias("hi"),
        F.collect_set(F.when(F.col("_w"), F.col("page"))).alias("wp"),
        F.collect_set(F.when(~F.col("_w"), F.col("page"))).alias("ap"),
    ).where(F.col("lo").isNotNull())
    feeds = F.array(*[F.struct(F.lit(f).alias("feed"), F.col("wp").alias("pages"))
                      for f in schemas.WEATHER_FEEDS],
                    F.struct(F.lit(schemas.AVAILABILITY_FEED).alias("feed"),
                             F.col("ap").alias("pages")))
    expected = (
        grid.select("lo", "hi", F.explode(feeds).alias("f"))
        .select("lo", "hi", F.col("f.feed").alias("feed"), F.explode("f.pages").alias("region"))
        .select("feed", "region", F.explode(calendar.tick_sequence("lo", "hi")).alias("batch_ts"))
    )
    sel = snapshot_selection(spark, data_dir)
    weather_ok = sel.where((F.col("state") == "ok") & F.col("feed").isin(*schemas.WEATHER_FEEDS)) \
        .select("feed", F.col("page").alias("region"), "batch_ts")
    avail = a.json_snapshots.unionByName(a.csv.accepted.select("region", "batch_ts")) \
        .select(F.lit(schemas.AVAILABILITY_FEED).alias("feed"), "region", "batch_ts")
    return quality.missing_ticks(expected, weather_ok.unionByName(avail))


# ---------------------------------------------------------------- flatteners

def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected responses of all five weather feeds, one row per reading."""
    a = Archive(spark, data_dir)
    return flatten.readings(responses.selected_weather(a.weather_responses, schemas.WEATHER_FEEDS))


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged temperature and rainfall readings at the payload's reading time."""
    return Archive(spark, data_dir).weather


def flatten_availability_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected availability lot entries stamped with the payload's timestamp."""
    a = Archive(spark, data_dir)
    return flatten.availability(responses.selected_availability(a.availability_responses),
                                time_from="payload")


def availability_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected availability lot entries stamped with the tick."""
    return Archive(spark, data_dir).availability_json


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station metadata of selected humidity responses."""
    return Archive(spark, data_dir).humidity_stations.drop("feed")


def project_carpark_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records of every selected page of every fetch."""
    return Archive(spark, data_dir).carpark_records


# ---------------------------------------------------------------- landed files

def availability_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest copy of every landed file, bound by position; bad files rejected."""
    rows = Archive(spark, data_dir).csv.rows
    return rows.select(*STAGED_COLUMNS, "file_name", "line_no")


def csv_load_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As availability_csv_load, binding fields by the file's header names."""
    rows = landing.load(Archive(spark, data_dir).availability_lines, bind="header", keep=True).rows
    return rows.select(*STAGED_COLUMNS, "file_name", "line_no")


def fact_append_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-append fact load: every accepted copy appends its rows again."""
    rows = landing.load(Archive(spark, data_dir).availability_lines, copies="all", keep=True).rows
    return rows.select("landed_at", "date_time", "carpark_id", "lots_available")


def landing_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file copy with its tick, size and whether it is latest."""
    return landing.file_copies(Archive(spark, data_dir).availability_lines).select(
        "file_name", "landed_at", "region", "batch_ts", "data_lines", "is_latest")


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed copies whose header is not the staging column order."""
    return landing.header_audit(Archive(spark, data_dir).availability_lines)


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged availability: JSON archive where it has the tick, landed CSV elsewhere."""
    return Archive(spark, data_dir).history


# ---------------------------------------------------------------- facts

def availability_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability fact: time, car park and free lots of every staged row; lot types pool and repeats stay."""
    return Archive(spark, data_dir).availability_fact


def temperature_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature fact: every staged temperature reading, unfiltered and undeduplicated."""
    return Archive(spark, data_dir).temperature_fact


def rainfall_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall fact: every staged rainfall reading, unfiltered and undeduplicated."""
    return Archive(spark, data_dir).rainfall_fact


def tick_filter(spark: SparkSession, data_dir: str, tick: dt.datetime = REFRESH_TICK) -> DataFrame:
    """Availability fact rows stamped exactly ``tick``."""
    return calendar.at_tick(Archive(spark, data_dir).availability_fact, tick)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five availability fact rows in a fixed order."""
    return stats.preview(Archive(spark, data_dir).availability_fact)


def fact_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature facts with month and day from the time dimension."""
    a = Archive(spark, data_dir)
    return calendar.fact_time_join(a.temperature_fact, a.time_dimension)


# ---------------------------------------------------------------- calendar

def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct staged availability timestamp (ISO week, Sunday = 0)."""
    return Archive(spark, data_dir).time_dimension


def time_dimension_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts repeated once per staged availability row, as a time table loaded straight from staging holds them."""
    return calendar.time_dimension(Archive(spark, data_dir).history, distinct=False)


def monthly_refresh_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of the span that trigger the monthly dimension refresh."""
    return calendar.refresh_ticks(Archive(spark, data_dir).span_ticks)


# ---------------------------------------------------------------- dimensions

def carpark_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lots per car park and tick, summed over its lot entries, with the number of entries."""
    return dimensions.carpark_capacity(Archive(spark, data_dir).history)


def carpark_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog fetch, one row per car park with the capacity staged at the fetch's tick."""
    a = Archive(spark, data_dir)
    fetch_ticks = a.carpark_info_responses.select("batch_ts").distinct()
    return dimensions.carpark_dimension(a.carpark_records, a.history_at(fetch_ticks))


def carpark_dimension_per_lot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records joined to every staged lot row of their tick: one row per match, so car parks repeat per lot entry."""
    a = Archive(spark, data_dir)
    fetch_ticks = a.carpark_info_responses.select("batch_ts").distinct()
    return dimensions.carpark_dimension_per_lot_type(a.carpark_records,
                                                     a.history_at(fetch_ticks))


def monthly_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car-park dimension rebuilt from the refresh tick's catalog fetch."""
    a = Archive(spark, data_dir)
    tick = a.catalog_refresh.select(F.col("refresh_ts").alias("batch_ts"))
    return dimensions.refresh_carpark_dimension(a.carpark_records, a.history_at(tick),
                                                a.catalog_refresh)


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations listed by the humidity feed at the latest refresh tick, one row per id."""
    return dimensions.station_dimension(Archive(spark, data_dir).humidity_stations)


def station_dimension_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations listed by any weather feed at the latest refresh tick, one row per id."""
    return dimensions.station_dimension_all_feeds(Archive(spark, data_dir).all_feed_stations)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode car-park dimension over all catalog fetches."""
    return dimensions.dimension_upsert(carpark_dimension(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car parks added, removed or changed between consecutive catalog fetches."""
    return dimensions.catalog_changes(carpark_dimension(spark, data_dir).drop("total_lots"))


# ---------------------------------------------------------------- summaries

def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and truncated average free lots per car park and day."""
    return stats.daily_stats(Archive(spark, data_dir).availability_fact)


def daily_stats_exact_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily free-lot statistics per car park with the mean as an untruncated double."""
    return stats.daily_stats(Archive(spark, data_dir).availability_fact, average="exact")


def daily_stats_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily free-lot statistics per car park keeping the year apart."""
    return stats.daily_stats(Archive(spark, data_dir).availability_fact, with_year=True)


def daily_stats_snapshot_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stats with each reading weighted by its tick's staged row count."""
    a = Archive(spark, data_dir)
    # the fact keeps one row per staged row, so its rows per timestamp are the weights
    return stats.daily_stats(a.availability_fact, average="snapshot_weighted")


def daily_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean reading per feed, station and calendar day."""
    return stats.daily_weather_stats(Archive(spark, data_dir).weather)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles, max of the staged measures."""
    a = Archive(spark, data_dir)
    avail = a.history.select(F.explode(F.array(
        F.struct(F.lit("lots_available").alias("measure"),
                 F.col("lots_available").cast("double").alias("value")),
        F.struct(F.lit("total_lots").alias("measure"),
                 F.col("total_lots").cast("double").alias("value")),
    )).alias("m")).select("m.*")
    weather = a.weather.select(F.col("feed").alias("measure"), "value")
    names = spark.createDataFrame(
        [(m,) for m in ("lots_available", "total_lots", *schemas.FACT_WEATHER_FEEDS)],
        "measure string").select("measure", F.lit(None).cast("double").alias("value"))
    return stats.profile_numeric(avail.unionByName(weather).unionByName(names))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct car parks and stations with staged readings per day."""
    a = Archive(spark, data_dir)
    return stats.count_distinct_keys(a.history, a.weather)


def approx_daily_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of free lots per car park and day (rank error under 0.1% of n)."""
    return stats.approx_daily_quartiles(Archive(spark, data_dir).availability_fact)


def approx_distinct_carparks(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct reporting car parks per day."""
    return stats.approx_distinct_carparks(Archive(spark, data_dir).history)


def monthly_availability_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of free lots per car park and month, from sketches that are stored day by day."""
    wh = Warehouse(spark, run_dir(spark, "monthly_availability_quartiles"))
    wh.write_days("daily_sketches", stats.daily_sketches(with_load_date(Archive(spark, data_dir).history)))
    return stats.monthly_quartiles(wh.read("daily_sketches"))


def repeated_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot entries staged more than once in a tick, and how many distinct counts they carry."""
    return quality.repeated_reading_audit(Archive(spark, data_dir).history)


def source_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks staged by both sources: row counts and whether they agree."""
    a = Archive(spark, data_dir)
    # only ticks the JSON archive holds can overlap, so only their files are parsed
    csv = landing.load(landing.lines_at(a.availability_lines, a.availability_responses.select("batch_ts").distinct()))
    return quality.source_overlap_audit(a.availability_json, a.json_snapshots,
                                        csv.rows, csv.accepted)


# ---------------------------------------------------------------- checks

def _fact_counts(a: Archive, column: str) -> DataFrame:
    facts = (
        quality.per_tick_counts(a.history.select(F.col(column).alias("_t")), FACT_TABLES[0], "_t")
        .unionByName(quality.per_tick_counts(
            a.staged_weather("temperature").select(F.col(column).alias("_t")), FACT_TABLES[1], "_t"))
        .unionByName(quality.per_tick_counts(
            a.staged_weather("rainfall").select(F.col(column).alias("_t")), FACT_TABLES[2], "_t"))
    )
    return facts


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick and fact table: staged rows against fact rows of that batch."""
    a = Archive(spark, data_dir)
    facts = fact_rows(with_load_date(a.history), with_load_date(a.weather))
    actual = reduce(DataFrame.unionByName, [quality.per_tick_counts(df, name) for name, df in facts.items()])
    return quality.reconcile(a.span_ticks, FACT_TABLES, _fact_counts(a, "batch_ts"), actual, "reconcile_facts")


def reconcile_facts_on_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As reconcile_facts, counting fact rows whose reading time is the tick."""
    a = Archive(spark, data_dir)
    return quality.reconcile(a.span_ticks, FACT_TABLES, _fact_counts(a, "batch_ts"),
                             _fact_counts(a, "date_time"), "reconcile_facts_on_date_time")


def reconcile_carpark_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalog ids at the refresh tick against distinct ids in the rebuilt car-park dimension."""
    a = Archive(spark, data_dir)
    tick = a.catalog_refresh.select(F.col("refresh_ts").alias("batch_ts"))
    staged = a.carpark_records.join(F.broadcast(tick), "batch_ts", "left_semi") \
        .select(F.col("carpark_id").alias("id"))
    loaded = monthly_dimension_refresh(spark, data_dir).select(F.col("carpark_id").alias("id"))
    return quality.reconcile_dimension("reconcile_carpark_dimension", "carpark",
                                       a.catalog_refresh, staged, loaded, distinct_loaded=True)


def reconcile_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged station ids at the refresh tick against ids in the station dimension."""
    a = Archive(spark, data_dir)
    refresh = calendar.latest_refresh_tick(a.humidity_stations)
    tick = refresh.select(F.col("refresh_ts").alias("batch_ts"))
    staged = a.humidity_stations.join(F.broadcast(tick), "batch_ts", "left_semi") \
        .select(F.col("station_id").alias("id"))
    loaded = station_dimension(spark, data_dir).select(F.col("station_id").alias("id"))
    return quality.reconcile_dimension("reconcile_station_dimension", "weather_stations",
                                       refresh, staged, loaded, distinct_loaded=False)


def has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each model table; a table passes when it holds a row."""
    a = Archive(spark, data_dir)
    fact = saved(a.availability_fact, "availability_fact")  # three of the tables are built from it
    return quality.has_rows({
        "daily_carpark_stats": stats.daily_stats(fact),
        "carpark_availability": fact,
        "temperature_events": a.temperature_fact,
        "rainfall_events": a.rainfall_fact,
        "time": calendar.time_dimension(fact),
    })


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per staged column; date_time must hold none."""
    a = Archive(spark, data_dir)
    return quality.not_null_audit({
        "staging_carpark_availability": a.history.select(
            "date_time", "carpark_id", "lot_type", "lots_available", "total_lots"),
        "staging_temperature": a.staged_weather("temperature").select(
            "date_time", "station_id", F.col("value").alias("temperature")),
        "staging_rainfall": a.staged_weather("rainfall").select(
            "date_time", "station_id", F.col("value").alias("rainfall")),
    })


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys of carpark, weather_stations and time as loaded literally."""
    a = Archive(spark, data_dir)
    tick = a.catalog_refresh.select(F.col("refresh_ts").alias("batch_ts"))
    carpark = carpark_dimension_per_lot_type(spark, data_dir).join(
        F.broadcast(tick), "batch_ts", "left_semi")
    return quality.primary_key_audit({
        "carpark": (carpark, F.col("carpark_id")),
        "weather_stations": (station_dimension(spark, data_dir), F.col("station_id")),
        "time": (calendar.time_dimension(a.history, distinct=False),
                 F.substring(F.col("date_time").cast("string"), 1, 19)),
    })


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys missing from their dimension, with their fact row counts."""
    a = Archive(spark, data_dir)
    stations = station_dimension(spark, data_dir)
    carparks = monthly_dimension_refresh(spark, data_dir)
    return quality.foreign_key_audit({
        "temperature_events": (a.temperature_fact, "station_id", stations, "station_id"),
        "rainfall_events": (a.rainfall_fact, "station_id", stations, "station_id"),
        "carpark_availability": (a.availability_fact, "carpark_id", carparks, "carpark_id"),
    })


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw archive table."""
    return quality.count_rows(Archive(spark, data_dir).raw_tables())


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count of every column of every raw archive table."""
    return quality.count_non_null(Archive(spark, data_dir).raw_tables())


# ---------------------------------------------------------------- loads, files and streams
# These write tables under a fresh folder in the session's shared checkpoint
# folder and return what they wrote, read back.

def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every tick into the warehouse; rows per fact table and day."""
    return loads.history_backfill(spark, data_dir, run_dir(spark, "history_backfill"))


def run_tick(spark: SparkSession, data_dir: str, tick: str = "20240325T030000") -> DataFrame:
    """Load one tick into a warehouse and return its fact reconciliation."""
    return loads.run_tick(spark, data_dir, run_dir(spark, "run_tick"), tick)


def fact_tick_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotent fact load from landed copies; the resulting fact rows."""
    return loads.fact_tick_replace(spark, data_dir, run_dir(spark, "fact_tick_replace"))


def clustered_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The availability fact written by day, sorted by time and car park."""
    root = run_dir(spark, "clustered_fact_write")
    wh = Warehouse(spark, root)
    fact = with_load_date(Archive(spark, data_dir).history).select(
        "date_time", "carpark_id", "lots_available", "region", "batch_ts", "load_date")
    wh.write_days("carpark_availability", fact, sort_by=("date_time", "carpark_id"))
    return wh.read("carpark_availability").select(
        "load_date", "date_time", "carpark_id", "lots_available")


def availability_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged availability landed as CSV per region and tick, read back."""
    root = run_dir(spark, "availability_csv_export")
    a = Archive(spark, data_dir)
    snapshots = a.json_snapshots.unionByName(a.csv.accepted.select("region", "batch_ts"))
    files.write_availability_csv(saved(a.history, "history"), root, snapshots)  # read for the lines and for the headers
    return files.read_availability_csv(spark, root)


def weather_landing_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged weather landed as CSV per feed, region and tick, loaded back."""
    root = run_dir(spark, "weather_landing_roundtrip")
    files.write_weather_csv(Archive(spark, data_dir).weather, root)
    return files.read_weather_csv(spark, root)


def json_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected availability bodies saved as files, scanned with a declared
    schema and flattened."""
    root = run_dir(spark, "json_file_scan")
    a = Archive(spark, data_dir)
    files.write_json_snapshots(responses.selected_availability(a.availability_responses), root)
    return flatten.availability(files.read_json_snapshots(spark, root))


_INGEST_TABLES = ("availability_lines", "availability_responses", "weather_responses")


def tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive's arrivals into a warehouse; rows per table and day."""
    root = run_dir(spark, "tick_ingest")
    q = ingest.start_ingest(spark, ingest.archive_sources(data_dir, _INGEST_TABLES),
                            f"{root}/warehouse", f"{root}/checkpoint")
    q.awaitTermination()
    return loads.loaded_rows(Warehouse(spark, f"{root}/warehouse"))


def incremental_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream availability arrivals, keeping the daily summary current."""
    root = run_dir(spark, "incremental_daily_stats")
    q = ingest.start_ingest(spark, ingest.archive_sources(data_dir, _INGEST_TABLES[:2]),
                            f"{root}/warehouse", f"{root}/checkpoint")
    q.awaitTermination()
    return Warehouse(spark, f"{root}/warehouse").read("daily_carpark_stats")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all arrivals, quarantining failed attempts and rejected files."""
    root = run_dir(spark, "stream_quarantine")
    tables = (*_INGEST_TABLES, "carpark_info_responses")
    q, store = quarantine.start_quarantine(spark, ingest.archive_sources(data_dir, tables),
                                           f"{root}/store", f"{root}/checkpoint")
    q.awaitTermination()
    return store.read()


def rejected_file_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file copy that the loader rejects, with the reason and its first bad line."""
    wh = Warehouse(spark, run_dir(spark, "rejected_file_log"))
    return loads.log_rejected_files(wh, Archive(spark, data_dir).availability_lines)


def insert_rows(spark: SparkSession, data_dir: str, rows: list[tuple] | None = None) -> DataFrame:
    """The temperature fact with hand-entered readings added."""
    wh = Warehouse(spark, run_dir(spark, "insert_rows"))
    entered = rows if rows is not None else [(dt.datetime(2004, 10, 19, 10, 23, 54), "S21", 33.1)]
    return loads.insert_readings(wh, Archive(spark, data_dir).temperature_fact, entered)


def carpark_occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of occupied lots per car park and hour."""
    return series.occupancy_rate(Archive(spark, data_dir).history)


def weather_availability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly free lots next to rainfall per region."""
    a = Archive(spark, data_dir)
    return series.free_lots_and_rainfall(a.history, a.weather)


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that report readings but are never listed, per day."""
    return series.station_gaps(flatten_readings(spark, data_dir), Archive(spark, data_dir).all_feed_stations)


def availability_regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free lots per car park and lot type on every tick, gaps filled with the last known count."""
    shared_dir(spark)  # the series is checkpointed there
    return series.regular_series(Archive(spark, data_dir).history)


def carpark_local_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly free lots of each car park next to the rainfall at its nearest station."""
    a = Archive(spark, data_dir)
    nearest = series.nearest_stations(monthly_dimension_refresh(spark, data_dir), station_dimension_all_feeds(spark, data_dir))
    return series.local_rainfall(a.history, a.weather, nearest)


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free lots of each car park in wet hours against dry hours at the same time of day."""
    return series.rain_effect(carpark_local_rainfall(spark, data_dir))


def carpark_usage_groups(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Car parks grouped by how full they are through the day."""
    shared_dir(spark)  # the profiles are checkpointed there
    return places.usage_groups(carpark_occupancy_rate(spark, data_dir), groups)


def nearest_free_carparks(spark: SparkSession, data_dir: str, lot_type: str = "C", k: int = 3) -> DataFrame:
    """The nearest other car parks with free lots, for a driver who finds one full."""
    shared_dir(spark)  # places are checkpointed there
    history = Archive(spark, data_dir).history.withColumn("load_date", F.to_date("batch_ts"))
    latest = series.latest_of_all(series.latest_of_day(history).drop("load_date"))
    return places.nearest_free(monthly_dimension_refresh(spark, data_dir), latest, lot_type, k)


def latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream availability arrivals, keeping a board of the latest free lots current."""
    root = run_dir(spark, "latest_availability")
    q = ingest.start_ingest(spark, ingest.archive_sources(data_dir, _INGEST_TABLES[:2]),
                            f"{root}/warehouse", f"{root}/checkpoint", board=True)
    q.awaitTermination()
    return Warehouse(spark, f"{root}/warehouse").read("latest_availability")


def tick_completion_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all arrivals and tell of every tick when its feeds were complete, or that it was given up."""
    root = run_dir(spark, "tick_completion_watch")
    sources = ingest.archive_sources(data_dir, _INGEST_TABLES)
    completion.start_watch(spark, sources, root).awaitTermination()
    completion.end_input(spark, root)
    completion.start_watch(spark, sources, root).awaitTermination()
    return completion.reported(spark, root)


def catalog_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog pages of every fetch, landed or not; requests for the missing ones are saved."""
    a = Archive(spark, data_dir)
    pages = responses.catalog_pages(a.carpark_info_responses)
    endpoint = a.feed_catalog.where(F.col("feed") == schemas.CATALOG_FEED).agg(F.min("endpoint")).first()[0]
    fetch.catalog_requests(pages, endpoint).write.parquet(run_dir(spark, "catalog_requests"))
    return pages.drop("page_limit")


def fetch_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request for snapshots and catalog pages, with the tries it took until a usable answer landed."""
    a = Archive(spark, data_dir)
    return complete.archived_fetch(spark, run_dir(spark, "fetch_until_complete"), a.weather_responses, a.availability_responses,
                                   a.carpark_info_responses, a.feed_catalog.select("feed", "endpoint"))


def create_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the model's tables empty and list their columns with the feed that fills them."""
    columns = Warehouse(spark, run_dir(spark, "create_schema")).recreate()
    feeds = Archive(spark, data_dir).feed_catalog.select(
        "feed", F.explode(F.array("staging_table", "target_table")).alias("table_name"))
    return columns.join(feeds.groupBy("table_name").agg(F.min("feed").alias("feed")), "table_name", "left")


def gated_fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches that pass the load's checks; every batch with what was held back."""
    wh = Warehouse(spark, run_dir(spark, "gated_fact_publish"))
    a = Archive(spark, data_dir)
    landed = a.csv.accepted.select("region", "batch_ts").join(a.json_snapshots, ["region", "batch_ts"], "left_anti")
    batches = a.json_snapshots.unionByName(landed).withColumn("table_name", F.lit("carpark_availability"))
    weather = responses.selected_weather(a.weather_responses, schemas.FACT_WEATHER_FEEDS)
    return loads.publish_gated(wh, a.history, a.weather, batches.unionByName(weather.select(
        F.col("page").alias("region"), "batch_ts", F.concat("feed", F.lit("_events")).alias("table_name"))))
