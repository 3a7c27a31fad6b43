"""Entity dimensions: car parks and weather stations.

Dimensions are small (one row per car park or station) but are built from
facts that are not, so every builder first narrows the facts to the ticks
that matter with a semi-join on a one-row or few-row tick table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.calendar import latest_refresh_tick

_CARPARK_ATTRS = ("carpark_location", "carpark_latitude", "carpark_longitude")
_STATION_ATTRS = ("station_location", "station_latitude", "station_longitude")


def carpark_capacity(history: DataFrame) -> DataFrame:
    """Total lots per car park and tick, summed over its lot entries."""
    return history.groupBy("batch_ts", "carpark_id").agg(
        F.sum(F.col("total_lots").cast("long")).alias("total_lots"),
        F.count(F.lit(1)).alias("lot_rows"),
    )


def _one_record_per_carpark(records: DataFrame) -> DataFrame:
    """Per (batch_ts, carpark_id), the record of the largest page_offset,
    then record_id."""
    pick = F.max_by(F.struct(*_CARPARK_ATTRS), F.struct("page_offset", "record_id"))
    return records.groupBy("batch_ts", "carpark_id").agg(pick.alias("_r")).select(
        "batch_ts", "carpark_id", *[F.col(f"_r.{a}").alias(a) for a in _CARPARK_ATTRS])


def _history_at(history: DataFrame, ticks: DataFrame) -> DataFrame:
    return history.join(ticks.select("batch_ts").distinct(), "batch_ts", "left_semi")


def carpark_dimension(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per catalog fetch, one row per car park with the capacity staged at the
    same tick (NULL when none). Car parks without a record are absent."""
    recs = _one_record_per_carpark(records)
    cap = carpark_capacity(_history_at(history, records)).select(
        "batch_ts", "carpark_id", F.col("total_lots").cast("int").alias("total_lots"))
    return recs.join(cap, ["batch_ts", "carpark_id"], "left").select(
        "batch_ts", "carpark_id", *_CARPARK_ATTRS, "total_lots")


def carpark_dimension_per_lot_type(records: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog records left-joined to every staged lot row of the same tick and
    car park: one row per match, so a car park repeats once per lot entry."""
    staged = _history_at(history, records).select("batch_ts", "carpark_id", "total_lots")
    return records.join(staged, ["batch_ts", "carpark_id"], "left").select(
        "batch_ts", "carpark_id", *_CARPARK_ATTRS, "total_lots")


def refresh_carpark_dimension(records: DataFrame, history: DataFrame,
                              refresh: DataFrame) -> DataFrame:
    """The car-park dimension as rebuilt at the refresh tick.

    ``refresh`` is the one-row frame of :func:`latest_refresh_tick`; a
    broadcast of one row is always safe.
    """
    tick = F.broadcast(refresh.select(F.col("refresh_ts").alias("batch_ts")))
    recs = records.join(tick, "batch_ts", "left_semi")
    return carpark_dimension(recs, history).drop("batch_ts")


def _stations_at_refresh(stations: DataFrame) -> DataFrame:
    tick = F.broadcast(latest_refresh_tick(stations).select(F.col("refresh_ts").alias("batch_ts")))
    return stations.join(tick, "batch_ts", "left_semi")


def station_dimension(stations: DataFrame) -> DataFrame:
    """Stations listed at the latest refresh tick, one row per id; when rows
    of one id differ, the highest region wins."""
    pick = F.max_by(F.struct(*_STATION_ATTRS),
                    F.struct("region", *_STATION_ATTRS))
    return _stations_at_refresh(stations).groupBy("station_id").agg(pick.alias("_s")).select(
        "station_id", *[F.col(f"_s.{a}").alias(a) for a in _STATION_ATTRS])


def station_dimension_all_feeds(stations: DataFrame) -> DataFrame:
    """As :func:`station_dimension` over the metadata of every weather feed;
    the alphabetically first feed, then the lowest region, wins."""
    pick = F.min_by(F.struct(*_STATION_ATTRS),
                    F.struct("feed", "region", *_STATION_ATTRS))
    return _stations_at_refresh(stations).groupBy("station_id").agg(pick.alias("_s")).select(
        "station_id", *[F.col(f"_s.{a}").alias(a) for a in _STATION_ATTRS])


def dimension_upsert(dimension_by_fetch: DataFrame, key: str = "carpark_id") -> DataFrame:
    """Append-mode dimension load over successive fetches: each key keeps the
    row of the earliest fetch that had it; loaded_from is that fetch."""
    attrs = [c for c in dimension_by_fetch.columns if c not in ("batch_ts", key)]
    pick = F.min_by(F.struct("batch_ts", *attrs), F.col("batch_ts"))
    return dimension_by_fetch.groupBy(key).agg(pick.alias("_r")).select(
        key, *[F.col(f"_r.{a}").alias(a) for a in attrs],
        F.col("_r.batch_ts").alias("loaded_from"))


def catalog_changes(dimension_by_fetch: DataFrame, key: str = "carpark_id",
                    attrs=_CARPARK_ATTRS) -> DataFrame:
    """Keys added, removed or changed between consecutive fetches.

    Each row of a fetch is paired with the same key in the next fetch by a
    full outer join on (next fetch, key): one pass over both fetches, no
    pairing of unrelated rows.
    """
    # One row per catalog fetch (a few a month), so ordering them globally in
    # one task is cheap; the car-park rows themselves are never ordered.
    fetches = dimension_by_fetch.select("batch_ts").distinct()
    order = Window.orderBy("batch_ts")
    pairs = fetches.select(
        "batch_ts", F.lead("batch_ts").over(order).alias("next_ts"),
        F.lag("batch_ts").over(order).alias("prev_ts"))
    earlier = dimension_by_fetch.join(pairs.where(F.col("next_ts").isNotNull()), "batch_ts") \
        .select(F.col("next_ts").alias("_e_ts"), F.col(key).alias("_e_k"),
                *[F.col(a).alias(f"_e_{a}") for a in attrs], F.lit(True).alias("_in_e"))
    later = dimension_by_fetch.join(pairs.where(F.col("prev_ts").isNotNull()), "batch_ts") \
        .select(F.col("batch_ts").alias("_l_ts"), F.col(key).alias("_l_k"),
                *[F.col(a).alias(f"_l_{a}") for a in attrs], F.lit(True).alias("_in_l"))
    on = (earlier["_e_ts"] == later["_l_ts"]) & earlier["_e_k"].eqNullSafe(later["_l_k"])
    both = earlier.join(later, on, "full")
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(f"_e_{a}").eqNullSafe(F.col(f"_l_{a}"))
    change = (
        F.when(F.col("_in_e").isNull(), F.lit("added"))
        .when(F.col("_in_l").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select(F.coalesce("_l_ts", "_e_ts").alias("batch_ts"),
                       F.when(F.col("_in_l"), F.col("_l_k")).otherwise(F.col("_e_k")).alias(key),
                       change.alias("change")).where(F.col("change").isNotNull())
