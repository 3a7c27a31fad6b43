"""Flatten selected feed payloads into staged rows.

Every array is unnested with ``explode``/``inline`` (never the ``_outer``
forms), so an empty array yields no row, as the feeds' own flatteners do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import loose_number, strict_int
from lotline.functions.timefmt import wall_clock


def readings(selected_weather: DataFrame) -> DataFrame:
    """items[].readings[] to one row per station reading, at the payload's
    own reading time (wall clock, offset dropped)."""
    items = selected_weather.select(
        "feed", F.col("page").alias("region"), "batch_ts",
        F.explode("payload.items").alias("item"),
    )
    flat = items.select(
        "feed", "region", "batch_ts",
        wall_clock(F.col("item.timestamp")).alias("date_time"),
        F.explode("item.readings").alias("r"),
    )
    return flat.select(
        "feed", "region", "batch_ts", "date_time",
        F.col("r.station_id").alias("station_id"),
        loose_number(F.col("r.value")).alias("value"),
    )


def availability(selected: DataFrame, time_from: str = "tick") -> DataFrame:
    """items[].carpark_data[].carpark_info[] to one row per lot entry.

    ``time_from="tick"`` stamps rows with the snapshot's tick, which is how the
    warehouse loads them; ``"payload"`` keeps the item's own timestamp.
    """
    if time_from not in ("tick", "payload"):
        raise ValueError(f"time_from must be 'tick' or 'payload', not {time_from!r}")
    items = selected.select(
        F.col("page").alias("region"), "batch_ts", F.explode("payload.items").alias("item"),
    )
    stamp = F.col("batch_ts") if time_from == "tick" else wall_clock(F.col("item.timestamp"))
    carparks = items.select(
        "region", "batch_ts", stamp.alias("date_time"),
        F.explode("item.carpark_data").alias("cp"),
    )
    lots = carparks.select(
        "region", "batch_ts", "date_time",
        F.col("cp.carpark_number").alias("carpark_id"),
        F.explode("cp.carpark_info").alias("lot"),
    )
    return lots.select(
        "region", "batch_ts", "date_time", "carpark_id",
        F.col("lot.lot_type").alias("lot_type"),
        strict_int(F.col("lot.lots_available")).alias("lots_available"),
        strict_int(F.col("lot.total_lots")).alias("total_lots"),
    )


def stations(selected_weather: DataFrame) -> DataFrame:
    """metadata.stations[] to one row per listed station, named station_*."""
    listed = selected_weather.select(
        "feed", F.col("page").alias("region"), "batch_ts",
        F.explode("payload.metadata.stations").alias("s"),
    )
    return listed.select(
        "feed", "region", "batch_ts",
        F.col("s.id").alias("station_id"),
        F.col("s.name").alias("station_location"),
        loose_number(F.col("s.location.latitude")).alias("station_latitude"),
        loose_number(F.col("s.location.longitude")).alias("station_longitude"),
    )


def carpark_records(selected_catalog: DataFrame) -> DataFrame:
    """result.records[] to id, location and coordinates.

    y_coord and x_coord become latitude and longitude with no conversion:
    they are projected metres, kept as the catalog sends them.
    """
    recs = selected_catalog.select(
        "batch_ts", F.col("page").alias("page_offset"),
        F.explode("payload.result.records").alias("r"),
    )
    return recs.select(
        "batch_ts", "page_offset",
        F.when(F.col("r._id").rlike(r"^[+-]?[0-9]+$"), F.col("r._id").try_cast("bigint"))
        .alias("record_id"),
        F.col("r.car_park_no").alias("carpark_id"),
        F.col("r.address").alias("carpark_location"),
        loose_number(F.col("r.y_coord")).alias("carpark_latitude"),
        loose_number(F.col("r.x_coord")).alias("carpark_longitude"),
    )
