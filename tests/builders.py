"""Small hand-built archives for tests. All names, places and values here
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

RAW_DDL = {
    "availability_lines": "line_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ,"
                          " line_no INT, line STRING",
    "availability_responses": "response_id BIGINT, batch_ts TIMESTAMP_NTZ, page INT,"
                              " fetched_at TIMESTAMP_NTZ, status INT, body STRING",
    "weather_responses": "response_id BIGINT, feed STRING, batch_ts TIMESTAMP_NTZ, page INT,"
                         " fetched_at TIMESTAMP_NTZ, status INT, body STRING",
    "carpark_info_responses": "response_id BIGINT, batch_ts TIMESTAMP_NTZ, page_offset INT,"
                              " fetched_at TIMESTAMP_NTZ, status INT, body STRING",
    "feed_catalog": "feed STRING, endpoint STRING, staging_table STRING, target_table STRING,"
                    " measure STRING, unit STRING",
}


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def weather_body(ts: str, readings, stations=()) -> str:
    return json.dumps({
        "metadata": {"stations": [
            {"id": sid, "device_id": sid, "name": name,
             "location": {"latitude": lat, "longitude": lon}}
            for sid, name, lat, lon in stations]},
        "items": [{"timestamp": ts, "readings": [
            {"station_id": sid, "value": v} for sid, v in readings]}],
    })


def availability_body(ts: str, carparks) -> str:
    return json.dumps({"items": [{"timestamp": ts, "carpark_data": [
        {"carpark_number": cp, "update_datetime": ts[:19],
         "carpark_info": [{"total_lots": tl, "lot_type": lt, "lots_available": la}
                          for lt, la, tl in lots]}
        for cp, lots in carparks]}]})


def catalog_body(records, offset=0) -> str:
    return json.dumps({"success": True, "result": {
        "resource_id": "r", "limit": 100, "offset": offset, "total": len(records),
        "records": [{"_id": i, "car_park_no": cp, "address": addr, "x_coord": x, "y_coord": y,
                     "car_park_type": "T", "type_of_parking_system": "P",
                     "car_park_decks": "1", "gantry_height": "2"}
                    for i, cp, addr, x, y in records]}})


def lines_rows(file_name: str, landed_at: str, lines, first_id: int):
    return [(first_id + i, file_name, t(landed_at), i + 1, text) for i, text in enumerate(lines)]


def write_archive(spark: SparkSession, folder: str, tables: dict) -> str:
    """Write the given raw tables (name -> rows) as <folder>/<name>.parquet;
    missing tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, ddl in RAW_DDL.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
