"""Schemas of the feed payloads and of the warehouse tables.

Schemas are DDL strings, usable before a session exists. Payload leaves
are declared as strings: the feeds send counts and coordinates
sometimes as JSON numbers and sometimes as quoted numbers, and a string field
accepts both. Typed values are read from them with the helpers in
``lotline.functions.text``.
"""

from __future__ import annotations

CORRUPT = "_corrupt_record"

# The five weather metrics the feed serves, and the two that have fact tables.
WEATHER_FEEDS = ("temperature", "rainfall", "humidity", "wind_direction", "wind_speed")
FACT_WEATHER_FEEDS = ("temperature", "rainfall")
AVAILABILITY_FEED = "carpark_availability"
CATALOG_FEED = "carpark_info"

WEATHER_PAYLOAD = (
    "metadata STRUCT<stations: ARRAY<STRUCT<id: STRING, device_id: STRING, name: STRING,"
    " location: STRUCT<latitude: STRING, longitude: STRING>>>,"
    " reading_type: STRING, reading_unit: STRING>,"
    " items ARRAY<STRUCT<timestamp: STRING,"
    " readings: ARRAY<STRUCT<station_id: STRING, value: STRING>>>>,"
    f" {CORRUPT} STRING"
)

AVAILABILITY_PAYLOAD = (
    "items ARRAY<STRUCT<timestamp: STRING, carpark_data: ARRAY<STRUCT<"
    "carpark_number: STRING, update_datetime: STRING,"
    " carpark_info: ARRAY<STRUCT<total_lots: STRING, lot_type: STRING,"
    " lots_available: STRING>>>>>>,"
    f" {CORRUPT} STRING"
)

CATALOG_PAYLOAD = (
    "success STRING, result STRUCT<resource_id: STRING, limit: STRING, offset: STRING,"
    " total: STRING, records: ARRAY<STRUCT<_id: STRING, car_park_no: STRING,"
    " address: STRING, x_coord: STRING, y_coord: STRING, car_park_type: STRING,"
    " type_of_parking_system: STRING, car_park_decks: STRING, gantry_height: STRING>>>,"
    f" {CORRUPT} STRING"
)

# Staged availability, as loaded from either source.
STAGED_AVAILABILITY = (
    "region INT, batch_ts TIMESTAMP_NTZ, date_time TIMESTAMP_NTZ, carpark_id STRING,"
    " lot_type STRING, lots_available INT, total_lots INT"
)

STAGED_WEATHER = (
    "feed STRING, region INT, batch_ts TIMESTAMP_NTZ, date_time TIMESTAMP_NTZ,"
    " station_id STRING, value DOUBLE"
)

AVAILABILITY_FACT = (
    "date_time TIMESTAMP_NTZ, carpark_id STRING, lots_available INT"
)
TEMPERATURE_FACT = (
    "date_time TIMESTAMP_NTZ, station_id STRING, temperature DOUBLE"
)
RAINFALL_FACT = (
    "date_time TIMESTAMP_NTZ, station_id STRING, rainfall DOUBLE"
)
TIME_DIMENSION = (
    "date_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT"
)
CARPARK_DIMENSION = (
    "carpark_id STRING, carpark_location STRING, carpark_latitude DOUBLE,"
    " carpark_longitude DOUBLE, total_lots INT"
)
STATION_DIMENSION = (
    "station_id STRING, station_location STRING, station_latitude DOUBLE,"
    " station_longitude DOUBLE"
)
DAILY_STATS = (
    "month INT, day INT, carpark_id STRING, max_lots_available INT,"
    " min_lots_available INT, average_lots_available BIGINT"
)
# The model's tables, as users declare them; stored tables may have more columns.
DECLARED = {
    "staging_temperature": TEMPERATURE_FACT,
    "temperature_events": TEMPERATURE_FACT,
    "staging_rainfall": RAINFALL_FACT,
    "rainfall_events": RAINFALL_FACT,
    "staging_carpark_availability": "date_time TIMESTAMP_NTZ, carpark_id STRING, lot_type STRING,"
                                    " lots_available INT, total_lots INT",
    "carpark_availability": AVAILABILITY_FACT,
    "staging_weather_station_info": STATION_DIMENSION,
    "weather_stations": STATION_DIMENSION,
    "staging_carpark_info": "carpark_id STRING, carpark_location STRING, carpark_latitude DOUBLE,"
                            " carpark_longitude DOUBLE",
    "carpark": CARPARK_DIMENSION,
    "time": TIME_DIMENSION,
}
LATEST_AVAILABILITY = (
    "region INT, carpark_id STRING, lot_type STRING, as_of TIMESTAMP_NTZ, lots_available BIGINT, total_lots BIGINT"
)
CHECK_REPORT = (
    "check STRING, table_name STRING, batch_ts TIMESTAMP_NTZ, expected BIGINT,"
    " actual BIGINT, passed BOOLEAN"
)

# Column order of the landed availability files and of a positional load.
LANDED_HEADER = ("timestamp", "carpark_number", "lot_type", "lots_available", "total_lots")
LANDED_COLUMNS = ("date_time", "carpark_id", "lot_type", "lots_available", "total_lots")

REJECTED_FILE = ("file_name STRING, landed_at TIMESTAMP_NTZ, region INT, batch_ts TIMESTAMP_NTZ, reason STRING,"
                 " line_no INT, line STRING, bad_lines BIGINT")
