"""The warehouse: Parquet tables under one root folder, and how they are written.

Facts and staged tables are partitioned by ``load_date`` (the date of the
tick) and written with dynamic partition overwrite, so a load replaces only
the days it touches and a replay rewrites the same partitions with the same
rows. Within a day, a load that covers only some ticks keeps the other ticks'
rows: the day is rebuilt from its kept rows plus the new ones, materialised
with ``checkpoint()`` in the shared checkpoint folder (never a local folder)
before it overwrites the partition it was read from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline import schemas

# Tables with their partition column; dimensions and the summary are unpartitioned.
PARTITIONED = {
    "staging_carpark_availability": "load_date",
    "staging_weather": "load_date",
    "carpark_availability": "load_date",
    "temperature_events": "load_date",
    "rainfall_events": "load_date",
    "time": "load_date",
    "times_by_load": "load_date",
    "daily_carpark_partials": "load_date",
    "daily_sketches": "load_date",
    "latest_by_day": "load_date",
}
_TRACE = ", region INT, batch_ts TIMESTAMP_NTZ, load_date DATE"
SCHEMAS = {
    "staging_carpark_availability": schemas.STAGED_AVAILABILITY + ", source STRING, load_date DATE",
    "staging_weather": schemas.STAGED_WEATHER + ", load_date DATE",
    "carpark_availability": schemas.AVAILABILITY_FACT + _TRACE,
    "temperature_events": schemas.TEMPERATURE_FACT + _TRACE,
    "rainfall_events": schemas.RAINFALL_FACT + _TRACE,
    "time": schemas.TIME_DIMENSION + ", load_date DATE",
    "times_by_load": "date_time TIMESTAMP_NTZ, load_date DATE",
    "daily_carpark_partials": "month INT, day INT, carpark_id STRING, max_v INT, min_v INT,"
                              " sum_v BIGINT, count_v BIGINT, load_date DATE",
    "daily_carpark_stats": schemas.DAILY_STATS,
    "latest_by_day": schemas.LATEST_AVAILABILITY + ", load_date DATE",
    "latest_availability": schemas.LATEST_AVAILABILITY,
    "daily_sketches": "carpark_id STRING, free_lots BINARY, ids BINARY, load_date DATE",
    "carpark": schemas.CARPARK_DIMENSION,
    "weather_stations": schemas.STATION_DIMENSION,
    "load_checks": schemas.CHECK_REPORT,
    "rejected_files": schemas.REJECTED_FILE,
}
FACT_KEYS = {
    "carpark_availability": "carpark_id",
    "temperature_events": "station_id",
    "rainfall_events": "station_id",
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self, table: str) -> DataFrame:
        """A table with its declared schema; an empty folder reads as no rows."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> int:
        """Replace an unpartitioned table (a dimension or the summary); returns the rows written."""
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(table))
        return seen.get["rows"]

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to an unpartitioned table."""
        df.write.mode("append").parquet(self.path(table))

    def write_days(self, table: str, df: DataFrame, sort_by: tuple[str, ...] = (),
                   days: Iterable[dt.date] = ()) -> int:
        """Overwrite the load_date partitions present in ``df``, and empty those
        of ``days`` for which it has no rows. Returns the number of rows, counted as they are written.

        The rebalance hint lets adaptive execution split a large day into
        several write tasks and merge small ones, so file sizes follow the
        advisory partition size instead of the size of a day.
        """
        part = PARTITIONED[table]
        out = df.hint("rebalance", part)
        if sort_by:
            out = out.sortWithinPartitions(part, *sort_by)
        seen = Observation()
        (out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path(table)))
        if days := set(days):
            stored = self.read(table).where(F.col(part).isin(*days)).select(part)
            kept = df.where(F.col(part).isin(*days)).select(part)
            for row in stored.distinct().join(kept.distinct(), part, "left_anti").collect():
                empty = self.spark.createDataFrame([], SCHEMAS[table]).drop(part)
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part}={row[0]}")
        return seen.get["rows"]

    def create_schema(self, database: str | None = None) -> list[str]:
        """Create every declared table that does not exist yet (an empty
        Parquet table with its schema) and register all of them in the
        session catalog. Existing tables and their data are left alone."""
        created = []
        for table, ddl in SCHEMAS.items():
            if not self.exists(table):
                empty_rows = self.spark.createDataFrame([], ddl)
                if table in PARTITIONED:
                    empty_rows.write.partitionBy(PARTITIONED[table]).parquet(self.path(table))
                else:
                    empty_rows.write.parquet(self.path(table))
                created.append(table)
            name = f"{database}.{table}" if database else table
            if not self.spark.catalog.tableExists(name):
                self.spark.catalog.createTable(name, path=self.path(table), source="parquet",
                                               schema=self.read(table).schema)
        return created

    def recreate(self) -> DataFrame:
        """Replace the model's declared tables by empty ones. Returns their
        columns: ``table_name, position, column_name, data_type``."""
        columns = []
        for table, ddl in schemas.DECLARED.items():
            part = PARTITIONED.get(table)
            w = self.spark.createDataFrame([], SCHEMAS.get(table, ddl)).write.mode("overwrite").option(
                "partitionOverwriteMode", "static")
            (w.partitionBy(part) if part else w).parquet(self.path(table))
            declared = self.spark.createDataFrame([], ddl).dtypes
            columns += [(table, k, name, kind) for k, (name, kind) in enumerate(declared, 1)]
        return self.spark.createDataFrame(columns, "table_name STRING, position INT, column_name STRING, data_type STRING")

    def insert_rows(self, table: str, rows: list[tuple]) -> None:
        """Append literal rows, given in the table's column order."""
        part = PARTITIONED.get(table)
        df = self.spark.createDataFrame(rows, SCHEMAS[table])
        w = df.write.mode("append")
        (w.partitionBy(part) if part else w).parquet(self.path(table))
        self.refresh_catalog(table)

    def refresh_catalog(self, table: str, database: str | None = None) -> None:
        """Make a catalog-registered table see files written since it was read."""
        name = f"{database}.{table}" if database else table
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    def replace(self, table: str, rows: DataFrame, keys: DataFrame, days: list[dt.date],
                sort_by: tuple[str, ...] = ()) -> None:
        """Replace what the table holds for ``keys`` (a frame of batch_ts, or of
        region and batch_ts, that lie on ``days``) with ``rows``.

        Everything else of those days is kept; other days are not read.
        """
        if not self.exists(table):  # no day can be left over to be emptied
            self.write_days(table, rows, sort_by)
            return
        old = self.read(table).where(F.col("load_date").isin(*days))
        kept = old.join(keys.distinct(), keys.columns, "left_anti")
        rows = kept.unionByName(rows.select(*kept.columns)).checkpoint(eager=True)
        self.write_days(table, rows, sort_by, days)


def with_load_date(df: DataFrame, column: str = "batch_ts") -> DataFrame:
    return df.withColumn("load_date", F.to_date(F.col(column)))


def fact_rows(staged_availability: DataFrame, staged_weather: DataFrame) -> dict[str, DataFrame]:
    """The three fact tables as stored: their own columns plus region,
    batch_ts and load_date, which keep every row traceable to its snapshot."""
    avail = staged_availability.select(
        "date_time", "carpark_id", "lots_available", "region", "batch_ts", "load_date")
    out = {"carpark_availability": avail}
    for feed, table in (("temperature", "temperature_events"), ("rainfall", "rainfall_events")):
        out[table] = staged_weather.where(F.col("feed") == feed).select(
            "date_time", "station_id", F.col("value").alias(feed), "region", "batch_ts",
            "load_date")
    return out
