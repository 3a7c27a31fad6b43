"""Results that several later steps read, kept as tables in the shared folder."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import lotline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.session import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package along with the session's tasks, which run its Python
    functions, so that executors need no installed copy."""
    sc = spark.sparkContext
    if sc.applicationId not in shipped:
        shipped.add(sc.applicationId)
        folder = Path(lotline.__file__).parent
        sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{folder.name}", "zip", folder.parent, folder.name))


def saved(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written once as Parquet under the session's shared folder and read
    back: later steps neither compute it again nor depend on an executor."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are planned and run inside leave no shuffle files behind.

    For results that are stored or taken in full, so that no later step reads the shuffles.
    """
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Queries that run inside hand ``rows`` rows at a time to Python functions,
    so that long texts fill less memory on both sides."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, written once, with a number ``_row`` for each row, which tells
    rows apart whose ids are missing or shared."""
    return saved(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def set_aside(df: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """``df`` with all columns but ``used`` renamed, so that none clashes with a
    working column, and its column names now. Select these and rename them to
    ``df.columns`` in the end."""
    names = [c if c in used else f"_kept{k}" for k, c in enumerate(df.columns)]
    return df.toDF(*names), names
