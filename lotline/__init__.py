"""Warehouse jobs for car-park availability and weather snapshots on Spark.

Raw fetch attempts and landed CSV lines go in; staged tables, facts,
dimensions, daily summaries and data-quality reports come out, with the
same transforms serving batch backfills and Structured Streaming ingest.
"""

__version__ = "0.1.0"
