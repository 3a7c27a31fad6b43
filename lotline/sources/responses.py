"""Fetch attempts: parse, label and select one response per snapshot.

A snapshot is one (feed, page, batch_ts): the page is the region of a feed, or
the offset of a catalog page. The archive may hold several attempts of it:
failed ones, truncated ones and repeated good ones. Each attempt is parsed
with ``from_json``, which gives nothing for broken JSON but stops at the end of the
first document. That nothing follows it is tested by counting documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline import schemas
from lotline.functions.text import strict_int
from lotline.sources import raw

OK, EMPTY, MALFORMED, HTTP_ERROR = "ok", "empty", "malformed", "http_error"
USABLE = (OK, EMPTY)
SNAPSHOT_KEYS = ("feed", "page", "batch_ts")


@dataclass(frozen=True)
class PayloadKind:
    """A feed's payload schema and the path of its top-level array."""

    schema: str
    array_path: str

    def array(self, payload: Column) -> Column:
        out = payload
        for part in self.array_path.split("."):
            out = out.getField(part)
        return out


WEATHER = PayloadKind(schemas.WEATHER_PAYLOAD, "items")
AVAILABILITY = PayloadKind(schemas.AVAILABILITY_PAYLOAD, "items")
CATALOG = PayloadKind(schemas.CATALOG_PAYLOAD, "result.records")

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": schemas.CORRUPT}


def label(attempts: DataFrame, kind: PayloadKind) -> DataFrame:
    """Add ``payload`` (the parsed body) and ``outcome`` to each attempt.

    outcome is http_error for a status other than 200; malformed for a NULL
    body, text that is not complete JSON, or a missing top-level array; empty
    when that array has no elements; ok otherwise.
    """
    payload = F.from_json(F.col("body"), kind.schema, _PARSE_OPTIONS)
    # With a mark behind it, a body is one whole document if the list has just two elements.
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit(',"end"]'))) == 2
    labelled = attempts.withColumn("payload", payload).withColumn("_alone", F.coalesce(alone, F.lit(False)))
    p = F.col("payload")
    arr = kind.array(p)
    outcome = (
        F.when(F.col("status") != 200, F.lit(HTTP_ERROR))
        .when(
            F.col("body").isNull() | p.isNull() | ~F.col("_alone") | arr.isNull(),
            F.lit(MALFORMED),
        )
        .when(F.size(arr) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    return labelled.withColumn("outcome", outcome).drop("_alone")


def passed(outcome: Column, feed: Column) -> Column:
    """ok always passes; empty passes only for availability, whose empty
    snapshot is a legitimate answer."""
    return (outcome == OK) | ((outcome == EMPTY) & (feed == schemas.AVAILABILITY_FEED))


def payload_checks(weather: DataFrame, availability: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per fetch attempt of the three response tables with its outcome."""
    parts = [
        label(raw.responses(weather=weather), WEATHER),
        label(raw.responses(availability=availability), AVAILABILITY),
        label(raw.responses(catalog=catalog), CATALOG),
    ]
    cols = ["table_name", "response_id", "feed", "batch_ts", "outcome"]
    out = parts[0].select(*cols).unionByName(parts[1].select(*cols)).unionByName(
        parts[2].select(*cols))
    return out.select(*cols, passed(F.col("outcome"), F.col("feed")).alias("passed"))


def latest_usable(labelled: DataFrame, keys=SNAPSHOT_KEYS) -> DataFrame:
    """The attempt each snapshot uses: ok or empty, latest fetched_at, then the
    larger response_id. Snapshots with no usable attempt give no row.

    Usable attempts are ranked first inside the window and unusable ones are
    dropped after it: a filter on the outcome placed before the window would
    be pushed below the parse and parse every body once more. The window
    sorts only the few attempts of one snapshot.
    """
    usable = F.col("outcome").isin(*USABLE)
    w = Window.partitionBy(*keys).orderBy(
        usable.desc(), F.col("fetched_at").desc(), F.col("response_id").desc())
    return (
        labelled.withColumn("_rank", F.row_number().over(w))
        .where((F.col("_rank") == 1) & usable)
        .drop("_rank")
    )


def snapshot_selection(weather: DataFrame, availability: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per snapshot: attempts, the selected response_id and its state."""
    parts = [
        label(raw.responses(weather=weather), WEATHER),
        label(raw.responses(availability=availability), AVAILABILITY),
        label(raw.responses(catalog=catalog), CATALOG),
    ]
    cols = [*SNAPSHOT_KEYS, "fetched_at", "response_id", "outcome"]
    attempts = parts[0].select(*cols).unionByName(parts[1].select(*cols)).unionByName(
        parts[2].select(*cols))
    order = F.when(F.col("outcome").isin(*USABLE), F.struct("fetched_at", "response_id"))
    chosen = F.max_by(F.struct("response_id", "outcome"), order)
    return (
        attempts.groupBy(*SNAPSHOT_KEYS)
        .agg(F.count(F.lit(1)).alias("attempts"), chosen.alias("_chosen"))
        .select(
            "feed", "page", "batch_ts", "attempts",
            F.col("_chosen.response_id").alias("selected_id"),
            F.coalesce(F.col("_chosen.outcome"), F.lit("failed")).alias("state"),
        )
    )


def called_pages(page: str, payload: str) -> Column:
    """(page, limit) of every page of the catalog that a parsed answer belongs to: it tells its
    offset, the page size and the number of records. Empty if one of them is missing."""
    result = F.col(payload)["result"]
    offset, limit, total = [strict_int(result[c]).cast("long") for c in ("offset", "limit", "total")]
    starts = F.when((limit >= 1) & (total >= 1) & offset.isNotNull(), F.sequence(F.lit(0).cast("long"), total - 1, limit))
    return F.transform(F.coalesce(starts, F.array().cast("array<bigint>")),
                       lambda d: F.struct((F.col(page).cast("long") - offset + d).alias("page"), limit.alias("limit")))


def catalog_pages(catalog: DataFrame) -> DataFrame:
    """``batch_ts, page_offset, attempts, landed, records, page_limit`` of every catalog
    page that was asked for or that a selected response of the same fetch calls for.

    A response tells its offset, the page size and the total number of records,
    and so where all pages of its catalog start. ``records`` counts those of
    the page's selected response; ``page_limit`` is the page size to ask for.
    """
    page, none = F.col("page").cast("long"), F.lit(None).cast("long")

    def row(at, records, size):
        return F.struct(at.alias("page_offset"), records.alias("records"), size.alias("page_limit"))

    called = F.transform(called_pages("page", "payload"), lambda p: row(p["page"], none, p["limit"]))
    result = F.col("payload.result")
    own = F.array(row(page, F.size(result["records"]).cast("long"), none))
    told = selected_catalog(catalog).select("batch_ts", F.inline(F.concat(own, called))).withColumn("attempts", F.lit(0))
    asked = catalog.select("batch_ts", F.col("page_offset").cast("long").alias("page_offset"),
                           none.alias("records"), none.alias("page_limit"), F.lit(1).alias("attempts"))
    return (asked.unionByName(told).groupBy("batch_ts", "page_offset")
            .agg(F.sum("attempts").alias("attempts"), F.max("records").alias("records"), F.max("page_limit").alias("page_limit"))
            .select("batch_ts", F.col("page_offset").cast("int").alias("page_offset"), "attempts",
                    F.col("records").isNotNull().alias("landed"), "records", "page_limit"))


def selected_weather(weather: DataFrame, feeds=schemas.WEATHER_FEEDS) -> DataFrame:
    """Selected weather responses of the given feeds, parsed."""
    attempts = raw.responses(weather=weather.where(F.col("feed").isin(*feeds)))
    return latest_usable(label(attempts, WEATHER))


def selected_availability(availability: DataFrame) -> DataFrame:
    """Selected availability responses, parsed. Their bodies are few but long, so they are
    dealt out by snapshot before the parse: a single file would be parsed by one task."""
    dealt = availability.repartition("page", "batch_ts")
    return latest_usable(label(raw.responses(availability=dealt), AVAILABILITY))


def selected_catalog(catalog: DataFrame) -> DataFrame:
    return latest_usable(label(raw.responses(catalog=catalog), CATALOG))
