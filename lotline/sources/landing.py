"""Landed availability CSV files, stored one row per line.

A file copy is the lines sharing (file_name, landed_at); a file may land more
than once, and only its latest copy counts for staging. A copy is accepted or
rejected as a whole: a single unparseable data line rejects the file, which is
then quarantined with the reason and the first bad line.

The per-copy verdict is an aggregate (partial aggregation runs before the
shuffle), joined back to the parsed lines on the copy key. The verdict table
has one row per copy. A load that keeps it as a table lets Spark know its size
before the join: while it is small it goes to every task and no line is
shuffled; else the join is a sort-merge with skew splitting. No step gathers a
file's lines into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import (
    csv_split, csv_value, csv_well_formed, drop_trailing_cr, is_bad_int,
)
from lotline.functions.timefmt import parse_tick, strict_landed_time
from lotline.llm.tables import saved
from lotline.schemas import LANDED_HEADER

LANDED_NAME = r"^zone(\d{2})/carpark_(\d{8}T\d{6})\.csv$"
COPY_KEY = ("file_name", "landed_at")
CANONICAL_HEADER = ",".join(LANDED_HEADER)

# Most lines: five unquoted fields, a time that exists in every month, and counts that fit an
# int. Such a line is good when bound by position; only others are parsed to judge them.
PLAIN_LINE = (r'^[1-9]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d'
              r',[^,"]*+,[^,"]*+,\d{0,9},\d{0,9}\z')

# Why a copy is rejected, in the order a bad line is tested.
WRONG_FIELD_COUNT = "wrong field count"
BAD_DATE_TIME = "bad date_time"
BAD_COUNT = "bad count"
BAD_HEADER = "bad header"


def name_region(file_name: Column) -> Column:
    """Two-digit region of a landed file's name; NULL for other names."""
    return F.regexp_extract(file_name, LANDED_NAME, 1).try_cast("int")


def name_tick(file_name: Column) -> Column:
    """Tick in a landed file's name; NULL for other names."""
    return parse_tick(F.regexp_extract(file_name, LANDED_NAME, 2))


def lines_at(lines: DataFrame, ticks: DataFrame) -> DataFrame:
    """The lines of all files of the given ticks (``ticks``: batch_ts).

    Each file's tick is read from its name once, not once per line: as it depends
    on the count, Spark can't test it before the grouping. The list of the files
    goes to every task, so that no line is shuffled.
    """
    names = lines.groupBy("file_name").agg(F.count("*").alias("n")).select(
        "file_name", F.when(F.col("n") > 0, name_tick(F.col("file_name"))).alias("batch_ts"))
    return lines.join(F.broadcast(names.join(ticks, "batch_ts", "left_semi")), "file_name", "left_semi")


def _text(lines: DataFrame) -> DataFrame:
    return lines.select(*COPY_KEY, "line_no", drop_trailing_cr(F.col("line")).alias("text"))


def file_copies(lines: DataFrame) -> DataFrame:
    """One row per copy: region and tick from the name, header text, number of
    data lines and whether it is the latest copy of its file."""
    t = _text(lines)
    copies = t.groupBy(*COPY_KEY).agg(
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "")).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
    )
    latest = Window.partitionBy("file_name")
    return copies.select(
        "file_name", "landed_at",
        name_region(F.col("file_name")).alias("region"),
        name_tick(F.col("file_name")).alias("batch_ts"),
        "data_lines", "header",
        (F.col("landed_at") == F.max("landed_at").over(latest)).alias("is_latest"),
    )


def header_audit(lines: DataFrame) -> DataFrame:
    """Copies whose first line is not the staging column order.

    same_names tells whether it lists the same five names in another order,
    which a by-name load can still bind but a positional load misreads.
    """
    copies = _text(lines).groupBy(*COPY_KEY).agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"))
    return copies.where(
        F.col("header").isNull() | (F.col("header") != CANONICAL_HEADER)
    ).select(
        "file_name", "landed_at", "header",
        F.coalesce(_is_permuted_header(F.col("header")), F.lit(False)).alias("same_names"),
    )


def _header_values(header: Column) -> Column:
    return F.transform(csv_split(header), csv_value)


def _is_permuted_header(header: Column) -> Column:
    raw = csv_split(header)
    names = F.transform(raw, csv_value)
    canonical = F.array_sort(F.array(*[F.lit(n) for n in LANDED_HEADER]))
    return csv_well_formed(header, raw) & (F.array_sort(names) == canonical)


@dataclass
class LandedLoad:
    """Result of loading landed files: staged rows and rejected copies."""

    rows: DataFrame
    rejected: DataFrame
    accepted: DataFrame
    parsed: DataFrame

    def rows_of(self, copies: DataFrame) -> DataFrame:
        """The rows of some accepted copies only (distinct rows of ``accepted``),
        without judging all copies again."""
        return _rows_of(self.parsed, copies)


def _rows_of(parsed: DataFrame, copies: DataFrame) -> DataFrame:
    """Staged rows of the given copies, whose region and tick are read once per
    copy. Values are typed before the join, so that it moves no text of a line.
    As no line of an accepted copy is bad, a cast reads them without more tests."""
    values = parsed.where(F.col("_data")).select(
        *COPY_KEY, "line_no", F.col("_time").try_cast("timestamp_ntz").alias("date_time"), "carpark_id", "lot_type",
        F.col("_lots_available").try_cast("int").alias("lots_available"),
        F.col("_total_lots").try_cast("int").alias("total_lots"))
    return values.join(copies, list(COPY_KEY)).select(
        "region", "batch_ts", "date_time", "carpark_id", "lot_type", "lots_available", "total_lots",
        "file_name", "line_no", "landed_at")


def _field(values: Column, index: Column | int) -> Column:
    """Field ``index`` (0-based, may be a column) of the array of fields."""
    if isinstance(index, int):
        return F.try_element_at(values, F.lit(index + 1))
    return F.when(index >= 0, F.try_element_at(values, index + F.lit(1)))


def _parse(t: DataFrame, headers: DataFrame | None) -> DataFrame:
    """Parse every line of every copy. Header lines and empty lines are kept
    (flagged ``_data = false``) so one pass serves both the verdict and the
    rows. The parse is staged in small projections (split, pick, clean) so
    each step is compiled once and no field's cleanup is repeated. Fields are
    picked one by one: a function over the whole array would not be compiled."""
    data = (F.col("line_no") > 1) & (F.col("text") != "")
    step = t.select(*COPY_KEY, "line_no", "text", data.alias("_data"),
                    F.when(data, csv_split(F.col("text"))).alias("_raw"))
    if headers is not None:
        step = step.join(headers, list(COPY_KEY), "left")
        idx = [F.col(f"_i{k}") for k in range(5)]
    else:
        idx = list(range(5))
    shape_ok = csv_well_formed(F.col("text"), F.col("_raw")) & (F.size("_raw") == 5)
    step = step.select(
        *COPY_KEY, "line_no", "text", "_data", shape_ok.alias("_shape_ok"),
        *[_field(F.col("_raw"), idx[k]).alias(f"_f{k}") for k in range(5)])
    step = step.select(
        *COPY_KEY, "line_no", "text", "_data", "_shape_ok",
        *[csv_value(F.col(f"_f{k}")).alias(f"_f{k}") for k in range(5)])
    date_time = strict_landed_time(F.col("_f0"))
    step = step.select(
        *COPY_KEY, "line_no", "text", "_data", "_shape_ok", F.col("_f0").alias("_time"), date_time.alias("date_time"),
        F.col("_f1").alias("carpark_id"), F.col("_f2").alias("lot_type"),
        F.col("_f3").alias("_lots_available"), F.col("_f4").alias("_total_lots"))
    reason = (
        F.when(~F.col("_data"), F.lit(None))
        .when(~F.col("_shape_ok"), F.lit(WRONG_FIELD_COUNT))
        .when(F.col("date_time").isNull(), F.lit(BAD_DATE_TIME))
        .when(is_bad_int(F.col("_lots_available")) | is_bad_int(F.col("_total_lots")),
              F.lit(BAD_COUNT))
    )
    return step.withColumn("_reason", reason.cast("string"))


def _suspects(t: DataFrame) -> DataFrame:
    """``t`` with the text of plain lines left empty, so that they pass as good without a parse."""
    return t.withColumn("text", F.when(F.col("text").rlike(PLAIN_LINE), "").otherwise(F.col("text")))


def load(lines: DataFrame, bind: str = "position", copies: str = "latest", keep: bool = False) -> LandedLoad:
    """Parse landed availability files into staged availability rows.

    ``bind="position"`` binds the five fields in the staging order whatever the
    header says; ``bind="header"`` binds each field by the name its header
    gives it and rejects a file whose header is not the five names in some
    order. ``copies="latest"`` keeps only the latest copy of each file;
    ``copies="all"`` loads every copy (a plain append of re-landed files).
    ``keep`` judges the copies at once and keeps the verdicts in the session's
    shared folder: for whole archives, whose lines are then neither judged
    again by each use nor shuffled to be joined.
    """
    if bind not in ("position", "header"):
        raise ValueError(f"bind must be 'position' or 'header', not {bind!r}")
    if copies not in ("latest", "all"):
        raise ValueError(f"copies must be 'latest' or 'all', not {copies!r}")

    t = _text(lines)
    headers = None
    if bind == "header":
        names = _header_values(F.col("text"))
        headers = t.where(F.col("line_no") == 1).select(
            *COPY_KEY, F.col("text").alias("_header"),
            F.coalesce(_is_permuted_header(F.col("text")), F.lit(False)).alias("_header_ok"),
            *[(F.array_position(names, n) - 1).cast("int").alias(f"_i{k}")
              for k, n in enumerate(LANDED_HEADER)])
        headers = saved(headers, "landed_headers") if keep else headers
    parsed = _parse(t, headers)

    verdict = _verdicts(parsed if bind == "header" else _parse(_suspects(t), None), headers)
    verdict = saved(verdict, "landed_copies") if keep else verdict
    if copies == "latest":
        latest = Window.partitionBy("file_name")
        verdict = verdict.withColumn("_last", F.max("landed_at").over(latest)) \
            .where(F.col("landed_at") == F.col("_last")).drop("_last")
    # As the name is read only for a good verdict, Spark can't test its tick before, on every line.
    good = ~F.col("_rejected")
    accepted = verdict.where(good).select(
        *COPY_KEY, F.when(good, name_region(F.col("file_name"))).alias("region"),
        F.when(good, name_tick(F.col("file_name"))).alias("batch_ts"))
    bad_lines = parsed.select(*COPY_KEY, F.col("line_no").alias("_first_bad"),
                              F.col("_reason").alias("_line_reason"),
                              F.col("text").alias("_line_text"))
    rejected = verdict.where(F.col("_rejected")).join(
        bad_lines, [*COPY_KEY, "_first_bad"], "left").select(
        *COPY_KEY,
        F.when(~F.col("_header_ok"), F.lit(BAD_HEADER)).otherwise(F.col("_line_reason"))
        .alias("reason"),
        F.when(~F.col("_header_ok"), F.lit(1)).otherwise(F.col("_first_bad"))
        .alias("first_bad_line_no"),
        F.when(~F.col("_header_ok"), F.col("_header")).otherwise(F.col("_line_text"))
        .alias("first_bad_line"),
    )
    return LandedLoad(rows=_rows_of(parsed, accepted), rejected=rejected, accepted=accepted, parsed=parsed)


def judged_lines(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at, bad`` of every line; a copy with a bad line is rejected.
    Needs no grouping, so that it also works on a stream."""
    return _parse(_text(lines), None).select(*COPY_KEY, F.col("_reason").isNotNull().alias("bad"))


def rejected_copies(lines: DataFrame) -> DataFrame:
    """One row per copy of a file that the loader rejects, with its first bad line.

    The reason is the first that applies to that line: ``fields`` (not exactly
    five), ``date_time`` (empty or unreadable) or ``count`` (not an integer).
    """
    t = _text(lines)
    found = saved(_verdicts(_parse(_suspects(t), None), None).where("_rejected").select(*COPY_KEY), "rejected_copies")
    parsed = _parse(t.join(found, list(COPY_KEY), "left_semi"), None)
    # Good lines are left out by the aggregates: Spark would repeat the parse in a filter for each use of a field.
    bad = F.col("_reason").isNotNull()
    reason = F.when(F.col("_reason") == WRONG_FIELD_COUNT, "fields").when(
        F.col("_reason") == BAD_DATE_TIME, "date_time").otherwise("count")
    first = F.min(F.when(bad, F.struct("line_no", F.col("text").alias("line"), reason.alias("reason"))))
    return parsed.groupBy(*COPY_KEY).agg(first.alias("_first"), F.count_if(bad).alias("bad_lines")).select(
        "file_name", "landed_at", name_region(F.col("file_name")).alias("region"),
        name_tick(F.col("file_name")).alias("batch_ts"), "_first.reason", "_first.line_no", "_first.line", "bad_lines")


def _verdicts(parsed: DataFrame, headers: DataFrame | None) -> DataFrame:
    """One row per copy (header-only copies included): whether its header
    binds, its first bad data line number, and whether it is rejected.

    Only an integer minimum is aggregated, so this is a hash aggregate with
    partial aggregation before the shuffle.
    """
    v = parsed.groupBy(*COPY_KEY).agg(
        F.min(F.when(F.col("_reason").isNotNull(), F.col("line_no"))).alias("_first_bad"))
    if headers is not None:
        v = v.join(headers.select(*COPY_KEY, "_header", "_header_ok"), list(COPY_KEY), "left") \
            .withColumn("_header_ok", F.coalesce(F.col("_header_ok"), F.lit(False)))
    else:
        v = v.withColumn("_header_ok", F.lit(True)).withColumn(
            "_header", F.lit(None).cast("string"))
    return v.withColumn("_rejected", ~F.col("_header_ok") | F.col("_first_bad").isNotNull())
