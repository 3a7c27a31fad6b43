"""Data-quality checks and audits.

Checks return a report DataFrame ``(check, table_name, batch_ts, expected,
actual, passed)``; :func:`raise_on_failure` turns failed rows into an error so
a load can stop before publishing. Audits report offending keys and never
stop a load. Every check is an aggregate over the tables it inspects; only
the (small) report is ever collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.timefmt import TICK_MINUTES, seconds_between


class CheckFailed(ValueError):
    """A data-quality check failed; the load must not publish."""


def raise_on_failure(report: DataFrame, stored_at: str) -> None:
    """Raise :class:`CheckFailed` if a row of the report, stored in full at
    ``stored_at``, has failed."""
    of = report.where(~F.col("passed")).agg(F.count("*").alias("n"), F.collect_set("table_name").alias("tables")).first()
    if of.n:
        raise CheckFailed(f"{of.n} checks failed on {', '.join(sorted(of.tables))}; see {stored_at}")


def no_missing_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One report row per staged table: rows without a ``date_time``, of which there must be none."""
    parts = [t.agg(F.count_if(F.col("date_time").isNull()).alias("actual")).select(
        F.lit("no_missing_times").alias("check"), F.lit(name).alias("table_name"),
        F.lit(None).cast("timestamp_ntz").alias("batch_ts"), F.lit(0).cast("long").alias("expected"), "actual",
        (F.col("actual") == 0).alias("passed")) for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def answers_with_items(selected: DataFrame, tick: dt.datetime) -> DataFrame:
    """One report row per feed among the selected answers of ``tick``: how many
    have items, of which there must be one at least."""
    return selected.groupBy("feed").agg(F.count_if(F.col("outcome") == "ok").alias("actual")).select(
        F.lit("answers_with_items").alias("check"), F.concat("feed", F.lit("_events")).alias("table_name"),
        F.lit(tick).cast("timestamp_ntz").alias("batch_ts"), F.lit(1).cast("long").alias("expected"), "actual",
        (F.col("actual") >= 1).alias("passed"))


def per_tick_counts(frame: DataFrame, table_name: str, column: str = "batch_ts") -> DataFrame:
    """(table_name, batch_ts, n): rows of ``frame`` per value of ``column``."""
    return frame.groupBy(F.col(column).alias("batch_ts")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit(table_name).alias("table_name"), "batch_ts", "n")


def reconcile(ticks: DataFrame, table_names: Sequence[str], expected: DataFrame,
              actual: DataFrame, check: str) -> DataFrame:
    """For every tick and table: expected against actual row counts, a
    missing count being 0, so 0 = 0 passes.

    ``expected`` and ``actual`` are per-tick counts (table_name, batch_ts, n).
    The grid of ticks and tables is generated from the tick list, and the
    counts it is joined to hold one row per tick and table.
    """
    grid = ticks.select("batch_ts", F.explode(F.array(*[F.lit(t) for t in table_names]))
                        .alias("table_name"))
    e = expected.select("table_name", "batch_ts", F.col("n").alias("_e"))
    a = actual.select("table_name", "batch_ts", F.col("n").alias("_a"))
    out = grid.join(e, ["table_name", "batch_ts"], "left").join(a, ["table_name", "batch_ts"], "left")
    exp_n, act_n = F.coalesce("_e", F.lit(0)).cast("long"), F.coalesce("_a", F.lit(0)).cast("long")
    return out.select(
        F.lit(check).alias("check"), "table_name", "batch_ts",
        exp_n.alias("expected"), act_n.alias("actual"), (exp_n == act_n).alias("passed"))


def reconcile_dimension(check: str, table_name: str, refresh: DataFrame,
                        staged_ids: DataFrame, loaded_ids: DataFrame,
                        distinct_loaded: bool) -> DataFrame:
    """One report row: staged non-null ids (repeats included) against loaded
    non-null ids (distinct when ``distinct_loaded``).

    ``refresh`` is a one-row frame (refresh_ts); the id frames have one
    column ``id``. All three are tagged and aggregated in one pass.
    """
    parts = (
        refresh.select(F.lit("t").alias("_k"), F.col("refresh_ts").alias("_ts"),
                       F.lit(None).cast("string").alias("id"))
        .unionByName(staged_ids.select(F.lit("e").alias("_k"),
                                       F.lit(None).cast("timestamp_ntz").alias("_ts"), "id"))
        .unionByName(loaded_ids.select(F.lit("a").alias("_k"),
                                       F.lit(None).cast("timestamp_ntz").alias("_ts"), "id"))
    )
    loaded = F.when((F.col("_k") == "a") & F.col("id").isNotNull(), F.col("id"))
    actual = F.count_distinct(loaded) if distinct_loaded else F.count(loaded)
    agg = parts.agg(
        F.max("_ts").alias("batch_ts"),
        F.count_if((F.col("_k") == "e") & F.col("id").isNotNull()).alias("expected"),
        actual.cast("long").alias("actual"),
    )
    return agg.select(F.lit(check).alias("check"), F.lit(table_name).alias("table_name"),
                      "batch_ts", "expected", "actual",
                      (F.col("expected") == F.col("actual")).alias("passed"))


def has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each model table; passed when it holds at least one row."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", (F.col("rows") >= 1).alias("passed"))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(name: str, df: DataFrame, counts: list[Column], value: str) -> DataFrame:
    one = df.agg(*counts)
    return one.unpivot([], one.columns, "column_name", value).select(
        F.lit(name).alias("table_name"), "column_name", F.col(value).cast("long").alias(value))


def count_non_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null count of every column, one scan per table."""
    parts = [_unpivot_counts(name, df, [F.count(F.col(c)).alias(c) for c in df.columns], "non_null")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_audit(tables: Mapping[str, DataFrame], required: Sequence[str] = ("date_time",)) -> DataFrame:
    """NULLs per column; a required column holding any fails."""
    parts = [_unpivot_counts(name, df, [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
                             "null_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    req = F.col("column_name").isin(*required)
    return out.select("table_name", "column_name", "null_rows", req.alias("required"),
                      (~req | (F.col("null_rows") == 0)).alias("passed"))


def primary_key_audit(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row count."""
    parts = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(key.cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(counted.where(F.col("key_value").isNull() | (F.col("rows") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(pairs: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-null fact keys missing from their dimension, with their fact row count.

    Facts are pre-aggregated to one row per key before the anti-join, so the
    join sees distinct keys only, whatever the fact's size or skew.
    """
    parts = []
    for name, (fact, fkey, dim, dkey) in pairs.items():
        keys = fact.where(F.col(fkey).isNotNull()).groupBy(F.col(fkey).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        d = dim.select(F.col(dkey).alias("key_value")).where(F.col("key_value").isNotNull())
        parts.append(keys.join(d, "key_value", "left_anti")
                     .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(arrivals: DataFrame, allowed_seconds: int = TICK_MINUTES * 60) -> DataFrame:
    """Arrivals (source, item, arrived_at, batch_ts) later than one tick after
    the time they describe, with the lateness in whole seconds."""
    late = arrivals.where(
        F.col("arrived_at") > F.col("batch_ts") + F.expr(f"INTERVAL {allowed_seconds} SECONDS"))
    return late.select("source", "item", "arrived_at", "batch_ts",
                       seconds_between("batch_ts", "arrived_at").cast("long").alias("lateness_seconds"))


def response_outcome_summary(checks: DataFrame) -> DataFrame:
    """Attempts per feed, day and outcome."""
    return checks.groupBy("feed", F.to_date("batch_ts").alias("load_date"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts"))


def repeated_reading_audit(history: DataFrame) -> DataFrame:
    """(tick, car park, lot type) staged more than once, and how many distinct
    non-null counts the repeats carry."""
    g = history.groupBy("batch_ts", "carpark_id", "lot_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lots_available").alias("distinct_values"))
    return g.where(F.col("rows") > 1)


_ROW_COLUMNS = ("carpark_id", "lot_type", "lots_available", "total_lots")


def source_overlap_audit(json_rows: DataFrame, json_snapshots: DataFrame,
                         csv_rows: DataFrame, csv_snapshots: DataFrame) -> DataFrame:
    """For ticks with both a selected response and an accepted landed file
    (``*_snapshots`` hold their region and batch_ts): row counts and multiset
    equality of the staged rows.

    Each side is reduced to counts per distinct row, and the two are compared
    with a null-safe full outer join on (region, batch_ts, row); a tick is
    the same when no distinct row's counts differ.
    """
    keys = ["region", "batch_ts"]
    both = json_snapshots.select(*keys).distinct().join(
        csv_snapshots.select(*keys).distinct(), keys)
    j = json_rows.join(both, keys, "left_semi")
    c = csv_rows.join(both, keys, "left_semi")
    cols = keys + list(_ROW_COLUMNS)
    jc = j.groupBy(*cols).agg(F.count(F.lit(1)).alias("_jn"))
    cc = c.groupBy(*cols).agg(F.count(F.lit(1)).alias("_cn"))
    jc = jc.select(*[F.col(k).alias(f"_j_{k}") for k in cols], "_jn")
    cc = cc.select(*[F.col(k).alias(f"_c_{k}") for k in cols], "_cn")
    on = None
    for k in cols:
        cond = jc[f"_j_{k}"].eqNullSafe(cc[f"_c_{k}"])
        on = cond if on is None else on & cond
    diff = jc.join(cc, on, "full").select(
        F.coalesce("_j_region", "_c_region").alias("region"),
        F.coalesce("_j_batch_ts", "_c_batch_ts").alias("batch_ts"),
        F.coalesce("_jn", F.lit(0)).alias("_jn"), F.coalesce("_cn", F.lit(0)).alias("_cn"))
    per_tick = diff.groupBy(*keys).agg(
        F.sum("_jn").alias("json_rows"), F.sum("_cn").alias("csv_rows"),
        F.count_if(F.col("_jn") != F.col("_cn")).alias("_mismatch"))
    out = both.join(per_tick, keys, "left")
    return out.select(
        *keys, F.coalesce("json_rows", F.lit(0)).cast("long").alias("json_rows"),
        F.coalesce("csv_rows", F.lit(0)).cast("long").alias("csv_rows"),
        (F.coalesce("_mismatch", F.lit(0)) == 0).alias("same"))


def missing_ticks(expected: DataFrame, usable: DataFrame) -> DataFrame:
    """Expected (feed, region, batch_ts) snapshots with no usable data."""
    keys = ["feed", "region", "batch_ts"]
    return expected.select(*keys).join(usable.select(*keys).distinct(), keys, "left_anti")
