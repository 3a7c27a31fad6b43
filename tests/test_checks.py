"""Every check has an input that passes and one that fails."""

import pytest
from pyspark.sql import functions as F

from lotline.operators import quality

from .builders import t


def test_reconcile_counts_and_zero_ticks(spark):
    ticks = spark.createDataFrame([(t("2024-01-01 00:00"),), (t("2024-01-01 00:10"),)], "batch_ts TIMESTAMP_NTZ")
    exp = spark.createDataFrame([("a", t("2024-01-01 00:00"), 3)], "table_name STRING, batch_ts TIMESTAMP_NTZ, n BIGINT")
    act = spark.createDataFrame([("a", t("2024-01-01 00:00"), 2)], "table_name STRING, batch_ts TIMESTAMP_NTZ, n BIGINT")
    ok = quality.reconcile(ticks, ["a"], exp, exp, "c")
    assert ok.where("passed").count() == 2
    bad = quality.reconcile(ticks, ["a"], exp, act, "c")
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_failure(bad, "reports")
    assert {(r.batch_ts, r.passed) for r in bad.collect()} == {
        (t("2024-01-01 00:00"), False), (t("2024-01-01 00:10"), True)}


def test_dimension_reconcile_repeat_fails(spark):
    refresh = spark.createDataFrame([(t("2024-03-25 03:00"),)], "refresh_ts TIMESTAMP_NTZ")
    staged = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "id STRING")
    loaded = spark.createDataFrame([("A",), ("B",)], "id STRING")
    distinct = quality.reconcile_dimension("c2", "carpark", refresh, staged, loaded, True).collect()[0]
    assert (distinct.expected, distinct.actual, distinct.passed) == (3, 2, False)
    same = quality.reconcile_dimension("c3", "st", refresh, loaded, loaded, False).collect()[0]
    assert same.passed and same.batch_ts == t("2024-03-25 03:00")


def test_has_rows_and_not_null(spark):
    empty = spark.createDataFrame([], "date_time TIMESTAMP_NTZ, x INT")
    full = spark.createDataFrame([(None, 1), (t("2024-01-01 00:00"), None)], "date_time TIMESTAMP_NTZ, x INT")
    hr = {r.table_name: r.passed for r in quality.has_rows({"e": empty, "f": full}).collect()}
    assert hr == {"e": False, "f": True}
    nn = {(r.column_name): (r.null_rows, r.required, r.passed) for r in quality.not_null_audit({"f": full}).collect()}
    assert nn == {"date_time": (1, True, False), "x": (1, False, True)}


def test_key_audits(spark):
    dim = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "k STRING")
    pk = {(r.key_value, r.rows) for r in quality.primary_key_audit({"d": (dim, F.col("k"))}).collect()}
    assert pk == {("A", 2), (None, 1)}
    fact = spark.createDataFrame([("A",), ("Z",), ("Z",), ("a",), (None,)], "k STRING")
    fk = {(r.key_value, r.rows) for r in quality.foreign_key_audit({"f": (fact, "k", dim, "k")}).collect()}
    assert fk == {("Z", 2), ("a", 1)}


def test_late_arrivals_threshold(spark):
    rows = [("s", "1", t("2024-01-01 00:10:00"), t("2024-01-01 00:00")),
            ("s", "2", t("2024-01-01 00:10:01"), t("2024-01-01 00:00")),
            ("s", "3", t("2024-01-01 03:00:00"), t("2024-01-01 00:00"))]
    df = spark.createDataFrame(rows, "source STRING, item STRING, arrived_at TIMESTAMP_NTZ, batch_ts TIMESTAMP_NTZ")
    got = {(r.item, r.lateness_seconds) for r in quality.late_arrivals(df).collect()}
    assert got == {("2", 601), ("3", 10800)}


def test_source_overlap_multisets(spark):
    ddl = "region INT, batch_ts TIMESTAMP_NTZ, carpark_id STRING, lot_type STRING, lots_available INT, total_lots INT"
    tk = t("2024-01-01 00:00")
    j = spark.createDataFrame([(1, tk, "A", "C", 1, None), (1, tk, "A", "C", 1, None), (2, tk, "B", "C", 1, 2)], ddl)
    c = spark.createDataFrame([(1, tk, "A", "C", 1, None), (1, tk, "A", "C", 1, None), (2, tk, "B", "C", 1, 2),
                               (2, tk, "B", "C", 1, 2)], ddl)
    snaps = spark.createDataFrame([(1, tk), (2, tk), (3, tk)], "region INT, batch_ts TIMESTAMP_NTZ")
    csv_snaps = spark.createDataFrame([(1, tk), (2, tk), (3, tk)], "region INT, batch_ts TIMESTAMP_NTZ")
    got = {r.region: (r.json_rows, r.csv_rows, r.same) for r in quality.source_overlap_audit(j, snaps, c, csv_snaps).collect()}
    assert got == {1: (2, 2, True), 2: (1, 2, False), 3: (0, 0, True)}
