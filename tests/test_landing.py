"""Loading landed availability CSV lines."""

from lotline import jobs
from lotline.plans.archive import Archive
from lotline.sources import landing

from .builders import lines_rows, t

DDL = "line_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, line_no INT, line STRING"
HEADER = "timestamp,carpark_number,lot_type,lots_available,total_lots"


def _lines(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_positional_load_accepts_and_rejects_whole_files(spark):
    rows = []
    rows += lines_rows("zone01/carpark_20240101T000000.csv", "2024-01-01 00:01:00", [
        HEADER + "\r", '2024-01-01 00:00:00,"AB1",C,10,100\r', "2024-01-01 00:00:00,AB2 ,c,,50",
        "2024-01-01T00:00:00+08:00,AB3,C,-1,7", "2024-01-01 00:00:00,AB3,C,-1,7", "", '2024-01-01 00:00:00,"Q ""x""",C,1,2'], 1)
    rows += lines_rows("zone01/carpark_20240101T001000.csv", "2024-01-01 00:11:00", [
        HEADER, "2024-01-01 00:10:00,AB1,C,NA,100", "2024-01-01 00:10:00,AB2,C,3,50"], 100)
    rows += lines_rows("zone02/carpark_20240101T001000.csv", "2024-01-01 00:11:00", [HEADER], 200)
    rows += lines_rows("zone02/carpark_20240101T002000.csv", "2024-01-01 00:21:00", [
        HEADER, "2024-01-01 00:20:00,AB9,C,1,2,"], 300)
    rows += lines_rows("zone02/carpark_20240101T003000.csv", "2024-01-01 00:31:00", [
        HEADER, "2024-01-01 00:30,AB9,C,1,2"], 400)
    load = landing.load(_lines(spark, rows))
    got = sorted((r.file_name[:6], r.line_no, r.carpark_id, r.lot_type, r.lots_available, r.total_lots)
                 for r in load.rows.collect())
    assert got == [
        ("zone01", 2, "AB1", "C", 10, 100), ("zone01", 3, "AB2 ", "c", None, 50),
        ("zone01", 4, "AB3", "C", -1, 7), ("zone01", 5, "AB3", "C", -1, 7),
        ("zone01", 7, 'Q "x"', "C", 1, 2)]
    rejected = {r.file_name: (r.reason, r.first_bad_line_no) for r in load.rejected.collect()}
    assert rejected == {
        "zone01/carpark_20240101T001000.csv": (landing.BAD_COUNT, 2),
        "zone02/carpark_20240101T002000.csv": (landing.WRONG_FIELD_COUNT, 2),
        "zone02/carpark_20240101T003000.csv": (landing.BAD_DATE_TIME, 2)}
    accepted = {r.file_name for r in load.accepted.collect()}
    assert "zone02/carpark_20240101T001000.csv" in accepted  # header only


def test_latest_copy_counts_even_if_rejected(spark):
    name = "zone01/carpark_20240101T000000.csv"
    rows = lines_rows(name, "2024-01-01 00:01:00", [HEADER, "2024-01-01 00:00:00,A1,C,1,2"], 1)
    rows += lines_rows(name, "2024-01-02 00:00:00", [HEADER, "2024-01-01 00:00:00,A1,C,x,2"], 10)
    assert landing.load(_lines(spark, rows)).rows.count() == 0
    assert landing.load(_lines(spark, rows), copies="all").rows.count() == 1


def test_header_binding_and_header_audit(spark):
    rows = lines_rows("zone01/carpark_20240101T000000.csv", "2024-01-01 00:01:00", [
        "timestamp,carpark_number,total_lots,lot_type,lots_available", "2024-01-01 00:00:00,A1,100,C,7"], 1)
    rows += lines_rows("zone01/carpark_20240101T001000.csv", "2024-01-01 00:11:00", [
        "ts,carpark_number,total_lots,lot_type,lots_available", "2024-01-01 00:10:00,A1,100,C,7"], 10)
    lines = _lines(spark, rows)
    by_name = landing.load(lines, bind="header").rows.collect()
    assert [(r.carpark_id, r.lot_type, r.lots_available, r.total_lots) for r in by_name] == [("A1", "C", 7, 100)]
    by_pos = landing.load(lines).rows.collect()
    assert len(by_pos) == 0  # "C" is not a count, so the positional load rejects both
    audit = {r.file_name: r.same_names for r in landing.header_audit(lines).collect()}
    assert audit == {"zone01/carpark_20240101T000000.csv": True, "zone01/carpark_20240101T001000.csv": False}


def test_file_index(spark):
    name = "zone07/carpark_20240101T000000.csv"
    rows = lines_rows(name, "2024-01-01 00:01:00", [HEADER, "a", "", "b\r", "\r"], 1)
    rows += lines_rows(name, "2024-01-01 05:00:00", [HEADER], 10)
    rows += lines_rows("elsewhere/x.csv", "2024-01-01 05:00:00", [HEADER], 20)
    idx = {(r.file_name, r.landed_at): r for r in landing.file_copies(_lines(spark, rows)).collect()}
    first = idx[(name, t("2024-01-01 00:01:00"))]
    assert (first.region, first.batch_ts, first.data_lines, first.is_latest) == (7, t("2024-01-01 00:00"), 2, False)
    assert idx[(name, t("2024-01-01 05:00:00"))].is_latest
    assert idx[("elsewhere/x.csv", t("2024-01-01 05:00:00"))].region is None


def test_region_and_tick_are_read_once_per_copy(spark, sf_small):
    plan = landing.load(Archive(spark, sf_small).availability_lines).rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("regexp_extract(file_name")


def test_names_are_not_read_for_every_line(spark, sf_small):
    steps = jobs.carpark_dimension(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("regexp_extract(file_name" in step for step in steps)
    assert not any("regexp_extract(file_name" in step for step, table in zip(steps, steps[1:]) if "Relation" in table)


def test_lines_are_parsed_by_compiled_steps(spark, sf_small):
    plan = landing.load(Archive(spark, sf_small).availability_lines).rows._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in plan


def test_lines_at_keeps_whole_files_of_the_ticks(spark):
    names = ["zone01/carpark_20240101T000000.csv", "zone02/carpark_20240101T000000.csv",
             "zone01/carpark_20240101T001000.csv", "elsewhere/carpark_20240101T000000.csv"]
    rows = [r for k, name in enumerate(names) for r in lines_rows(name, "2024-01-01 00:01:00", [HEADER, "x", ""], 10 * k)]
    ticks = spark.createDataFrame([(t("2024-01-01 00:00:00"),)], "batch_ts TIMESTAMP_NTZ")
    assert sorted(r.line_id for r in landing.lines_at(_lines(spark, rows), ticks).collect()) == [0, 1, 2, 10, 11, 12]


def test_lines_that_look_plain_are_judged_like_others(spark):
    lines = {"2024-02-29 00:00:00,A,C,1,2": None, "2023-02-29 00:00:00,A,C,1,2": "date_time", "2024-01-31 23:59:59,A,C,,": None,
             "2024-13-01 00:00:00,A,C,1,2": "date_time", "2024-01-01 24:00:00,A,C,1,2": "date_time",
             "2024-01-01 00:00:00,A,C,2147483647,2": None, "2024-01-01 00:00:00,A,C,2147483648,2": "count",
             "2024-01-01 00:00:00,A,C,1.5,2": "count", "2024-01-01 00:00:00,,,+1,-2": None, "2024-01-01 00:00:00,A,C,1": "fields"}
    names = {f"zone01/carpark_20240101T00{k:02d}00.csv": line for k, line in enumerate(lines)}
    rows = _lines(spark, [r for k, (name, line) in enumerate(names.items())
                          for r in lines_rows(name, "2024-01-01 00:01:00", [HEADER, "2024-01-01 00:00:00,A,C,1,2", line], 10 * k)])
    rejected = {r.file_name: r.reason for r in landing.rejected_copies(rows).collect()}
    assert {line: rejected.get(name) for name, line in names.items()} == lines
    for keep in (False, True):
        accepted = {r.file_name for r in landing.load(rows, keep=keep).rows.collect()}
        assert accepted == {name for name, line in names.items() if lines[line] is None}


def test_rejected_copies_parse_a_line_once(spark, sf_small):
    plan = landing.rejected_copies(Archive(spark, sf_small).availability_lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_history_reads_lines_once_more_after_they_are_judged(spark, sf_small):
    plan = jobs.availability_history(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in step and "line_no" in step for step in plan.splitlines()) == 1


def test_response_bodies_are_dealt_out_before_they_are_parsed(spark, sf_small):
    plan = jobs.availability_json_load(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("RepartitionByExpression")
