"""Labelling, selection and flattening of fetched JSON payloads."""


from lotline.sources import flatten, responses
from lotline.sources.raw import responses as as_attempts

from .builders import availability_body, catalog_body, t, weather_body

W_DDL = "response_id BIGINT, feed STRING, batch_ts TIMESTAMP_NTZ, page INT, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
A_DDL = "response_id BIGINT, batch_ts TIMESTAMP_NTZ, page INT, fetched_at TIMESTAMP_NTZ, status INT, body STRING"


def test_outcomes_and_selection(spark):
    good = availability_body("2019-08-25T02:59:27+08:00", [("CP1", [("C", "10", "100")])])
    rows = [
        (1, t("2019-08-25 03:00"), 0, t("2019-08-25 03:00:10"), 500, None),
        (2, t("2019-08-25 03:00"), 0, t("2019-08-25 03:01:00"), 200, good[:40]),  # truncated
        (3, t("2019-08-25 03:00"), 0, t("2019-08-25 03:02:00"), 200, good),
        (4, t("2019-08-25 03:00"), 0, t("2019-08-25 03:02:00"), 200, good),  # same time, larger id
        (5, t("2019-08-25 03:10"), 0, t("2019-08-25 03:10:00"), 200, '{"items": []}'),
        (6, t("2019-08-25 03:20"), 0, t("2019-08-25 03:20:00"), 200, '{"other": 1}'),
        (7, t("2019-08-25 03:30"), 0, t("2019-08-25 03:30:00"), 200, "<html>oops</html>"),
    ]
    df = spark.createDataFrame(rows, A_DDL)
    labelled = responses.label(as_attempts(availability=df), responses.AVAILABILITY)
    got = {r.response_id: r.outcome for r in labelled.select("response_id", "outcome").collect()}
    assert got == {1: "http_error", 2: "malformed", 3: "ok", 4: "ok", 5: "empty",
                   6: "malformed", 7: "malformed"}
    sel = responses.selected_availability(df).select("response_id", "batch_ts").collect()
    assert sorted(r.response_id for r in sel) == [4, 5]


def test_empty_passes_only_for_availability(spark):
    w = spark.createDataFrame([(1, "temperature", t("2024-01-01 00:00"), 0, t("2024-01-01 00:00"), 200, '{"items": []}')], W_DDL)
    a = spark.createDataFrame([(2, t("2024-01-01 00:00"), 0, t("2024-01-01 00:00"), 200, '{"items": []}')], A_DDL)
    c = spark.createDataFrame([(3, t("2024-01-01 00:00"), 0, t("2024-01-01 00:00"), 200, '{"result": {"records": []}}')],
                              A_DDL.replace("page INT", "page_offset INT"))
    got = {r.response_id: (r.outcome, r.passed) for r in responses.payload_checks(w, a, c).collect()}
    assert got == {1: ("empty", False), 2: ("empty", True), 3: ("empty", False)}


def test_flatten_readings_two_items_and_values(spark):
    body = weather_body("2019-08-25T03:00:00+08:00", [("ST1", 27.5), ("ST2", "28"), ("ST3", None), ("ST4", "n/a")],
                        [("ST1", "North Road", 1.4, 103.8)])
    doc = __import__("json").loads(body)
    doc["items"].append({"timestamp": "2019-08-25T02:55:00+08:00", "readings": [{"station_id": "ST1", "value": 27}]})
    doc["items"].append({"timestamp": "2019-08-25T03:01:00+08:00", "readings": []})
    df = spark.createDataFrame([(1, "temperature", t("2019-08-25 03:00"), 3, t("2019-08-25 03:00:05"), 200,
                                 __import__("json").dumps(doc))], W_DDL)
    rows = flatten.readings(responses.selected_weather(df)).collect()
    got = sorted((r.date_time.isoformat(), r.station_id, r.value, r.region) for r in rows)
    assert got == sorted([
        ("2019-08-25T03:00:00", "ST1", 27.5, 3), ("2019-08-25T03:00:00", "ST2", 28.0, 3),
        ("2019-08-25T03:00:00", "ST3", None, 3), ("2019-08-25T03:00:00", "ST4", None, 3),
        ("2019-08-25T02:55:00", "ST1", 27.0, 3)])
    st = flatten.stations(responses.selected_weather(df)).collect()
    assert [(s.station_id, s.station_location, s.station_latitude) for s in st] == [("ST1", "North Road", 1.4)]


def test_flatten_availability_tick_and_payload_time(spark):
    body = availability_body("2019-08-25T02:59:27+08:00", [
        ("CP1", [("C", "10", "100"), ("Y", "2", "20")]),
        ("CP2", [("C", 5, 50)]),
        ("CP3", [("C", "-3", "x")]),
        ("CP4", []),
        ("CP1", [("C", "11", "100")]),  # listed twice in one payload
    ])
    df = spark.createDataFrame([(1, t("2019-08-25 03:00"), 0, t("2019-08-25 03:00:30"), 200, body)], A_DDL)
    sel = responses.selected_availability(df)
    tick = sorted(tuple(r) for r in flatten.availability(sel).drop("region").collect())
    assert [r[2:] for r in tick] == sorted([("CP1", "C", 10, 100), ("CP1", "Y", 2, 20), ("CP2", "C", 5, 50),
                                            ("CP3", "C", -3, None), ("CP1", "C", 11, 100)])
    assert {r[1] for r in tick} == {t("2019-08-25 03:00")}
    payload = flatten.availability(sel, time_from="payload").select("date_time").distinct().collect()
    assert [r.date_time for r in payload] == [t("2019-08-25 02:59:27")]


def test_carpark_records_keep_projected_coordinates(spark):
    body = catalog_body([(1, "CP1", 'BLK "A", FIRST RD', "30000.5", "31000.25"),
                         (2, "CP2", "SECOND AVE", "", "0"), (3, "CP3", "THIRD ST", "bad", "33000")])
    df = spark.createDataFrame([(1, t("2019-08-25 03:00"), 0, t("2019-08-25 03:00:30"), 200, body)],
                               A_DDL.replace("page INT", "page_offset INT"))
    rows = {r.carpark_id: r for r in flatten.carpark_records(responses.selected_catalog(df)).collect()}
    assert rows["CP1"].carpark_latitude == 31000.25 and rows["CP1"].carpark_longitude == 30000.5
    assert rows["CP1"].carpark_location == 'BLK "A", FIRST RD'
    assert rows["CP2"].carpark_longitude is None and rows["CP2"].carpark_latitude == 0.0
    assert rows["CP3"].carpark_longitude is None and rows["CP3"].record_id == 3


def test_snapshot_selection_states(spark):
    w = spark.createDataFrame([
        (1, "rainfall", t("2024-01-01 00:00"), 0, t("2024-01-01 00:00"), 429, None),
        (2, "rainfall", t("2024-01-01 00:00"), 0, t("2024-01-01 00:15"), 200, '{"items": []}'),
        (3, "rainfall", t("2024-01-01 00:10"), 0, t("2024-01-01 00:10"), 500, None),
    ], W_DDL)
    a = spark.createDataFrame([], A_DDL)
    c = spark.createDataFrame([], A_DDL.replace("page INT", "page_offset INT"))
    got = {(r.batch_ts, r.attempts, r.selected_id, r.state) for r in responses.snapshot_selection(w, a, c).collect()}
    assert got == {(t("2024-01-01 00:00"), 2, 2, "empty"), (t("2024-01-01 00:10"), 1, None, "failed")}


def test_only_one_whole_json_document_counts(spark):
    good = '{"items": [{"timestamp": "2024-01-01T00:00:00+08:00", "readings": [{"station_id": "S1", "value": 2}]}]'
    bodies = {1: good + "}", 2: good + '}x', 3: (good + "}").replace('"', "'"), 4: good + ', "other": NaN}',
              5: good + ', "metadata": []}', 6: good + "}" + good + "}", 7: good + "}," + good + "}", 8: good}
    rows = [(k, "temperature", t("2024-01-01 00:00"), k, t("2024-01-01 00:00"), 200, b) for k, b in bodies.items()]
    df = spark.createDataFrame(rows, W_DDL)
    labelled = responses.label(as_attempts(weather=df), responses.WEATHER)
    assert {r.response_id for r in labelled.where("outcome = 'ok'").collect()} == {1, 5}
    assert labelled.where("outcome = 'malformed'").count() == 6
    readings = flatten.readings(responses.selected_weather(df)).collect()
    assert sorted((r.region, r.station_id, r.value) for r in readings) == [(1, "S1", 2.0), (5, "S1", 2.0)]


def test_a_body_is_one_complete_document(spark):
    # Deliberately corrupted texts, made up for the test.
    good = '{"items": [{"timestamp": "2024-03-25T03:00:00+08:00", "readings": []}]}'
    bodies = {good: "ok", f" {good}\n": "ok", good[:-1] + ', "a": 1, "a": 2}': "ok", good + "]": "malformed",
              good + "]<html>": "malformed", good + ",null": "malformed", good + good: "malformed", good[:-1]: "malformed",
              good.replace('"', "'"): "malformed", good + '],["x"': "malformed", "": "malformed", '{"items": []}': "empty"}
    rows = spark.createDataFrame([(b, 200) for b in bodies], "body string, status int")
    assert {r.body: r.outcome for r in responses.label(rows, responses.WEATHER).collect()} == bodies
