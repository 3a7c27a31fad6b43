"""The feeds as a data source. The feeds' answers and failures are made up."""

from collections import Counter

from lotline.sources.snapshots import snapshot_source

from .builders import t

OPTIONS = {"feeds": '{"rainfall": "/rain", "humidity": "/damp"}', "pages": "0,2", "start": "20240325T234000", "wait": "0", "tries": "3"}


class Flaky:
    """Logs every request; fails the first two tries of 23:50 and all tries of 00:10."""

    def __init__(self, log):
        self.log = log

    def __call__(self, request):
        name = f"{self.log}/{request['feed']}-{request['page']}-{request['tick']}"
        with open(name, "a") as f:
            f.write("x")
        with open(name) as f:
            tries = len(f.read())
        if request["tick"].endswith("T001000") or request["tick"].endswith("T235000") and tries < 3:
            return 503, None
        return 200, request["endpoint"] + "?" + request["params"]


def asked(log) -> Counter:
    return Counter({p.name: len(p.read_text()) for p in log.iterdir()})


def test_batch_and_stream_read_the_same(spark, tmp_path):
    logs = {name: tmp_path / name for name in ("batch", "stream")}
    for log in logs.values():
        log.mkdir()

    def stored(end):
        (spark.readStream.format("feed_snapshots").options(**OPTIONS, end=end).load().writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
         .start(str(tmp_path / "landed")).awaitTermination())
        return Counter(tuple(r) for r in spark.read.parquet(str(tmp_path / "landed")).drop("fetched_at").collect())

    spark.dataSource.register(snapshot_source(Flaky(str(logs["batch"]))))
    batch = spark.read.format("feed_snapshots").options(**OPTIONS, end="20240326T002000").load().drop("fetched_at").collect()
    assert len(batch) == 16 and {r.batch_ts for r in batch if r.status == 503} == {t("2024-03-26 00:10")}
    assert {r.body for r in batch if r.feed == "humidity" and r.page == 2 and r.batch_ts == t("2024-03-26")} == {
        "/damp?date_time=2024-03-26T00%3A00%3A00&page=2"}

    spark.dataSource.register(snapshot_source(Flaky(str(logs["stream"]))))
    assert len(stored("20240326T000000")) == 8
    assert set(asked(logs["stream"]).values()) == {1, 3}
    assert stored("20240326T002000") == Counter(tuple(r) for r in batch)
    assert stored("20240326T002000") == Counter(tuple(r) for r in batch)
    assert asked(logs["stream"]) == asked(logs["batch"])  # the restarts repeated nothing
