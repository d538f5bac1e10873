"""Streaming jobs replayed over landed files built here, one file per 4 s tick."""

import calendar
import os
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickflow.streaming import counters, expiry, ingest, tables, views
from clickflow.streaming.source import stream_log_lines
from tests.conftest import rows_of

KEY_PRODUCT, HOUR = "Acme,Soap", 1704067200000
BASE = datetime(2024, 1, 1, 0, 0, 0)


def _line(action, visitor="Visitor-1", product=KEY_PRODUCT):
    return f"1704067201000\tDirect\t{action}\t\t{visitor}\tPage-1\t{product}"


# Events of the one key per file (tick); other files hold only a malformed
# line, made up for the test, so every file still counts as a batch.
KEY_EVENTS = {
    0: ["page_view"] * 3,
    1: ["purchase", "purchase", "add_to_cart", "page_view", "page_view"],
    10: ["page_view"],
    20: ["purchase"],
}
TICKS = 21


def land(folder, ticks=range(TICKS)):
    os.makedirs(folder, exist_ok=True)
    line_id = 0
    for seq in ticks:
        values = [_line(a, f"Visitor-{i}") for i, a in enumerate(KEY_EVENTS.get(seq, []))] or ["not a log line"]
        t = BASE + timedelta(seconds=4 * seq)
        pdf = pd.DataFrame({
            "line_id": range(line_id, line_id + len(values)),
            "file_name": f"f{seq:03d}.log",
            "line_no": range(1, len(values) + 1),
            "file_time": [t] * len(values),
            "value": values,
        }).astype({"line_id": "int64", "line_no": "int32"})
        line_id += len(values)
        path = os.path.join(folder, f"f{seq:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")
        epoch = calendar.timegm(t.timetuple())
        os.utime(path, (epoch, epoch))


@pytest.fixture()
def landed(tmp_path):
    folder = str(tmp_path / "landing")
    land(folder)
    return folder


def test_batch_counts_per_file(spark, landed, tmp_path):
    for per_trigger in (1, 8):
        out = counters.start_batch_counts(
            spark, stream_log_lines(spark, landed, max_files_per_trigger=per_trigger),
            str(tmp_path / f"bc{per_trigger}"), str(tmp_path / f"ck{per_trigger}"))
        got = rows_of(out.batches().drop("batch_no"))
        assert got == [("f000.log", KEY_PRODUCT, HOUR, 0, 0, 3), ("f001.log", KEY_PRODUCT, HOUR, 2, 1, 2),
                       ("f010.log", KEY_PRODUCT, HOUR, 0, 0, 1), ("f020.log", KEY_PRODUCT, HOUR, 1, 0, 0)]


def test_running_totals_and_restart(spark, tmp_path):
    folder = str(tmp_path / "landing")
    out, ck = str(tmp_path / "running"), str(tmp_path / "ck")
    land(folder, range(0, 11))
    counters.start_running_activity(spark, stream_log_lines(spark, folder), out, ck)
    land(folder, range(11, TICKS))
    target = counters.start_running_activity(spark, stream_log_lines(spark, folder), out, ck)
    (row,) = target.latest_per_key().collect()
    assert (row.purchase_count, row.add_to_cart_count, row.page_view_count) == (3, 1, 6)
    assert row.last_file_time == BASE + timedelta(seconds=80)


def _ingested(spark, landed, tmp_path, per_trigger=4):
    return ingest.start_ingest(spark, stream_log_lines(spark, landed, max_files_per_trigger=per_trigger),
                               str(tmp_path / "ingest"), str(tmp_path / "ingest-ck"))


def test_ingest_numbers_every_file(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    files = {r.file_name: r.file_seq for r in tabs.files().collect()}
    assert files == {f"f{s:03d}.log": s for s in range(TICKS)}
    assert tabs.events().count() == sum(len(v) for v in KEY_EVENTS.values())
    assert tabs.quarantine().count() == TICKS - len(KEY_EVENTS)


@pytest.fixture()
def cached_columns(spark, monkeypatch):
    """Columns of every frame that is cached during the test."""
    found, frame = set(), type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: found.update(df.columns) or persist(df, *level))
    return found


def test_ingest_does_not_cache_lines(spark, landed, tmp_path, cached_columns):
    tabs = _ingested(spark, landed, tmp_path)
    assert cached_columns.isdisjoint({"value", "visitor"})
    stored = tables.read_batches(spark, tabs.file_counts_path, ingest.FILE_COUNTS).orderBy("file_seq")
    assert [(r.file_seq, r.purchase_count, r.add_to_cart_count, r.page_view_count) for r in stored.collect()] == [
        (0, 0, 0, 3), (1, 2, 1, 2), (10, 0, 0, 1), (20, 1, 0, 0)]


def test_expiring_sketches_are_not_cached(spark, landed, tmp_path, cached_columns):
    tabs = _ingested(spark, landed, tmp_path)
    out = expiry.start_expiring_sketches(spark, tabs, str(tmp_path / "x"), str(tmp_path / "x-ck"), idle_timeout_s=None)
    assert "visitor_sketch" not in cached_columns
    assert [r.approx_visitors for r in expiry.with_estimate(out.batches()).orderBy("last_batch").collect()] == [3, 5, 5, 5]


def test_running_exposure_per_file(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    out = expiry.start_idle_counters(spark, tabs, str(tmp_path / "x"), str(tmp_path / "x-ck"),
                                     idle_timeout_s=None)
    got = sorted((r.last_batch, r.purchase_count, r.add_to_cart_count, r.page_view_count)
                 for r in out.batches().collect())
    assert got == [(0, 0, 0, 3), (1, 2, 1, 5), (10, 2, 1, 6), (20, 3, 1, 6)]


def test_idle_expiry_34_seconds(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    rule = expiry.IdleRule(34)
    out = expiry.start_idle_counters(spark, tabs, str(tmp_path / "t"), str(tmp_path / "t-ck"), idle_timeout_s=34)
    got = sorted((r.last_batch, r.purchase_count, r.add_to_cart_count, r.page_view_count)
                 for r in out.batches().collect())
    # Tick 40 s continues the totals (idle 32 s at the tick before); tick 80 s restarts them.
    assert got == [(0, 0, 0, 3), (1, 2, 1, 5), (10, 2, 1, 6), (20, 1, 0, 0)]
    (alive,) = expiry.alive_after(out, tabs.last_file_seq(), rule).collect()
    assert (alive.purchase_count, alive.last_batch) == (1, 20)
    assert expiry.alive_after(out, 29, rule).count() == 0


def test_idle_expiry_30_seconds_restarts_earlier(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    out = expiry.start_idle_counters(spark, tabs, str(tmp_path / "t"), str(tmp_path / "t-ck"), idle_timeout_s=30)
    got = sorted((r.last_batch, r.purchase_count, r.add_to_cart_count, r.page_view_count)
                 for r in out.batches().collect())
    assert got == [(0, 0, 0, 3), (1, 2, 1, 5), (10, 0, 0, 1), (20, 1, 0, 0)]


def test_sketch_expiry(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    out = expiry.start_expiring_sketches(spark, tabs, str(tmp_path / "s"), str(tmp_path / "s-ck"),
                                         idle_timeout_s=34, compact_every=2)
    got = sorted((r.last_batch, r.approx_visitors) for r in expiry.with_estimate(out.batches()).collect())
    # Visitors 0-2 at tick 0, 0-4 at tick 1, 0 at tick 10, then a restart with visitor 0.
    assert got == [(0, 3), (1, 5), (10, 5), (20, 1)]


def test_expiry_does_not_depend_on_the_files_taken_at_a_time(spark, tmp_path, monkeypatch):
    """Many keys, spread over part files, that go idle, come back and go on; against a walk through each key's files."""
    files, keys, rule = 40, 30, expiry.IdleRule(12)
    events = [(seq, k) for seq in range(files) for k in range(keys) if (seq * 7 + k * k) % (k + 2) == 0]
    counts = [(f"f{seq:03d}", seq, f"p{k}", 0, 0, 0, 1 + seq % 3) for seq, k in events]
    schema = "file_name string, file_seq long, product string, timestamp_hour long, purchase_count long, add_to_cart_count long, page_view_count long"
    tabs = ingest.IngestTables(spark, str(tmp_path / "ingest")).prepare()
    for part, start in enumerate(range(0, files, 10)):
        mine = [r for r in counts if start <= r[1] < start + 10]
        df = spark.createDataFrame(mine, schema).withColumn("visitor_sketch", F.lit(None).cast("binary"))
        tables.write_batch(df.repartition(3, "product", "timestamp_hour"), tabs.file_counts_path, part)
        names = [(f"f{s:03d}", BASE, s, 1) for s in range(start, start + 10)]
        tables.write_batch(spark.createDataFrame(names, ingest.FILES), tabs.files_path, part)
    expected, last, total = [], {}, {}
    for _, seq, product, _, _, _, n in counts:
        fresh = product not in last or seq - last[product] >= rule.restart_gap
        total[product] = n if fresh else total[product] + n
        last[product] = seq
        expected.append((product, seq, total[product]))
    stream = ingest.IngestTables.file_counts_stream
    monkeypatch.setattr(ingest.IngestTables, "file_counts_stream", lambda self: stream(self, max_files_per_trigger=2))
    out = expiry.start_idle_counters(spark, tabs, str(tmp_path / "o"), str(tmp_path / "c"), idle_timeout_s=12, compact_every=2)
    got = [(r.product, r.last_batch, r.page_view_count) for r in out.batches().collect()]
    assert sorted(got) == sorted(expected)
    alive = {r.product for r in expiry.alive_after(out, files - 1, rule).collect()}
    assert alive == {p for p, seq in last.items() if files - 1 - seq <= 3}
    footprint = expiry.state_footprint(out, files - 1, rule).orderBy("batch_no").collect()
    live = [len({k for seq, k in events if b - 3 <= seq <= b}) for b in range(files)]
    assert [(r.batch_no, r.live_keys) for r in footprint] == list(enumerate(live))
    assert all((r.state_bytes > 0) == (r.live_keys > 0) for r in footprint)


def test_sliding_latest(spark, landed, tmp_path):
    tabs = _ingested(spark, landed, tmp_path)
    out = expiry.start_idle_counters(spark, tabs, str(tmp_path / "x"), str(tmp_path / "x-ck"),
                                     idle_timeout_s=None)
    emitted = out.batches().select("product", "timestamp_hour", "purchase_count", "add_to_cart_count",
                                   "page_view_count", F.col("last_batch").alias("batch_no"))
    got = {r.window_batch: (r.latest_batch, r.page_view_count) for r in
           views.sliding_latest(emitted, tabs.last_file_seq()).collect()}
    assert got[0] == (0, 3) and got[6] == (1, 5) and got[7] == (1, 5) and 8 not in got
    assert got[16] == (10, 6) and 17 not in got and got[20] == (20, 6)


def test_sliding_latest_orders_each_emitted_row_once(spark):
    """Rows are repeated for their windows after they were put in order; keys may be null and rows may come twice."""
    rows = [(p, HOUR, b, b and 10 * b) for p, batches in (("a", (0, 1, 5, 30)), (None, (2, 9)), ("", (3, 3, 28)), ("b", (None,))) for b in batches]
    emitted = spark.createDataFrame(rows, "product string, timestamp_hour long, batch_no long, page_view_count long")
    latest = views.sliding_latest(emitted.repartition(3), 31)
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
    expected = []
    for w in range(32):
        for p in ("a", None, ""):
            seen = [b for q, _, b, _ in rows if q == p and w - 6 <= b <= w]
            expected += [(w, p, HOUR, 10 * max(seen), max(seen))] if seen else []
    assert rows_of(latest) == sorted(expected, key=repr)
    assert rows_of(views.sliding_latest(emitted.limit(0), None)) == []


def test_replayed_batch_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    tables.write_batch(df, path, 0)
    tables.write_batch(df, path, 1)
    tables.write_batch(df, path, 1)
    assert spark.read.parquet(path).count() == 2


def test_one_file_per_trigger_jobs_match_per_file_ticks(spark, landed, tmp_path):
    lines = stream_log_lines(spark, landed, max_files_per_trigger=1)
    exposure = counters.start_running_exposure(spark, lines, str(tmp_path / "e"), str(tmp_path / "e-ck"))
    got = sorted((r.file_name, r.purchase_count, r.add_to_cart_count, r.page_view_count, r.negative_exposure)
                 for r in exposure.batches().collect())
    assert got == [("f000.log", 0, 0, 3, 0), ("f001.log", 2, 1, 5, 2), ("f010.log", 2, 1, 6, 3),
                   ("f020.log", 3, 1, 6, 2)]
    lines = stream_log_lines(spark, landed, max_files_per_trigger=1)
    visitors = counters.start_unique_visitors(spark, lines, str(tmp_path / "v"), str(tmp_path / "v-ck"))
    assert sorted((r.file_name, r.approx_visitors) for r in visitors.batches().collect()) == [
        ("f000.log", 3), ("f001.log", 5), ("f010.log", 5), ("f020.log", 5)]


def test_compaction_keeps_the_live_view(spark, tmp_path):
    folder = str(tmp_path / "landing")
    out, ck = str(tmp_path / "running"), str(tmp_path / "ck")
    land(folder, range(0, 12))
    target = counters.start_running_activity(spark, stream_log_lines(spark, folder, max_files_per_trigger=4), out, ck)
    before = rows_of(target.latest_per_key())
    assert target.compact() == 2
    assert rows_of(target.latest_per_key()) == before
    land(folder, range(12, TICKS))
    target = counters.start_running_activity(spark, stream_log_lines(spark, folder, max_files_per_trigger=4), out, ck)
    (row,) = target.latest_per_key().collect()
    assert (row.purchase_count, row.add_to_cart_count, row.page_view_count) == (3, 1, 6)


def test_processing_time_stream_stops_cleanly_and_resumes(spark, tmp_path):
    from clickflow.streaming.runner import stop_cleanly
    folder = str(tmp_path / "landing")
    out, ck = str(tmp_path / "running"), str(tmp_path / "ck")
    land(folder, range(0, 5))
    counters.start_running_activity(spark, stream_log_lines(spark, folder, max_files_per_trigger=2), out, ck,
                                    processing_time="1 second")
    query = [q for q in spark.streams.active][0]
    stop_cleanly(query)
    land(folder, range(5, TICKS))
    target = counters.start_running_activity(spark, stream_log_lines(spark, folder), out, ck)
    (row,) = target.latest_per_key().collect()
    assert (row.purchase_count, row.add_to_cart_count, row.page_view_count) == (3, 1, 6)


def test_topic_stream_counts_once_per_record_and_quarantines(spark, tmp_path):
    from clickflow.streaming.source import stream_topic_records
    from clickflow.streaming.topic import start_topic_activity
    export = str(tmp_path / "export")
    good = [(_line(a) + "\n").encode() for a in ["purchase", "page_view", "page_view"]]
    # Made-up records: offset 1 exported twice, a value resent at offset 3, one bad UTF-8 value.
    rows = [("web-activity", 0, 0, good[0]), ("web-activity", 0, 1, good[1]), ("web-activity", 0, 1, good[1]),
            ("web-activity", 0, 3, good[1]), ("web-activity", 0, 4, b"\xff\xfe\n")]
    df = spark.createDataFrame(
        [(t, p, o, datetime(2024, 1, 1), 0, None, bytearray(v)) for t, p, o, v in rows],
        "topic string, partition int, offset long, timestamp timestamp_ntz, timestamp_type int, key binary, "
        "value binary")
    df.coalesce(1).write.parquet(export)
    target = start_topic_activity(spark, stream_topic_records(spark, export), str(tmp_path / "o"),
                                  str(tmp_path / "o-ck"), quarantine=str(tmp_path / "q"))
    (row,) = target.latest_per_key().collect()
    assert (row.purchase_count, row.page_view_count) == (1, 2)
    bad = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r.offset, r.reason) for r in bad] == [(4, "bad_utf8")]


def test_scheduled_compaction(spark, landed, tmp_path):
    lines = stream_log_lines(spark, landed, max_files_per_trigger=2)
    target = counters.start_running_activity(spark, lines, str(tmp_path / "r"), str(tmp_path / "r-ck"),
                                             compact_every=4)
    assert target._latest_snapshot() == 7
    (row,) = target.latest_per_key().collect()
    assert (row.purchase_count, row.add_to_cart_count, row.page_view_count) == (3, 1, 6)
