"""Streams that callers hold on to: SQL views, empty files, and counts that close by real time."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickflow.streaming import archive, counters
from clickflow.streaming.source import stream_log_lines
from tests.test_streaming import BASE, HOUR, KEY_PRODUCT, _line, land


def test_keys_close_while_no_file_arrives_and_once_across_a_restart(spark, tmp_path):
    folder, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def start(idle_limit_s):
        lines = stream_log_lines(spark, folder, max_files_per_trigger=100)
        return archive.start_idle_totals(spark, lines, out, checkpoint, idle_limit_s=idle_limit_s, processing_time="500 milliseconds")

    land(folder, range(2))
    job = start(600)
    while not (job.query.lastProgress or {}).get("stateOperators") or not job.query.lastProgress["stateOperators"][0]["numRowsTotal"]:
        assert not job.query.awaitTermination(0.3)
    assert not job.all_closed() and job.totals().count() == 0
    job.query.stop()
    land(folder, range(10, 21))
    job = start(1)
    job.stop_when_closed()
    assert [tuple(r) for r in job.totals().collect()] == [(KEY_PRODUCT, HOUR, 3, 1, 6)]


def test_keys_share_one_row_of_state_and_close_on_their_own(spark, tmp_path):
    folder, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    folder.mkdir()

    def land_products(name, numbers):
        values = [_line("page_view", product=f"Product {n}") for n in numbers]
        rows = {"line_id": numbers, "file_name": [name] * len(values), "line_no": pa.array(numbers, pa.int32()), "file_time": pa.array([BASE] * len(values), pa.timestamp("us")), "value": values}
        pq.write_table(pa.table(rows), folder / f"{name}.parquet")

    def start(idle_limit_s):
        lines = stream_log_lines(spark, str(folder), max_files_per_trigger=100)
        return archive.start_idle_totals(spark, lines, out, checkpoint, idle_limit_s=idle_limit_s, processing_time="500 milliseconds", key_groups=1)

    land_products("a", list(range(20)))
    job = start(600)
    while not any(s["numRowsTotal"] for s in (job.query.lastProgress or {}).get("stateOperators", [])):
        assert not job.query.awaitTermination(0.3)
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    job.query.stop()
    land_products("b", [7])
    job = start(2)
    job.stop_when_closed()
    assert sorted(tuple(r) for r in job.totals().collect()) == sorted((f"Product {n}", HOUR, 0, 0, 2 if n == 7 else 1) for n in range(20))
    # The product that came again closes after the others.
    assert [r.n for r in job.closings.batches().groupBy("batch_no").agg(F.count("*").alias("n")).orderBy("batch_no").collect()] == [19, 1]


def _land_empty(folder):
    kinds = [("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()), ("file_time", pa.timestamp("us")), ("value", pa.string())]
    pq.write_table(pa.schema(kinds).empty_table(), f"{folder}/g.parquet")


def test_sql_reads_live_tables_and_an_empty_file_stops_nothing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(folder, range(2))

    def run():
        live = counters.start_live_views(spark, stream_log_lines(spark, folder), str(tmp_path / "live"), str(tmp_path / "live-c"))
        counters.start_latest_batch_view(spark, stream_log_lines(spark, folder), str(tmp_path / "last"), str(tmp_path / "last-c"))
        assert live.query.exception() is None
        both = spark.sql("SELECT purchase_count, add_to_cart_count, page_view_count, approx_visitors FROM live_activity JOIN live_visitors USING (product, timestamp_hour)")
        return [tuple(r) for r in both.collect()], [r.page_view_count for r in spark.table("latest_batch").collect()]

    assert run() == ([(2, 1, 5, 5)], [2])
    _land_empty(folder)
    assert run() == ([(2, 1, 5, 5)], [])
