"""Readers: raw text logs (batch and stream), value lists, audience day folders."""

import calendar
import io
import contextlib
import os
from datetime import datetime

from clickflow import schemas
from clickflow.operators import parse, rollups
from clickflow.plans.audience import poi_audience_day_job
from clickflow.sources.lists import read_value_list
from clickflow.sources.logs import read_log_files
from clickflow.streaming import counters
from clickflow.streaming.runner import few_listing_tasks, start_stream
from clickflow.streaming.source import stream_log_lines, stream_topic_records
from tests.conftest import rows_of
from tests.test_units import GOLDEN


def _write_text(folder, name, lines, when):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    epoch = calendar.timegm(when.timetuple())
    os.utime(path, (epoch, epoch))


def test_text_logs_batch_and_stream_agree(spark, tmp_path):
    folder = str(tmp_path / "land")
    _write_text(folder, "a.log", GOLDEN[:4], datetime(2024, 1, 1, 1))
    _write_text(folder, "b.log", GOLDEN[4:] + ["garbage"], datetime(2024, 1, 1, 2))
    lines = read_log_files(spark, folder)
    times = {r.file_name: r.file_time for r in lines.select("file_name", "file_time").distinct().collect()}
    assert times == {"a.log": datetime(2024, 1, 1, 1), "b.log": datetime(2024, 1, 1, 2)}
    events = parse.parse_activity(lines, keep=("file_name",), with_props=False)
    batch = rows_of(rollups.activity_by_product(events, ("file_name",) + rollups.HOURLY_KEY))
    stream = stream_log_lines(spark, folder, fmt="text", max_files_per_trigger=1)
    out = counters.start_batch_counts(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert rows_of(out.batches().drop("batch_no")) == batch
    assert sorted(out.batches().select("batch_no").distinct().toPandas()["batch_no"]) == [0, 1]


def test_value_list_keeps_whole_lines(spark, tmp_path):
    path = tmp_path / "products.csv"
    # Made-up product lines with a quoted comma, non-ASCII text, a repeat, CRLF ends.
    path.write_bytes('Acme,Soap\r\nZed,"Tea, Grün"\r\nAcme,Soap\r\n Lone ,Item \r\n'.encode("utf-8"))
    values = [r.value for r in read_value_list(spark, str(path)).collect()]
    assert sorted(values) == sorted(["Acme,Soap", 'Zed,"Tea, Grün"', "Acme,Soap", " Lone ,Item "])


def test_audience_day_job_reads_one_folder(spark, tmp_path):
    root = str(tmp_path / "audience")
    # Made-up audience lines in two day folders.
    rows = [(2026, 3, 10, "5\t0002\tx"), (2026, 3, 10, "7"), (2026, 3, 10, "3\t0001"), (2026, 3, 11, "9\t0000")]
    spark.createDataFrame(rows, "year int, month int, day int, value string").write.partitionBy(
        "year", "month", "day").text(root)
    job = poi_audience_day_job(spark, root, 2026, 3, 10)
    assert (job.raw_lines, job.parsed_rows, job.dropped_lines) == (3, 2, 1)
    assert (job.first_row.poi_id, job.first_row.nb) == ("0001", "3")
    assert rows_of(job.rows) == [("0001", "3"), ("0002", "5")]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        job.rows.explain()
    assert "PartitionFilters: [isnotnull(year" in plan.getvalue()


def test_hourly_job_over_files_gives_two_results_and_drops(spark, tmp_path):
    from clickflow.plans.landed import hourly_activity
    folder = str(tmp_path / "land")
    _write_text(folder, "a.log", GOLDEN + ["garbage", ""], datetime(2024, 1, 1, 1))
    job = hourly_activity(spark, folder)
    assert job.dropped_lines() == 2
    assert ("Acme,Soap", 1704067200000, 2, 1, 3) in rows_of(job.activity)
    assert ("Acme,Soap", 1704067200000, 3) in rows_of(job.visitors)
    assert job.combined.count() == 3


def test_a_volume_per_trigger_takes_many_small_files_at_once(spark, tmp_path):
    lines = spark.range(8).selectExpr("id AS line_id", "'f' AS file_name", "1 AS line_no", "timestamp_ntz'2026-03-01' AS file_time", "'x' AS value")
    lines.repartition(8).write.parquet(str(tmp_path / "landing"))
    batches = []
    stream = stream_log_lines(spark, str(tmp_path / "landing"), max_bytes_per_trigger=1 << 20)
    start_stream(stream.writeStream.foreachBatch(lambda rows, _: batches.append(rows.count())), str(tmp_path / "checkpoint"))
    assert batches == [8]


def test_a_stream_lists_its_files_in_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(key) == before


def test_a_volume_per_trigger_takes_many_exports_of_a_topic_at_once(spark, tmp_path):
    folder = str(tmp_path / "export")
    spark.createDataFrame([("t", 0, n, None, None, None, b"x") for n in range(6)], schemas.TOPIC_RECORDS).repartition(6).write.parquet(folder)
    sizes = []
    records = stream_topic_records(spark, folder, max_bytes_per_trigger=1 << 20)
    start_stream(records.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())), str(tmp_path / "checkpoint"))
    assert sizes == [6]
