"""Text ingest with line numbers, events stored once, and the view over stored and live rollups."""

import os

import pytest

from clickflow.streaming import serving
from clickflow.streaming.source import stream_log_lines
from tests.conftest import rows_of
from tests.test_streaming import BASE, HOUR, KEY_PRODUCT, land


def _write(folder, name, lines, time):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (time, time))


def _land_lines(spark, folder, name, minute, values):
    """One landed file; its rows lie in reverse order, as line numbers alone decide."""
    rows = [(minute * 1000 + i, name, i, BASE.replace(minute=minute), v) for i, v in enumerate(values, 1)]
    schema = "line_id bigint, file_name string, line_no int, file_time timestamp_ntz, value string"
    spark.createDataFrame(rows[::-1], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("stored_files", [0, 1, 2, 21])
def test_any_cut_between_stored_and_live_gives_the_same_view(spark, tmp_path, stored_files):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    land(old, range(stored_files))
    land(new, range(stored_files, 21))
    stored = str(tmp_path / "stored")
    older = spark.read.schema("line_id long, value string").parquet(old) if stored_files else spark.createDataFrame([], "line_id long, value string")
    serving.store_rollup(older, stored)
    lines = stream_log_lines(spark, new, max_files_per_trigger=7)
    served = serving.start_serving(spark, stored, lines, str(tmp_path / "out"), str(tmp_path / "checkpoint"), compact_every=2, processing_time="200 milliseconds")
    try:
        served.query.processAllAvailable()
        assert served.query.isActive
        # Five visitors in all; some of them come again in later files.
        assert rows_of(spark.sql("SELECT * FROM product_activity")) == [(KEY_PRODUCT, HOUR, 3, 1, 6, 2, 5)]
        assert spark.table("live_product_activity").count() == (stored_files < 21)
    finally:
        served.query.stop()
