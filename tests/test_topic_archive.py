"""The topic archive keeps each record once and finds missing offsets across ranges and days."""

from datetime import date, datetime

import pytest

from clickflow import schemas
from clickflow.streaming.source import stream_topic_records
from clickflow.streaming.topic_archive import start_topic_archive
from tests.conftest import rows_of


@pytest.mark.parametrize("offsets_per_range", [1, 4, 1000])
def test_archive_reports_gaps(spark, tmp_path, offsets_per_range):
    export, out, checkpoint = (str(tmp_path / n) for n in ("export", "archive", "checkpoint"))

    def export_records(*places):
        # Values made up for the test; one is not UTF-8.
        rows = [("t", p, o, datetime(2024, 1, day, 23), 0, None, bytearray(b"\xff\n")) for p, o, day in places]
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(export)
        return start_topic_archive(spark, stream_topic_records(spark, export, max_files_per_trigger=1), out, checkpoint)

    export_records((0, 5, 1), (0, 6, 1), (0, 12, 2), (1, 3, 1))
    archive = export_records((0, 12, 2), (0, 9, 1), (0, 20, 2))
    assert rows_of(archive.report(offsets_per_range)) == [
        ("t", 0, date(2024, 1, 1), 3, 6, 5, 9, 2), ("t", 0, date(2024, 1, 2), 2, 4, 12, 20, 9), ("t", 1, date(2024, 1, 1), 1, 2, 3, 3, 0)]
    assert {bytes(r.value) for r in archive.records().collect()} == {b"\xff\n"}
