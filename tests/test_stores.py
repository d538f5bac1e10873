"""Stored rollups: appends, partition overwrite and the late-data merge keep their laws."""

import os

from pyspark.sql import functions as F

from clickflow.functions.time import wall_clock
from clickflow.plans import daily
from clickflow.session import new_work_path
from clickflow.sources.logs import read_log_files, table_path
from tests.conftest import rows_of, tables_dir


def test_append_twice_doubles_and_overwrite_is_idempotent(spark):
    folder = tables_dir("sf0.001")
    path = new_work_path(spark, "t-daily")
    once = rows_of(daily.daily_rollup_store_job(spark, folder, location=path))
    twice = rows_of(daily.daily_rollup_store_job(spark, folder, location=path))
    assert sorted(once * 2, key=repr) == twice
    path2 = new_work_path(spark, "t-daily")
    first = rows_of(daily.daily_rollup_store_overwrite(spark, folder, location=path2))
    again = rows_of(daily.daily_rollup_store_overwrite(spark, folder, location=path2))
    assert first == again == once
    assert all("shifted_date=" in d for d in os.listdir(path2.replace("file:", "")) if not d.startswith(("_", ".")))


def test_merge_counts_each_file_once(spark):
    folder = tables_dir("sf0.001")
    lines = spark.read.parquet(table_path(folder, "weblog_lines"))
    store = daily.HourlyRollupStore(spark, new_work_path(spark, "t-hourly"))
    assert store.merge(lines.where(F.col("file_time") < wall_clock(daily.DEFAULT_SPLIT_TIME))) > 0
    assert store.merge(lines) > 0
    after = rows_of(store.read())
    assert store.merge(lines) == 0
    assert store.merge(lines.limit(0)) == 0
    assert rows_of(store.read()) == after
    assert rows_of(daily.rollup_late_data_merge(spark, folder)) == after


def test_merge_redoes_files_of_an_unfinished_merge(spark):
    folder = tables_dir("sf0.001")
    lines = spark.read.parquet(table_path(folder, "weblog_lines"))
    early = lines.where(F.col("file_time") < wall_clock(daily.DEFAULT_SPLIT_TIME))
    store = daily.HourlyRollupStore(spark, new_work_path(spark, "t-hourly"))
    store.merge(early)
    # A merge that listed the remaining files and stopped before replacing its days.
    late_files = lines.join(early.select("file_name").distinct(), "file_name", "left_anti").select("file_name")
    late_files.distinct().withColumn("merge_id", F.lit("unfinished")).write.mode("append").parquet(store.files_path)
    assert store.merge(lines) > 0
    assert rows_of(store.read()) == rows_of(daily.rollup_late_data_merge(spark, folder))


def test_compacted_merges_keep_every_count_and_file(spark):
    store = daily.HourlyRollupStore(spark, new_work_path(spark, "merges"), compact_every=3)
    line = "1704067201000\tDirect\tpage_view\t\tVisitor-1\tPage-1\t{}"
    for i in range(7):
        lines = spark.createDataFrame([(f"f{n}", line.format("ab"[n % 2])) for n in range(i + 1)], "file_name string, value string")
        assert store.merge(lines) == 1
        assert store.current_merges().count() == (1, 2, 1, 2, 1, 2, 1)[i]
        assert store.merge(lines) == 0
    assert sorted((r["product"], r.page_view_count) for r in store.read().collect()) == [("a", 4), ("b", 3)]


def test_merges_keep_hours_far_outside_the_calendar(spark):
    def line(name, ms):
        return (name, f"{ms}\tDirect\tpurchase\t\tVisitor-1\tPage-1\tBrand,Thing")

    store = daily.HourlyRollupStore(spark, new_work_path(spark, "t-hourly"))
    for name, ms in (("a", 10**17), ("b", 2 * 10**17), ("c", 10**17)):
        assert store.merge(spark.createDataFrame([line(name, ms)], "file_name string, value string")) == 1
    assert sorted(r["purchase_count"] for r in store.read().collect()) == [1, 2]


def test_lines_with_carriage_returns_survive_files(spark, tmp_path):
    values = ["a\rb", "ends\r", "plain"]
    spark.createDataFrame([(v,) for v in values], "value string").write.text(str(tmp_path / "logs"))
    assert sorted(r["value"] for r in read_log_files(spark, str(tmp_path / "logs")).collect()) == sorted(values)
