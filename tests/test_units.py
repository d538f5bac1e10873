"""Operators on small rows built here, odd rows included."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickflow.functions.exposure import exposure_ratio, register_exposure_function
from clickflow.functions.time import hour_bucket, hour_label, shifted_date
from clickflow.operators import audience, parse, quality, rollups, sketches, text
from clickflow.operators.synth import synthetic_clickstream
from tests.conftest import rows_of

# Made-up log lines: seven tab-separated fields; the last one has an unknown action.
GOLDEN = [
    "1704067201000\tGoogle\tpage_view\t\tVisitor-1\tPage-1\tAcme,Soap",
    "1704067202000\tBing\tpage_view\t\tVisitor-2\tPage-1\tAcme,Soap",
    "1704067203000\tInternal\tpage_view\tPage-1\tVisitor-3\tPage-2\tAcme,Soap",
    "1704067204000\tDirect\tadd_to_cart\t\tVisitor-1\tPage-2\tAcme,Soap",
    "1704067205000\tDirect\tpurchase\t\tVisitor-1\tPage-2\tAcme,Soap",
    "1704070799999\tOther\tpurchase\t\tVisitor-2\tPage-1\tAcme,Soap",
    "1704070800000\tYahoo\tpage_view\t\tVisitor-1\tPage-1\tAcme,Soap",
    '1704067206000\tGoogle\trefund\t\tVisitor-4\tPage-3\tZed,"Tea, Grün"',
]
H0, H1 = 1704067200000, 1704070800000


def lines_df(spark, values):
    return spark.createDataFrame(
        [(i, "f.log", i + 1, v) for i, v in enumerate(values)], "line_id long, file_name string, line_no int, value string"
    )


def test_golden_rollups(spark):
    events = parse.parse_activity(lines_df(spark, GOLDEN))
    assert rows_of(rollups.activity_by_product(events)) == sorted(
        [("Acme,Soap", H0, 2, 1, 3), ("Acme,Soap", H1, 0, 0, 1), ('Zed,"Tea, Grün"', H0, 0, 0, 0)], key=repr
    )
    assert rows_of(rollups.visitors_by_product(events)) == sorted(
        [("Acme,Soap", H0, 3), ("Acme,Soap", H1, 1), ('Zed,"Tea, Grün"', H0, 1)], key=repr
    )
    legacy = parse.parse_activity(lines_df(spark, GOLDEN), legacy_field_order=True)
    assert rows_of(rollups.visitors_by_product(legacy)) == sorted(
        [("Acme,Soap", H0, 2), ("Acme,Soap", H1, 1), ('Zed,"Tea, Grün"', H0, 1)], key=repr
    )
    daily = rollups.activity_by_product(rollups.with_shifted_date(events), rollups.DAILY_KEY)
    assert ("Acme,Soap", date(2024, 2, 1), 2, 1, 4) in rows_of(daily)


# Deliberately malformed lines, made up for the test, with whether each is kept.
MALFORMED = [
    ("", False),
    ("1\ta\tb\tc\td\te", False),
    ("1\ta\tb\tc\td\te\tf\tg", False),
    ("1\ta\tb\tc\td\te\t", False),
    ("1\ta\tb\tc\td\te\tf\t\t\t", True),
    ("1\ta\t\tc\td\te\tf", True),
    ("abc\ta\tb\tc\td\te\tf", False),
    ("1.5\ta\tb\tc\td\te\tf", False),
    ("\ta\tb\tc\td\te\tf", False),
    (" 12\ta\tb\tc\td\te\tf", False),
    ("+12\ta\tb\tc\td\te\tf", True),
    ("99999999999999999999\ta\tb\tc\td\te\tf", False),
    ("-1\ta\tb\tc\td\te\tf", True),
    ("1\ta\tb\tc\td\te\tf\r", True),
]


def test_malformed_lines_partition_the_input(spark):
    df = lines_df(spark, [v for v, _ in MALFORMED])
    kept = {r.line_id for r in parse.parse_activity(df).collect()}
    rejected = {r.line_id: r.reason for r in parse.rejected_lines(df).collect()}
    assert kept == {i for i, (_, ok) in enumerate(MALFORMED) if ok}
    assert set(rejected) | kept == set(range(len(MALFORMED))) and not set(rejected) & kept
    assert rejected[0] == rejected[1] == rejected[3] == "field_count"
    assert rejected[6] == rejected[7] == rejected[9] == rejected[11] == "bad_timestamp"


def test_minus_one_is_hour_zero_and_trailing_tabs_do_not_count(spark):
    df = lines_df(spark, ["-1\ta\tb\tc\td\te\tf", "1\ta\tb\tc\td\te\tf\t\t\t"])
    rows = parse.parse_activity(df).orderBy("line_id").collect()
    assert rows[0].timestamp_hour == 0 and rows[0].ts_ms == -1
    assert rows[1].product == "f" and rows[1].input_props == {}


def test_strict_mode_fails_on_bad_timestamp(spark):
    df = lines_df(spark, ["abc\ta\tb\tc\td\te\tf"])
    with pytest.raises(Exception):
        parse.parse_activity(df, strict=True).collect()


def test_time_keys(spark):
    df = spark.createDataFrame([(-1,), (5_400_000,), (1772719200000,)], "t long")
    out = df.select(hour_bucket(F.col("t")).alias("h")).collect()
    assert [r.h for r in out] == [0, 3_600_000, 1772719200000]
    days = spark.createDataFrame([(1706572800000,), (1706659200000,), (1709078400000,)], "t long")
    assert [r.d for r in days.select(shifted_date(F.col("t")).alias("d")).collect()] == [
        date(2024, 2, 29), date(2024, 2, 29), date(2024, 3, 28)]
    labels = spark.createDataFrame([(1772719200000,)], "t long").select(hour_label(F.col("t")).alias("l"))
    assert labels.first().l == "03-05 14:00:00"


def test_exposure_ratio_column_and_sql(spark):
    df = spark.createDataFrame([(7, 2), (5, 0), (0, 3)], "v long, p long")
    assert [r.r for r in df.select(exposure_ratio(F.col("v"), F.col("p")).alias("r")).collect()] == [3, 0, 0]
    name = register_exposure_function(spark)
    assert spark.sql(f"SELECT {name}(7, 2) AS r").first().r == 3


def test_word_count_whitespace_rules(spark):
    # Made-up text: a vertical tab separates tokens, a no-break space does not.
    docs = spark.createDataFrame([("red fox  red Red",), ("a\x0bb c d",), (None,)], "text string")
    got = dict(text.word_count(docs).collect())
    assert got == {"red": 2, "fox": 1, "Red": 1, "a": 1, "b": 1, "c d": 1}


def test_audience_parsing(spark):
    # Made-up audience lines, including short and padded ones.
    lines = spark.createDataFrame(
        [(2026, 3, 10, v) for v in ["5\t0001\tx", "7", "", "\t0002", " 12\t0003\t\t", "n/a\t 0004"]],
        "year int, month int, day int, value string",
    )
    parsed = rows_of(audience.parse_audience(lines, keep=()))
    assert parsed == sorted([("0001", "5"), ("0002", ""), ("0003", " 12"), (" 0004", "n/a")], key=repr)
    counts = audience.audience_line_counts(lines).first()
    assert (counts.raw_lines, counts.parsed_rows) == (6, 4)
    dated = spark.createDataFrame(
        [(v,) for v in ["2026-03-05\tP1\ta\tb\tc\td\te", "2026-02-30\tP2\ta\tb\tc\td\te",
                        "2026-3-5\tP3\ta\tb\tc\td\te", "2026-03-05\tP4\ta\tb\tc\td",
                        "2026-03-05 \tP5\ta\tb\tc\td\te"]], "value string")
    assert rows_of(audience.parse_dated_audience(dated)) == [("P1", date(2026, 3, 5), 2026, 3, 5)]


def test_late_lines_are_found_across_blocks_with_one_sort_and_no_join(spark, capsys):
    # Made-up times; None stands for a rejected line.
    times = [50, 10, None, 60, 55, 70, None, 65, 5]
    lines = spark.createDataFrame([("a", i, t) for i, t in enumerate(times)] + [("b", 0, 1), ("b", 5, 2)], "file_name string, line_no int, ts_ms long")
    flagged = quality.with_out_of_order(lines, block_lines=2)
    assert flagged.columns == [*lines.columns, "out_of_order"] and flagged.count() == lines.count()
    assert sorted(r.line_no for r in flagged.where("out_of_order").collect()) == [1, 4, 7, 8]
    flagged.explain()
    assert "Join" not in capsys.readouterr().out


def test_spark_sketches_merge_equals_direct(spark):
    # Made-up visitors: 3000 distinct over 30 hours, with repeats.
    events = spark.range(9000).select(
        F.lit("p").alias("product"), (F.col("id") % 30).alias("timestamp_hour"),
        F.concat(F.lit("Visitor-"), (F.col("id") % 3000).cast("string")).alias("visitor"))
    per_hour = sketches.visitor_sketches(events)
    merged = sketches.merge_sketches(per_hour, ("product",)).first().approx_visitors
    assert abs(merged - 3000) <= 0.035 * 3000
    direct = sketches.approx_visitors(events).collect()
    assert all(abs(r.approx_visitors - 100) <= 10 for r in direct)


def test_synthetic_clickstream_is_deterministic_and_shaped(spark):
    products = spark.createDataFrame([("A,x",), ('B,"y, z"',), ("A,x",)], "value string")
    referrers = spark.createDataFrame([(r,) for r in ["Search", "Direct", "Internal"]], "value string")
    a = synthetic_clickstream(spark, products, referrers, files=600, records=200, seed=3)
    b = synthetic_clickstream(spark, products.repartition(3), referrers, files=600, records=200, seed=3)
    assert a.exceptAll(b).count() == 0 and a.count() == 120_000
    shares = {r.action: r["count"] / 120_000 for r in a.groupBy("action").count().collect()}
    assert abs(shares["purchase"] - 0.02745) < 0.005
    assert abs(shares["add_to_cart"] - 0.02715) < 0.005
    internal = a.where("referrer = 'Internal'").where("prev_page = ''").count()
    assert internal == 0 and a.where("referrer <> 'Internal' AND prev_page <> ''").count() == 0
    ordered = a.groupBy("file_no").agg(F.min("ts_ms"), F.max("ts_ms"))
    assert ordered.count() == 600


def test_extreme_timestamps_do_not_fail_day_keys(spark):
    # Made-up lines with timestamps at the ends of the bigint range.
    df = lines_df(spark, ["9223372036854775807\ta\tpurchase\tc\td\te\tf", "-9223372036854775808\ta\tb\tc\td\te\tf"])
    rows = rollups.with_shifted_date(parse.parse_activity(df)).select("ts_ms", "shifted_date").collect()
    assert sorted(r.ts_ms for r in rows) == [-9223372036854775808, 9223372036854775807]
    assert all(r.shifted_date is None for r in rows)


def test_strict_quarantine_fails_the_job(spark):
    from clickflow.plans import hourly
    from tests.conftest import tables_dir
    with pytest.raises(Exception):
        hourly.malformed_line_quarantine(spark, tables_dir("sf0.001"), strict=True)
