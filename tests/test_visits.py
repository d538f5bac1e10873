"""Visitor jobs on made-up lines of which one visitor wrote most."""

import random
import re
from datetime import datetime

import pytest

from clickflow import schemas
from clickflow.operators import visits
from clickflow.plans import visitors
from tests.conftest import assert_same, duck, rows_of, sql_rows

HOUR = 3_600_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    values = []
    for i in range(3000):
        visitor = "crawler" if i % 4 else rng.choice(["", "a", "b", "c"])
        # Pauses around the session limit, equal times, times before 1970 and blocks without an outside referrer.
        ts = rng.choice([-2 * HOUR, 0, 500 * HOUR]) + rng.randrange(0, 60 * HOUR, 600_000)
        referrer = rng.choice(["Internal"] * 30 + ["", "Search", "search"])
        action = rng.choice(["page_view"] * 5 + ["add_to_cart", "purchase", "refund"])
        values.append(f"{ts}\t{referrer}\t{action}\t\t{visitor}\tPage-{i % 3}\tproduct {rng.randrange(40)}")
    values += values[:50] + [f"{2**63 - 1}\tSearch\tpurchase\t\tfar\tp\tx", f"{-(2**63) + 1}\tSearch\tpage_view\t\tfar\tp\tx", "not a line"]
    rows = [(i, f"f{i // 200}", i % 200, datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    root = tmp_path_factory.mktemp("lines")
    spark.createDataFrame(rows, schemas.LOG_LINES).toPandas().to_parquet(root / "weblog_lines.parquet", coerce_timestamps="us")
    return str(root)


@pytest.mark.parametrize("job,sql", [
    (visitors.purchase_attribution, visitors.ATTRIBUTION_SQL),
    (visitors.product_funnel, visitors.FUNNEL_SQL),
    (visitors.products_viewed_together, visitors.VIEWED_TOGETHER_SQL),
    (visitors.visitor_sessions, visitors.SESSIONS_SQL.replace("ts_ms - lag(ts_ms) OVER w", "ts_ms::HUGEINT - lag(ts_ms) OVER w")),
], ids=["attribution", "funnel", "together", "sessions"])
def test_one_visitor_with_most_lines(spark, folder, monkeypatch, job, sql):
    monkeypatch.setattr(visits, "PAIRED", 7)
    assert_same(rows_of(job(spark, folder)), sql_rows(duck(folder), sql))


def test_no_task_orders_all_events_of_a_visitor(spark, folder):
    """Windows over a whole visitor only see rows that were grouped before."""
    for job in (visitors.visitor_sessions, visitors.purchase_attribution):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and all("block" in w or "part" in w for w in windows)


def test_parts_of_sessions_are_grouped_where_the_windows_put_them(spark, folder):
    plan = visitors.visitor_sessions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(visitor#\d+, block#", plan)
    assert not re.search(r"Exchange hashpartitioning\(visitor#\d+, part#\w+, product#", plan)


def test_whole_sessions_stay_where_their_events_are(spark, folder):
    """Between the events of one block and its sessions there is no further shuffle."""
    plan = visitors.visitor_sessions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert re.fullmatch(r"visitor#\d+, block#\w+", shuffles[0])


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_sessions_over_several_blocks_and_odd_rows(spark, broadcast):
    minute = 60_000
    times = [(5, "p"), (50, "p"), (75, "q"), (100, None), (125, "p"), (170, "r"), (170, "r"), (400, None)]
    rows = [(i, t * minute, f"r{i}", "purchase", "v", f"g{i}", p) for i, (t, p) in enumerate(times)]
    # Rows without a visitor or a time are in no session. One line id comes twice, at one moment.
    rows += [(90, minute, "r", "purchase", None, "g", "p"), (91, None, "r", "purchase", "v", "g", "p"), (92, 0, "b", None, "", None, "p"), (92, 0, "a", None, "", None, "p")]
    events = spark.createDataFrame(rows, "line_id long, ts_ms long, referrer string, action string, visitor string, page string, product string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = rows_of(visits.sessions(events))
        assert rows_of(visits.sessions(events.limit(0))) == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == sorted([
        ("", 0, 0, 2, 0, 0, 0, 1, "a", None), ("v", 5 * minute, 5 * minute, 1, 1, 0, 0, 1, "r0", "g0"), ("v", 50 * minute, 125 * minute, 4, 4, 0, 0, 2, "r1", "g1"),
        ("v", 170 * minute, 170 * minute, 2, 2, 0, 0, 1, "r5", "g5"), ("v", 400 * minute, 400 * minute, 1, 1, 0, 0, 0, "r7", "g7")], key=repr)
