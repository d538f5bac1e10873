"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from clickflow.plans import daily, hourly
from tests.conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rollup_reads_one_column_and_aggregates_before_the_shuffle(spark):
    plan = plan_of(hourly.activity_by_product(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("HashAggregate (") == 2 and plan.count("Exchange (") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_exact_visitors_shuffle_on_the_visitor_first(spark):
    plan = plan_of(hourly.visitors_by_product(spark, tables_dir("sf0.001")))
    partitionings = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(partitionings) == 2
    assert "visitor" in partitionings[0] and "visitor" not in partitionings[1]


def test_top_k_is_not_a_full_sort(spark):
    plan = plan_of(hourly.underexposed_products_hourly(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "Sort (" not in plan


def test_readback_prunes_day_folders(spark):
    plan = plan_of(daily.stored_rollup_readback(spark, tables_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(shifted_date" in plan and "2026-04-05" in plan
