"""Sketch-based batch jobs against exact distinct counts on the shared tables."""

import pytest

from clickflow.plans import hourly
from tests.conftest import duck, tables_dir


def _check(pairs):
    loose = [abs(e - x) <= max(2, 0.10 * x) for e, x in pairs]
    tight = [abs(e - x) <= max(1, 0.035 * x) for e, x in pairs]
    assert all(loose) and sum(tight) >= 0.95 * len(tight)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_visitors_by_product(spark, sf):
    folder = tables_dir(sf)
    exact = {(p, h): n for p, h, n in duck(folder).sql(hourly.VISITORS_BY_PRODUCT_SQL).fetchall()}
    got = {(r.product, r.timestamp_hour): r.approx_visitors
           for r in hourly.approx_visitors_by_product(spark, folder).collect()}
    assert set(got) == set(exact)
    _check([(got[k], exact[k]) for k in exact])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_visitor_sketch_rollup(spark, sf):
    folder = tables_dir(sf)
    from clickflow.operators.parse import PARSED_EVENTS_SQL
    exact = dict(duck(folder).sql(
        f"SELECT product, count(DISTINCT visitor) FROM ({PARSED_EVENTS_SQL}) GROUP BY product").fetchall())
    got = {r.product: r.approx_visitors for r in hourly.visitor_sketch_rollup(spark, folder).collect()}
    assert set(got) == set(exact)
    _check([(got[k], exact[k]) for k in exact])
