"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from clipshelf.plain_sql import inline_views
from clipshelf.plans import reports
from tests.helpers import records, run_sql


@pytest.fixture(params=["large", "odd"])
def inputs(request) -> str:
    """Provide two datasets: one large enough to make the sketches inexact, and one with edge cases."""
    return request.getfixturevalue(f"{request.param}_inputs")


def test_approx_reach_is_within_five_percent(spark, inputs):
    exact_sql = """
        SELECT keyword, week, count(DISTINCT product_link) AS links, count(DISTINCT shopid) AS shops
        FROM (SELECT *, date_trunc('week', fetched_at)::DATE AS week FROM parsed_offers)
        GROUP BY GROUPING SETS ((keyword, week), (keyword))"""
    estimates = {
        (row["keyword"], row["week"]): row
        for row in records(reports.approx_keyword_reach(spark, inputs))
    }
    for expected in run_sql(inputs, inline_views(exact_sql)).to_pylist():
        estimate = estimates.pop((expected["keyword"], expected["week"]))
        for metric in ("links", "shops"):
            assert estimate[metric] == pytest.approx(expected[metric], rel=0.05)
    assert not estimates


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, inputs):
    exact_sql = """
        SELECT keyword, list(est_commission ORDER BY est_commission) AS commissions
        FROM parsed_offers WHERE est_commission IS NOT NULL GROUP BY keyword"""
    estimates = {
        row["keyword"]: row
        for row in records(reports.approx_commission_quantiles(spark, inputs))
    }
    for expected in run_sql(inputs, inline_views(exact_sql)).to_pylist():
        estimate = estimates.pop(expected["keyword"])
        sorted_commissions = expected["commissions"]
        offer_count = len(sorted_commissions)
        assert estimate["offers"] == offer_count
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect_left(sorted_commissions, estimate[column]) + 1,
                bisect_right(sorted_commissions, estimate[column]) + 1,
            )
            assert any(
                abs(rank - quantile * offer_count) <= 0.005 * offer_count + 1
                for rank in ranks
            )
    assert not estimates
