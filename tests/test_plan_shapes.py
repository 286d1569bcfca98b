"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from clipshelf import Workspace
from clipshelf.plans import pages, reports
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.account_backlog,
        reports.better_paying_twins,
        reports.bundle_draws,
        reports.commission_at_post_time,
        reports.first_eligible_offers,
        reports.offers_within_limit,
        reports.product_rows,
        reports.search_page_links,
        reports.select_product_groups,
        reports.threshold_sweep,
        reports.uploaded_line_report,
        reports.video_draws,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_single_partition_broadcast_cartesian_product_or_python_udf(
    spark, sample_inputs, report
):
    plan = get_executed_plan(report(spark, sample_inputs))
    assert not re.search(
        "SinglePartition|Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan
    )


def test_eligible_offers_pushes_down_filters_and_parses_numbers_once(
    spark, sample_inputs
):
    plan = get_executed_plan(reports.eligible_offers(spark, sample_inputs))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "shop_rating,4.5" in pushed_filters and "historical_sold,30" in pushed_filters
    )
    assert "name" not in read_schema and "video_info_list" not in read_schema
    assert plan.count("regexp_replace") == 3


def test_top_n_limit_is_applied_before_shuffle(spark, sample_inputs):
    assert re.search(
        r"WindowGroupLimit .* 6, Partial",
        get_executed_plan(reports.video_top_products(spark, sample_inputs)),
    )


def test_pages_are_parsed_before_first_shuffle(spark, sample_inputs):
    summaries_df = pages.summarize_pages(
        Workspace(spark, sample_inputs).read("offer_pages")
    )
    for df, raw_column in (
        (summaries_df, "body#"),
        (reports.search_page_health(spark, sample_inputs), "html#"),
    ):
        post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(df).rpartition(
            "Exchange"
        )
        assert raw_column in pre_shuffle_plan and raw_column not in post_shuffle_plan
