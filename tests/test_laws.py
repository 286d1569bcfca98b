"""Tests for invariants that must hold for any input."""

from itertools import combinations

from hypothesis import example, given
from hypothesis import strategies as st

from clipshelf.operators.merge import merge_keep_first, get_updated_rows
from clipshelf.plans import keywords, offers, requests
from tests import odd_tables
from tests.helpers import make_df, collect_tuples
from tests.rows import make_collect_run, make_offer

KEYS = st.lists(st.none() | st.sampled_from("abcdefgh"), min_size=5)


@given(st.lists(st.integers(-60, 600), min_size=10))
@example([0, -3, 49, 50, 100, 120])
def test_pagination_splits_limit_into_full_pages_and_remainder(spark, limits):
    runs_df = make_df(
        spark,
        "collect_runs",
        [make_collect_run(run, offer_limit=limit) for run, limit in enumerate(limits)],
    )
    page_requests = collect_tuples(
        requests.build_page_requests(runs_df), "run_id", "page_offset", "page_limit"
    )
    for run, limit in enumerate(limits):
        offsets, sizes = zip(
            *(page for run_id, *page in page_requests if run_id == run)
        )
        assert offsets == tuple(range(0, max(limit, 1), 50))
        assert sum(sizes) == max(limit, 0) and set(sizes[:-1]) <= {50}


@given(KEYS, KEYS)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, first_keys, second_keys
):
    def merge(existing: list[tuple], incoming: list[tuple]) -> list[tuple]:
        dfs = make_df(spark, "id int, key string", existing), make_df(
            spark, "place int, key string", incoming
        )
        return collect_tuples(
            merge_keep_first(*dfs, ["key"], "id", ["place"]).selectExpr(
                "coalesce(id, place)", "key"
            )
        )

    first_batch = list(enumerate(first_keys))
    second_batch = list(enumerate(second_keys, len(first_keys)))
    first_result = merge([], first_batch)
    full_result = merge([], second_batch + first_batch)
    assert set(first_result) <= set(full_result)
    assert (
        merge(first_result, second_batch)
        == merge(full_result, second_batch)
        == full_result
    )


@given(
    st.lists(
        st.fixed_dictionaries(
            {},
            optional={
                "seller_commission_rate": st.sampled_from(odd_tables.RATES),
                "price": st.sampled_from(odd_tables.PRICES),
                "stock": st.none() | st.integers(-1, 200),
                "shop_rating": st.none() | st.floats(),
                "historical_sold": st.none() | st.integers(0, 60),
            },
        ),
        min_size=40,
    )
)
def test_each_offer_is_either_eligible_or_rejected_with_reason(spark, overrides):
    parsed_df = offers.parse_offers(
        make_df(
            spark,
            "offers",
            [
                make_offer(offer_id, **fields)
                for offer_id, fields in enumerate(overrides)
            ],
        )
    )
    eligible_df = offers.filter_eligible(parsed_df)
    rejected_df = offers.filter_rejected(parsed_df).filter("size(reasons) > 0")
    assert sorted(
        collect_tuples(eligible_df, "offer_id")
        + collect_tuples(rejected_df, "offer_id")
    ) == collect_tuples(parsed_df, "offer_id")


def test_get_updated_rows_returns_only_changed_rows(spark):
    nan = float("nan")
    existing_df = make_df(
        spark,
        "key int, value double",
        [(1, 1.0), (2, None), (3, nan), (4, None), (5, 1.0), (6, 1.0)],
    )
    updates_df = make_df(
        spark,
        "key int, value double",
        [(1, 1.0), (2, None), (3, nan), (4, 2.0), (5, None)],
    )
    assert collect_tuples(get_updated_rows(existing_df, updates_df, ["key"])) == [
        (4, 2.0),
        (5, None),
    ]


def test_keyword_overlap_counts_shared_item_once_per_pair(spark):
    names = [f"keyword {number:03d}" for number in range(100)]
    offers_df = make_df(
        spark,
        "offers",
        [make_offer(offer_id, keyword=name) for offer_id, name in enumerate(names)],
    )
    overlaps = collect_tuples(
        keywords.compute_keyword_overlap(offers_df), "keyword_a", "keyword_b", "shared"
    )
    assert overlaps == [(*pair, 1) for pair in combinations(names, 2)]
