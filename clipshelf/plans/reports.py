"""Read-only report entry points that apply the plans to a directory of input tables.

Each report takes a SparkSession and the input directory. Pass ``store=`` to read the catalogs and video
lists as last written by the jobs, and ``settings=`` to override the default rules.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from clipshelf.operators.lineage import written
from clipshelf.plans import (
    audits,
    bundles,
    catalog,
    drift,
    favorites,
    groups,
    history,
    keywords,
    media,
    offers,
    outcomes,
    pages,
    related,
    replay,
    requests,
    runs,
    search,
    videos,
)
from clipshelf.sources.workspace import WorkspaceOptions, Workspace


def _read_parsed_offers(data: Workspace) -> DataFrame:
    return offers.parse_offers(data.read("offers"))


def _read_search_results(data: Workspace) -> DataFrame:
    return search.parse_search_results(data.read("search_pages"), data.settings.sites)


def request_plan(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List the page requests that each collect run must send."""
    data = Workspace(spark, inputs, **options)
    return requests.build_page_requests(data.read("collect_runs"))


def resume_plan(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return the page to resume from for each unfinished keyword search."""
    data = Workspace(spark, inputs, **options)
    return requests.find_unfinished_searches(
        *data.read_all("collect_runs", "offer_pages", "offers")
    )


def page_acceptance(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report whether each received offer page was accepted, or why it was rejected."""
    data = Workspace(spark, inputs, **options)
    return pages.classify_pages(data.read("offer_pages"))


def offer_counts(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count pages and accepted offers per page, search, run and overall."""
    return pages.count_offers(page_acceptance(spark, inputs, **options))


def eligible_offers(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return the offers that meet the commission, rating, sales and stock thresholds."""
    data = Workspace(spark, inputs, **options)
    return offers.filter_eligible(_read_parsed_offers(data), data.settings.eligibility)


def product_rows(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Preview the catalog row for each eligible offer."""
    data = Workspace(spark, inputs, **options)
    collect_runs = data.read("collect_runs")
    return offers.build_eligible_products(
        _read_parsed_offers(data), collect_runs, data.settings.eligibility
    )


def first_eligible_offers(
    spark: SparkSession,
    inputs: str,
    *,
    count: int = 1,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Return the first ``count`` eligible offers of each keyword search."""
    data = Workspace(spark, inputs, **options)
    return offers.take_first_eligible(
        _read_parsed_offers(data), data.settings.eligibility, count
    )


def offers_within_limit(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return each keyword's offers, up to its run's offer limit."""
    data = Workspace(spark, inputs, **options)
    return offers.apply_offer_limit(*data.read_all("offers", "collect_runs"))


def rate_parse_audit(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find offers whose decimal commission rate is inflated by digits-only parsing."""
    data = Workspace(spark, inputs, **options)
    return offers.find_misparsed_rates(
        _read_parsed_offers(data), data.settings.eligibility
    )


def threshold_sweep(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the offers, links and shops that would be eligible under looser or stricter thresholds."""
    data = Workspace(spark, inputs, **options)
    return offers.sweep_thresholds(_read_parsed_offers(data), data.settings.eligibility)


def sales_velocity(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute each item's sales rate between observation dates."""
    data = Workspace(spark, inputs, **options)
    return history.compute_daily_sales(data.read("offers"))


def keyword_funnel(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute each keyword's funnel, from offers seen to new catalog products."""
    data = Workspace(spark, inputs, **options)
    return keywords.compute_keyword_funnel(
        _read_parsed_offers(data), data.read("products"), data.settings.eligibility
    )


def keyword_overlap(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find keyword pairs that return the same items, to identify redundant keywords."""
    data = Workspace(spark, inputs, **options)
    return keywords.compute_keyword_overlap(data.read("offers"))


def keyword_cover(
    spark: SparkSession,
    inputs: str,
    *,
    count: int = 5,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Greedily select up to ``count`` keywords per account that together cover the most eligible products."""
    data = Workspace(spark, inputs, **options)
    return keywords.greedy_set_cover(
        _read_parsed_offers(data), data.settings.eligibility, count
    )


def approx_keyword_reach(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Estimate distinct product and shop counts for each keyword, per week and overall."""
    data = Workspace(spark, inputs, **options)
    return keywords.estimate_weekly_reach(data.read("offers"))


def approx_commission_quantiles(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Estimate the median and upper percentiles of commission per keyword."""
    return keywords.estimate_commission_quantiles(
        _read_parsed_offers(Workspace(spark, inputs, **options))
    )


def approx_frequent_title_words(
    spark: SparkSession,
    inputs: str,
    *,
    min_share: float = 0.01,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Find the most frequent title words, as candidates for keywords and hashtags."""
    data = Workspace(spark, inputs, **options)
    return keywords.find_frequent_title_words(data.read("offers"), min_share)


def title_lead_words(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count offers, items and shops by the first three words of the title."""
    data = Workspace(spark, inputs, **options)
    return keywords.summarize_title_labels(data.read("offers"))


def catalog_upsert_metrics(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the existing, new, merged and distinct rows in each run's catalog upsert."""
    data = Workspace(spark, inputs, **options)
    return catalog.compute_merge_history(
        _read_parsed_offers(data), data.read("products"), data.settings.eligibility
    )


def stale_products(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find products whose latest offer is no longer eligible, along with their pending videos."""
    data = Workspace(spark, inputs, **options)
    products, video_lists = data.read_all("products", "videos")
    return catalog.find_stale_products(
        products, _read_parsed_offers(data), video_lists, data.settings.eligibility
    )


def link_identifiers(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Extract the shop and product IDs from each product link and report mismatches."""
    data = Workspace(spark, inputs, **options)
    return audits.audit_link_ids(data.read("products"))


def shared_phrases(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find products that get no videos because an earlier product has the same search phrase."""
    data = Workspace(spark, inputs, **options)
    return audits.find_phrase_conflicts(data.read("products"))


def better_paying_twins(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find products that another shop lists under the same title for a higher commission."""
    data = Workspace(spark, inputs, **options)
    return audits.find_better_paying_duplicates(data.read("products"))


def open_product_groups(
    spark: SparkSession,
    inputs: str,
    *,
    column: str = "keyword",
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Group the catalog by ``column`` and return the groups with enough available (unposted, in-stock) products."""
    data = Workspace(spark, inputs, **options)
    return groups.find_available_groups(data.read("products"), column)


def selected_products(
    spark: SparkSession,
    inputs: str,
    *,
    column: str = "shop_id",
    count: int = 1,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Return the available products in ``count`` random groups per account, or in all groups if ``count <= 0``."""
    data = Workspace(spark, inputs, **options)
    return groups.sample_groups(data.read("products"), column, count, seed)


def select_product_groups(
    spark: SparkSession,
    inputs: str,
    *,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Sample three shops per account to post from, each with a list of its available products."""
    sampled = selected_products(
        spark, inputs, column="shop_id", count=3, seed=seed, **options
    )
    return groups.list_members(sampled, "shop_id")


def selected_keyword_products(
    spark: SparkSession,
    inputs: str,
    *,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Sample three keywords per account and return one row per available product, regardless of group size."""
    sampled = selected_products(
        spark, inputs, column="keyword", count=3, seed=seed, **options
    )
    detail_cols = ("link", "title", "shop_id", "stock", "est_commission")
    return sampled.select(
        "product_row", "account", "keyword", "pick_no", "group_size", *detail_cols
    )


def related_requests(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List catalog items whose related items were never requested, or whose latest lookup failed."""
    data = Workspace(spark, inputs, **options)
    return related.find_pending_lookups(*data.read_all("products", "related_pages"))


def related_families(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find the connected components of the related-item graph, as larger candidate pools for bundles."""
    data = Workspace(spark, inputs, **options)
    return related.find_item_families(data.read("related_pages"))


def related_rank(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute each item's PageRank in the related-item graph."""
    data = Workspace(spark, inputs, **options)
    return related.compute_centrality(data.read("related_pages"))


def related_reach(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find items outside all catalogs that are reachable through related-item lists, with their hop counts."""
    data = Workspace(spark, inputs, **options)
    return related.find_undiscovered_items(*data.read_all("related_pages", "products"))


def search_requests(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Build the video search URL for every phrase in the catalogs."""
    data = Workspace(spark, inputs, **options)
    return search.build_search_urls(data.read("products"), data.settings.sites)


def pending_video_searches(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List the video searches that each collect run still needs to send or retry for its retained products."""
    data = Workspace(spark, inputs, **options)
    logs = data.read_all("offers", "offer_pages")
    collect_runs = runs.with_landing_type(data.read("collect_runs"), *logs)
    phrases = runs.count_kept_phrases(
        written(
            runs.get_received_offers(collect_runs, *logs, data.settings.eligibility)
        )
    )
    return search.find_unanswered_searches(
        search.with_search_outcomes(phrases, _read_search_results(data)),
        data.settings.sites,
    )


def search_page_links(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Extract the video links from saved search pages, in document order."""
    return search.explode_result_links(
        _read_search_results(Workspace(spark, inputs, **options))
    )


def search_page_health(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the video searches per day that returned results, were empty or failed."""
    return search.compute_daily_health(
        _read_search_results(Workspace(spark, inputs, **options))
    )


def phrase_clusters(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Cluster search phrases that return the same videos."""
    return search.cluster_phrases(
        _read_search_results(Workspace(spark, inputs, **options))
    )


def orphan_videos(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find videos for which no bundle can be built."""
    data = Workspace(spark, inputs, **options)
    return videos.find_orphan_videos(*data.read_all("videos", "products"))


def creator_ranking(
    spark: SparkSession,
    inputs: str,
    *,
    count: int = 10,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Return each account's top creators by video count."""
    data = Workspace(spark, inputs, **options)
    return videos.get_top_creators(data.read("videos"), count)


def shop_scorecard(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Summarize products, commission and pending videos for each shop in a catalog."""
    data = Workspace(spark, inputs, **options)
    return videos.score_shops(*data.read_all("products", "videos"))


def account_backlog(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the videos each account can still post, to identify accounts that need another collect run."""
    data = Workspace(spark, inputs, **options)
    tables = data.read_all(
        "collect_runs", "products", "videos", "publish_attempts", "media_files"
    )
    return videos.compute_backlog(*tables, data.settings.media)


def media_inventory(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List every file in the media directory with its area, name, album and size."""
    data = Workspace(spark, inputs, **options)
    return media.build_inventory(data.read("media_files"), data.settings.media)


def shop_video_plan(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List each item's shop video and whether its file has already been downloaded."""
    data = Workspace(spark, inputs, **options)
    return media.list_shop_videos(
        *data.read_all("offers", "media_files"), data.settings.media
    )


def legacy_media_lookup(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find videos whose file is still stored in the legacy shop/product directory layout."""
    data = Workspace(spark, inputs, **options)
    return media.find_legacy_files(
        *data.read_all("videos", "media_files"), data.settings.media
    )


def media_cleanup_plan(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List downloaded clips that are empty or no longer needed by any account. Nothing is deleted."""
    data = Workspace(spark, inputs, **options)
    tables = data.read_all("media_files", "videos", "publish_attempts")
    return media.find_deletable_clips(*tables, data.settings.media)


def video_draws(
    spark: SparkSession,
    inputs: str,
    *,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Sample videos for each publish run from its account's pending videos."""
    data = Workspace(spark, inputs, **options)
    return bundles.sample_videos(
        *data.read_all("publish_runs", "videos"), seed, data.settings.posts
    ).drop("link")


def bundle_draws(
    spark: SparkSession,
    inputs: str,
    *,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Build a random bundle for each pending video from its shop's products."""
    data = Workspace(spark, inputs, **options)
    return bundles.build_random_bundles(
        *data.read_all("videos", "products"), seed, data.settings.posts
    )


def video_top_products(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Build the highest-commission bundle for each pending video from its shop's products."""
    data = Workspace(spark, inputs, **options)
    return bundles.build_best_bundles(
        *data.read_all("videos", "products"), data.settings.posts
    )


def video_captions(
    spark: SparkSession,
    inputs: str,
    *,
    seed: int = 0,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Generate a caption for each pending video from its shop's top product."""
    data = Workspace(spark, inputs, **options)
    return bundles.caption_videos(
        *data.read_all("videos", "products"), seed, data.settings.posts
    )


def caption_overflow(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report the hashtag sets that truncate titles or make captions exceed the length limit."""
    data = Workspace(spark, inputs, **options)
    return bundles.count_hashtag_overflow(data.read("products"), data.settings.posts)


def publish_totals(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count uploaded and cancelled videos per publish run."""
    data = Workspace(spark, inputs, **options)
    return outcomes.compute_run_totals(
        *data.read_all("publish_runs", "publish_attempts")
    )


def uploaded_line_report(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return the line number that each upload flags in its account's exported video list."""
    data = Workspace(spark, inputs, **options)
    return outcomes.get_upload_line_numbers(
        *data.read_all("publish_attempts", "videos")
    )


def failing_videos(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find videos that fail repeatedly, so that publish runs can exclude them from sampling."""
    data = Workspace(spark, inputs, **options)
    return outcomes.find_failure_streaks(data.read("publish_attempts"))


def repeated_posts(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find videos uploaded more than once, within or across accounts."""
    data = Workspace(spark, inputs, **options)
    return outcomes.find_duplicate_uploads(data.read("publish_attempts"))


def favorite_success(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report whether each attempt favorited all its products, a prerequisite for posting."""
    data = Workspace(spark, inputs, **options)
    return favorites.summarize_marking_calls(
        *data.read_all("publish_attempts", "favorite_actions")
    )


def stuck_favorites(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find products still favorited after a post, which the next post would attach by mistake."""
    data = Workspace(spark, inputs, **options)
    return favorites.find_still_marked_products(data.read("favorite_actions"))


def product_promotion(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the uploaded posts featuring each product, and identify products that no pending video can promote."""
    data = Workspace(spark, inputs, **options)
    return favorites.compute_promotion_status(
        *data.read_all("products", "videos", "publish_attempts", "favorite_actions")
    )


def commission_at_post_time(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return the last known commission for each uploaded post's products as of the post's start time."""
    data = Workspace(spark, inputs, **options)
    return favorites.estimate_post_commissions(
        *data.read_all("publish_attempts", "favorite_actions"),
        _read_parsed_offers(data),
    )


def response_shape_drift(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report JSON paths and types in each day's responses to detect schema drift (added, removed or retyped fields)."""
    return drift.count_daily_shapes(
        Workspace(spark, inputs, **options).read("offer_pages")
    )


def response_schema_misfits(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find response fields that are not ingested, have changed type or are no longer present."""
    return drift.find_schema_mismatches(response_shape_drift(spark, inputs, **options))


def publish_run_audit(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report each publish run's starting backlog, whether it selected the whole list, and its reposts and failures."""
    data = Workspace(spark, inputs, **options)
    publish_runs, video_lists, *logs = data.read_all(
        "publish_runs", "videos", "publish_attempts", "favorite_actions"
    )
    return replay.audit_runs(
        publish_runs, replay.reset_upload_flags(video_lists), *logs
    )


def device_cleanup_plan(
    spark: SparkSession, inputs: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Classify the files pushed to each account's device as draft, leftover, removed or lost. Nothing is deleted."""
    data = Workspace(spark, inputs, **options)
    return replay.replay_device_files(
        *data.read_all("publish_attempts", "favorite_actions"), data.settings.media
    )
