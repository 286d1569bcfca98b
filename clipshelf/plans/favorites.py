"""Favorite API calls. A post can attach only favorites, so products are marked before posting and unmarked after.

A call succeeded if its ``error`` is 0; a null ``error`` (no response) counts as a failure.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros, when

from clipshelf.functions.dates import to_microseconds, time_bucket
from clipshelf.functions.urls import names_a_product, product_tail
from clipshelf.operators.joins import lookup
from clipshelf.operators.ordered import as_of_join, running_totals_by_id
from clipshelf.operators.picks import first_per_key, last_per_key
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.plans.outcomes import VIDEO_KEY, filter_uploads
from clipshelf.plans.videos import SHOP_KEY, with_shop_id

# Calls for the same video within this window after an attempt starts are attributed to that attempt.
ATTEMPT_WINDOW = timedelta(minutes=30)

_CALL_KINDS = ("marked", "unmarked", "failed")


def plan_favorite_calls(posts: DataFrame) -> DataFrame:
    """Return one row per call a post needs: first to mark its ``links`` in order, then to unmark them.

    Adds a 1-based ``call_no``, ``is_like``, ``link``, and the ``shop_id`` and ``item_id`` to send, as strings. The ids
    are null if the link does not end in them; such a call would fail and cause the post to fail.
    """
    calls = posts.selectExpr(
        "*",
        "size(links) as marks",
        "posexplode(concat(links, links)) as (position, link)",
    )
    ids = when(names_a_product(col("link")), product_tail("link"))
    return calls.withColumn("ids", ids).selectExpr(
        *posts.drop("links").columns,
        "position + 1 as call_no",
        "position < marks as is_like",
        "link",
        "ids[0] as shop_id",
        "ids[1] as item_id",
    )


def compute_promotion_status(
    products: DataFrame, videos: DataFrame, attempts: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count the uploaded posts that promoted each catalog link and the pending videos that could.

    A post promoted the products it successfully marked. ``state`` is the first that applies of ``posted``,
    ``waiting`` and ``no_video``.
    """
    posts = (
        filter_uploads(attempts)
        .select("attempt_id", *VIDEO_KEY, "started_at")
        .distinct()
    )
    marked_links = (
        actions.filter("is_like and error = 0").select("attempt_id", "link").distinct()
    )
    post_stats = lookup(marked_links, posts, ["attempt_id"], "inner").groupBy(
        *CATALOG_KEY
    )
    post_stats = post_stats.agg(
        count("*").alias("posts"), F.max("started_at").alias("last_posted")
    )

    candidate_videos = videos.filter("not is_uploaded and video_url is not null")
    pending_videos = lookup(
        candidate_videos, posts.select(*VIDEO_KEY).distinct(), VIDEO_KEY, "anti"
    )
    pending_counts = (
        with_shop_id(pending_videos)
        .groupBy(*SHOP_KEY)
        .agg(count("*").alias("waiting_videos"))
    )

    catalog_links = products.filter("link is not null").select(
        *CATALOG_KEY, "product_row", "shop_id", "est_commission"
    )
    state_sql = "case when posts > 0 then 'posted' when waiting_videos > 0 then 'waiting' else 'no_video' end"
    return (
        lookup(
            lookup(
                first_per_key(catalog_links, CATALOG_KEY, ["product_row"]),
                post_stats,
                CATALOG_KEY,
            ),
            pending_counts,
            SHOP_KEY,
        )
        .fillna(0, ["posts", "waiting_videos"])
        .withColumn("state", expr(state_sql))
    )


def summarize_marking_calls(attempts: DataFrame, actions: DataFrame) -> DataFrame:
    """Summarize each attempt's mark calls: their count, whether all succeeded, and the marked links in order."""
    call_stats = (
        actions.filter("is_like and attempt_id is not null")
        .selectExpr("attempt_id", "action_id", "link", "error <=> 0 as ok")
        .distinct()
        .groupBy("attempt_id")
        .agg(
            count("*").alias("calls"),
            expr("min(if(ok, null, action_id)) as first_failed_action"),
            expr(
                "listagg(if(ok, link, null), ',') within group (order by action_id) as marked_links"
            ),
        )
    )
    return (
        attempts.select("attempt_id", "video_url")
        .dropDuplicates(["attempt_id"])
        .join(call_stats, "attempt_id", "left")
        .selectExpr(
            "attempt_id",
            "video_url",
            "zeroifnull(calls) as calls",
            "first_failed_action is null as all_ok",
            "first_failed_action",
            "coalesce(marked_links, '') as marked_links",
        )
    )


def find_still_marked_products(actions: DataFrame) -> DataFrame:
    """Return products whose latest successful call marked them, with the number of failed unmark calls since."""
    favorite_key = ["account", "link"]
    calls = actions.filter("link is not null")
    successful_calls = calls.filter("error = 0").select(
        *favorite_key, "action_id", "attempt_id", "acted_at", "is_like"
    )
    active_marks = last_per_key(
        successful_calls, favorite_key, ["acted_at", "action_id"]
    ).filter("is_like")
    failed_unmarks = (
        calls.filter("not is_like and not error <=> 0")
        .select(*favorite_key, "acted_at", "action_id")
        .distinct()
    )
    failure_counts = (
        lookup(
            failed_unmarks,
            active_marks.selectExpr(
                *favorite_key, "struct(acted_at, action_id) as mark"
            ),
            favorite_key,
            "inner",
        )
        .filter("struct(acted_at, action_id) > mark")
        .groupBy(*favorite_key)
        .agg(count("*").alias("failures"))
    )
    return active_marks.join(failure_counts, favorite_key, "left").selectExpr(
        *favorite_key,
        "action_id",
        "attempt_id",
        "acted_at as marked_at",
        "zeroifnull(failures) as failed_unmarks",
    )


def estimate_post_commissions(
    attempts: DataFrame, actions: DataFrame, parsed_offers: DataFrame
) -> DataFrame:
    """Sum the latest known commissions of each upload's products as of the upload's start time."""
    posts = (
        filter_uploads(attempts)
        .select("attempt_id", "account", "started_at")
        .dropDuplicates(["attempt_id"])
    )
    marked_links = (
        actions.filter("is_like and error = 0 and link is not null")
        .select("attempt_id", "link")
        .distinct()
    )
    post_links = lookup(
        marked_links,
        posts.selectExpr("attempt_id", "started_at as moment"),
        ["attempt_id"],
        "inner",
    )
    quotes = parsed_offers.filter(
        "product_link is not null and est_commission is not null"
    ).selectExpr(
        "product_link as link", "fetched_at as moment", "offer_id", "est_commission"
    )
    quotes = lookup(quotes, marked_links.select("link").distinct(), ["link"], "semi")
    commission_totals = (
        as_of_join(post_links, quotes, ["link"], "moment", "offer_id")
        .groupBy("attempt_id")
        .agg(
            count("*").alias("products"),
            count("fact").alias("quoted"),
            F.sum("fact.est_commission").alias("commission"),
            F.min("fact.moment").alias("oldest_quote"),
        )
    )
    return (
        posts.drop("started_at")
        .join(commission_totals, "attempt_id", "left")
        .fillna(0, ["products", "quoted"])
    )


def posting_events(attempts: DataFrame, actions: DataFrame) -> DataFrame:
    """Union attempts and calls into events whose ``kind`` is attempt, marked, unmarked or failed.

    ``micros`` is the event time in epoch microseconds, and ``slot`` is its time bucket of size ``ATTEMPT_WINDOW``.
    """
    kind_sql = "case when not error <=> 0 then 'failed' when is_like then 'marked' else 'unmarked' end"
    attempt_events = attempts.selectExpr(
        "'attempt' as kind",
        "attempt_id as event_id",
        *VIDEO_KEY,
        "started_at as moment",
    )
    call_events = actions.filter("video_url is not null").selectExpr(
        kind_sql, "action_id", *VIDEO_KEY, "acted_at"
    )
    time_columns = {
        "micros": unix_micros("moment"),
        "slot": time_bucket("moment", ATTEMPT_WINDOW),
    }
    return attempt_events.union(call_events).withColumns(time_columns).drop("moment")


def count_calls_per_attempt(events: DataFrame) -> DataFrame:
    """Count the calls for each attempt's video within ``ATTEMPT_WINDOW``, by kind.

    Expects deduplicated output of ``posting_events``. Each count is the difference between the video's
    running totals at the window's start and just after its end. This avoids a range join between attempts and
    calls, and no single task has to sort all of a video's events.
    """
    window_bounds = events.filter("kind = 'attempt'").selectExpr(
        *VIDEO_KEY,
        "event_id as attempt_id",
        f"stack(2, micros, -1, micros + {to_microseconds(ATTEMPT_WINDOW) + 1}, 1) as (micros, sign)",
    )
    counts_by_time = (
        events.unionByName(window_bounds, allowMissingColumns=True)
        .groupBy(*VIDEO_KEY, "micros")
        .agg(*(expr(f"count_if(kind = '{kind}') as {kind}") for kind in _CALL_KINDS))
    )
    return (
        lookup(
            window_bounds,
            running_totals_by_id(counts_by_time, VIDEO_KEY, "micros", _CALL_KINDS),
            [*VIDEO_KEY, "micros"],
        )
        .groupBy("attempt_id", "account")
        .agg(
            *(
                expr(f"sum(sign * zeroifnull({kind}_before)) as {kind}")
                for kind in _CALL_KINDS
            )
        )
    )
