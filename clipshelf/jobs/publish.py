"""Jobs that run before and after publishing: planning the posts and recording their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, expr

from clipshelf.functions.urls import album
from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import written
from clipshelf.plans import bundles, favorites, manual, media, outcomes
from clipshelf.plans.outcomes import VIDEO_KEY
from clipshelf.schemas import (
    DROPPED_DRAWS,
    MANUAL_CALLS,
    MEDIA_FILES,
    PLAN_TOTALS,
    PLANNED_POSTS,
    PRODUCTS,
    PUBLISH_DRAWS,
    UNMATCHED_UPLOADS,
    VIDEOS,
    WORK_ORDERS,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.media_folder import list_folder, stat_files
from clipshelf.sources.workspace import Workspace


def _plan_new_runs(data: Workspace, seed: int) -> DataFrame:
    """Plan the runs that have no stored draws yet, and return all stored draws."""
    runs, media_files = data.read_all("publish_runs", "media_files")
    draws_table = data.table(PUBLISH_DRAWS)
    new_runs = runs.join(draws_table.read().filter("draw_no = 1"), "publish_id", "anti")
    new_runs = new_runs.join(data.table(PLAN_TOTALS).read(), "publish_id", "anti")
    videos, products = (
        data.table(table).read(accounts_of=new_runs) for table in (VIDEOS, PRODUCTS)
    )
    draws = bundles.sample_videos(new_runs, videos, seed, data.settings.posts)
    draws_table.upsert(
        bundles.plan_posts(draws, products, media_files, seed, data.settings)
    )
    return draws_table.read()


def _summarize_plans(runs: DataFrame, draws: DataFrame) -> DataFrame:
    state_by_column = {"planned": "planned", "repeated": "repeat", "dropped": "dropped"}
    counts = draws.groupBy("publish_id").agg(
        *(
            expr(f"count_if(state = '{state}') as {name}")
            for name, state in state_by_column.items()
        )
    )
    return runs.join(counts, "publish_id", "left").fillna(0, list(state_by_column))


def publish_plan(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sample videos for each publish run, bundle them with products and generate captions; return all draws.

    Each run is sampled only once: rows in ``publish_draws`` are kept even if the seed or the lists change.
    ``planned_posts`` (per account), ``dropped_draws`` and ``plan_totals`` are derived from that table.
    ``plan_totals`` is written last and marks the run as complete.
    """
    data = Workspace(spark, inputs, store, settings)
    all_draws = _plan_new_runs(data, seed)
    totals_table = data.table(PLAN_TOTALS)
    pending_runs = data.read("publish_runs").join(
        totals_table.read(), "publish_id", "anti"
    )
    draws = lookup(all_draws, pending_runs, ["publish_id"], "semi")
    run_concurrently(
        spark,
        lambda: data.table(PLANNED_POSTS).upsert(draws.filter("state = 'planned'")),
        lambda: data.table(DROPPED_DRAWS).upsert(draws.filter("state = 'dropped'")),
    )
    totals_table.upsert(_summarize_plans(pending_runs, draws))
    return all_draws.drop("links", "reason")


def favorite_call_plan(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the favorite calls required by all planned and manual posts, with each video's album.

    Each post favorites its products and unfavorites them afterwards. Links are deduplicated for planned posts
    (keyed by ``publish_id`` and ``draw_no``) and used as entered for manual posts (keyed by ``post_id``).
    Runs without draws are sampled first, as in ``publish_plan``.
    """
    data = Workspace(spark, inputs, store, settings)
    planned = (
        _plan_new_runs(data, seed)
        .filter("state = 'planned'")
        .withColumn("links", array_distinct("links"))
    )
    manual_posts = manual.validate_posts(
        data.read("manual_posts"), settings.media
    ).filter("fault is null")
    posts = planned.unionByName(manual_posts, allowMissingColumns=True).withColumn(
        "album", album("file")
    )
    return favorites.plan_favorite_calls(
        posts.select("publish_id", "draw_no", "post_id", *VIDEO_KEY, "album", "links")
    )


def manual_favorite_calls(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write (per account) and return the calls that favorite and unfavorite each manual post's products.

    Posts with a missing video or an invalid link produce no calls and are written to ``unusable_posts``.
    """
    data = Workspace(spark, inputs, store, settings)
    posts = written(manual.validate_posts(data.read("manual_posts"), settings.media))
    data.save(
        "unusable_posts",
        posts.filter("fault is not null").select("post_id", "account", "fault"),
    )
    calls_table = data.table(MANUAL_CALLS)
    calls_table.replace(
        favorites.plan_favorite_calls(
            posts.filter("fault is null").select("post_id", "account", "links")
        )
    )
    return calls_table.read()


def publish_settle(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Set ``is_uploaded`` on the uploaded videos, and return the video lists with a ``changed`` flag.

    ``is_uploaded`` is never cleared. Also writes ``unmatched_uploads``, ``publish_totals`` and ``spent_files``
    (the downloaded files of uploaded videos). See ``media_cleanup_plan`` for the files no other account needs.
    """
    data = Workspace(spark, inputs, store, settings)
    attempts = data.read("publish_attempts")
    videos_table = data.table(VIDEOS)
    uploaded = written(outcomes.match_uploaded_videos(videos_table.read(), attempts))
    runs = attempts.groupBy("publish_id").agg(F.min("account").alias("account"))
    uploaded_files = outcomes.filter_uploads(attempts).select(
        media.clip_path_from_url("video_url", settings.media).alias("file")
    )
    run_concurrently(
        spark,
        lambda: videos_table.upsert(outcomes.compute_flag_updates(uploaded)),
        lambda: data.table(UNMATCHED_UPLOADS).replace(
            outcomes.unmatched_uploads(attempts, uploaded)
        ),
        lambda: data.save(
            "publish_totals", outcomes.compute_run_totals(runs, attempts)
        ),
        lambda: data.save(
            "spent_files", uploaded_files.filter("file is not null").distinct()
        ),
    )

    updated_videos = videos_table.read().select("video_row", *VIDEO_KEY, "is_uploaded")
    return flag_matches(
        updated_videos,
        uploaded.filter("is_uploaded is not true"),
        ["video_row"],
        "changed",
    )


def manual_publish_plan(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the manual posts, and return each with its state.

    Valid posts are written to ``work_orders`` per account and the rest to ``quarantined_posts``. Catalogs and
    video lists are neither read nor modified.
    """
    data = Workspace(spark, inputs, store, settings)
    posts = written(
        manual.work_orders(
            *data.read_all("manual_posts", "media_files"), settings.media
        )
    )
    run_concurrently(
        spark,
        lambda: data.table(WORK_ORDERS).replace(posts.filter(manual.IS_ACTIONABLE_SQL)),
        lambda: data.save(
            "quarantined_posts", posts.filter(f"not {manual.IS_ACTIONABLE_SQL}")
        ),
    )
    return posts


def media_fetch_plan(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    media_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the file state of every video pending upload, and write the files to fetch to ``downloads``.

    Files are looked up in ``media_files``, or on the file system if ``media_folder`` is given.
    """
    data = Workspace(spark, inputs, store, settings)
    videos = data.read("videos")
    if media_folder is None:
        listing = data.read("media_files")
    else:
        pending_paths = videos.filter("not is_uploaded").select(
            media.clip_path_from_url("video_url", settings.media).alias("path")
        )
        listing = stat_files(pending_paths, media_folder, settings.media)
    plan = written(media.list_clips_to_fetch(videos, listing, settings.media))
    data.save(
        "downloads",
        plan.filter("not is_held").select("media_id", "video_url", "file", "state"),
    )
    return plan


def media_folder_audit(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    folder: str,
    prefix: str = "",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List a folder, including orphaned, empty and hidden files, and return each file classified by purpose.

    Paths are relative to ``folder`` with ``prefix`` prepended; use ``data/videos/`` for the media root itself. The
    listing overwrites the store's ``media_files``, which all jobs and reports on that store then use. ``media_kinds``
    holds the file count and total bytes per kind. No file is opened, modified or deleted.
    """
    data = Workspace(spark, inputs, store, settings)
    data.table(MEDIA_FILES).replace(list_folder(spark, folder, prefix))
    classified_files = media.classify_files(
        *data.read_all("media_files", "videos", "offers"), settings.media
    )
    audit = data.save("media_audit", classified_files).read()
    data.save(
        "media_kinds",
        audit.groupBy("kind").agg(
            count("*").alias("files"), F.sum("bytes").alias("bytes")
        ),
    )
    return audit
