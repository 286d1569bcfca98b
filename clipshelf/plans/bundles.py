"""Build posts by selecting videos, bundling products with each, and generating captions.

Each random draw hashes the seed and the draw's key to a position in a numbered list. A video is
therefore joined only to its sampled products, not to every product in its shop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, min_by, posexplode, when

from clipshelf.functions import captions
from clipshelf.functions.chance import (
    distinct_positions,
    random_key,
    random_position,
    random_positions,
)
from clipshelf.operators.expand import repeat_rows
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.ordered import number_rows_by_id, running_totals_by_id
from clipshelf.operators.picks import top_n_per_key
from clipshelf.operators.skew import salted_lookup
from clipshelf.plans.media import clip_path_from_url, get_downloaded_files
from clipshelf.plans.videos import SHOP_KEY, with_shop_id
from clipshelf.settings import DEFAULT_VIDEO_COUNT, DEFAULTS, PostFormat, Settings

_DRAW_KEY = ["publish_id", "draw_no"]
_POST_KEY = ["publish_id", "video_url"]


def _commission_desc_order() -> list[Column | str]:
    """Order by commission, descending. Null and NaN sort first so that they get reviewed."""
    return [expr("nanvl(est_commission, null)").desc_nulls_first(), "product_row"]


def _get_pending_videos(videos: DataFrame) -> DataFrame:
    pending = videos.filter("not is_uploaded and video_url is not null")
    return with_shop_id(pending).select("video_row", "video_url", *SHOP_KEY)


def _count_products_per_shop(products: DataFrame) -> DataFrame:
    return products.groupBy(*SHOP_KEY).agg(count("*").alias("pool_size"))


def sample_videos(
    publish_runs: DataFrame,
    videos: DataFrame,
    seed: int = 0,
    posts: PostFormat = PostFormat(),
) -> DataFrame:
    """Sample ``video_count`` videos per run, with replacement, from the account's pending videos.

    A run that requests more than are pending is flagged ``whole_list`` and gets each video once, in order.
    """
    fallback_list = "all" if posts.repost_when_short else "waiting"
    candidates = videos.selectExpr(
        "account",
        "video_row",
        "video_url",
        "link",
        "1 as all",
        "int(is_uploaded <=> false) as waiting",
    )
    counts = candidates.groupBy("account").agg(
        F.sum("all").alias("all"), F.sum("waiting").alias("waiting")
    )
    runs = (
        lookup(
            publish_runs.fillna({"video_count": DEFAULT_VIDEO_COUNT}),
            counts,
            ["account"],
            "inner",
        )
        .withColumn("whole_list", expr("video_count > waiting"))
        .withColumn("draws", expr(f"if(whole_list, `{fallback_list}`, video_count)"))
    )
    sampled_position = random_position(
        random_key(seed, "videos", "publish_id", "draw"), "waiting"
    )
    draws = repeat_rows(runs, "draws", "draw").select(
        "publish_id",
        expr("draw + 1 as draw_no"),
        "account",
        "whole_list",
        expr(f"if(whole_list, '{fallback_list}', 'waiting') as list"),
        when(col("whole_list"), expr("draw + 1"))
        .otherwise(sampled_position)
        .alias("position"),
    )
    positions = running_totals_by_id(
        candidates, ["account"], "video_row", ["all", "waiting"]
    ).selectExpr(
        "account",
        "stack(2, 'all', all_before + 1, 'waiting', if(waiting = 1, waiting_before + 1, null)) as (list, position)",
        "video_row",
        "video_url",
        "link",
    )
    return lookup(draws, positions, ["account", "list", "position"]).drop(
        "list", "position"
    )


def _sample_products(
    videos: DataFrame,
    pool: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    posts: PostFormat,
) -> DataFrame:
    """Return one row per video and product sampled from its shop's ``pool_size`` products, with a 0-based ``pick``."""
    sampler = distinct_positions if posts.distinct_products else random_positions
    positions = sampler(
        random_key(seed, "products", *id_cols), col("pool_size"), posts.bundle_size
    )
    samples = videos.select("*", posexplode(positions).alias("pick", "position"))
    numbered = number_rows_by_id(pool, SHOP_KEY, "product_row", "position")
    return salted_lookup(
        samples, numbered, [*SHOP_KEY, "position"], id_cols, sized_like=pool
    ).drop("position")


def build_random_bundles(
    videos: DataFrame,
    products: DataFrame,
    seed: int = 0,
    posts: PostFormat = PostFormat(),
) -> DataFrame:
    """Build a random bundle for each pending video whose shop has products."""
    pending = salted_lookup(
        _get_pending_videos(videos),
        _count_products_per_shop(products),
        SHOP_KEY,
        ["video_row"],
        "inner",
    )
    pool = products.select(*SHOP_KEY, "product_row", "link")
    return _sample_products(pending, pool, ["video_row"], seed, posts).selectExpr(
        "video_row",
        "pick + 1 as draw_no",
        *SHOP_KEY,
        "pool_size",
        "product_row",
        "link",
    )


def build_best_bundles(
    videos: DataFrame, products: DataFrame, posts: PostFormat = PostFormat()
) -> DataFrame:
    """Join each pending video to its shop's highest-commission products, which are ranked once per shop."""
    pool = products.select(*SHOP_KEY, "product_row", "link", "est_commission")
    bundles = (
        top_n_per_key(
            pool, SHOP_KEY, _commission_desc_order(), posts.bundle_size, "product_rank"
        )
        .groupBy(*SHOP_KEY)
        .agg(
            expr(
                "collect_list(struct(product_rank, product_row, link, est_commission)) as bundle"
            )
        )
    )
    return (
        salted_lookup(
            _get_pending_videos(videos), bundles, SHOP_KEY, ["video_row"], "inner"
        )
        .selectExpr("*", "inline(bundle)")
        .select(
            "video_row",
            "product_rank",
            "account",
            "video_url",
            "product_row",
            "link",
            "est_commission",
        )
    )


def caption_videos(
    videos: DataFrame,
    products: DataFrame,
    seed: int = 0,
    posts: PostFormat = PostFormat(),
) -> DataFrame:
    """Build a caption for each pending video from its shop's highest-commission product."""
    pool = products.select(
        *SHOP_KEY, "product_row", "est_commission", "title", "hashtags"
    )
    top_products = top_n_per_key(
        pool, SHOP_KEY, _commission_desc_order(), 1, "product_rank"
    )
    top_products = top_products.withColumn(
        "title_part", captions.title_part("title", "hashtags", posts)
    )
    caption = captions.build_caption(
        "title_part", "hashtags", posts, random_key(seed, "tags", "video_row")
    )
    return (
        salted_lookup(
            _get_pending_videos(videos), top_products, SHOP_KEY, ["video_row"], "inner"
        )
        .select("video_row", "product_row", "title_part", caption.alias("caption"))
        .withColumn("caption_length", length("caption"))
    )


def count_hashtag_overflow(
    products: DataFrame, posts: PostFormat = PostFormat()
) -> DataFrame:
    """Count truncated titles and over-limit captions per account and hashtag set."""
    truncated_length = length(captions.title_part("title", "hashtags", posts))
    return (
        products.fillna("", ["title", "hashtags"])
        .withColumns(
            {
                "budget": captions.max_title_length("hashtags", posts),
                "kept": truncated_length,
            }
        )
        .withColumn(
            "caption_length", col("kept") + captions.hashtags_length("hashtags", posts)
        )
        .groupBy("account", "hashtags", "budget")
        .agg(
            count("*").alias("products"),
            expr("count_if(kept < length(title)) as cut_titles"),
            expr(f"count_if(caption_length > {posts.caption_limit}) as too_long"),
            F.max("caption_length").alias("longest"),
        )
    )


def _assemble_posts(
    draws: DataFrame,
    pool: DataFrame,
    products: DataFrame,
    media_files: DataFrame,
    seed: int,
    settings: Settings,
) -> DataFrame:
    """Build one post per run and video from the products of all its draws, keyed by its first ``draw_no``."""
    posts = settings.posts
    sampled_videos = draws.select(*_POST_KEY, "draw_no", *SHOP_KEY, "pool_size")
    sampled_products = _sample_products(sampled_videos, pool, _DRAW_KEY, seed, posts)
    if posts.distinct_products:
        sampled_products = sampled_products.dropDuplicates([*_POST_KEY, "product_row"])
    bundles = (
        top_n_per_key(
            sampled_products,
            _POST_KEY,
            _commission_desc_order(),
            posts.bundle_size,
            "place",
        )
        .groupBy(*_POST_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, product_row, link)), false) as best_last"
            ),
            min_by("product_row", "place").alias("product_row"),
        )
    )
    first_draws = draws.groupBy(*_POST_KEY).agg(F.min("draw_no").alias("draw_no"))
    caption_inputs = products.select("product_row", "title", "hashtags")
    truncated_title = captions.title_part("title", "hashtags", posts)
    assembled = lookup(
        bundles.join(first_draws, _POST_KEY), caption_inputs, ["product_row"]
    ).select(
        *_DRAW_KEY,
        expr("best_last.product_row as bundle"),
        expr("best_last.link as links"),
        captions.build_caption(
            truncated_title, "hashtags", posts, random_key(seed, "tags", *_DRAW_KEY)
        ).alias("caption"),
        clip_path_from_url("video_url", settings.media).alias("file"),
    )
    return flag_matches(
        assembled, get_downloaded_files(media_files), ["file"], "is_held"
    )


def plan_posts(
    draws: DataFrame,
    products: DataFrame,
    media_files: DataFrame,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign a ``state`` to each row from ``sample_videos``, and add a bundle, caption and file to planned rows.

    A draw with no URL or no products is ``dropped``, with a ``reason``. Later draws of a video in the same run are
    marked ``repeat``: it is posted once, with the top products across all its draws, highest commission last.
    """
    reason_expr = """case
        when video_url is null then 'no_url'
        when shop_id is null then 'no_shop'
        when pool_size is null then 'no_products'
    end"""
    draws = written(with_shop_id(draws))
    pool = products.select(*SHOP_KEY, "product_row", "link", "est_commission")
    pool = written(lookup(pool, draws.select(*SHOP_KEY).distinct(), SHOP_KEY, "semi"))
    draws = salted_lookup(
        draws, _count_products_per_shop(pool), SHOP_KEY, _DRAW_KEY
    ).withColumn("reason", expr(reason_expr))
    posts = _assemble_posts(
        draws.filter("reason is null"), pool, products, media_files, seed, settings
    )
    state_expr = "case when reason is not null then 'dropped' when bundle is null then 'repeat' else 'planned' end"
    return (
        draws.select(*_DRAW_KEY, "account", "video_row", "video_url", "reason")
        .join(posts, _DRAW_KEY, "left")
        .withColumn("state", expr(state_expr))
    )
