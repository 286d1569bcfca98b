"""Video list transformations: deduplication, content reports and the posting backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    when,
)

from clipshelf.functions.numbers import is_finite
from clipshelf.functions.urls import media_id, path_shop_id, segments
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.picks import first_per_key, top_n_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.plans.media import clip_path_from_url, get_downloaded_files
from clipshelf.plans.outcomes import VIDEO_KEY, filter_uploads
from clipshelf.settings import MediaLayout

# Join key from videos to products: a video can promote any of its account's products from the shop in its link.
SHOP_KEY = ("account", "shop_id")


def with_shop_id(videos: DataFrame) -> DataFrame:
    """Add the ``shop_id`` parsed from each video's product link, or null if the link has none."""
    return with_columns_once(videos, {"shop_id": path_shop_id("link")})


def find_orphan_videos(videos: DataFrame, products: DataFrame) -> DataFrame:
    """Return the videos for which no product bundle can be built, with the ``reason``."""
    shops = products.select(*SHOP_KEY).distinct()
    return lookup(with_shop_id(videos), shops, SHOP_KEY, "anti").selectExpr(
        "video_row",
        *VIDEO_KEY,
        "link",
        "shop_id",
        """case
            when link is null then 'no_link'
            when shop_id is null then 'bad_link'
            else 'no_products'
        end as reason""",
    )


def with_media_id(videos: DataFrame) -> DataFrame:
    """Add the ``media_id`` parsed from the end of each video's URL, or null if the URL has no path."""
    return with_columns_once(videos, {"media_id": media_id("video_url")})


def compact(videos_with_media_id: DataFrame) -> DataFrame:
    """Deduplicate by account and media id, keeping the first row and marking it uploaded if any duplicate was."""
    valid_videos = videos_with_media_id.filter(
        "media_id is not null"
    ).withColumnRenamed("is_uploaded", "own_flag")
    deduplicated = first_per_key(
        valid_videos,
        ["account", "media_id"],
        ["video_row"],
        is_uploaded=bool_or("own_flag"),
        merged_rows=count("*"),
    )
    return deduplicated.drop("own_flag")


def get_top_creators(videos: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the creators with the most distinct videos per account. Profile links are ignored."""
    distinct_videos = (
        with_columns_once(videos, {"parts": segments("video_url")})
        .filter(
            "size(parts) = 3 and startswith(get(parts, 0), '@') and get(parts, 1) = 'video'"
        )
        .groupBy(
            "account",
            expr("substr(parts[0], 2) as creator"),
            expr("parts[2] as media_id"),
        )
        .agg(bool_or("is_uploaded").alias("is_uploaded"))
    )
    creator_counts = distinct_videos.groupBy("account", "creator").agg(
        count("*").alias("videos"), count_if("is_uploaded").alias("uploaded")
    )
    ranked = top_n_per_key(
        creator_counts, ["account"], [desc("videos"), "creator"], top_n, "creator_rank"
    )
    return ranked.select("account", "creator_rank", "creator", "videos", "uploaded")


def score_shops(products: DataFrame, videos: DataFrame) -> DataFrame:
    """Aggregate product counts, commission and video counts for each shop in an account's catalog."""
    commission = when(is_finite("est_commission"), col("est_commission"))
    shop_stats = (
        products.filter("shop_id is not null")
        .groupBy(*SHOP_KEY)
        .agg(
            min_by("shop_name", "product_row").alias("shop_name"),
            count("*").alias("products"),
            expr("count_if(stock > 1) as in_stock"),
            avg(commission).alias("mean_commission"),
            F.max(commission).alias("best_commission"),
        )
    )
    video_counts = (
        with_shop_id(videos)
        .groupBy(*SHOP_KEY)
        .agg(
            count("*").alias("videos"),
            expr("count_if(not is_uploaded) as waiting_videos"),
        )
    )
    return shop_stats.join(video_counts, list(SHOP_KEY), "left").fillna(
        0, ["videos", "waiting_videos"]
    )


def compute_backlog(
    runs: DataFrame,
    products: DataFrame,
    videos: DataFrame,
    attempts: DataFrame,
    media_files: DataFrame,
    layout: MediaLayout = MediaLayout(),
) -> DataFrame:
    """Compute a funnel of video counts per account: total, pending, with products to attach, and downloaded."""
    unposted = videos.filter("not is_uploaded and video_url is not null")
    pending = lookup(
        unposted,
        filter_uploads(attempts).select(*VIDEO_KEY).distinct(),
        VIDEO_KEY,
        "anti",
    )
    pending = with_shop_id(pending).select(
        *SHOP_KEY, clip_path_from_url("video_url", layout).alias("file")
    )
    pending = flag_matches(pending, products, SHOP_KEY, "has_products")
    pending = flag_matches(
        pending, get_downloaded_files(media_files), ["file"], "is_held"
    )
    funnel_rows = (
        pending.selectExpr("account", "'waiting' as kind", "has_products", "is_held")
        .unionByName(
            videos.selectExpr("account", "'video' as kind"), allowMissingColumns=True
        )
        .unionByName(
            runs.select("account").union(products.select("account")),
            allowMissingColumns=True,
        )
    )
    return funnel_rows.groupBy("account").agg(
        expr("count_if(kind = 'video') as videos"),
        expr("count_if(kind = 'waiting') as waiting"),
        expr("count_if(has_products) as with_products"),
        expr("count_if(has_products and is_held) as with_file"),
    )
