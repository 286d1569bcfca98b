"""Inventory, download planning and cleanup for the shared media folder.

A file counts as *downloaded* (``is_held``) if it is listed with a length above 0; failed downloads leave empty files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, count, expr, lit, when

from clipshelf.functions.numbers import megabytes
from clipshelf.functions.urls import album, file_name, media_id, product_tail
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.picks import first_per_key, last_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.plans.outcomes import VIDEO_KEY, filter_uploads
from clipshelf.schemas import ITEM_CARD
from clipshelf.settings import MediaLayout


def _clip_path(identifier: Column | str, layout: MediaLayout) -> Column:
    return concat(lit(layout.clips), identifier, lit(layout.clip_suffix))


def clip_path_from_url(
    video_url: Column | str, layout: MediaLayout = MediaLayout()
) -> Column:
    """Return the download path for a video URL, or null if the URL has no media id."""
    return _clip_path(media_id(video_url), layout)


def get_downloaded_files(media_files: DataFrame) -> DataFrame:
    """Return the path of each downloaded file as ``file``."""
    return media_files.filter("length > 0").selectExpr("path as file")


def _with_file_status(df: DataFrame, media_files: DataFrame) -> DataFrame:
    """Add ``length`` and ``is_held`` for each row's ``file``, plus ``size_mb`` for downloaded files."""
    is_downloaded = expr("(length > 0) is true")
    joined = lookup(df, media_files.selectExpr("path as file", "length"), ["file"])
    return joined.withColumns(
        {
            "is_held": is_downloaded,
            "size_mb": when(is_downloaded, megabytes(col("length"))),
        }
    )


def build_inventory(
    media_files: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """List each file with its folder area, name, size and the album it would be posted from."""
    path = col("path")
    area = when(path.startswith(layout.clips), "clips").when(
        path.startswith(layout.shop), "shop"
    )
    return media_files.select(
        path,
        area.otherwise("old").alias("area"),
        file_name(path).alias("file_name"),
        album(path).alias("album"),
        megabytes(col("length")).alias("size_mb"),
        expr("length > 0 as is_held"),
    )


def list_clips_to_fetch(
    videos: DataFrame, media_files: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """List pending videos, deduplicated across accounts, with their file ``state``: ``held``, ``empty`` or ``missing``."""
    pending_videos = videos.filter("not is_uploaded").select("video_row", "video_url")
    pending_videos = with_columns_once(
        pending_videos, {"media_id": media_id("video_url")}
    ).filter("media_id is not null")
    unique_videos = first_per_key(
        pending_videos, ["media_id"], ["video_row"], waiting_rows=count("*")
    )
    return _with_file_status(
        unique_videos.withColumn("file", _clip_path("media_id", layout)), media_files
    ).selectExpr(
        "media_id",
        "file",
        "case when is_held then 'held' when length is null then 'missing' else 'empty' end as state",
        "is_held",
        "size_mb",
        "video_url",
        "waiting_rows",
    )


def _get_shop_video_files(offers: DataFrame, layout: MediaLayout) -> DataFrame:
    listings = offers.filter("item_id is not null").selectExpr(
        "item_id",
        "offer_id",
        f"coalesce(get({ITEM_CARD}.video_info_list, 0).default_format.url, '') as video_url",
    )
    latest_listings = last_per_key(listings, ["item_id"], ["offer_id"])
    return latest_listings.withColumn(
        "file", concat(lit(layout.shop), media_id("video_url"))
    )


def list_shop_videos(
    offers: DataFrame, media_files: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """List the first video in each item's most recently collected offer, with its download status."""
    shop_videos = _with_file_status(_get_shop_video_files(offers, layout), media_files)
    return shop_videos.select("item_id", "video_url", "file", "is_held", "size_mb")


def _legacy_path(layout: MediaLayout) -> Column:
    folder = array_join(product_tail("link"), "/")
    return concat(lit(layout.root), folder, lit("/"), media_id("video_url"))


def find_legacy_files(
    videos: DataFrame, media_files: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """Return videos with a file, even an empty one, in the legacy layout ``<shop>/<product>/<media id>``."""
    file_sizes = media_files.select("path", megabytes(col("length")).alias("size_mb"))
    candidates = with_columns_once(videos, {"path": _legacy_path(layout)}).select(
        "video_row", "account", "path"
    )
    return lookup(candidates, file_sizes, ["path"], "inner")


def classify_files(
    media_files: DataFrame,
    videos: DataFrame,
    offers: DataFrame,
    layout: MediaLayout = MediaLayout(),
) -> DataFrame:
    """Classify each file by its first matching reference ``kind`` and count the ``referrers`` of that kind.

    In order of precedence: ``clip`` or ``old`` (legacy layout) if referenced by any video list, ``shop`` if it is an
    item's video, and ``stray`` if unreferenced.
    """
    paths = with_columns_once(
        videos,
        {"clip": clip_path_from_url("video_url", layout), "old": _legacy_path(layout)},
    )
    references = (
        paths.selectExpr("stack(2, clip, 'clip', old, 'old') as (path, kind)")
        .union(_get_shop_video_files(offers, layout).selectExpr("file", "'shop'"))
        .groupBy("path")
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', 1, null)) as {kind}")
                for kind in ("clip", "old", "shop")
            )
        )
    )
    return media_files.join(references, "path", "left").selectExpr(
        "path",
        "length as bytes",
        "length > 0 as is_held",
        "case when clip > 0 then 'clip' when old > 0 then 'old' when shop > 0 then 'shop' else 'stray' end as kind",
        "coalesce(clip, old, shop, 0) as referrers",
    )


def find_deletable_clips(
    media_files: DataFrame,
    videos: DataFrame,
    attempts: DataFrame,
    layout: MediaLayout = MediaLayout(),
) -> DataFrame:
    """Return clip files that are ``empty``, ``unreferenced``, or ``uploaded`` by every account that lists them."""
    flagged_videos = flag_matches(
        videos, filter_uploads(attempts), VIDEO_KEY, "was_posted"
    )
    references = (
        with_columns_once(
            flagged_videos, {"path": clip_path_from_url("video_url", layout)}
        )
        .groupBy("path")
        .agg(
            count("*").alias("rows"),
            expr("bool_and(was_posted or is_uploaded is true) as all_done"),
        )
    )
    return (
        media_files.filter(col("path").startswith(layout.clips))
        .join(references, "path", "left")
        .selectExpr(
            "path",
            """case
                when length <= 0 then 'empty'
                when rows is null then 'unreferenced'
                when all_done then 'uploaded'
            end as reason""",
            "length",
            "zeroifnull(rows) as referring_rows",
        )
        .filter("reason is not null")
    )
