"""Validation and work orders for manually entered posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, forall, isnull, split, when

from clipshelf.functions.text import null_to_empty
from clipshelf.functions.urls import album, names_a_product
from clipshelf.operators.joins import flag_matches
from clipshelf.plans.media import clip_path_from_url, get_downloaded_files
from clipshelf.settings import MediaLayout

IS_ACTIONABLE_SQL = "state in ('ready', 'download')"


def validate_posts(
    manual_posts: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """Add each post's ``links`` as entered, its ``file`` path, and any validation error as ``fault``.

    The error is ``no_video`` if the URL has no media id, or ``bad_links`` if any link does not end in a
    shop id and an item id.
    """
    posts = manual_posts.withColumns(
        {
            "links": split(null_to_empty("product_links"), ","),
            "file": clip_path_from_url("video_url", layout),
        }
    )
    validation_error = when(isnull("file"), "no_video").when(
        ~forall("links", names_a_product), "bad_links"
    )
    return posts.withColumn("fault", validation_error)


def work_orders(
    manual_posts: DataFrame, media_files: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """Build a work order for each post with its links, file, album and ``state``.

    A valid post's state is ``ready`` if its file is downloaded, otherwise ``download``. Captions are kept as entered.
    """
    return flag_matches(
        validate_posts(manual_posts, layout),
        get_downloaded_files(media_files),
        ["file"],
        "is_held",
    ).select(
        "post_id",
        "account",
        "links",
        "file",
        album("file").alias("album"),
        expr("coalesce(fault, if(is_held, 'ready', 'download')) as state"),
        null_to_empty("caption").alias("caption"),
    )
