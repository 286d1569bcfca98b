"""Publish attempt outcomes and the resulting updates to the video lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
)

from clipshelf.functions.urls import media_id
from clipshelf.operators.joins import lookup
from clipshelf.operators.ordered import number_rows_by_id
from clipshelf.operators.picks import first_per_key
from clipshelf.operators.projection import with_columns_once

VIDEO_KEY = ("account", "video_url")

_HEADER_LINES = 1


def filter_uploads(attempts: DataFrame) -> DataFrame:
    """Filter attempts to successful uploads, without deduplicating."""
    return attempts.filter("status = 'uploaded'")


def compute_run_totals(publish_runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count the videos attempted in each publish run. Videos never uploaded in the run count as cancelled."""
    totals = (
        attempts.filter("video_url is not null")
        .groupBy("publish_id", "video_url")
        .agg(expr("bool_or(status = 'uploaded') as is_uploaded"))
        .groupBy("publish_id")
        .agg(count("*").alias("videos"), count_if("is_uploaded").alias("uploaded"))
    )
    return (
        publish_runs.join(totals, "publish_id", "left")
        .fillna(0, ["videos", "uploaded"])
        .selectExpr(
            "publish_id",
            "account",
            "videos",
            "uploaded",
            "videos - uploaded as cancelled",
        )
    )


def match_uploaded_videos(videos: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match each uploaded video to the first video list row with the same account and URL.

    Adds ``first_attempt`` and ``first_finished_at`` from the first upload. The list is filtered to
    uploaded videos before the shuffle.
    """
    first_uploads = (
        filter_uploads(attempts)
        .groupBy(*VIDEO_KEY)
        .agg(
            F.min("attempt_id").alias("first_attempt"),
            min_by("finished_at", "attempt_id").alias("first_finished_at"),
        )
    )
    return first_per_key(
        lookup(videos, first_uploads, VIDEO_KEY, "inner"), VIDEO_KEY, ["video_row"]
    )


def compute_flag_updates(
    uploaded_videos: DataFrame, *, streamed: bool = False
) -> DataFrame:
    """Return the updates to write to a stored video list, given the output of ``match_uploaded_videos``.

    A row is updated if its upload flag is unset or it references an attempt later than the first upload.
    Newly flagged rows record ``streamed`` in ``flag_streamed``.
    """
    return uploaded_videos.filter(
        "is_uploaded is not true or first_attempt < attempt_id"
    ).withColumns(
        {
            "flag_streamed": expr(f"if(is_uploaded, flag_streamed, {streamed})"),
            "is_uploaded": lit(True),
            "attempt_id": col("first_attempt"),
            "uploaded_at": col("first_finished_at"),
        }
    )


def unmatched_uploads(attempts: DataFrame, uploaded_videos: DataFrame) -> DataFrame:
    """Return the uploads that ``match_uploaded_videos`` could not match to a video list row."""
    unmatched = lookup(
        filter_uploads(attempts), uploaded_videos.select(*VIDEO_KEY), VIDEO_KEY, "anti"
    )
    return unmatched.select("attempt_id", *VIDEO_KEY).distinct()


def get_upload_line_numbers(attempts: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the line number that each upload flags in its account's exported video list."""
    numbered = number_rows_by_id(
        videos.select("video_row", *VIDEO_KEY, "is_uploaded"),
        ["account"],
        "video_row",
        "place",
    )
    lines = numbered.selectExpr(
        *VIDEO_KEY,
        "video_row",
        f"place + {_HEADER_LINES} as line_no",
        "is_uploaded as was_uploaded",
    )
    uploads = filter_uploads(attempts).select("attempt_id", *VIDEO_KEY).distinct()
    uploaded_lines = lookup(
        lines, uploads.select(*VIDEO_KEY).distinct(), VIDEO_KEY, "semi"
    )
    return lookup(
        uploads, first_per_key(uploaded_lines, VIDEO_KEY, ["video_row"]), VIDEO_KEY
    )


def find_failure_streaks(attempts: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find videos with at least ``min_failures`` failed attempts since the account last uploaded them."""
    video_attempts = attempts.filter("video_url is not null").selectExpr(
        *VIDEO_KEY, "status", "struct(started_at, attempt_id) as moment"
    )
    last_uploads = (
        filter_uploads(video_attempts)
        .groupBy(*VIDEO_KEY)
        .agg(F.max("moment").alias("last_upload"))
    )
    failures = video_attempts.filter("not status <=> 'uploaded'").distinct()
    return (
        lookup(failures, last_uploads, VIDEO_KEY)
        .filter("last_upload is null or moment > last_upload")
        .groupBy(*VIDEO_KEY)
        .agg(
            count("*").alias("failures"),
            expr("count_if(status = 'no_media') as no_media"),
            F.min("moment.started_at").alias("failing_since"),
            max_by("status", "moment").alias("last_status"),
        )
        .filter(f"failures >= {min_failures}")
    )


def find_duplicate_uploads(attempts: DataFrame) -> DataFrame:
    """Find videos uploaded more than once, matching on media ID across all URLs and accounts."""
    uploads = (
        filter_uploads(attempts)
        .select("attempt_id", *VIDEO_KEY, "started_at")
        .distinct()
    )
    return (
        with_columns_once(uploads, {"media_id": media_id("video_url")})
        .filter("media_id is not null")
        .groupBy("media_id")
        .agg(
            count("*").alias("uploads"),
            count_distinct("account").alias("accounts"),
            count_distinct("video_url").alias("urls"),
            expr("min_by(account, struct(started_at, attempt_id)) as first_account"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
        .filter("uploads > 1")
    )
