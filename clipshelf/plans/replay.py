"""Replay the publish logs to reconstruct each run's starting backlog and the files left on each device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, expr, min_by

from clipshelf.functions.urls import album, file_name
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.ordered import running_totals_by_order
from clipshelf.operators.picks import last_per_key, top_n_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.operators.skew import salted_lookup
from clipshelf.plans.media import clip_path_from_url
from clipshelf.plans.outcomes import VIDEO_KEY, filter_uploads
from clipshelf.settings import DEFAULT_VIDEO_COUNT, MediaLayout

_OUTCOMES = ("uploaded", "no_media", "stopped", "refused", "failed")


def _with_refusals(attempts: DataFrame, actions: DataFrame) -> DataFrame:
    """Deduplicate attempts and add ``was_refused``, true if any request to favorite a product failed."""
    refusals = actions.filter("is_like and not error <=> 0")
    return flag_matches(
        attempts.dropDuplicates(["attempt_id"]), refusals, ["attempt_id"], "was_refused"
    )


def _summarize_posted_videos(attempts: DataFrame, videos: DataFrame) -> DataFrame:
    """Summarize the first two uploads by effective time and the initial list flags for each account and video."""
    uploads = filter_uploads(attempts).filter("video_url is not null")
    uploads = uploads.selectExpr(
        *VIDEO_KEY, "attempt_id", "coalesce(finished_at, started_at) as moment"
    )
    upload_summary = (
        top_n_per_key(uploads, VIDEO_KEY, ["moment", "attempt_id"], 2, "place")
        .groupBy(*VIDEO_KEY)
        .agg(
            min_by("attempt_id", "place").alias("first_attempt"),
            F.min("moment").alias("first_at"),
            expr("max(if(place = 2, moment, null)) as second_at"),
        )
    )
    initial_flags = videos.groupBy(*VIDEO_KEY).agg(
        expr("min_by(is_uploaded <=> false, video_row) as was_waiting"),
        bool_or("is_uploaded").alias("was_flagged"),
    )
    return upload_summary.join(initial_flags, list(VIDEO_KEY), "left")


def _with_backlog(
    runs: DataFrame, videos: DataFrame, upload_summary: DataFrame
) -> DataFrame:
    """Count the rows ``waiting`` at each run's start, using one running total over an account's run and flag events."""
    run_starts = runs.selectExpr(
        "publish_id", "account", "video_count", "started_at as moment", "0L as flags"
    )
    flag_events = upload_summary.filter("was_waiting").groupBy(
        "account", col("first_at").alias("moment")
    )
    timeline = run_starts.unionByName(
        flag_events.agg(count("*").alias("flags")), allowMissingColumns=True
    )
    totals_at_start = running_totals_by_order(
        timeline, ["account"], ["moment", "flags", "publish_id"], ["flags"]
    ).filter("flags = 0")
    pending_counts = (
        videos.filter("not is_uploaded")
        .groupBy("account")
        .agg(count("*").alias("unflagged"))
    )
    return salted_lookup(
        totals_at_start, pending_counts, ["account"], ["publish_id"], census=runs
    ).selectExpr(
        "publish_id",
        "account",
        f"coalesce(video_count, {DEFAULT_VIDEO_COUNT}) as asked",
        "zeroifnull(unflagged) - flags_before as waiting",
    )


def reset_upload_flags(videos: DataFrame) -> DataFrame:
    """Reset ``is_uploaded`` on the rows that the store flagged from publish attempts."""
    if "attempt_id" not in videos.columns:
        return videos
    return videos.withColumn("is_uploaded", expr("is_uploaded and attempt_id is null"))


def audit_runs(
    runs: DataFrame, videos: DataFrame, attempts: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each publish run's backlog, resulting selection ``mode``, attempt counts by outcome and ``reposts``.

    ``videos`` must hold the lists as they were before any attempt. An upload flags the first row with its account and
    URL when it finishes, or when it starts if no finish time was logged. It is a repost if the URL was already flagged
    in the list, or if another upload of the same video took effect before it started.
    """
    outcome_sql = """case
        when status in ('uploaded', 'no_media') then status
        when status is null then 'stopped'
        when was_refused then 'refused'
        else 'failed'
    end"""
    attempts = written(
        _with_refusals(attempts, actions).withColumn("outcome", expr(outcome_sql))
    )
    upload_summary = written(_summarize_posted_videos(attempts, videos))
    was_posted_sql = "was_flagged or if(attempt_id = first_attempt, second_at, first_at) < started_at"
    totals = (
        salted_lookup(attempts, upload_summary, VIDEO_KEY, ["attempt_id"])
        .groupBy("publish_id")
        .agg(
            count("*").alias("attempts"),
            *(expr(f"count_if(outcome = '{name}') as {name}") for name in _OUTCOMES),
            expr(f"count_if(outcome = 'uploaded' and ({was_posted_sql})) as reposts"),
        )
    )
    mode = expr(
        "case when asked < 1 then 'none' when asked > waiting then 'whole_list' else 'draw' end"
    )
    backlogs = _with_backlog(runs, videos, upload_summary).withColumn("mode", mode)
    return backlogs.join(totals, "publish_id", "left").fillna(0, totals.columns[1:])


def replay_device_files(
    attempts: DataFrame, actions: DataFrame, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """Return each file pushed to an account's device, with its ``state`` after the latest push.

    An attempt pushes its downloaded file before favoriting the products, and deletes it only if cancelled after
    that step. A file still on the device is ``draft`` (needed by a draft) if it was ever uploaded, otherwise
    ``leftover``. A deleted file is ``lost`` if a draft needs it, otherwise ``removed``.
    """
    media_attempts = _with_refusals(
        attempts.filter("not status <=> 'no_media'"), actions
    )
    pushes = with_columns_once(
        media_attempts, {"file": clip_path_from_url("video_url", layout)}
    ).filter("file is not null")
    pushes = pushes.select(
        "account",
        concat_ws("/", album("file"), file_name("file")).alias("device_path"),
        "started_at",
        "attempt_id",
        "file_bytes",
        expr("status <=> 'uploaded' as is_upload"),
        expr("status <=> 'cancelled' and not was_refused as was_undone"),
    )
    aggregates = {"pushes": count("*"), "uploads": count_if("is_upload")}
    return last_per_key(
        pushes, ["account", "device_path"], ["started_at", "attempt_id"], **aggregates
    ).selectExpr(
        "account",
        "device_path",
        "if(was_undone, if(uploads > 0, 'lost', 'removed'), if(uploads > 0, 'draft', 'leftover')) as state",
        "pushes",
        "uploads",
        "attempt_id as last_attempt_id",
        "file_bytes",
    )
