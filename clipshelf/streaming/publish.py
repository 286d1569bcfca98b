"""Streaming jobs that track publish attempts and favorite calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lag, unix_micros

from clipshelf.functions.dates import to_microseconds, time_bucket
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import cached
from clipshelf.plans import favorites, outcomes
from clipshelf.plans.outcomes import VIDEO_KEY
from clipshelf.schemas import (
    ATTEMPT_FAVORITES,
    PUBLISH_SESSIONS,
    UNMATCHED_UPLOADS,
    VIDEOS,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.journal import Journal, collect_partition_values
from clipshelf.sources.store import StoredTable
from clipshelf.sources.workspace import Workspace
from clipshelf.streaming.runner import account_target, read_log_stream, run_stream

# Maximum gap between the start times of consecutive attempts in the same session.
SESSION_GAP = timedelta(minutes=30)


def _slot_day_sql(slot_expr: str, slot_duration: timedelta) -> str:
    """Return a SQL expression for the UTC day containing a time slot, in days since the Unix epoch."""
    return f"floor(({slot_expr}) / {timedelta(days=1) // slot_duration})"


def _get_adjacent_days(df: DataFrame, slot_duration: timedelta) -> set[int]:
    """Return the day partitions covering each row's ``slot`` and the two adjacent slots."""
    day_exprs = ", ".join(
        _slot_day_sql(slot_expr, slot_duration)
        for slot_expr in ("slot - 1", "slot + 1")
    )
    return collect_partition_values(
        df.selectExpr(f"explode(array({day_exprs})) as part")
    )


def stream_mark_uploaded(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag videos as their uploads arrive and return the flagged rows, each with its first upload.

    Uploads with no match in the video lists are written to ``unmatched_uploads``.
    """
    workspace = Workspace(spark, inputs, store, settings)
    unmatched_table = workspace.table(UNMATCHED_UPLOADS)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            outcomes.match_uploaded_videos(
                videos_table.read(accounts_of=batch_df), batch_df
            )
        ) as uploaded_df:
            unmatched_table.upsert(outcomes.unmatched_uploads(batch_df, uploaded_df))
            videos_table.upsert(
                outcomes.compute_flag_updates(uploaded_df, streamed=True)
            )

    with account_target(workspace, VIDEOS) as videos_table:
        run_stream(
            workspace,
            "mark_uploaded",
            outcomes.filter_uploads(read_log_stream(workspace, "publish_attempts")),
            process_batch,
        )
    return (
        videos_table.read()
        .filter("flag_streamed")
        .select("video_row", *VIDEO_KEY, "attempt_id", "uploaded_at")
    )


def _get_affected_events(events_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the attempts a batch can affect, plus all calls that can match those attempts.

    Each slot is one attempt window long. For each incoming event, this selects the same video's attempts
    in the event's slot and the previous one, and its calls in those two slots and the next one.
    """
    join_keys = [*VIDEO_KEY, "slot"]
    nearby_slots_df = (
        batch_df.withColumnRenamed("slot", "own_slot")
        .withColumn("slot", expr("explode(sequence(own_slot - 1, own_slot + 1))"))
        .groupBy(*join_keys)
        .agg(expr("bool_or(slot <= own_slot) as is_affected"))
    )
    candidates_df = lookup(
        events_df, nearby_slots_df, join_keys, "inner", nulls_match=True
    )
    return candidates_df.filter("is_affected or kind != 'attempt'").drop("is_affected")


def stream_attempt_favorites(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain and return ``attempt_favorites``: calls for each attempt's video within 30 minutes of its start.

    Calls are matched by video and time because some lack an attempt id. Both streams are stored in the
    ``posting_events`` journal, partitioned by day, so arbitrarily late rows can still be matched. A stream-stream
    join would need unbounded state and would pair every attempt for a video with every call.
    """
    workspace = Workspace(spark, inputs, store, settings)
    journal = workspace.journal("posting_events")
    counts_table = workspace.table(ATTEMPT_FAVORITES)

    def process_batch(batch_df: DataFrame) -> None:
        journal.append(
            batch_df.withColumn(
                "part", expr(_slot_day_sql("slot", favorites.ATTEMPT_WINDOW))
            )
        )
        events_df = journal.read(_get_adjacent_days(batch_df, favorites.ATTEMPT_WINDOW))
        with cached(_get_affected_events(events_df, batch_df)) as affected_df:
            counts_table.upsert(favorites.count_calls_per_attempt(affected_df))

    stream_df = favorites.posting_events(
        read_log_stream(workspace, "publish_attempts"),
        read_log_stream(workspace, "favorite_actions"),
    )
    run_stream(workspace, "attempt_favorites", stream_df, process_batch)
    return counts_table.read()


def _get_affected_slots(attempts_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the non-empty slots of sessions affected by a batch, with ``session`` set to the session's first slot.

    Slots are as long as the session gap, so a slot never spans two sessions. The size of each window partition is
    bounded by the time range covered.
    """
    slots_df = attempts_df.groupBy("account", "slot").agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        count("*").alias("attempts"),
        count_if("is_uploaded").alias("uploaded"),
    )
    account_window = Window.partitionBy("account").orderBy("slot")
    gap_micros = unix_micros("first_start") - lag(unix_micros("last_start")).over(
        account_window
    )
    return (
        flag_matches(slots_df, batch_df, ["account", "slot"], "is_changed")
        .withColumn("continues", gap_micros <= to_microseconds(SESSION_GAP))
        .withColumn(
            "may_have_opened",
            col("is_changed") | lag("is_changed").over(account_window),
        )
        .withColumn(
            "session", expr("max(if(continues, null, slot))").over(account_window)
        )
        .withColumn(
            "is_touched",
            bool_or("is_changed").over(Window.partitionBy("account", "session")),
        )
        .filter("is_touched")
    )


def _upsert_sessions(sessions_table: StoredTable, slots_df: DataFrame) -> None:
    """Upsert session totals from ``_get_affected_slots`` and delete sessions that merged into an earlier one."""
    totals_df = slots_df.groupBy("account", col("session").alias("slot")).agg(
        F.min("first_start").alias("session_start"),
        F.max("last_start").alias("last_start"),
        F.sum("attempts").alias("attempts"),
        F.sum("uploaded").alias("uploaded"),
        expr("sum(attempts - uploaded) as cancelled"),
    )
    tombstones_df = slots_df.filter("continues and may_have_opened").selectExpr(
        "account", "slot", "true as removed"
    )
    sessions_table.upsert(
        totals_df.unionByName(tombstones_df, allowMissingColumns=True)
    )


def _recompute_sessions(
    sessions_table: StoredTable, journal: Journal, batch_df: DataFrame
) -> None:
    """Recompute the sessions affected by a batch, reading more day partitions until they are fully covered."""
    days, stride = _get_adjacent_days(batch_df, SESSION_GAP), 1
    while True:
        with cached(_get_affected_slots(journal.read(days), batch_df)) as slots_df:
            unread_days = _get_adjacent_days(slots_df, SESSION_GAP) - days
            if not unread_days:
                _upsert_sessions(sessions_table, slots_df)
                return
        days |= {
            day + offset for day in unread_days for offset in range(1 - stride, stride)
        }
        stride *= 2


def stream_publish_sessions(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain and return ``publish_sessions``: each account's sessionized attempts, with outcome counts.

    Attempts are stored in the ``seen_attempts`` journal, partitioned by day. Only sessions affected by a batch
    are recomputed and written, which allows a late attempt to merge two sessions.
    """
    workspace = Workspace(spark, inputs, store, settings)
    journal = workspace.journal("seen_attempts")
    sessions_table = workspace.table(PUBLISH_SESSIONS)
    attempts_df = (
        read_log_stream(workspace, "publish_attempts")
        .selectExpr(
            "attempt_id",
            "account",
            "started_at",
            "status <=> 'uploaded' as is_uploaded",
        )
        .withColumn("slot", time_bucket("started_at", SESSION_GAP))
    )

    def process_batch(batch_df: DataFrame) -> None:
        journal.append(
            batch_df.withColumn("part", expr(_slot_day_sql("slot", SESSION_GAP)))
        )
        _recompute_sessions(sessions_table, journal, batch_df)

    run_stream(workspace, "publish_sessions", attempts_df, process_batch)
    return sessions_table.read().drop("slot")
