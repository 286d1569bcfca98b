"""Test publish log replay against manually calculated results."""

from clipshelf import jobs
from clipshelf.plans import reports
from tests.helpers import timestamp_at, collect_tuples, write_inputs
from tests.rows import make_attempt, make_api_call, clip, make_publish_run, make_video


def test_audit_uses_flags_set_strictly_before_each_run_even_after_publish_settle(
    spark, tmp_path, store
):
    def make_run(
        publish_id: int, video_count: int | None, hours: float, account: str = "ann"
    ) -> dict:
        return make_publish_run(publish_id, video_count, account) | {
            "started_at": timestamp_at(hours=hours)
        }

    inputs = write_inputs(
        tmp_path,
        publish_runs=[
            make_run(1, 3, 0),
            make_run(2, 3, 1),
            make_run(3, 3, 2),
            make_run(4, 0, 9),
            make_run(5, None, 9, "bob"),
        ],
        videos=[
            make_video(1),
            make_video(2, video_url=clip(1)),
            make_video(3),
            make_video(4, is_uploaded=True),
            make_video(5, is_uploaded=None),
        ],
        publish_attempts=[
            *[make_attempt(1, clip(1), finished_at=timestamp_at(hours=1))] * 2,
            make_attempt(2, clip(3), "cancelled"),
            make_attempt(3, clip(3), "cancelled"),
            make_attempt(4, None, "no_media"),
            make_attempt(5, clip(3), None),
            make_attempt(6, clip(1), publish_id=2, started_at=timestamp_at(hours=1)),
            make_attempt(7, clip(1), publish_id=3, started_at=timestamp_at(hours=2)),
            make_attempt(8, clip(4), publish_id=3, started_at=timestamp_at(hours=2)),
            make_attempt(
                9,
                clip(3),
                publish_id=3,
                started_at=timestamp_at(hours=4),
                finished_at=timestamp_at(hours=3),
            ),
        ],
        favorite_actions=[
            make_api_call(1, None, attempt_id=2, error=None),
            make_api_call(2, None, attempt_id=3, error=5, is_like=False),
        ],
    )
    expected = [
        (1, "ann", 3, 3, "draw", 5, 1, 1, 1, 1, 1, 0),
        (2, "ann", 3, 3, "draw", 1, 1, 0, 0, 0, 0, 0),
        (3, "ann", 3, 2, "whole_list", 3, 3, 0, 0, 0, 0, 2),
        (4, "ann", 0, 1, "none", 0, 0, 0, 0, 0, 0, 0),
        (5, "bob", 1, 0, "whole_list", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_tuples(reports.publish_run_audit(spark, inputs)) == expected
    jobs.publish_settle(spark, inputs, store)
    assert (
        collect_tuples(reports.publish_run_audit(spark, inputs, store=store))
        == expected
    )


def test_latest_push_determines_device_file_state(report):
    attempts = [
        *[make_attempt(1, clip(1), file_bytes=10)] * 2,
        make_attempt(2, clip(2)),
        make_attempt(3, clip(2, "other"), "cancelled", file_bytes=30),
        make_attempt(4, clip(3), "cancelled", started_at=timestamp_at(hours=1)),
        make_attempt(5, clip(3), None, file_bytes=50),
        make_attempt(6, "https://clips.example/a.b", "cancelled"),
        make_attempt(7, clip(1), "no_media"),
        make_attempt(8, "https://clips.example/"),
    ]
    failed_call = make_api_call(1, None, attempt_id=6, error=9)
    assert report(
        reports.device_cleanup_plan,
        publish_attempts=attempts,
        favorite_actions=[failed_call],
    ) == [
        ("ann", "1/1.mp4", "draft", 1, 1, 1, 10),
        ("ann", "2/2.mp4", "lost", 2, 1, 3, 30),
        ("ann", "3/3.mp4", "removed", 2, 0, 4, None),
        ("ann", "b/a.b.mp4", "leftover", 1, 0, 6, None),
    ]
