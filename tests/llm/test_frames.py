"""Test that staging a DataFrame restores the Spark session configuration."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.errors import AnalysisException

from clipshelf.llm import frames

SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_keep_shuffle_cleanup_enabled_then_restore_config(
    spark, configure, monkeypatch
):
    configure({SHUFFLE_CLEANUP_CONFIG: "false"})
    first_df = spark.range(1)
    second_df = spark.range(2)
    started, can_finish = (
        {df: Event() for df in (first_df, second_df)} for _ in range(2)
    )

    def get_config_during_write(df):
        started[df].set()
        assert can_finish[df].wait(30)
        return spark.conf.get(SHUFFLE_CLEANUP_CONFIG)

    monkeypatch.setattr(frames, "written", get_config_during_write)
    with ThreadPoolExecutor(2) as pool:
        futures, observed_values = {}, []
        for df in (first_df, second_df):
            futures[df] = pool.submit(frames.staged, df)
            assert started[df].wait(30)
        for df in (first_df, second_df):
            can_finish[df].set()
            observed_values.append(futures[df].result())
    assert (observed_values, spark.conf.get(SHUFFLE_CLEANUP_CONFIG)) == (
        ["true", "true"],
        "false",
    )


def test_failed_write_restores_config(spark, configure):
    configure({SHUFFLE_CLEANUP_CONFIG: "false"})
    with pytest.raises(AnalysisException):
        frames.staged(spark.range(1).select("id", "id"))
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG) == "false"
