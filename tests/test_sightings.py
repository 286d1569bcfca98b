"""Test bitmap-based stream deduplication."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clipshelf.operators.sightings import deduplicate_stream
from tests.helpers import collect_tuples


def test_deduplicates_across_restarts_with_about_one_bit_of_state_per_id(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("log", "output", "checkpoint")
    )
    Path(input_dir).mkdir()
    boundary_ids = [-(2**63), -1, 2**63 - 1]
    batches = [
        [*range(4095), *boundary_ids, 7, None],
        [*range(200_000), *boundary_ids, *range(150_000, 160_000)],
        [5, -2],
    ]
    for batch_id, ids in enumerate(batches):
        pq.write_table(
            pa.table({"id": ids, "text": list(map(str, ids))}),
            f"{input_dir}/{batch_id}.parquet",
        )
        deduplicated_df = deduplicate_stream(
            spark.readStream.schema("id bigint, text string").parquet(input_dir), "id"
        )
        deduplicated_df.writeStream.trigger(availableNow=True).start(
            output_dir, checkpointLocation=checkpoint_dir
        ).awaitTermination()

    assert collect_tuples(spark.read.parquet(output_dir)) == [
        (n, str(n)) for n in sorted([*range(200_000), *boundary_ids, -2])
    ]
    state_sizes_df = (
        spark.read.format("statestore")
        .load(checkpoint_dir)
        .selectExpr("length(value.groupState.ids)")
    )
    assert [size for (size,) in collect_tuples(state_sizes_df)] == [
        2,
        2,
        4,
        2 * (200_000 % 65_536),
        8192,
        8192,
        8192,
    ]
