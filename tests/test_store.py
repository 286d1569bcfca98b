"""Test stored tables: upserts, account partitioning, key lookups, interrupted writes and concurrent writers."""

from functools import partial
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clipshelf import Workspace, WriteConflict
from clipshelf.operators import pruning
from clipshelf.operators.concurrency import run_concurrently
from clipshelf.schemas import PRODUCTS, Table
from clipshelf.sources import files
from clipshelf.sources import store as store_module
from clipshelf.sources.claims import try_claim, read_claim
from clipshelf.sources.store import StoredTable
from clipshelf.streaming.collect import FirstArrivalMerger
from tests.helpers import get_executed_plan, make_df, collect_tuples

NOTES_TABLE = Table(
    "notes",
    "id bigint, account string, note string",
    ("id",),
    account_order=("id",),
    search_key="note",
)


@pytest.fixture
def notes(spark, store) -> StoredTable:
    return StoredTable(spark, store, NOTES_TABLE)


def rows(spark, *values: tuple):
    return make_df(spark, NOTES_TABLE.schema, values)


def test_upsert_keeps_latest_row_per_key(spark, notes):
    assert collect_tuples(notes.read()) == []
    notes.upsert(rows(spark, (1, "ann", "a"), (2, "ann", "b")))
    before_df = notes.read()
    notes.upsert(rows(spark, (2, "ann", "c"), (3, "bob", "d")))
    notes.upsert(rows(spark, (2, "ann", None)))
    notes.upsert(rows(spark))
    assert collect_tuples(notes.read()) == [
        (1, "ann", "a"),
        (2, "ann", None),
        (3, "bob", "d"),
    ]
    assert collect_tuples(before_df) == [(1, "ann", "a"), (2, "ann", "b")]


def test_deleted_keys_are_excluded_until_reinserted(spark, notes):
    notes.replace(rows(spark, (1, "ann", "a"), (2, "ann", "b"), (3, "bob", "c")))
    notes.upsert(
        rows(spark, (1, "ann", None), (2, "ann", None)).selectExpr(
            "*", "true as removed"
        )
    )
    notes.upsert(rows(spark, (2, "ann", "d")))
    assert collect_tuples(notes.read()) == [(2, "ann", "d"), (3, "bob", "c")]


def test_append_preserves_order_and_append_only_reads_avoid_join(spark, notes):
    notes.replace(rows(spark, (7, "ann", "z")))
    notes.append(rows(spark, (None, "ann", "c"), (None, "ann", "b")), "note")
    notes.append(rows(spark, (None, "ann", "a")), "note")
    ids, _, texts = zip(*collect_tuples(notes.read()))
    assert texts == ("z", "b", "c", "a") and "Join" not in get_executed_plan(
        notes.read()
    )
    notes.upsert(rows(spark, (ids[1], "ann", "changed")))
    notes.append(rows(spark, (None, "ann", "last")), "note")
    assert [note for *_, note in collect_tuples(notes.read())] == [
        "z",
        "changed",
        "c",
        "a",
        "last",
    ]


def test_writes_sorted_partitions_for_arbitrary_account_names(spark, notes):
    accounts = [
        "007",
        "1.50",
        "",
        "a/b",
        "é %41+=",
        "_x",
        "..",
        "null",
        "Null",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    accounts += ["語" * 28, "語" * 29, "x" * 300]
    values = [(100 - i, accounts[i % len(accounts)], "x") for i in range(40)]
    notes.replace(rows(spark, *values))
    assert collect_tuples(notes.read()) == sorted(values)
    paths = list(Path(notes.location).glob("*/*/folder=*/*.parquet"))
    assert len(paths) == len(accounts)
    for path in paths:
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_large_account_is_written_in_parallel_and_stays_sorted(spark, notes):
    notes.replace(
        spark.range(200_000).selectExpr("xxhash64(id) as id", "'ann' as account")
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in sorted(Path(notes.location).rglob("*.parquet"))
    ]
    ids = [row_id for file_ids in ids_per_file for row_id in file_ids]
    assert len(ids) == 200_000 and ids == sorted(ids)
    assert max(map(len, ids_per_file)) < len(ids) / 2


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, notes, write):
    notes.replace(rows(spark, (1, "ann", "old")))
    with pytest.raises(Exception, match="stopped"):
        write(
            notes,
            spark.range(1).selectExpr(
                "id", "'ann' as account", "string(raise_error('stopped')) as note"
            ),
        )
    assert collect_tuples(notes.read()) == [(1, "ann", "old")]
    write(notes, rows(spark, (1, "ann", "new")))
    assert collect_tuples(notes.read()) == [(1, "ann", "new")]


@pytest.mark.parametrize(
    "version",
    ["snapshot=000000001/change=000000001", "snapshot=000000002/change=000000000"],
)
def test_files_without_a_success_marker_are_never_read(spark, notes, version):
    notes.replace(rows(spark, (1, "ann", "old")))
    uncommitted_dir = Path(notes.location, version, "folder=ann")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("half a file, made up for the test")
    notes.upsert(rows(spark, (2, "ann", "new")))
    notes.compact()
    assert collect_tuples(notes.read()) == [(1, "ann", "old"), (2, "ann", "new")]


def test_changes_are_compacted_when_larger_than_snapshot(spark, notes, monkeypatch):
    monkeypatch.setattr(store_module, "_SEVERAL_CHANGES", 3)
    for i in range(4):
        notes.upsert(rows(spark, (i % 2, "ann", str(i))))
    assert len(notes.read().inputFiles()) == 1
    assert collect_tuples(notes.read()) == [(0, "ann", "2"), (1, "ann", "3")]


def test_read_prunes_partitions_to_accounts_in_batch(spark, notes):
    notes.replace(rows(spark, (1, "é", "a"), (2, "", "b"), (3, "bob", "c")))
    notes.upsert(rows(spark, (1, "é", "d")))
    batch_df = rows(
        spark,
        (7, "é", None),
        (8, "", None),
        *((9, f"new{i}", None) for i in range(2000)),
    )

    (pruned_file,) = Path(notes.location).glob("*/*/folder=bob/*.parquet")
    pruned_file.write_text("damaged by the test, so that reading it would fail")
    assert collect_tuples(notes.read(accounts_of=batch_df)) == [
        (1, "é", "d"),
        (2, "", "b"),
    ]


def test_full_scan_reads_consolidated_files_and_filtered_scan_reads_account_partitions(
    spark, notes
):
    values = [(row_id, f"Shop {row_id % 50}", "a") for row_id in range(150)]
    notes.replace(rows(spark, *values))
    notes.upsert(
        rows(spark, *((row_id, account, "b") for row_id, account, _ in values[:50]))
    )
    notes.upsert(rows(spark, values[50]).selectExpr("*", "true as removed"))
    expected = [
        (row_id, account, "b" if row_id < 50 else "a")
        for row_id, account, _ in values
        if row_id != 50
    ]
    assert collect_tuples(notes.read()) == expected
    assert sum("/folder=" in path for path in notes.read().inputFiles()) == 1
    (snapshot_dir,) = Path(notes.location).glob("*/change=000000000")
    assert (
        collect_tuples(spark.read.parquet(str(snapshot_dir)).drop("folder")) == values
    )

    account_df = notes.read(accounts_of=rows(spark, values[0]))
    assert collect_tuples(account_df) == [(0, "Shop 0", "b"), (100, "Shop 0", "a")]
    assert all("/folder=shop-0~" in path for path in account_df.inputFiles())
    notes.compact()
    assert collect_tuples(notes.matching(rows(spark, *values))) == expected[50:]
    assert notes.matching(rows(spark, (0, "newcomer", "a"))).isEmpty()


def test_reads_are_consistent_before_and_after_deferred_partitioning(
    spark, store, notes
):
    def make_all_accounts_df(start_id: int, note: str):
        return rows(
            spark,
            *((start_id + shop_id, f"shop{shop_id}", note) for shop_id in range(40)),
        )

    def assert_table_state() -> None:
        shop0_rows = [(40, "shop0", "corrected"), (80, "shop0", "edited")]
        assert (
            collect_tuples(notes.read(accounts_of=rows(spark, shop0_rows[0])))
            == shop0_rows
        )
        all_rows = collect_tuples(notes.read())
        assert (
            len(all_rows) == 119
            and [row for row in all_rows if row[1] == "shop0"] == shop0_rows
        )
        assert notes.last_id() == 119

    notes.files_later = True
    notes.replace(make_all_accounts_df(0, "stored"))
    notes.upsert(
        make_all_accounts_df(40, "added")
        .union(make_all_accounts_df(80, "added"))
        .selectExpr("*", "true as new_key")
    )
    StoredTable(spark, store, NOTES_TABLE).upsert(rows(spark, (80, "shop0", "edited")))
    tombstone_df = rows(spark, (0, "shop0", None)).selectExpr("*", "true as removed")
    notes.upsert(
        make_all_accounts_df(40, "corrected").unionByName(
            tombstone_df, allowMissingColumns=True
        )
    )
    assert len(list(Path(notes.location).glob("*/*/folder=shop1"))) == 1
    assert_table_state()

    notes.file_changes()
    notes.file_changes()
    assert len(list(Path(notes.location).glob("*/*/folder=shop1"))) == 2
    assert_table_state()
    shop1_df = notes.read(accounts_of=rows(spark, (0, "shop1", None)))
    assert collect_tuples(shop1_df, "id", "note") == [
        (1, "stored"),
        (41, "corrected"),
        (81, "added"),
    ]
    assert all("/folder=" in path for path in shop1_df.inputFiles())


def test_missing_tables_raise_unless_optional_in_new_deployment(spark, tmp_path, store):
    workspace = Workspace(spark, str(tmp_path), store)
    assert [
        df.count() for df in workspace.read_all("products", "videos", "media_files")
    ] == [0, 0, 0]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        workspace.read("offers")
    with pytest.raises(FileNotFoundError):
        workspace.read("quarantined_posts")


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    start_barrier = Barrier(6)

    def wait_and_claim(location: str, value: str) -> bool:
        start_barrier.wait()
        return try_claim(spark, location, value)

    for location in (f"{tmp_path}/{i}" for i in range(15)):
        results = run_concurrently(
            spark,
            *(
                partial(wait_and_claim, location, str(value))
                for value in range(start_barrier.parties)
            ),
        )
        assert results.count(True) == 1 and read_claim(spark, location) == str(
            results.index(True)
        )


@pytest.mark.parametrize("first", [StoredTable.replace, StoredTable.upsert])
@pytest.mark.parametrize("second", [StoredTable.replace, StoredTable.upsert])
def test_stale_writer_raises_write_conflict_and_can_retry(
    spark, store, notes, first, second
):
    notes.replace(rows(spark, (1, "ann", "old")))
    stale_writer = StoredTable(spark, store, NOTES_TABLE)
    stale_writer.read()
    first(notes, rows(spark, (1, "ann", "first")))
    with pytest.raises(WriteConflict):
        second(stale_writer, rows(spark, (1, "ann", "second")))
    assert collect_tuples(notes.read()) == [(1, "ann", "first")]
    second(stale_writer, rows(spark, (1, "ann", "again")))
    assert collect_tuples(notes.read()) == [(1, "ann", "again")]


def test_crash_between_claim_and_success_marker_does_not_block_other_writers(
    spark, store, notes, monkeypatch
):
    notes.replace(rows(spark, (1, "ann", "a")))
    monkeypatch.setattr(files, "touch", lambda *_: None)
    notes.upsert(rows(spark, (2, "ann", "b")))
    monkeypatch.undo()
    assert notes.read().count() == 1
    workspace = Workspace(spark, store, store)
    workspace.retrying(
        lambda: workspace.table(NOTES_TABLE).upsert(rows(spark, (3, "ann", "c")))
    )
    assert collect_tuples(notes.read(), "note") == [("a",), ("b",), ("c",)]


def test_concurrent_merges_do_not_duplicate_keys_or_ids(spark, tmp_path, store, caplog):
    read_barrier = Barrier(2)

    def merge_links(*links: str) -> None:
        workspace = Workspace(spark, str(tmp_path), store)
        is_first_attempt = iter([True])
        batch_df = make_df(
            spark,
            "account string, link string, offer_id bigint",
            [("ann", link, 1) for link in links],
        )

        def attempt_merge() -> None:
            workspace.read("products")
            if next(is_first_attempt, False):
                read_barrier.wait()
            FirstArrivalMerger(
                workspace.table(PRODUCTS), ["account", "link"], "offer_id"
            ).merge(batch_df)

        workspace.retrying(attempt_merge)

    run_concurrently(
        spark, partial(merge_links, "a", "both"), partial(merge_links, "both", "c")
    )
    links, ids = zip(
        *collect_tuples(
            Workspace(spark, str(tmp_path), store).read("products"),
            "link",
            "product_row",
        )
    )
    assert (
        links == ("a", "both", "c")
        and len(set(ids)) == 3
        and "trying again" in caplog.text
    )


@pytest.mark.parametrize("most_probes", [1, 100])
def test_key_lookup_reflects_updates_and_deletes(
    spark, notes, monkeypatch, most_probes
):
    monkeypatch.setattr(store_module, "_WORTH_PROBING_BYTES", 0)
    monkeypatch.setattr(pruning, "_MOST_PROBES", most_probes)
    unchanged_rows = [(1, "ann", "it's é"), (2, "ann", None), (3, "ann", "")]
    notes.replace(
        rows(
            spark,
            *unchanged_rows,
            (4, "ann", "edited"),
            (5, "ann", "removed"),
            (6, "bob", "new"),
            (7, "ann", "x"),
        )
    )
    notes.upsert(
        rows(spark, (4, "ann", "new"), (5, "ann", "-")).selectExpr(
            "*", "if(id = 5, true, null) as removed"
        )
    )
    batch_df = rows(
        spark,
        *unchanged_rows,
        (0, "ann", "edited"),
        (0, "ann", "removed"),
        (0, "bob", "x"),
    )
    assert collect_tuples(notes.matching(batch_df)) == unchanged_rows
    assert collect_tuples(notes.matching(rows(spark, (0, "ann", "new")))) == [
        (4, "ann", "new")
    ]


def test_small_batch_scans_only_a_fraction_of_large_account(spark, configure, notes):
    def get_bytes_read() -> int:
        statistics = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    # Disable vectored I/O because Hadoop excludes it from the bytes-read statistics.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    catalog_df = spark.range(400_000).selectExpr(
        "id", "'ann' as account", "sha2(string(id), 512) as note"
    )
    notes.replace(catalog_df)
    assert notes.last_id() == 399_999
    table_bytes = files.size_in_bytes(spark, notes.location)
    unmatched_df = rows(spark, *((0, "ann", f"{n:x}") for n in range(50)))

    bytes_before = get_bytes_read()
    assert notes.matching(unmatched_df).isEmpty()
    notes.append(unmatched_df, "note")
    assert collect_tuples(
        notes.read(accounts_of=unmatched_df).groupBy("account").count()
    ) == [("ann", 400_050)]
    assert 0 < get_bytes_read() - bytes_before < table_bytes / 10
    bytes_before = get_bytes_read()
    assert collect_tuples(notes.matching(catalog_df.filter("id = 1234")), "id") == [
        (1234,)
    ]
    assert get_bytes_read() - bytes_before < table_bytes / 3
    assert notes.last_id() > 399_999
