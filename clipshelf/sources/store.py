"""Versioned Parquet tables that support updates during reads and are safe against crashes and concurrent writers.

Every write goes to a new folder, which is committed once it has a ``_SUCCESS`` marker::

    products/snapshot=000000002/change=000000000/   the full table
    products/snapshot=000000002/change=000000001/   rows upserted by key

The current table is the latest snapshot merged with its changes. Snapshot 0 represents the input table that
the store is initialized from, and holds only changes. Nothing is overwritten or deleted; older ``snapshot=``
folders are retained as history until the store's owner removes them.

Listing and opening a folder takes longer than reading a small account's rows. A version with many small accounts
therefore stores a second copy in a few large files under ``_packed``, for reads that span more than a few accounts.
A series of such changes may write only the packed copy. ``file_changes`` then backfills their account partitions in one
write. That version leaves the table's contents unchanged, so only reads limited to a few accounts open it.

Writes use optimistic concurrency control: each version has one successor. A writer must claim to succeed the version it
read before writing its marker. If two overlap, the later one gets a ``WriteConflict`` and its rows are never visible.
"""

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from posixpath import dirname

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import release_checkpoints, written
from clipshelf.operators.pruning import (
    build_equality_filters,
    estimate_size_bytes,
    prefilter_by_key_hash,
    build_range_filter,
)
from clipshelf.schemas import Table
from clipshelf.sources import files
from clipshelf.sources.accounts import (
    collect_folder_names,
    partition_by_account,
    build_folder_filter,
    with_folder,
)
from clipshelf.sources.claims import try_claim, claim_numbered_folder, read_claim
from clipshelf.sources.inputs import empty_table

# Compact changes into a new snapshot once there are several and their size reaches that of the old snapshot,
# which keeps the total rewrite cost linear, or once there are so many that listing them slows reads.
_SEVERAL_CHANGES = 16
_CHANGE_COUNT_LIMIT = 500

# Below this size, a full scan is faster than probing the table's Bloom filters.
_WORTH_PROBING_BYTES = 16 << 20

# The number of rows read for each matching key, and the Bloom filter's false positive rate.
_ROW_GROUP_ROWS = 100_000
_FALSE_POSITIVE_RATE = 1e-5

# Spark lists up to this many folders without a job. For a small account, opening its folder costs more than reading it.
_MAX_LISTED_ACCOUNTS = 32
_SMALL_ACCOUNT_BYTES = 256 << 10

# Per-task targets when writing many small accounts. Sizing by bytes alone would give a task thousands of files.
_ACCOUNTS_PER_TASK = 100
_BYTES_PER_TASK = 16 << 20

_PACKED_ROWS_PATH = "_packed/rows"
_PACKED_ONLY_PATH = "_packed/_only"

_APPENDER_ROLE = "appender"
_FILER_ROLE = "filer"

_MARKER_COLUMNS = ("removed", "new_key")


class WriteConflict(RuntimeError):
    """Raised when another writer has modified the table since it was read. None of the rejected rows are committed."""


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return options for a column's adaptive Bloom filters. Each row group uses the smallest adequate of 12 sizes."""
    return {
        "parquet.block.row.count.limit": str(_ROW_GROUP_ROWS),
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "12",
        f"parquet.bloom.filter.fpp#{column}": str(_FALSE_POSITIVE_RATE),
    }


class StoredTable:
    """A versioned table in a store, initialized from ``initial`` or empty.

    ``read_at`` maps each table to the first version read since its last write. Instances that share it act as a single
    writer. If ``files_later`` is set, changes with many small accounts defer account partitioning to ``file_changes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        table: Table,
        initial: DataFrame | None = None,
        read_at: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.table = table
        self.location = f"{store}/{table.name}"
        self.files_later = False
        self._initial = initial
        self._read_at = {} if read_at is None else read_at

    def has_snapshot(self) -> bool:
        """Return whether the store holds a full snapshot rather than only changes to the initial rows."""
        return any(_parse_folder_number(version) == 0 for version in self._versions())

    def read(
        self, accounts_of: DataFrame | None = None, keys: Column | None = None
    ) -> DataFrame:
        """Return the current state of the table. Later writes are not visible in the returned DataFrame.

        If ``accounts_of`` is given, partitions of accounts absent from it may be pruned. ``keys`` is a predicate on the
        table's key, which is also pushed down to the scan of changes.
        """
        versions = self._versions()
        if not versions and self.table.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        predicate = lit(True) if keys is None else keys
        if accounts_of is not None:
            predicate &= build_folder_filter(accounts_of)
        return self._current(
            self._every_row(versions, accounts_of).filter(predicate),
            versions,
            predicate,
            accounts_of,
        )

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows that match ``batch`` on account and ``search_key``, using null-safe equality.

        For a large table, a small batch reads only the row groups whose Bloom filter matches one of its keys. A large
        batch prefilters the rows by key hash before any strings are compared.
        """
        versions = self._versions()
        join_keys = ["account", self.table.search_key]
        # The initial rows are not partitioned, so computing their folder names would prune nothing.
        predicate = isnull("change") | build_folder_filter(batch)
        rows = self._every_row(versions, batch).filter(predicate)
        if estimate_size_bytes(rows) >= _WORTH_PROBING_BYTES:
            if key_filters := build_equality_filters(batch, self.table.search_key):
                rows = written(reduce(DataFrame.union, map(rows.where, key_filters)))
                predicate &= build_range_filter(rows, *self.table.key)
            else:
                rows = prefilter_by_key_hash(rows, batch, join_keys)
        current_rows = self._current(rows, versions, predicate, batch)
        return lookup(
            current_rows, batch.select(*join_keys), join_keys, "semi", nulls_match=True
        )

    def last_id(self) -> int:
        """Return the row ID high-water mark, at least 0. It is persisted so that each version is scanned only once."""
        versions = self._versions()
        unscanned = []
        cached_id = None
        for version in reversed(versions):
            if cached_id := read_claim(self.spark, f"{version}/_last_id"):
                break
            unscanned.append(version)
        if cached_id and not unscanned:
            return int(cached_id)
        rows = self._scan(unscanned) if cached_id else self._every_row(versions)
        max_id = max(
            rows.agg(F.max(*self.table.key)).first()[0] or 0, int(cached_id or 0)
        )
        if versions:
            try_claim(self.spark, f"{versions[-1]}/_last_id", str(max_id))
        return max_id

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        versions = self._versions()
        snapshot_number = _parse_folder_number(dirname(versions[0])) if versions else 0
        self._write(
            rows,
            claim_numbered_folder(
                self.spark,
                f"{self.location}/snapshot=",
                snapshot_number,
                f"/change={0:09d}",
            ),
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows, replacing all existing rows with the same key. The operation is idempotent.

        A row with ``removed`` set to true is a tombstone that deletes its key. Setting ``new_key`` to true asserts that
        the key has never existed, which lets reads skip the search for superseded rows; write such a row only once.
        """
        self._change(rows, "writer")

    def append(self, rows: DataFrame, *order_by: str) -> None:
        """Append rows after each account's existing rows, with new IDs that increase in the given order.

        Appends replace nothing, so an append-only table is read with a plain scan.
        """
        self._change(self.with_new_ids(rows, *order_by), _APPENDER_ROLE)

    def with_new_ids(self, rows: DataFrame, *order_by: str) -> DataFrame:
        """Assign IDs greater than all stored IDs, increasing in the given order within each account."""
        new_id = monotonically_increasing_id() + (self.last_id() + 1)
        return partition_by_account(rows, order_by).withColumn(*self.table.key, new_id)

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads are a plain scan again."""
        if any(_parse_folder_number(version) > 0 for version in self._live_versions()):
            self.replace(self.read())

    def file_changes(self) -> None:
        """Backfill the account partitions deferred by earlier changes, using the latest rows for each key."""
        versions = self._versions()
        if deferred := self._unfiled(versions):
            rows = self._scan(deferred)
            latest_version = versions[-1]
            latest_rows = self._unreplaced(
                rows, versions[versions.index(deferred[0]) + 1 :], lit(True), None
            )
            folder = claim_numbered_folder(
                self.spark,
                f"{dirname(latest_version)}/change=",
                _parse_folder_number(latest_version),
                role=_FILER_ROLE,
            )
            self._write_folders(
                self._conform(latest_rows, _MARKER_COLUMNS),
                folder,
                self._tasks_for_small_accounts(rows),
            )
            self._commit(folder, self._read_at.pop(self.table.name))

    def _change(self, rows: DataFrame, role: str) -> None:
        versions = self._versions()
        if not versions and self._initial is None:
            self.replace(
                rows.filter("removed is null") if "removed" in rows.columns else rows
            )
            return
        latest_version = (
            versions[-1] if versions else f"{self.location}/snapshot={0:09d}/change=0"
        )
        self._write(
            rows,
            claim_numbered_folder(
                self.spark,
                f"{dirname(latest_version)}/change=",
                _parse_folder_number(latest_version),
                role=role,
            ),
        )
        if len(versions) >= _CHANGE_COUNT_LIMIT or (
            len(versions) >= _SEVERAL_CHANGES and self._has_doubled(versions)
        ):
            with suppress(WriteConflict):
                self.compact()

    def _live_versions(self) -> list[str]:
        """Return the folders of the latest committed snapshot and its committed changes, oldest first."""
        for snapshot in files.glob_descending(
            self.spark, f"{self.location}/snapshot=*"
        ):
            if markers := sorted(
                files.glob_descending(self.spark, f"{snapshot}/change=*/_SUCCESS")
            ):
                return [dirname(marker) for marker in markers]
        return []

    def _versions(self) -> list[str]:
        """Return the live versions, recording the read version for the next write's conflict check."""
        versions = self._live_versions()
        self._read_at.setdefault(self.table.name, self._latest(versions))
        return versions

    def _latest(self, versions: list[str]) -> str:
        return versions[-1] if versions else self.location

    def _has_doubled(self, versions: list[str]) -> bool:
        snapshot = versions[0]
        return files.size_in_bytes(
            self.spark, dirname(snapshot)
        ) >= 2 * files.size_in_bytes(self.spark, snapshot)

    def _starting_rows(self) -> DataFrame:
        rows = (
            empty_table(self.spark, self.table.schema)
            if self._initial is None
            else self._initial
        )
        rows = rows.withColumn("change", lit(None).cast("int"))
        return with_folder(rows) if self.table.account_order else rows

    def _every_row(
        self, versions: list[str], accounts_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of all versions, including superseded rows."""
        if not versions:
            return self._starting_rows()
        rows = self._scan(versions, accounts_of)
        return (
            rows.unionByName(self._starting_rows(), allowMissingColumns=True)
            if _parse_folder_number(versions[0])
            else rows
        )

    def _replacing(self, versions: list[str]) -> list[str]:
        """Return the changes that may supersede rows of earlier versions."""
        changes = [version for version in versions if _parse_folder_number(version) > 0]
        return sorted(set(changes) - set(self._written_as(_APPENDER_ROLE, changes)))

    def _written_as(self, role: str, versions: list[str]) -> list[str]:
        """Filter ``versions`` to those written with the given role."""
        if not any(map(_parse_folder_number, versions)):
            return []
        role_markers = files.glob_descending(
            self.spark, f"{dirname(versions[0])}/change=*/_{role}-*"
        )
        return sorted(set(versions) & set(map(dirname, role_markers)))

    def _unfiled(self, versions: list[str]) -> list[str]:
        """Return the changes whose rows have not yet been written to account partitions."""
        last_backfill = max(
            map(_parse_folder_number, self._written_as(_FILER_ROLE, versions)),
            default=0,
        )
        newer_versions = (
            version
            for version in versions
            if _parse_folder_number(version) > last_backfill
        )
        return [
            version
            for version in newer_versions
            if files.exists(self.spark, f"{version}/{_PACKED_ONLY_PATH}")
        ]

    def _unreplaced(
        self,
        rows: DataFrame,
        versions: list[str],
        predicate: Column,
        accounts_of: DataFrame | None,
    ) -> DataFrame:
        """Return the rows, including tombstones, that are not superseded by a later change in ``versions``."""
        if not (changes := self._replacing(versions)):
            return rows
        updates = (
            self._scan(changes, accounts_of)
            .filter(predicate)
            .filter("new_key is not true")
        )
        latest_changes = updates.groupBy(*self.table.key).agg(
            F.max("change").alias("newest")
        )
        return lookup(rows, latest_changes, self.table.key, nulls_match=True).filter(
            "zeroifnull(change) >= zeroifnull(newest)"
        )

    def _current(
        self,
        rows: DataFrame,
        versions: list[str],
        predicate: Column,
        accounts_of: DataFrame | None,
    ) -> DataFrame:
        """Drop superseded and deleted rows. ``predicate`` must match every change to the given rows."""
        latest_rows = self._unreplaced(rows, versions, predicate, accounts_of)
        return self._conform(
            (
                rows if latest_rows is rows else latest_rows.filter("removed is null")
            ).drop("change")
        )

    def _conform(
        self, rows: DataFrame, marker_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Conform rows to the declared schema, filling missing columns with null and keeping any ``marker_columns``."""
        marker_ddl = "".join(
            f", {name} boolean" for name in marker_columns if name in rows.columns
        )
        return (
            rows.to(StructType.fromDDL(self.table.schema + marker_ddl))
            if self.table.schema
            else rows
        )

    def _scan(
        self, versions: list[str], accounts_of: DataFrame | None = None
    ) -> DataFrame:
        """Scan the given versions. Packed ones are read by partition only if ``accounts_of`` has few accounts."""
        reader = self.spark.read.option("basePath", dirname(versions[0]))
        reader = reader.option("parquet.page.verify-checksum.enabled", "true")
        if self.table.schema:
            reader = reader.schema(
                f"{self.table.schema}, removed boolean, new_key boolean, change int, folder string"
            )
        packed = [
            version
            for version in versions
            if files.exists(self.spark, f"{version}/{_PACKED_ROWS_PATH}")
        ]
        duplicated = (
            [*packed, *self._written_as(_FILER_ROLE, versions)]
            if self.table.account_order
            else packed
        )
        unpacked_paths = [version for version in versions if version not in duplicated]
        if (
            duplicated
            and accounts_of is not None
            and (
                folder_names := collect_folder_names(accounts_of, _MAX_LISTED_ACCOUNTS)
            )
            is not None
        ):
            folders = (
                f"{version}/{name}" for version in duplicated for name in folder_names
            )
            unpacked_paths += [
                folder for folder in folders if files.exists(self.spark, folder)
            ]
            packed = self._unfiled(versions)
        path_groups = [
            paths
            for paths in (
                unpacked_paths,
                [f"{version}/{_PACKED_ROWS_PATH}" for version in packed],
            )
            if paths
        ]
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(*paths) for paths in path_groups or [[]]),
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        """Write one version and commit it."""
        read_version = self._read_at.pop(self.table.name)
        rows = self._conform(rows, _MARKER_COLUMNS)
        if self.table.account_order:
            self._write_accounts(rows, folder)
        else:
            self._writer(rows).parquet(folder)
        self._commit(folder, read_version)

    def _write_accounts(self, rows: DataFrame, folder: str) -> None:
        """Write account partitions and, for many small accounts, a packed copy. Rows are materialized so both match."""
        staged = written(rows)
        try:
            if num_tasks := self._tasks_for_small_accounts(staged):
                self._writer(with_folder(staged)).parquet(
                    f"{folder}/{_PACKED_ROWS_PATH}"
                )
            if num_tasks and self.files_later and _parse_folder_number(folder) > 0:
                files.touch(self.spark, f"{folder}/{_PACKED_ONLY_PATH}")
            else:
                self._write_folders(staged, folder, num_tasks)
        finally:
            release_checkpoints(staged)

    def _tasks_for_small_accounts(self, rows: DataFrame) -> int | None:
        """Return the number of write tasks if the materialized rows span many small accounts, otherwise None."""
        num_accounts = rows.agg(approx_count_distinct("account")).first()[0]
        size_bytes = estimate_size_bytes(rows)
        if num_accounts <= max(
            _MAX_LISTED_ACCOUNTS, size_bytes // _SMALL_ACCOUNT_BYTES
        ):
            return None
        return max(
            self.spark.sparkContext.defaultParallelism,
            num_accounts // _ACCOUNTS_PER_TASK,
            size_bytes // _BYTES_PER_TASK,
        )

    def _write_folders(
        self, rows: DataFrame, folder: str, num_tasks: int | None
    ) -> None:
        # Parquet pages have their own checksums, so skip the extra checksum files when there are many small accounts.
        options = files.NO_CHECKSUM_OPTIONS if num_tasks else {}
        partitioned = partition_by_account(rows, self.table.account_order, num_tasks)
        self._writer(partitioned).options(**options).partitionBy("folder").parquet(
            folder
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        return (
            writer.options(**_bloom_filter_options(self.table.search_key))
            if self.table.search_key
            else writer
        )

    def _commit(self, folder: str, read_version: str) -> None:
        if self._latest(self._live_versions()) == read_version:
            claim_path = f"{read_version}/_next"
            is_claimed = try_claim(
                self.spark,
                claim_path,
                f"{_parse_folder_number(dirname(folder)):09d}-{_parse_folder_number(folder):09d}",
            )
            # Every contending writer creates the claim holder's marker, in case the holder crashed before doing so.
            snapshot, change = read_claim(self.spark, claim_path).split("-")
            files.touch(
                self.spark,
                f"{self.location}/snapshot={snapshot}/change={change}/_SUCCESS",
            )
            if is_claimed:
                return
        raise WriteConflict(f"another writer has changed {self.location}")
