"""Input and output locations for a job."""

import logging
from collections.abc import Callable
from threading import Lock
from typing import TypedDict, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipshelf.operators.lineage import new_scratch_dir
from clipshelf.schemas import INPUT_SCHEMAS, JOURNAL_SCHEMAS, STORED_TABLES, Table
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.inputs import read_input
from clipshelf.sources.journal import Journal
from clipshelf.sources.store import StoredTable, WriteConflict

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class WorkspaceOptions(TypedDict, total=False):
    """Optional ``Workspace`` arguments, for entry points that forward them."""

    store: str | None
    settings: Settings


class Workspace:
    """A read-only directory of input tables and a writable store for job output.

    ``products`` and ``videos`` may exist in both: the inputs provide the initial snapshot and the store holds
    later changes. Without a ``store``, the job is a dry run that writes to a new scratch directory.

    Each workspace acts as a single writer with optimistic concurrency control: a write raises ``WriteConflict`` if
    another writer has modified the table since this workspace read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        store: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self._store = store
        self._choosing = Lock()
        self._read_at = {}

    @property
    def store(self) -> str:
        """The root directory for all output."""
        with self._choosing:
            if self._store is None:
                self._store = new_scratch_dir(self.spark)
        return self._store

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an input table or a stored table."""
        if name in INPUT_SCHEMAS and (name not in STORED_TABLES or self._store is None):
            return read_input(self.spark, self.inputs, name)
        return self.table(STORED_TABLES.get(name, Table(name))).read()

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read the named tables in the order given."""
        return [self.read(name) for name in names]

    def table(self, table: Table) -> StoredTable:
        """Return a handle for reading or writing a stored table."""
        initial_df = None
        if table.name in INPUT_SCHEMAS:
            initial_df = read_input(self.spark, self.inputs, table.name).to(
                StructType.fromDDL(table.schema)
            )
        return StoredTable(self.spark, self.store, table, initial_df, self._read_at)

    def retrying(
        self, operation: Callable[[], Result], max_attempts: int = 5
    ) -> Result:
        """Run ``operation``, retrying on write conflicts. It must be idempotent and re-read its tables each time."""
        self._read_at.clear()
        try:
            return operation()
        except WriteConflict as conflict:
            if max_attempts <= 1:
                raise
            log.warning("%s; trying again", conflict)
        return self.retrying(operation, max_attempts - 1)

    def journal(self, name: str) -> Journal:
        """Return the named streaming journal from the store."""
        return Journal(self.spark, f"{self.store}/{name}", JOURNAL_SCHEMAS[name])

    def save(self, name: str, df: DataFrame) -> StoredTable:
        """Overwrite the named report or quarantine table with ``df``."""
        stored_table = self.table(Table(name, df.schema.toNullable().toDDL()))
        stored_table.replace(df)
        return stored_table
