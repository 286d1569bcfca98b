"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipshelf.plain_sql import build_duckdb_statements
from clipshelf.schemas import INPUT_SCHEMAS
from clipshelf.sources.store import StoredTable

SQL_STATEMENTS = build_duckdb_statements()


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 4 March 2024."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(**offset)


def _make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_log_file(folder: Path, name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Atomically add a file to a log directory so that a stream never reads a partial file."""
    log_dir = folder / f"{name}.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(name, rows), log_dir / ".landing")
    (log_dir / ".landing").rename(
        log_dir / f"part-{len(list(log_dir.iterdir()))}.parquet"
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in records(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return (
        df.select(function(df["value"]).alias("result")).toArrow()["result"].to_pylist()
    )


@contextmanager
def stopped_at(table: str, *, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after ``table`` is written and assert that the enclosed job raises it."""
    original_write = StoredTable._write

    def failing_write(stored_table: StoredTable, df: DataFrame, folder: str) -> None:
        if stored_table.table.name != table or after_writing:
            original_write(stored_table, df, folder)
        if stored_table.table.name == table:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", failing_write)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once an action has run on this same DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(inputs: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a directory of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(inputs).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _split_floats(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Split each row into the repr of its exact values and a list of its finite floats, and sort the pairs."""
    rows = []
    for record in table.to_pylist():
        values = [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in record.values()
        ]
        float_mask = [
            isinstance(value, float) and math.isfinite(value) for value in values
        ]
        exact_values = [
            ... if is_inexact else value
            for value, is_inexact in zip(values, float_mask)
        ]
        rows.append(
            (
                repr(exact_values),
                [value for value, is_inexact in zip(values, float_mask) if is_inexact],
            )
        )
    return sorted(rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, tolerating float differences caused by summation order."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = _split_floats(actual)
    expected_rows = _split_floats(expected)
    actual_counts, expected_counts = (
        Counter(row_key for row_key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    for (row_key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert all(
            math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        ), (row_key, actual_floats, expected_floats)


def assert_matches_sql(result_df: DataFrame, inputs: str, name: str) -> None:
    """Assert that a result matches the output of the reference SQL for the named entry point."""
    assert_same_table(result_df.toArrow(), run_sql(inputs, SQL_STATEMENTS[name]))
