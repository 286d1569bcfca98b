"""Read and write a table as one plain CSV file per account, without row ids or an account column.

A pattern such as ``lists/videos_{account}.csv`` locates the files. Account names appear in the path unchanged. Names
that are not valid file names get an *alias*, and a small lookup table next to the files maps aliases back to accounts.
"""

import re
import shutil
import uuid
from collections.abc import Iterator, Mapping
from posixpath import dirname
from typing import Literal

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nanvl,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clipshelf.functions.urls import percent_decode
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import temporary_folder, written
from clipshelf.operators.skew import salted_lookup
from clipshelf.schemas import INPUT_SCHEMAS, Table
from clipshelf.sources import files
from clipshelf.sources.accounts import partition_by_account, with_folder
from clipshelf.sources.csv_records import CsvFiles, read_records
from clipshelf.sources.inputs import empty_table
from clipshelf.sources.task_files import resolve_path, open_folder

NameEncoding = Literal["raw", "escaped"]

# A valid name has at most 200 bytes, no characters that are special to file systems or Hadoop globs, and no tilde,
# which is reserved for aliases.
_INVALID_CHAR_PATTERN = r'[\x00-\x1F\x7F/\\:*?"<>|{}\[\]~]'
_MAX_NAME_BYTES = 200

_ALIAS_SCHEMA = "name string, account string"
_COPY_BUFFER_BYTES = 8 << 20


def _content_fields(table: Table) -> list[StructField]:
    return [
        field
        for field in StructType.fromDDL(INPUT_SCHEMAS[table.name])
        if field.name not in (*table.key, "account")
    ]


def _split_account_pattern(pattern: str) -> tuple[str, str]:
    prefix, placeholder, suffix = pattern.partition("{account}")
    if not placeholder:
        raise ValueError(f"{pattern!r} must contain {{account}}")
    return prefix, suffix


def with_file_name(df: DataFrame) -> DataFrame:
    """Add the ``name`` that represents each row's account in file paths, and the account's ``folder``."""
    is_valid_name = ~col("account").rlike(_INVALID_CHAR_PATTERN) & octet_length(
        "account"
    ).between(1, _MAX_NAME_BYTES)
    return with_folder(df).withColumn(
        "name", when(is_valid_name, col("account")).otherwise(col("folder"))
    )


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's alias table, which maps each alias ``name`` to its ``account``."""
    if not files.exists(spark, f"{folder}/aliases.parquet"):
        return empty_table(spark, _ALIAS_SCHEMA)
    return (
        spark.read.schema(_ALIAS_SCHEMA).parquet(f"{folder}/aliases.parquet").distinct()
    )


def add_aliases(account_names: DataFrame, folder: str) -> None:
    """Append any new aliases in the output of ``with_file_name`` to a folder's alias table."""
    aliases = (
        account_names.filter("name != account").select("name", "account").distinct()
    )
    new_aliases = aliases.join(
        read_aliases(account_names.sparkSession, folder), "name", "anti"
    )
    if not new_aliases.isEmpty():
        new_aliases.write.mode("append").parquet(f"{folder}/aliases.parquet")


def with_account(
    df: DataFrame, pattern: str, aliases: DataFrame, name_encoding: NameEncoding = "raw"
) -> DataFrame:
    """Add the ``account`` of each ``file``. ``escaped`` names are percent-decoded, as in Spark partition paths."""
    prefix, suffix = _split_account_pattern(pattern)
    regex_parts = (
        re.escape(part).replace(r"\*", "[^/]*")
        for part in (prefix.rpartition("/")[2], suffix)
    )
    name = regexp_extract("file", "/" + "([^/]*)".join(regex_parts) + r"\z", 1)
    named_files = df.withColumn(
        "name", percent_decode(name) if name_encoding == "escaped" else name
    )
    return (
        lookup(named_files, aliases, ["name"])
        .withColumn("account", coalesce("account", "name"))
        .drop("name")
    )


def _cast_to_field_type(text: Column, field: StructField) -> Column:
    """Cast a string to a field's type. DataFrame libraries write 12 as ``12.0`` in an integer column with nulls."""
    return (
        regexp_replace(text, r"\.0+\z", "") if field.dataType == LongType() else text
    ).try_cast(field.dataType)


def read_account_files(
    spark: SparkSession,
    table: Table,
    pattern: str,
    aliases: DataFrame,
    renames: Mapping[str, str],
    name_encoding: NameEncoding,
) -> CsvFiles:
    """Read per-account CSV files into a file listing and typed records numbered by ``record_no``.

    Both have ``file`` and ``account`` columns. Data columns are matched by name against each file's header, after
    applying ``renames``, and are null if missing.
    ``malformed`` holds the raw text of each record that does not match its header or the table's types.
    """
    csv_files, records = read_records(spark, "*".join(_split_account_pattern(pattern)))
    file_headers = written(with_account(csv_files, pattern, aliases, name_encoding))

    def get_raw_value(name: str) -> Column:
        header_names = [name, *(old for old, new in renames.items() if new == name)]
        positions = array(
            *(array_position("header", header_name) for header_name in header_names)
        )
        return nullif(get("fields", array_max(positions).cast("int") - 1), lit(""))

    values = {
        field.name: _cast_to_field_type(get_raw_value(field.name), field)
        for field in _content_fields(table)
    }
    cast_failures = [
        get_raw_value(name).isNotNull() & value.isNull()
        for name, value in values.items()
    ]
    has_wrong_field_count = expr(
        "(array_size(fields) = array_size(header)) is not true"
    )
    data_records = records.filter("record_no > 1 or fields is null")
    typed_records = salted_lookup(
        data_records, file_headers, ["file"], ["record_no"]
    ).select(
        "file",
        "account",
        "record_no",
        *(value.alias(name) for name, value in values.items()),
        when(
            array_contains(array(has_wrong_field_count, *cast_failures), True),
            col("text"),
        ).alias("malformed"),
    )
    return CsvFiles(file_headers.drop("header"), typed_records)


def _format_doubles(values: pa.Array) -> pa.Array:
    """Format doubles as the shortest string that round-trips, which Java before version 19 does not guarantee."""
    return pa.array(
        [None if value is None else repr(value) for value in values.to_pylist()],
        pa.string(),
    )


def _format_csv_value(field: StructField) -> Column:
    """Format a CSV value the way DataFrame libraries do, quoting only when necessary."""
    value = col(field.name)
    if field.dataType == StringType():
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        value = when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
    elif field.dataType == DoubleType():
        value = arrow_udf(_format_doubles, "string")(nanvl(value, lit(None)))
    elif field.dataType == BooleanType():
        value = when(value, "True").when(~value, "False")
    return coalesce(value.cast("string"), lit(""))


def _part_sort_key(part: fs.FileInfo) -> list[int]:
    """Parse the task number and the per-task file counter from a part file's name."""
    return [
        int(number)
        for number in re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", part.base_name).groups()
    ]


def _concatenate_parts(
    header: bytes,
    source_fs: fs.FileSystem,
    parts_dir: str,
    target_fs: fs.FileSystem,
    path: str,
) -> None:
    """Concatenate the header and part files into a hidden temporary file, then move it over ``path`` once complete."""
    temp_path = f"{dirname(path)}/.unfinished-{uuid.uuid4().hex}"
    target_fs.create_dir(dirname(path))
    with target_fs.open_output_stream(temp_path, compression=None) as output_stream:
        output_stream.write(header)
        part_files = [
            part
            for part in source_fs.get_file_info(fs.FileSelector(parts_dir))
            if part.extension == "txt"
        ]
        for part in sorted(part_files, key=_part_sort_key):
            with source_fs.open_input_stream(part.path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
    target_fs.move(temp_path, path)


def write_account_files(
    df: DataFrame, table: Table, account_names: DataFrame, folder: str, pattern: str
) -> None:
    """Write one CSV file per account in ``account_names`` (from ``with_file_name``) to ``pattern`` under ``folder``.

    Records are formatted, range-partitioned, sorted and written as part files, so a large account is spread over many
    tasks. Only the concatenation of a file's parts runs in a single task, a few megabytes at a time.
    """
    spark = df.sparkSession
    fields = _content_fields(table)
    prefix, suffix = _split_account_pattern(pattern)
    header = (",".join(field.name for field in fields) + "\n").encode()
    records = df.select(
        "account",
        *table.key,
        concat_ws(",", *map(_format_csv_value, fields)).alias("record"),
    )
    with temporary_folder(spark) as staging_dir:
        sorted_records = partition_by_account(records, table.key).select(
            "folder", "record"
        )
        sorted_records.write.partitionBy("folder").text(
            staging_dir, compression="none", lineSep="\n"
        )
        resolved_paths = [
            resolve_path(files.qualify_path(spark, location))
            for location in (staging_dir, folder)
        ]

        def merge_part_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (source_fs, source_dir), (target_fs, target_dir) = map(
                open_folder, resolved_paths
            )
            for batch in batches:
                for key, name in zip(
                    batch["folder"].to_pylist(), batch["name"].to_pylist()
                ):
                    _concatenate_parts(
                        header,
                        source_fs,
                        f"{source_dir}/folder={key}",
                        target_fs,
                        f"{target_dir}/{prefix}{name}{suffix}",
                    )
                yield batch

        repartitioned = account_names.select("folder", "name").repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )
        repartitioned.mapInArrow(merge_part_files, repartitioned.schema).write.format(
            "noop"
        ).mode("append").save()
