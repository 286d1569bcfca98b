"""Read and write catalogs and video lists as CSV files that account holders can edit.

Files are UTF-8 with a header and RFC 4180 quoting. Only empty fields are read as null, so a
shop name such as ``NA`` is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipshelf.schemas import INPUT_SCHEMAS, Table
from clipshelf.sources import files
from clipshelf.sources.accounts import partition_by_account
from clipshelf.sources.inputs import empty_table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would strip NULs from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, table: Table, folder: str) -> None:
    """Write products or videos to a new folder, partitioned by account and sorted in arrival order."""
    df = df.to(StructType.fromDDL(INPUT_SCHEMAS[table.name]))
    writer = partition_by_account(df, table.account_order).write.partitionBy("folder")
    writer.options(**files.NO_CHECKSUM_OPTIONS).csv(
        folder, emptyValue="", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read the output of ``write_csv``, or return an empty DataFrame if the folder is missing.

    The extra column ``malformed`` holds the raw text of records that do not match the schema. Spark
    parses only the columns a query uses, so cache the result before splitting valid and malformed records.
    """
    schema = f"{INPUT_SCHEMAS[table.name]}, malformed string"
    if not files.exists(spark, folder):
        return empty_table(spark, schema)
    df = spark.read.csv(
        folder,
        schema,
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
        **_CSV_OPTIONS,
    )
    return df.drop("folder").fillna({"account": ""})
