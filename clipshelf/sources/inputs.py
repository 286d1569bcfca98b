"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipshelf.schemas import INPUT_SCHEMAS, OPTIONAL_INPUTS
from clipshelf.sources import files


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(0).filter("false").to(StructType.fromDDL(schema))


def input_path(input_dir: str, name: str) -> str:
    """Return the path of a table in the input folder."""
    return f"{input_dir}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing table reads as empty if optional, and raises otherwise."""
    path = input_path(input_dir, name)
    if name in OPTIONAL_INPUTS and not files.exists(spark, path):
        return empty_table(spark, INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
