"""Storage for immutable rows, partitioned so that a micro-batch accesses only the partitions it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clipshelf.sources import files
from clipshelf.sources.inputs import empty_table


def collect_partition_values(df: DataFrame) -> set[int]:
    """Collect the distinct ``part`` values. Cardinality is low, as partitions are days or come from a fixed range."""
    return {partition for (partition,) in df.select("part").distinct().collect()}


class Journal:
    """An append-only Parquet table partitioned by ``part``, a bigint column supplied by the caller."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        """Append rows. Replaying a fully or partially written batch is safe because reads deduplicate."""
        df.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(
            self.location
        )

    def read(self, partitions: Iterable[int]) -> DataFrame:
        """Return the distinct rows of the given partitions, without listing any other partition."""
        folders = [f"{self.location}/part={partition}" for partition in partitions]
        folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).distinct()
