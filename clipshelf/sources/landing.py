"""Read the offer fetcher's landing folder: JSON Lines files with one request and its response per line."""

from pyspark.sql import DataFrame, SparkSession

from clipshelf.schemas import INPUT_SCHEMAS, PAGE_KEY

_HAS_PAGE_KEY_SQL = " and ".join(f"{name} is not null" for name in PAGE_KEY)

_READ_OPTIONS = {
    "schema": f"{INPUT_SCHEMAS['offer_pages']}, unreadable string",
    "columnNameOfCorruptRecord": "unreadable",
    "recursiveFileLookup": True,
}


def _select_page_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *PAGE_KEY, "keyword", "fetched_at", "coalesce(body, unreadable) as body"
    )


def split_readable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into offer pages and unreadable lines that lack a complete page key.

    Both have the columns of ``offer_pages``. The ``body`` of an unreadable line holds the raw line.
    """
    return lines.filter(_HAS_PAGE_KEY_SQL), lines.filter(f"not ({_HAS_PAGE_KEY_SQL})")


def read_landing(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the entire landing folder and split it with ``split_readable``."""
    return split_readable(
        _select_page_columns(spark.read.json(landing_dir, **_READ_OPTIONS))
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of a landing folder. Files must appear atomically and are processed regardless of age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _select_page_columns(reader.json(landing_dir, **_READ_OPTIONS))
