"""Lock-free claims on paths in a shared file system, where exactly one of several concurrent writers succeeds.

A claim is a folder containing one empty folder, whose name is the claim's value. It is staged under a unique temporary
name and then renamed. If the claim already exists, the rename either fails or moves the staged folder inside it, so the
first writer wins. No locks are held, so a stalled writer never blocks the others. This requires atomic folder renames,
which HDFS and mounted disks provide and S3 does not.
"""

import uuid
from itertools import count
from posixpath import dirname

from pyspark.sql import SparkSession

from clipshelf.sources.files import exists, resolve_path

_TEMP_PREFIX = ".claim-"


def read_claim(spark: SparkSession, location: str) -> str | None:
    """Return the value of the claim at ``location``, or None if it is unclaimed."""
    fs, path = resolve_path(spark, location)
    names = (
        status.getPath().getName()
        for status in (fs.listStatus(path) if fs.exists(path) else ())
    )
    return next((name for name in names if not name.startswith(_TEMP_PREFIX)), None)


def try_claim(spark: SparkSession, location: str, value: str) -> bool:
    """Claim ``location`` if it is unclaimed, and return whether the claim now holds ``value``."""
    if not exists(spark, location):
        staging_dir = f"{dirname(location)}/{_TEMP_PREFIX}{uuid.uuid4().hex}"
        fs, value_path = resolve_path(spark, f"{staging_dir}/{value}")
        fs.mkdirs(value_path)
        fs.rename(value_path.getParent(), resolve_path(spark, location)[1])
        if not exists(spark, location):
            raise OSError(f"could not rename {staging_dir} to {location}")
    return exists(spark, f"{location}/{value}")


def claim_numbered_folder(
    spark: SparkSession,
    prefix: str,
    start_after: int,
    suffix: str = "",
    role: str = "writer",
) -> str:
    """Exclusively claim a folder named with the first free number above ``start_after``, and return its path.

    The new folder contains only a hidden marker folder, ``_<role>-<random>``.
    """
    owner_id = f"_{role}-{uuid.uuid4().hex}"
    candidates = (f"{prefix}{number:09d}{suffix}" for number in count(start_after + 1))
    return next(folder for folder in candidates if try_claim(spark, folder, owner_id))
