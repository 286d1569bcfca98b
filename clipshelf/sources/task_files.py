"""File system access from executor tasks, where the Hadoop ``FileSystem`` API is unavailable to Python."""

from os.path import abspath
from urllib.parse import urlsplit

from pyarrow import fs


def resolve_path(location: str) -> str:
    """Return an absolute path (which must be mounted on all executors) or a pyarrow-style S3, GCS or HDFS URI."""
    scheme = urlsplit(location).scheme
    if scheme == "file":
        return "/" + location.removeprefix("file:").strip("/")
    return (
        location.replace("s3a://", "s3://", 1).rstrip("/")
        if scheme
        else abspath(location)
    )


def is_local_path(address: str) -> bool:
    """Return whether ``address`` is a local path rather than a URI."""
    return address.startswith("/")


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow file system for ``address`` and the path within it."""
    return (
        (fs.LocalFileSystem(), address)
        if is_local_path(address)
        else fs.FileSystem.from_uri(address)
    )
