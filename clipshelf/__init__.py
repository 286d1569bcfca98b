"""Affiliate product catalogs, video matching and post planning on Apache Spark."""

import sys

from pyspark import cloudpickle

from clipshelf.session import build_session
from clipshelf.settings import (
    Eligibility,
    MediaLayout,
    PostFormat,
    Settings,
    Sites,
    StreamPace,
)
from clipshelf.sources.store import WriteConflict
from clipshelf.sources.workspace import Workspace

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Eligibility",
    "MediaLayout",
    "PostFormat",
    "Settings",
    "Sites",
    "StreamPace",
    "Workspace",
    "WriteConflict",
    "build_session",
]
