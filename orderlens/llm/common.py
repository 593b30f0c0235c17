"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import let
from orderlens.sources.sinks import work_root

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

__all__ = ["LONG", "Memo", "SPACE", "WORD", "free_name", "import_on_workers", "let", "row_key", "saved", "saved_compact", "text_of", "words_of"]

LONG = 100  # characters of an argument


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; equal rows share it, nulls are allowed."""
    return F.xxhash64(*columns)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, longer if ``frame`` has such a column; Spark takes names for equal that differ in case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def import_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder the driver imported it from.

    On a cluster whose nodes don't share that folder, ship the package with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(p for p in (*paths, root) if p)


class Memo(dict):
    """Results by argument, dropped as a whole when ``size`` are held; those of long arguments aren't kept, so memory stays bounded."""

    def __init__(self, function: Callable, size: int = 1_000_000):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > LONG:
            return self.function(key)
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value


def saved(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder.

    Later steps read them from there, so they neither compute them again nor
    depend on the executors that did.
    """
    if frame.sparkSession.sparkContext.getCheckpointDir() is None:
        frame.sparkSession.sparkContext.setCheckpointDir(work_root(frame.sparkSession))
    return frame.checkpoint()


def saved_compact(frame: DataFrame, rows: int = 250_000) -> DataFrame:
    """Like ``saved``, and later read by one task for every ``rows`` rows, so small tables cost few tasks and shuffle files."""
    kept = saved(frame)
    return kept.coalesce(kept.count() // rows + 1)
