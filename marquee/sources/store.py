"""Stored tables that change in one step: overwrite, append, latest rows and scans.

A store is a folder of tables.  Its default location is below the session's
``spark.checkpoint.dir``, the shared folder the cluster names for durable
data, with one namespace per input folder so that loads of different inputs
never mix.

A table is a folder of numbered versions, each written to a new folder.  A
version counts from the moment an empty marker file appears in it, so a load
that stops midway leaves the table as it was, and readers never see half a
load.  A ``full`` version replaces everything before it, a ``part`` adds to it.
One load at a time may write a table.

Readers may still be busy with the version before, so a store object deletes only
versions that it wrote itself and that were out of use before its last full
version.  ``superseded`` names all folders that no new reader needs, those of
earlier runs included; they are left to whoever keeps the storage.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FULL, PART = "full", "part"
MARKER = "_COMPLETE"
VERSION = "_version"

# With more parts than this since the last full version, an append also writes a full one.
MOST_PARTS = 16


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; required for stored tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stored tables need a shared folder"
        )
    return path.rstrip("/")


class Version(NamedTuple):
    number: int
    kind: str
    path: str
    complete: bool


class TableStore:
    """A folder of tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_root: str) -> "TableStore":
        """The store that holds the loads of the raw tables in ``input_root``."""
        digest = hashlib.sha1(input_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
        return cls(spark, f"{shared_dir(spark)}/marquee/{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint_path(self, name: str) -> str:
        """A folder for a streaming query's progress."""
        return f"{self.root}/_checkpoints/{name}"

    def new_folder(self, name: str) -> str:
        """A path that no earlier load has used, for files that aren't a stored table."""
        return f"{self.path(name)}/{uuid.uuid4().hex}"

    # Versions ----------------------------------------------------------------

    def _files(self, path: str):
        """Hadoop's view of a path, which may lie in any store that Spark reads."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def versions(self, name: str) -> list[Version]:
        """All versions of a table, oldest first, unfinished ones included."""
        files, folder = self._files(self.path(name))
        if not files.exists(folder):
            return []
        found = []
        for status in files.listStatus(folder):
            match = re.fullmatch(rf"({FULL}|{PART})-(\d+)-[0-9a-f]+", status.getPath().getName())
            if match:
                path = f"{self.path(name)}/{match[0]}"
                marker = self._files(f"{path}/{MARKER}")
                found.append(Version(int(match[2]), match[1], path, marker[0].exists(marker[1])))
        return sorted(found)

    def current(self, name: str) -> list[Version]:
        """What makes up the table: the latest full version and the parts after it, each number once."""
        complete = {}
        for version in self.versions(name):
            if version.complete:
                # A full version sorts before a part of its number, which it includes.
                complete.setdefault(version.number, version)
        full = max((v.number for v in complete.values() if v.kind == FULL), default=-1)
        return [v for number, v in sorted(complete.items()) if number >= full]

    def superseded(self, name: str) -> list[str]:
        """Folders of earlier and unfinished versions; free to delete once no load or reader is busy."""
        kept = {v.path for v in self.current(name)}
        return [v.path for v in self.versions(name) if v.path not in kept]

    def _write(self, df: DataFrame, name: str, kind: str, number: int | None) -> None:
        if number is None:
            number = max((v.number for v in self.versions(name)), default=-1) + 1
        unused = self._written.intersection(self.superseded(name)) if kind == FULL else ()
        path = f"{self.path(name)}/{kind}-{number:012d}-{uuid.uuid4().hex[:12]}"
        self._written.add(path)
        df.withColumn(VERSION, F.lit(number).cast("bigint")).write.parquet(path)
        files, marker = self._files(f"{path}/{MARKER}")
        files.create(marker, False).close()
        for old in unused:
            files.delete(self._files(old)[1], True)
            self._written.remove(old)

    # Tables ------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return bool(self.current(name))

    def _scan(self, name: str) -> DataFrame:
        versions = self.current(name)
        if not versions:
            raise LookupError(f"no stored table {name!r} in {self.root}")
        return self.spark.read.parquet(*[v.path for v in versions])

    def read(self, name: str) -> DataFrame:
        """All rows of the table as it is now."""
        return self._scan(name).drop(VERSION)

    def read_latest(self, name: str, key: Sequence[str], newest: Column | None = None) -> DataFrame:
        """Each ``key``'s rows with the highest ``newest``, by default those of the last version that holds it.

        NULL key parts match each other.
        """
        order = [F.desc(VERSION)] if newest is None else [newest.desc(), F.desc(VERSION)]
        ranked = self._scan(name).withColumn("_age", F.rank().over(Window.partitionBy(*key).orderBy(*order)))
        return ranked.where("_age = 1").drop("_age", VERSION)

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the table's contents with ``df``; rerunning gives the same table."""
        self._write(df, name, FULL, None)
        return self.read(name)

    def append(
        self, df: DataFrame, name: str, key: Sequence[str], *, newest: Column | None = None, number: int | None = None
    ) -> None:
        """Add ``df``; ``read_latest`` then gives its rows in place of earlier ones of the same ``key``.

        A load that may run again after a stop, such as a stream's batch, passes its own
        rising ``number``: the same number is stored once.  Every ``MOST_PARTS`` appends
        the latest rows are written anew as one version, so the number of small files to
        read stays bounded.
        """
        self._write(df, name, PART, number)
        current = self.current(name)
        if len(current) > MOST_PARTS:
            self._write(self.read_latest(name, key, newest), name, FULL, current[-1].number)
