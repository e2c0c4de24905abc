"""A set of Parquet tables that is always replaced as a whole.

Every version is written to a folder of its own. Readers find the current one through marks: empty files
whose names number them and name a version's folder; the mark with the highest number holds. Creating
one file therefore switches all tables at once. A job stopped before that leaves the old version
in force and a folder that no mark names. Versions are never changed or removed here, so
whoever has opened one can finish reading it, and going back only takes a new mark.

One job should publish at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starforge.concurrency import run_concurrently


class Mark(NamedTuple):
    number: int
    version: int
    run: str

    def name(self) -> str:
        return f"{self.number:010d}.{self.version:010d}.{self.run}"


class NoVersionError(LookupError):
    """The folder holds no published version, or not the one asked for."""


class VersionedTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def marks(self) -> list[Mark]:
        """All switches so far, in order."""
        files, path = self._path("published")
        names = sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []
        return [Mark(int(number), int(version), run) for number, version, run in (name.split(".") for name in names)]

    def _switch(self, version: int, run: str) -> None:
        marks = self.marks()
        files, path = self._path(f"published/{Mark(marks[-1].number + 1 if marks else 1, version, run).name()}")
        if not files.createNewFile(path):
            raise FileExistsError(str(path))

    def _mark(self, version: int | None) -> Mark:
        found = [mark for mark in self.marks() if version in (None, mark.version)]
        if not found:
            raise NoVersionError(f"{self.folder} holds no version{'' if version is None else f' {version}'}")
        return found[-1]

    def current(self) -> int:
        return self._mark(None).version

    def open(self, names: Sequence[str], version: int | None = None) -> dict[str, DataFrame]:
        """The tables of one version, the current one by default; later switches don't affect them."""
        mark = self._mark(version)
        return {name: self.spark.read.parquet(f"{self.folder}/versions/{mark.version:010d}.{mark.run}/{name}") for name in names}

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write ``tables`` as a new version, then switch readers to it. Returns its number."""
        version, run = max((mark.version for mark in self.marks()), default=0) + 1, uuid.uuid4().hex
        run_concurrently((lambda name=name: tables[name].write.parquet(f"{self.folder}/versions/{version:010d}.{run}/{name}")) for name in tables)
        self._switch(version, run)
        return version

    def restore(self, version: int) -> None:
        """Switch readers back to an earlier version."""
        self._switch(version, self._mark(version).run)
