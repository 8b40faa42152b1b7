"""Which version of a saved table is the current one.

A target is a folder of versions that are never changed.  After a version is
complete, an entry with its name is added below ``_current``; entries are
numbered from 1 without a gap, and the last one counts.  A run that is stopped
adds no entry, so the version before it stays current.  The last number is
found by doubling and halving, without listing the versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ENTRIES = "_current"


class _Entries:
    """The numbered entries of one target, on whatever file system it is."""

    def __init__(self, spark: SparkSession, target: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._folder = f"{target.rstrip('/')}/{ENTRIES}"
        self._files = self._path(self._folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, number: int) -> bool:
        return self._files.exists(self._path(f"{self._folder}/{number}"))

    def last(self) -> int:
        """The highest number in use, 0 if there is none."""
        above = 1
        while self._exists(above):
            above *= 2
        below = above // 2
        while above - below > 1:
            middle = (above + below) // 2
            below, above = (middle, above) if self._exists(middle) else (below, middle)
        return below

    def read(self, number: int) -> str:
        size = self._files.getFileStatus(self._path(f"{self._folder}/{number}")).getLen()
        stream = self._files.open(self._path(f"{self._folder}/{number}"))
        try:
            return bytes(stream.readNBytes(size)).decode()
        finally:
            stream.close()

    def add(self, name: str) -> None:
        """Write the entry under a name of its own, then give it the next free number."""
        written = self._path(f"{self._folder}/.{uuid.uuid4().hex}")
        stream = self._files.create(written, False)
        stream.write(bytearray(name.encode()))
        stream.close()
        number = self.last() + 1
        while self._exists(number) or not self._files.rename(written, self._path(f"{self._folder}/{number}")):
            if not self._exists(number):
                raise OSError(f"cannot add entry {number} to {self._folder}")
            number += 1


def publish_version(spark: SparkSession, version: str) -> None:
    """Make the complete version folder ``version`` the current one of the folder that it lies in."""
    target, name = version.rstrip("/").rsplit("/", 1)
    _Entries(spark, target).add(name)


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The current version folder of ``target``, or None if no write was ever completed."""
    entries = _Entries(spark, target)
    number = entries.last()
    return f"{target.rstrip('/')}/{entries.read(number)}" if number else None
