"""Stored tables and models that are replaced as a whole, or not at all.

Each build writes a folder of its own. Once it is complete, an empty marker
file is created, and from then on it is the current version. Readers look up
the newest marker, so a build that fails midway changes nothing for them, and
a table can be rebuilt from its own current version. Older versions stay for
readers that still use them; removing them is left to whoever owns the folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Versions:
    """The versions kept under ``root``, in any storage that Spark writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _markers(self) -> list[list[str]]:
        """``number, key, folder`` of every complete version, oldest first."""
        fs, path = self._place("_versions")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n.split("-") for n in names)

    def _place(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def current(self, key: str | None = None) -> str | None:
        """Folder of the newest version; None if there is none, or if it was stored under another ``key``."""
        versions = self._markers()
        if not versions or key is not None and versions[-1][1] != key:
            return None
        return os.path.join(self.root, versions[-1][2])

    def history(self) -> list[tuple[str, str]]:
        """``key, folder`` of every complete version, oldest first."""
        return [(key, os.path.join(self.root, folder)) for _, key, folder in self._markers()]

    def subfolders(self, folder: str) -> list[str]:
        """Names of the folders in ``folder``."""
        fs, path = self._place(folder)
        return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]

    def add(self, write: Callable[[str], None], key: str = "") -> str:
        """Have ``write`` fill a new folder, make it the current version and return it.

        ``key`` (letters and digits) tells what the version was built from.
        """
        folder = uuid.uuid4().hex
        write(os.path.join(self.root, folder))
        versions = self._markers()
        number = int(versions[-1][0]) + 1 if versions else 1
        fs, marker = self._place("_versions", f"{number:010d}-{key}-{folder}")
        fs.create(marker, False).close()
        return os.path.join(self.root, folder)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the current version of the table under ``root`` and return the stored table."""
    return df.sparkSession.read.parquet(Versions(df.sparkSession, root).add(df.write.parquet))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table that :func:`replace_table` keeps under ``root``."""
    folder = Versions(spark, root).current()
    if folder is None:
        raise FileNotFoundError(f"no table has been stored under {root}")
    return spark.read.parquet(folder)


def content_key(*frames: DataFrame) -> str:
    """A key of all rows and columns of ``frames``: equal for equal content, in whatever order and files it lies.

    Costs one scan; only a count and a sum per frame reach the driver.
    """
    parts = []
    for df in frames:
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()
        parts.append(f"{row[0]}x{row[1] or 0}")
    return uuid.uuid5(uuid.NAMESPACE_OID, " ".join(parts)).hex
