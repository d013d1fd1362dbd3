"""A warehouse: a root folder for written tables plus a catalogue database for them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerline.session import new_run_dir


@dataclass(frozen=True)
class Warehouse:
    root: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, database: str) -> "Warehouse":
        """Use ``root`` for table files and register tables in ``database`` (created if missing)."""
        root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog'")
        return cls(root, database)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        root = new_run_dir(spark, label)
        database = "ll_" + re.sub(r"[^0-9a-zA-Z_]", "_", root.rsplit("/", 1)[-1])
        return cls.at(spark, root, database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def raw_dir(self) -> str:
        return self.path("raw")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible subfolders of ``path`` (Hadoop file system listing; empty if absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
