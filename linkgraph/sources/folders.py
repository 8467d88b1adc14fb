"""Folders of a warehouse: made under fresh names, and removed only by the process that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_MADE: set[str] = set()


def new_folder(parent: str, name: str) -> str:
    """A path that no other run uses, remembered as this process's own."""
    path = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def list_folders(spark: SparkSession, parent: str) -> list[str]:
    """The folders right below `parent`, wherever Spark can read it; none if it isn't there."""
    files, at = _file_system(spark, parent)
    found = files.listStatus(at) if files.exists(at) else []
    return sorted(f"{parent.rstrip('/')}/{f.getPath().getName()}" for f in found if f.isDirectory())


def remove_own(spark: SparkSession, folders: list[str]) -> list[str]:
    """Remove those of `folders` that this process made, and return the others."""
    own = _MADE.intersection(folders)
    for path in own:
        files, at = _file_system(spark, path)
        files.delete(at, True)
    _MADE.difference_update(own)
    return sorted(set(folders) - own)
