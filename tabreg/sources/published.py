"""Datasets that are replaced as a whole: readers only ever find a finished version.

A version's rows are written to a folder of their own. A small file under ``versions/`` then names that folder,
and readers follow the file with the highest number. It appears in one step, by a rename, so a write that
breaks off leaves nothing but an unnamed folder, and an empty version replaces a full one. Earlier versions
stay readable for those who have opened them; ``superseded`` lists their folders for removal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and a function that makes its path objects."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``number, folder`` of all finished versions, ascending."""
    files, path = _file_system(spark, root)
    if not files.exists(path(f"{root}/versions")):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path(f"{root}/versions"))]
    found = [name.split("-", 1) for name in names if not name.startswith((".", "_"))]
    return sorted((int(number), f"{root}/data/{folder}") for number, folder in found)


def publish(df: DataFrame, root: str) -> int:
    """Make ``df`` the dataset's next version and return its number, from 1.

    ``df`` may read the version that it replaces. Writers that publish at the same time get different numbers;
    the last to finish wins.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{root}/data/{folder}")
    files, path = _file_system(spark, root)
    draft = path(f"{root}/drafts/{folder}")
    files.create(draft, False).close()
    files.mkdirs(path(f"{root}/versions"))
    number = max((number for number, _ in _versions(spark, root)), default=0) + 1
    if not files.rename(draft, path(f"{root}/versions/{number:08d}-{folder}")):
        raise OSError(f"can't name version {number} of {root}")
    return number


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest finished version, or None if there is none yet. Later versions don't change what it reads."""
    versions = _versions(spark, root)
    return spark.read.parquet(versions[-1][1]) if versions else None


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Folders of all versions but the latest, which can go once nobody reads them."""
    return [folder for _, folder in _versions(spark, root)[:-1]]
