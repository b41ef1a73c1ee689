"""Versioned keyed tables on plain Parquet, standing in for the serving store.

Spark cannot overwrite a table it is reading, so every merge writes a new
folder of its own below the store's folder.  The version counts once a row with
its number and folder is appended to the table ``_commits``; readers take the
newest version listed there.  A write that was interrupted, at any point,
leaves a folder that nothing refers to, and the next commit is not held up by
it.  Writers are assumed to be one at a time per store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def _version_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each committed version; leftovers that name no folder do not count."""
    try:
        rows = spark.read.schema("version bigint, folder string").parquet(_commits(root)).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {row["version"]: f"{root.rstrip('/')}/{row['folder']}" for row in rows if row["folder"]}


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers below ``root`` whose write completed."""
    return sorted(_version_folders(spark, root))


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest committed version, or None when there is none."""
    versions = _version_folders(spark, root)
    return versions[max(versions)] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when the store is empty."""
    folder = current_folder(spark, root)
    return spark.read.parquet(folder) if folder else None


def commit_folder(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``root``, then list it as the next version."""
    version = max(committed_versions(spark, root), default=0) + 1
    folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
    target = f"{root.rstrip('/')}/{folder}"
    write(target)
    marker = spark.createDataFrame([(version, folder)], "version bigint, folder string")
    marker.coalesce(1).write.mode("append").parquet(_commits(root))
    return target


def commit(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version, mark it committed, and return it read back.

    Reading the written files back cuts the lineage, so later steps do not
    recompute the merge and an executor loss costs at most a reread.
    """
    return spark.read.parquet(commit_folder(spark, root, df.write.mode("errorifexists").parquet))


def read_or_build(spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The committed table below ``root``; without one, build and commit it first."""
    current = read_current(spark, root)
    return commit(spark, root, build()) if current is None else current
