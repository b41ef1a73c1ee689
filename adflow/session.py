"""Session helpers: recommended settings and the shared work folder.

Jobs that save tables, models or streaming progress write below the folder
the cluster names in ``spark.checkpoint.dir``; it must be shared storage on a
real cluster.  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adflow", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only locally."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        # Spark appends a per-application folder to the folder it was given.
        root = os.path.dirname(current.rstrip("/")) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="adflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder ``<checkpoint>/adflow``."""
    return "/".join([checkpoint_root(spark), "adflow", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def dataset_tag(data_dir: str) -> str:
    """A stable folder name for artefacts derived from one data folder."""
    import hashlib

    location = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per Spark context.

    Jobs that run Python inside tasks (Arrow-batched maps) reference package
    functions; executors import them from a zip registered with
    ``addPyFile``, which Spark copies to every executor.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_adflow_shipped", False):
        return
    package_dir = Path(__file__).resolve().parent
    target = os.path.join(tempfile.mkdtemp(prefix="adflow-pkg-"), "adflow.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(package_dir.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                archive.write(path, path.relative_to(package_dir.parent).as_posix())
    sc.addPyFile(target)
    sc._adflow_shipped = True


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-bound steps: at least two per core and the shuffle setting."""
    return max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions", "1")))
