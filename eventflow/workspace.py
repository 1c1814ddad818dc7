"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the shared folder the session names in ``spark.checkpoint.dir``, so
that executors on any machine see it and a restarted job finds its checkpoints.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None (also for sessions without a
    SparkContext, such as Spark Connect clients). A folder named in ``spark.checkpoint.dir``
    after the session began is put into use first."""
    try:
        context, named = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
        if context.getCheckpointDir() is None and named:
            context.setCheckpointDir(named)
        return context.getCheckpointDir()
    except (AttributeError, RuntimeError, NotImplementedError):
        return None


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; jobs keep their "
            "checkpoints and intermediate tables there"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/eventflow/{label}-{uuid.uuid4().hex[:12]}"


def new_namespace(label: str) -> str:
    """A fresh catalog namespace name for one run of a job."""
    return f"{re.sub(r'[^a-z0-9_]', '_', label.lower())}_{uuid.uuid4().hex[:10]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it; None when the
    session gives no access to it (for example a Spark Connect client)."""
    try:
        store, at = _file_system(spark, path)
        return bool(store.exists(at))
    except (AttributeError, RuntimeError, NotImplementedError):
        return None


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` but for hidden ones, in order; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    store, at = _file_system(spark, folder)
    return sorted(n for n in (f.getPath().getName() for f in store.listStatus(at)) if n[0] not in "._")


def move_file(spark: SparkSession, source: str, target: str) -> None:
    store, at = _file_system(spark, source)
    if not store.rename(at, _file_system(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in this run."""
    store, at = _file_system(spark, folder)
    store.delete(at, True)
