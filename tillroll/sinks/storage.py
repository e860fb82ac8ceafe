"""Where durable intermediate data lives: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach for durable intermediate data.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is.  Otherwise the SparkContext's checkpoint folder is used if one was set
    (``setCheckpointDir``); only when neither exists (a local session) is a
    fresh local folder made and set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = _context(spark)
    if context is None:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    current = context.getCheckpointDir()
    if not current:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        current = context.getCheckpointDir()
    return current.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) one."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_version_name() -> str:
    """A folder name that sorts by creation time and never repeats."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder if nothing is set."""
    context = _context(spark)
    if context is None:
        # A remote session checkpoints under the server's spark.checkpoint.dir.
        return shared_folder(spark)
    current = context.getCheckpointDir()
    if current:
        return current
    context.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    return context.getCheckpointDir()


# Folders that this application has made, by their full addresses.
_made: set[str] = set()


def _file_system(spark: SparkSession, folder: str):
    """The Hadoop file system of ``folder`` and its full address there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(path)


def note_made(spark: SparkSession, folder: str) -> None:
    """Remember a folder with a new name that the application is about to write."""
    if _context(spark) is not None:
        _made.add(_file_system(spark, folder)[1].toString())


def made_under(spark: SparkSession, prefix: str) -> set[str]:
    """Full addresses of the folders made by this application whose address starts with ``prefix``."""
    start = _file_system(spark, prefix)[1].toString()
    return {folder for folder in _made if folder.startswith(start)}


def full_address(spark: SparkSession, folder: str) -> str:
    return _file_system(spark, folder)[1].toString()


def delete_made(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this application made itself; any other is refused."""
    system, path = _file_system(spark, folder)
    if path.toString() not in _made:
        raise ValueError(f"{folder} was not made by this application")
    system.delete(path, True)
    _made.discard(path.toString())
