"""Where jobs keep the tables they write: the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; stored tables and streaming checkpoints go below it so
that they survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Raise it when stored tables change their meaning or layout: older ones are then built anew.
TABLES_VERSION = 1

#: Files a task keeps open while it writes a partitioned table; rows of further partitions are sorted first.
OPEN_FILES = 64

_lock = threading.Lock()
_building: dict[str, threading.Lock] = {}
_made: set[str] = set()
_run = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "blotter stores its tables below it"
            )
        # A single-machine session has no shared folder to name; use a fresh one.
        root = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that belongs to this run alone.

    The folder does not exist yet; callers that write into it made it
    themselves, so they may replace its contents later in the same run.
    """
    path = f"{checkpoint_root(spark)}/blotter-{_run}/{name}-{uuid.uuid4().hex[:8]}"
    with _lock:
        _made.add(path)
    return path


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, in any store Spark can read."""
    files, place = _hadoop(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, in any store Spark can read."""
    files, place = _hadoop(spark, path)
    return files.getFileStatus(place).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, sorted."""
    files, place = _hadoop(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(place) or [])


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of a table's files.

    A folder is listed and summed up by Spark, which opens none of the files.
    """
    if not is_folder(spark, path):
        files, place = _hadoop(spark, path)
        status = files.getFileStatus(place)
        return f"{path}:{status.getLen()}:{status.getModificationTime()}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(file), F.max(file)).first()
    return ":".join([path, *map(str, found)])


def durable_tables(spark: SparkSession, name: str, inputs: list[str], build: Callable[[str], None]) -> str:
    """The folder of the tables that ``build`` makes from the files ``inputs``, made once for all sessions.

    They lie below the shared checkpoint folder under a digest of the inputs'
    files, so changed inputs are built anew.  Each attempt has a folder of its own
    and counts once its manifest is written, so a build cut short is never read,
    and of two sessions building at once both are right.
    """
    digests = [files_digest(spark, path) for path in inputs]
    key = hashlib.sha256(json.dumps([TABLES_VERSION, digests]).encode()).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/blotter-tables/{name}-{key}"
    with _lock:
        lock = _building.setdefault(root, threading.Lock())
    with lock:
        for ready in glob(spark, f"{root}/*/manifest/_SUCCESS"):
            return f"{root}/{ready.split('/')[-3]}"
        attempt = f"{root}/{uuid.uuid4().hex[:12]}"
        build(attempt)
        spark.createDataFrame([(path, digest, TABLES_VERSION) for path, digest in zip(inputs, digests)],
                              "input string, files string, version int").coalesce(1).write.json(f"{attempt}/manifest")
        return attempt


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write partitioned tables without sorting their rows, which large tasks would spill to disk."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(OPEN_FILES, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def made_in_this_run(path: str) -> bool:
    """True when ``path`` came from :func:`run_folder` in this process."""
    with _lock:
        return path.rstrip("/") in _made


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
