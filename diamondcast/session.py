"""Spark session helpers.

Jobs never pick a machine-local folder on a cluster: anything written between
steps (checkpoints, model stores, refreshed tables) goes under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when a session has
none, as in local runs and tests, does :func:`work_root` create one.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "diamondcast", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local session with settings that suit a single machine."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**_LOCAL_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and models of this session.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (Spark puts
    each context's checkpoints in a sub-folder of it). A session without one,
    a local run, gets a folder in the machine's temporary directory, which is
    then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    # One folder per machine and user, so stored models and tables of earlier
    # local runs stay reusable.
    root = os.path.join(tempfile.gettempdir(), f"diamondcast-work-{os.getuid()}")
    os.makedirs(root, exist_ok=True)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under :func:`work_root` for one job run."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return path


_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made inside at the end; a result to keep goes to a folder made before."""
    made: list[str] = []
    outer = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for path in made:
            fs, p = _fs(spark, path)
            fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_checkpoint(rdd: RDD | None) -> None:
    """Delete the files of an RDD's checkpoint once nothing needs them; None does nothing."""
    if rdd is not None and rdd.getCheckpointFile():
        fs, p = _fs(SparkSession.active(), rdd.getCheckpointFile())
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def file_marks(spark: SparkSession, path: str) -> list[str]:
    """Name, size and change time of every file at or under ``path``."""
    fs, p = _fs(spark, path)
    marks = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            x = files.next()
            marks.append(f"{x.getPath().getName()}:{x.getLen()}:{x.getModificationTime()}")
    return sorted(marks)


def files_under(spark: SparkSession, path: str) -> list[str]:
    """Sorted paths of all files below ``path``, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            found.append(files.next().getPath().toString())
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a text file, without its end; empty for an empty file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


class Versions:
    """Complete copies of a stored thing under one folder, of which the newest counts.

    Every copy is written to a folder of its own and becomes visible when an
    empty marker file appears beside it. So readers never see half a copy, a
    new copy replaces the old one, and writers that race don't disturb each
    other, on any file system.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new(self) -> str:
        """Folder for a copy that isn't visible yet."""
        return f"{self.root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, path: str, note: str = "") -> None:
        """Make a finished copy the newest one; ``note`` is a line to keep beside it."""
        fs, marker = _fs(self.spark, f"{path}.done")
        out = fs.create(marker, True)
        out.write(bytearray(note.encode()))
        out.close()

    def note(self, path: str) -> str:
        """The line kept beside a finished copy."""
        return first_line(self.spark, f"{path}.done")

    def latest(self) -> str | None:
        """Folder of the newest finished copy."""
        done = [n for n in names_in(self.spark, self.root) if n.endswith(".done")]
        return f"{self.root}/{done[-1].removesuffix('.done')}" if done else None
