"""The layer store: derived tables written once as Parquet and read back by later jobs.

Each layer lives in its own folder under a root on shared storage. A layer is complete
when its `_SUCCESS` marker exists; readers never see a partial layer, and a job that
dies half-way simply rebuilds it. Writing layers also cuts long lineages, so a lost
executor only recomputes the current stage, not the whole pipeline.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from . import tables


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; fails when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for derived layers and checkpoints"
            )
        # Single-machine session without a setting: every task runs on this host, so a
        # private folder on it is shared by all of them.
        root = tempfile.mkdtemp(prefix="emporium-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return str(root).rstrip("/")


def _code_fingerprint() -> str:
    """Hash of the source of all modules that layers are built with, so that those of other versions are not reused."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources"):
        for name in sorted(os.listdir(os.path.join(here, package))):
            if name.endswith(".py"):
                with open(os.path.join(here, package, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


_FINGERPRINT = _code_fingerprint()


class FileInfo(NamedTuple):
    name: str
    is_folder: bool
    size: int
    changed: int


def file_list(spark: SparkSession, path: str) -> list[FileInfo]:
    """The files and folders in a folder, or the file itself, asked for in one call however many there are."""
    fs, p = _hadoop_fs(spark, path)
    iterators = spark.sparkContext._jvm.org.apache.hadoop.util.functional.RemoteIterators
    listed = iterators.toList(fs.listStatusIterator(fs.resolvePath(p))).toString()
    form = r"path=(\S+); isDirectory=(true|false);(?: length=(\d+);.*?)? modification_time=(\d+)"
    return [
        FileInfo(path.rsplit("/", 1)[-1], folder == "true", int(size or 0), int(changed))
        for path, folder, size, changed in re.findall(form, listed)
    ]


def input_fingerprint(spark: SparkSession, source_dir: str, names: tuple[str, ...] = tables.WAREHOUSE_TABLES) -> str:
    """Changes with the folder and with the name, size or time of any file of these tables."""

    def files(path: str) -> list[str]:
        found = []
        for f in file_list(spark, path):
            found += files(f"{path}/{f.name}") if f.is_folder else [f"{path} {f}"]
        return found

    paths = [tables.table_path(source_dir, name) for name in names]
    found = [f for path in paths if path_exists(spark, path) for f in files(path)]
    fs, p = _hadoop_fs(spark, source_dir)
    return hashlib.sha1("\n".join([str(fs.makeQualified(p)), *sorted(found)]).encode()).hexdigest()[:12]


class Warehouse:
    """Raw inputs under `source_dir` plus the derived layers under `root`.

    Without a root, layers belong to the input files as they are now: changed inputs get new layers.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        if root is None:
            key = input_fingerprint(spark, self.source_dir)
            root = f"{checkpoint_root(spark)}/warehouse/{key}-{_FINGERPRINT}"
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def complete_path(self, name: str) -> str | None:
        """Folder of the first complete build of `name`, or None.

        Builds go to fresh `build=<time>-<id>` folders and are never overwritten or
        deleted; a build is complete once its `_SUCCESS` marker exists. Concurrent or
        crashed builders therefore never disturb a reader, and every reader picks the
        same (earliest) complete build.
        """
        fs, p = _hadoop_fs(self.spark, self.path(name))
        if not fs.exists(p):
            return None
        builds = sorted(
            str(st.getPath().getName()) for st in fs.listStatus(p) if st.getPath().getName().startswith("build=")
        )
        for b in builds:
            candidate = f"{self.path(name)}/{b}"
            if path_exists(self.spark, f"{candidate}/_SUCCESS"):
                return candidate
        return None

    def is_complete(self, name: str) -> bool:
        return self.complete_path(name) is not None

    def write_once(self, name: str, write: Callable[[str], None]) -> str:
        """Run `write(folder)` into a fresh build folder unless a complete build exists."""
        done = self.complete_path(name)
        if done is not None:
            return done
        folder = f"{self.path(name)}/build={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        write(folder)
        return self.complete_path(name) or folder

    def layer(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
        rebalance: bool = False,
    ) -> DataFrame:
        """Return layer `name`, building and writing it first if no complete build exists."""
        if name in self._cache:
            return self._cache[name]

        def write(folder: str) -> None:
            rows = build()
            if rebalance:
                # Each part gets few files of even size, however many tasks have rows of it.
                rows = rows.hint("rebalance", *partition_by)
            rows.write.partitionBy(*partition_by or []).parquet(folder)

        df = self.spark.read.parquet(self.write_once(name, write))
        self._cache[name] = df
        return df

    def scratch(self, name: str) -> str:
        """A folder for a job's own outputs (sinks, stream checkpoints) under the root."""
        return f"{self.root}/_jobs/{name}"
