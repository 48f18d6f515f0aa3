"""Tables that a job writes on its way, in the folder that all executors share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.warehouse import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under `spark.checkpoint.dir`; nothing is there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


#: The folders written so far by the innermost `result_only` that is running.
_PASSING: ContextVar[list[str] | None] = ContextVar("_PASSING", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once: later jobs read the files, and a lost executor costs one stage."""
    folder = new_folder(df.sparkSession, name)
    if (passing := _PASSING.get()) is not None:
        passing.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def result_only(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What build() returns, stored. What it took to get there is deleted as soon as the result is written.

    That is the tables that it stored on its way, and the shuffle files on the executors' disks. Spark keeps those until
    the driver's garbage collector finds their plans unused, which can take longer than the disks last.
    """
    outer, passing = _PASSING.get(), []
    token = _PASSING.set(passing)
    try:
        result = stored(build(), name)
        kept = passing.pop()
    finally:
        _PASSING.reset(token)
        for folder in passing:
            delete_folder(SparkSession.active(), folder)
    gc.collect()
    result.sparkSession.sparkContext._jvm.System.gc()
    if outer is not None:
        outer.append(kept)
    return result


def delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """A column name like this one that the table doesn't have."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Ids that a broadcast may hold: about 64 MB on each executor.
MOST_BROADCAST = 2_000_000


def id_side(ids: DataFrame) -> DataFrame:
    """A written table of ids as one side of a join: sent to all tasks if it is counted to be small, else shuffled."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about this many bytes, so that a worker's memory stays bounded."""
    for batch in batches:
        step = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
