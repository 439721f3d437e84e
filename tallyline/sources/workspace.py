"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives any executor, so a lost executor never costs a finished step.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.files import Folder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders = WeakKeyDictionary()
_scratch_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory. It must be configured except in local mode, which uses a temp directory."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given; otherwise generate and print a unique path under the shared directory."""
    if not output_dir:
        output_dir = join_path(get_shared_dir(spark), f"{job_name}-{uuid.uuid4().hex}")
        print(f"writing to {output_dir}")
    return output_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on process exit."""
    with _scratch_lock:
        if spark.sparkContext not in _scratch_folders:
            shared_dir = get_shared_dir(spark)
            name = f"scratch-{uuid.uuid4().hex}"
            Folder(spark, shared_dir).make_temporary(name)
            _scratch_folders[spark.sparkContext] = shared_dir, name
        return join_path(
            *_scratch_folders[spark.sparkContext], f"step-{uuid.uuid4().hex}"
        )


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory immediately. DataFrames returned by jobs may become unreadable."""
    with _scratch_lock:
        if spark.sparkContext in _scratch_folders:
            shared_dir, name = _scratch_folders.pop(spark.sparkContext)
            Folder(spark, shared_dir).delete(name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream steps column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. Faster than ``materialize`` for small results, and preserves row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave cores idle; return their results."""
    return list(iter_concurrent_results(spark, *actions))


def iter_concurrent_results(spark: SparkSession, *actions: Callable) -> Iterator:
    """Like ``run_concurrently``, but yield each result in submission order once ready, even if a later action fails."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
