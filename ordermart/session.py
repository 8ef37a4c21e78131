"""Session-level settings the jobs read: shared scratch folder and output root.

Jobs never invent machine-local folders. Lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset (a laptop
or a test) does the library name one under the SQL warehouse folder, which a
cluster also places on shared storage.
"""

from __future__ import annotations

import atexit
import contextlib
import datetime as dt
import hashlib
import os
import threading
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "ordermart.output.root"
# Table in a run's folder that lists where the parts of its output lie, some of them in folders of earlier runs.
PARTS = "parts"
PARTS_SCHEMA = "part long, folder string"
# Spark's setting for the number of partitions that a shuffle starts with; small ones are merged again.
FIRST_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Stored input per shuffle partition; sorting one then takes a task some hundred MB of memory.
BYTES_PER_PARTITION = 16 * 1024 * 1024
# Spark's setting for the largest shuffled partition that a join may hold as a hash table, and the size used when it is unset.
HASHED_PARTITION_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
HASHED_PARTITION = "64m"


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set under the warehouse folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(_warehouse_dir(spark), "_ordermart_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one intermediate table."""
    return _join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that a shuffle starts with."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(FIRST_PARTITIONS_CONF, None) or 0))


def spread_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let the session's shuffles start with enough partitions for ``input_bytes`` of stored tables.

    With a fixed number, each task sorts a share that grows with the tables,
    until it no longer fits in memory and is written to disk. A larger number
    that is already set stays.
    """
    needed = -(-input_bytes // BYTES_PER_PARTITION)
    if needed > shuffle_partitions(spark):
        spark.conf.set(FIRST_PARTITIONS_CONF, str(needed))


def hash_small_partitions(spark: SparkSession) -> None:
    """Let the session's shuffled joins hash the smaller table's partitions where all are small.

    By default such a join sorts both tables, so looking up a short dimension
    sorts every order. A size that is already set stays.
    """
    if spark.conf.get(HASHED_PARTITION_CONF, None) is None:
        spark.conf.set(HASHED_PARTITION_CONF, HASHED_PARTITION)


def output_root(spark: SparkSession, source_root: str) -> str:
    """The folder for everything jobs over ``source_root`` write.

    It lies under ``ordermart.output.root``, or under the SQL warehouse folder
    when that is unset, and is named for the whole source path, so different
    inputs never share it.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or _join(_warehouse_dir(spark), "ordermart")
    whole = source_root.rstrip("/")
    name = os.path.basename(whole) or "root"
    return _join(base, f"{name}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}")


def run_folder(spark: SparkSession, source_root: str) -> str:
    """A new folder for the tables of one run; no other run writes there."""
    return _join(output_root(spark, source_root), "runs", uuid.uuid4().hex)


def publish(spark: SparkSession, source_root: str, name: str, folder: str) -> None:
    """Make ``folder`` the current version of output ``name``.

    A small pointer file is replaced in one step, so a reader sees the old
    version or the new one, never parts of both.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    root = output_root(spark, source_root)
    pointer, fresh = fs_package.Path(_join(root, f"{name}.current")), fs_package.Path(_join(root, f".{name}.{uuid.uuid4().hex}"))
    fs = pointer.getFileSystem(conf)
    stream = fs.create(fresh, True)
    stream.write(bytearray(folder.encode()))
    stream.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(fs_package, "Options$Rename"), 1)
    overwrite[0] = getattr(fs_package, "Options$Rename").OVERWRITE
    qualified = fs.makeQualified(pointer)
    fs_package.FileContext.getFileContext(qualified.toUri(), conf).rename(fs.makeQualified(fresh), qualified, overwrite)


def published(spark: SparkSession, source_root: str, name: str) -> str | None:
    """The folder of the current version of output ``name``; null before the first."""
    pointer = _join(output_root(spark, source_root), f"{name}.current")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pointer)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    return spark.read.text(pointer).first()[0]


def superseded_runs(spark: SparkSession, source_root: str, older_than: dt.timedelta) -> list[str]:
    """Folders of runs that ended at least ``older_than`` ago and that no published output uses.

    Builds never remove the tables of earlier runs, as readers may still use
    them. The caller decides when to delete these folders.
    """
    root = output_root(spark, source_root)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    runs = jvm.org.apache.hadoop.fs.Path(_join(root, "runs"))
    fs = runs.getFileSystem(conf)
    if not fs.exists(runs):
        return []
    used = [published(spark, source_root, p.getPath().getName().removesuffix(".current"))
            for p in fs.listStatus(runs.getParent()) if p.getPath().getName().endswith(".current") and not p.getPath().getName().startswith(".")]
    for folder in [f for f in used if f and fs.exists(jvm.org.apache.hadoop.fs.Path(_join(f, PARTS)))]:
        used += [r.folder for r in spark.read.schema(PARTS_SCHEMA).parquet(_join(folder, PARTS)).collect()]
    latest = time.time() - older_than.total_seconds()
    old = [s.getPath() for s in fs.listStatus(runs) if s.getModificationTime() / 1000 <= latest]
    return sorted(p.toString() for p in old if not any(p.getName() in folder.split("/") for folder in used))


_scopes = threading.local()


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving, the scratch tables ``materialize`` wrote inside the block.

    Use it around a job whose results are all written by the end of the
    block; only folders this run created are removed. A table written with
    ``keep=True`` belongs to the enclosing scope instead.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    created: list[str] = []
    stack.append(created)
    try:
        yield
    finally:
        stack.pop()
        for path in created:
            _delete(spark, path)


def materialize(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cheaper than a reliable RDD checkpoint, which computes its input twice
    unless it is also cached. Inside ``scratch_scope`` the folder is removed
    when the scope ends. With ``keep`` it outlives the innermost scope; what
    no scope owns is removed when the Python process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    stack = getattr(_scopes, "stack", None) or []
    owners = stack[:-1] if keep else stack
    if owners:
        owners[-1].append(path)
    else:
        atexit.register(_delete_at_exit, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    # A stopped session or a JVM that is already gone leaves nothing to call.
    if spark.sparkContext._jsc is not None:
        with contextlib.suppress(Exception):
            _delete(spark, path)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])
