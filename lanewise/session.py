"""SparkSession helpers for shared storage, checkpointing and configuration."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lanewise.folders import Folder, StagingFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

Result = TypeVar("Result")

_checkpoint_folder: ContextVar[str | None] = ContextVar(
    "checkpoint_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lanewise-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(purpose: str) -> str:
    """Generate a unique directory or schema name prefixed with ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex[:16]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output location."""
    return f"{shared_dir(spark)}/{unique_name(purpose)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage so the result survives executor loss."""
    if folder := _checkpoint_folder.get():
        path = f"{folder}/{unique_name('rows')}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning so joins and windows on the partition keys avoid a shuffle.

    Checkpointing an adaptive plan loses its partitioning and sort order, so AQE is disabled for this job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(ADAPTIVE_SETTING)
    conf.set(ADAPTIVE_SETTING, "false")
    try:
        return checkpoint(rows)
    finally:
        conf.set(ADAPTIVE_SETTING, previous_value)


@contextmanager
def checkpoints_in(folder: str) -> Iterator[None]:
    """Write this context's checkpoints as Parquet in ``folder``, so their lifetime is not the shared directory's."""
    token = _checkpoint_folder.set(folder)
    try:
        yield
    finally:
        _checkpoint_folder.reset(token)


@contextmanager
def checkpoints_as_tables(spark: SparkSession) -> Iterator[None]:
    """Write this context's checkpoints as Parquet to get file-based size estimates. Required for iterative joins.

    A native checkpoint inherits its plan's size estimate, which for a join is the product of both sides. In a
    loop, the estimate's digit count multiplies on each iteration until the number itself exhausts driver memory.
    """
    with checkpoints_in(_checkpoint_folder.get() or scratch_dir(spark, "passes")):
        yield


@contextmanager
def temporary_checkpoints(parent: Folder) -> Iterator[None]:
    """Write this context's checkpoints to a new subdirectory of ``parent`` and delete it on exit."""
    staging = StagingFolder(parent)
    try:
        with checkpoints_in(staging.path):
            yield
    finally:
        staging.remove()


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": expr for index, expr in enumerate(metrics)}
    checkpointed = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in named_metrics.items())
        )
    )
    values = observation.get
    return checkpointed, *(values[name] for name in named_metrics)


def run_concurrently(
    spark: SparkSession, work: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``work`` concurrently for each table name, so one job's straggler tasks do not leave the cluster idle.

    Exceptions propagate only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
