"""Working data in the shared folder named by ``spark.checkpoint.dir``, safe from executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from webindex.errors import LocationError
from webindex.sources.files import Location, ManagedFolder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory, which may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise LocationError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="webindex-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is deleted when the current scope, if any, exits."""
    return _new_scratch_folder(spark, purpose).path


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    folder = _new_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Publish any results before leaving the block."""
    with temporary_path(spark, "scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Truncate lineage with a reliable checkpoint in the scratch directory."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint(eager)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing Parquet, which gives true size statistics and column pruning."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint or materialize the rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return save_fn(rows.observe(observation, *metric_columns)), observation.get


def _new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    parent = (
        _scope.get()
        or f"{get_scratch_root(spark)}/webindex-{spark.sparkContext.applicationId}"
    )
    return ManagedFolder(Location(spark, parent), purpose)
