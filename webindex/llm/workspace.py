"""Manage intermediate tables and task code in the scratch directory shared by all executors."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from webindex.session import session_settings
from webindex.sources.files import Location, ManagedFolder
from webindex.sources.scratch import materialize, get_scratch_root, temporary_path

SaveFn = Callable[[DataFrame], DataFrame]

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Recovery starts from the written table, so its upstream shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_shipped_app_ids: set[str] = set()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to truncate its lineage, and clean up upstream shuffle files."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return materialize(rows, path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with temporary_path(spark, "work") as temp_dir:
        table_ids = count()
        yield lambda rows: store(rows, f"{temp_dir}/{next(table_ids)}")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as the build side of a shuffle hash join with the texts.

    Intended for narrow tables that grow with the corpus. The table is never broadcast, and the
    texts are streamed through the join without being sorted.
    """
    return df.hint("shuffle_hash")


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``max_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_per_task),
    )


def ship_code(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already submitted with the application.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    target = (
        ManagedFolder(Location(spark, get_scratch_root(spark)), "code")
        / f"{package_dir.name}.zip"
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)
    _shipped_app_ids.add(sc.applicationId)
