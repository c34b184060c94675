"""Atomic publishing of Parquet tables.

A table is a directory of numbered snapshots, each a plain Parquet directory. A snapshot is
committed once its manifest is written, and readers use the latest committed snapshot. A job can
therefore replace the table it reads, and a failed or killed job leaves the previous version
intact. Concurrent writers to the same table are not supported.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webindex.errors import LocationError
from webindex.sources.files import Location, ManagedFolder

MANIFEST = "_manifest.json"
SNAPSHOT_NAME = re.compile(r"v(\d{10})-[0-9a-f]+")


@dataclass
class Snapshot:
    """One version of a table, with the metadata (``facts``) recorded by its writer."""

    location: Location
    schema: StructType
    facts: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return self.location.path

    def read(self) -> DataFrame:
        df = self.location.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.names)


@dataclass
class ManagedSnapshot(Snapshot):
    """A snapshot written by the current job."""

    location: ManagedFolder

    def withdraw(self) -> None:
        """Delete the snapshot, manifest first, so it is unpublished before any data is removed."""
        self.location.remove(starting_with=MANIFEST)


class SnapshotTransaction:
    """Snapshots that are staged but not yet committed; see :func:`publishing`."""

    def __init__(self) -> None:
        self.drafts: dict[str, ManagedSnapshot] = {}

    def write(
        self, rows: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> ManagedSnapshot:
        """Stage a table's next snapshot. It can be read, and its ``facts`` set, before commit."""
        validate_output_paths(rows.sparkSession, table, *self.drafts)
        snapshot = ManagedSnapshot(
            _next_snapshot_folder(Location(rows.sparkSession, table)), rows.schema
        )
        self.drafts[table] = snapshot
        rows.write.parquet(snapshot.path, partitionBy=list(partition_by) or None)
        return snapshot


@contextmanager
def publishing() -> Iterator[SnapshotTransaction]:
    """Commit all snapshots staged in the block on exit, or roll them all back on failure."""
    transaction = SnapshotTransaction()
    try:
        yield transaction
        for snapshot in transaction.drafts.values():
            manifest = {"facts": snapshot.facts, "schema": snapshot.schema.jsonValue()}
            (snapshot.location / MANIFEST).write_text(json.dumps(manifest))
    except BaseException:
        for snapshot in transaction.drafts.values():
            snapshot.withdraw()
        raise


def publish(
    rows: DataFrame,
    table: str,
    facts: Mapping | None = None,
    partition_by: Sequence[str] = (),
) -> ManagedSnapshot:
    """Write and commit the rows as the table's current snapshot."""
    with publishing() as transaction:
        snapshot = transaction.write(rows, table, partition_by)
        snapshot.facts.update(facts or {})
    return snapshot


def history(spark: SparkSession, table: str) -> Iterator[Snapshot]:
    """Yield the committed snapshots of a table, newest first."""
    table_dir = Location(spark, table)
    for name in reversed(_list_snapshot_names(table_dir)):
        location = table_dir / name
        manifest_file = location / MANIFEST
        if manifest_file.exists():
            manifest = json.loads(manifest_file.read_text())
            yield Snapshot(
                location, StructType.fromJson(manifest["schema"]), manifest["facts"]
            )


def latest(spark: SparkSession, table: str) -> Snapshot | None:
    """Return the latest committed snapshot of a table, or None if there is none."""
    return next(history(spark, table), None)


def has_non_snapshot_data(location: Location) -> bool:
    """Return whether the location contains data other than snapshots, such as a crawler export."""
    return any(
        not (SNAPSHOT_NAME.fullmatch(name) or name[0] in "._")
        for name in location.names()
    )


def validate_output_paths(spark: SparkSession, *tables: str) -> None:
    """Reject duplicate paths and paths with non-snapshot data. Long jobs call this to fail fast."""
    if len({table.rstrip("/") for table in tables}) < len(tables):
        raise LocationError(
            f"each table needs a location of its own: {', '.join(tables)}"
        )
    for table in tables:
        if has_non_snapshot_data(Location(spark, table)):
            raise LocationError(
                f"{table} holds other data; publish to a location of its own"
            )


def _list_snapshot_names(table: Location) -> list[str]:
    """List the names of committed and uncommitted snapshots, oldest first."""
    return sorted(filter(SNAPSHOT_NAME.fullmatch, table.names("v*")))


def _next_snapshot_folder(table: Location) -> ManagedFolder:
    versions = [
        int(SNAPSHOT_NAME.fullmatch(name)[1]) for name in _list_snapshot_names(table)
    ]
    return ManagedFolder(table, f"v{max(versions, default=0) + 1:010d}")
