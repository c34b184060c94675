"""Result type for jobs that return a report along with the published table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from webindex.sources.snapshots import Snapshot


@dataclass(frozen=True)
class UpdateResult:
    """A published table snapshot and a lazily evaluated report on the rows the job processed."""

    table: Snapshot
    report: DataFrame
