"""Streaming jobs for crawler monitoring: hourly fetch counts, page history and crawl row state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex import schemas
from webindex.functions import codecs
from webindex.functions.times import SECONDS_PER_HOUR, elapsed_seconds, utc_hour
from webindex.operators.cells import CELL_KEY_COLUMNS, CRAWL_LAYOUT, DEGREE_FAMILIES
from webindex.operators.fetches import (
    VERSIONS_SCHEMA,
    fingerprint_fetches,
    compute_version_updates,
)
from webindex.sources.scratch import materialize, save_with_metrics
from webindex.sources.tables import create_empty_table
from webindex.streaming.job import StreamJob, flag_new_keys, with_key_counts
from webindex.streaming.upserts import keep_latest

HOUR_KEY = ("hour_start", "outcome")
COUNTED_KEY = (*HOUR_KEY, "fetch_id", "late", "url")
TRACKED_CELLS = ("status", "base_url")


class FetchCountStream(StreamJob):
    """Counts fetches, distinct URLs and late arrivals per UTC hour and outcome."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_seconds: int = SECONDS_PER_HOUR,
    ):
        super().__init__(spark, folder)
        self.late_after_seconds = late_after_seconds
        self.counts = self.table("counts", _merge_counts)

    def prepare(self, log: DataFrame) -> DataFrame:
        """Emit two deduplication keys per fetch, scoped by hour and outcome: its ID and its URL."""
        status = F.col("status")
        outcome = (
            F.when(status == schemas.STATUS_FETCHED, "fetched")
            .when(status == schemas.STATUS_GONE, "gone")
            .when(status.isin(*schemas.REDIRECT_STATUSES), "redirected")
            .otherwise("other")
        )
        is_late = elapsed_seconds("fetched_at", "logged_at") > self.late_after_seconds
        is_url_key = F.col("for_url")
        dedup_keys = (
            log.filter(F.col("fetched_at").isNotNull())
            .withColumn("for_url", F.explode(F.lit([False, True])))
            .select(
                utc_hour("fetched_at").alias("hour_start"),
                outcome.alias("outcome"),
                F.when(~is_url_key, F.col("fetch_id")).alias("fetch_id"),
                (~is_url_key & is_late).alias("late"),
                F.when(is_url_key & (F.col("base_url") != ""), F.col("base_url")).alias(
                    "url"
                ),
            )
        )
        return with_key_counts(dedup_keys, COUNTED_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        increments = (
            flag_new_keys(batch, COUNTED_KEY)
            .filter("is_new")
            .select(
                *HOUR_KEY,
                F.col("fetch_id").isNotNull().cast("long").alias("fetches"),
                F.col("url").isNotNull().cast("long").alias("urls"),
                F.col("late").cast("long").alias("late_fetches"),
            )
        )
        self.counts.upsert(increments, batch_id)

    def result(self) -> DataFrame:
        """Return (hour_start, outcome, fetches, urls, late_fetches)."""
        return self.counts.read()


class HistoryStream(StreamJob):
    """Maintains the version history of each page.

    A late-arriving fetch can split a version, so all fetch fingerprints are retained as well.
    Both tables are sorted by time, so a batch can skip fingerprints older than its earliest fetch
    and versions that ended before it. An in-order fetch rewrites at most two versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fetches = self.table(
            "fetches", lambda rows: rows.distinct().sortWithinPartitions("second")
        )
        self.fetches.start_with(self.prepare(create_empty_table(spark, self.schema)))
        # A new fetch never reduces a page's version count, so deletes are not needed.
        self.history = self.table("history", _merge_versions)
        self.history.start_with(
            _add_version_metadata(create_empty_table(spark, VERSIONS_SCHEMA), 0)
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        # Add epoch seconds for Parquet data skipping: Spark's timestamps lack min/max statistics.
        return fingerprint_fetches(log).withColumn(
            "second", F.unix_seconds("fetched_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch, metrics = save_with_metrics(materialize, batch, oldest=F.min("second"))
        batch_start = F.lit(metrics["oldest"])
        stored_fetches = self.fetches.read().filter(F.col("second") >= batch_start)
        in_range = F.col("last_second").isNull() | (F.col("last_second") >= batch_start)
        versions = self.history.merge(self.history.unmerged().filter(in_range))
        # Upsert history first so a replayed batch never treats its own fetches as already stored.
        version_updates = compute_version_updates(batch, stored_fetches, versions)
        self.history.upsert(_add_version_metadata(version_updates, batch_id), batch_id)
        self.fetches.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return (url, version, title, fetches, valid_from, valid_to)."""
        return self.history.read().drop("digest", "before", "batch", "last_second")


class CellStream(StreamJob):
    """Consumes cell writes to the crawl table and maintains the current state of each row."""

    schema = schemas.CELLS_SCHEMA
    arrival_time = "written_at"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = self.table("rows", _merge_row_states)

    def prepare(self, log: DataFrame) -> DataFrame:
        cell_version = F.struct("written_at", "value")
        tracked_cols = [
            F.when(CRAWL_LAYOUT.cells[name].matches(), cell_version).alias(name)
            for name in TRACKED_CELLS
        ]
        writes = log.select(
            *CELL_KEY_COLUMNS,
            F.col("written_at").alias("last_written_at"),
            *tracked_cols,
        )
        return with_key_counts(writes, CELL_KEY_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.max(name).alias(name) for name in (*TRACKED_CELLS, "last_written_at")
        ]
        cells = flag_new_keys(batch, CELL_KEY_COLUMNS, *agg_exprs)
        degree_increments = [
            (F.col("is_new") & (F.col("family") == family)).cast("long").alias(degree)
            for degree, family in DEGREE_FAMILIES.items()
        ]
        changes = cells.select(
            "row_key", *TRACKED_CELLS, "last_written_at", *degree_increments
        )
        self.rows.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        """Return the URL, status, degrees, last write time and fetched flag for each row key."""
        rows = self.rows.read().select(
            "row_key",
            codecs.decode_valid_text(F.col("base_url.value")).alias("base_url"),
            codecs.decode_int(F.col("status.value")).alias("status"),
            *[F.col(degree).cast("int") for degree in DEGREE_FAMILIES],
            "last_written_at",
        )
        is_fetched = (F.col("status") == schemas.STATUS_FETCHED) & (
            F.col("base_url") != ""
        )
        return rows.withColumn("fetched", F.coalesce(is_fetched, F.lit(False)))


def _add_version_metadata(versions: DataFrame, batch_id: int) -> DataFrame:
    metadata_cols = {
        "batch": F.lit(batch_id),
        "last_second": F.unix_seconds("valid_to"),
    }
    return versions.withColumns(metadata_cols)


def _merge_versions(rows: DataFrame) -> DataFrame:
    return keep_latest(["url", "version"], ["batch"])(rows).sortWithinPartitions(
        "last_second"
    )


def _merge_counts(rows: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum(name).alias(name) for name in ("fetches", "urls", "late_fetches")
    ]
    return rows.groupBy(*HOUR_KEY).agg(*agg_exprs)


def _merge_row_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_key").agg(
        *[F.max(name).alias(name) for name in (*TRACKED_CELLS, "last_written_at")],
        *[F.sum(degree).alias(degree) for degree in DEGREE_FAMILIES],
    )
