"""Streaming jobs that track links and newly discovered URLs from the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.functions.links import link_urls
from webindex.functions.times import SECONDS_PER_HOUR, elapsed_seconds
from webindex.operators.fetches import FETCH_ORDER, filter_valid_fetches
from webindex.operators.skew import skew_join
from webindex.sources.tables import scan_pages
from webindex.streaming.job import StreamJob, flag_new_keys, with_key_counts
from webindex.streaming.upserts import keep_latest


class LinkStream(StreamJob):
    """Maintains a cumulative edge table with the latest non-null anchor text of each link."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = self.table("edges", _merge_edges)
        self.sources = self.table("sources", keep_latest(["src"], ["fetch"]))

    def prepare(self, log: DataFrame) -> DataFrame:
        fetch = F.struct(*FETCH_ORDER).alias("fetch")
        src = F.col("url").alias("src")
        fetches = filter_valid_fetches(log).select("fetch_id", fetch, src, "outlinks")
        return with_key_counts(fetches, ["fetch_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.first(name, True).alias(name) for name in ("fetch", "src", "outlinks")
        ]
        new_fetches = (
            flag_new_keys(batch, ["fetch_id"], *agg_exprs).filter("is_new").persist()
        )
        try:
            self.edges.upsert(_explode_outlinks(new_fetches), batch_id)
            self.sources.upsert(new_fetches.select("src", "fetch"), batch_id)
        finally:
            new_fetches.unpersist()

    def result(self) -> DataFrame:
        """Return all observed links with anchor, first/last seen times, count and active flag."""
        return skew_join(self.edges.read(), self.sources.read(), "src").select(
            "src",
            "dst",
            "label.anchor",
            "first_seen",
            F.col("last_fetch.fetched_at").alias("last_seen"),
            "sightings",
            (F.col("last_fetch") >= F.col("fetch")).alias("still_linked"),
        )


class DiscoveryStream(StreamJob):
    """Records the first link to each URL that is not in the page table.

    Each batch is anti-joined against the page table snapshot that is current at processing time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pages: str, follow_up_hours: int = 24
    ):
        super().__init__(spark, folder)
        self.follow_up_seconds = follow_up_hours * SECONDS_PER_HOUR
        self.pages = pages
        self.discoveries = self.table("discoveries", _merge_discoveries)
        # A late-arriving link can make the discovery time earlier, so retain all fetch times.
        self.visits = self.table("visits", lambda rows: rows.distinct())

    def prepare(self, log: DataFrame) -> DataFrame:
        targets = link_urls("outlinks").alias("targets")
        return filter_valid_fetches(log).select("url", targets, *FETCH_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        source_fetch = F.struct(*FETCH_ORDER, "url").alias("first")
        links = batch.select(source_fetch, "targets").select(
            F.explode("targets").alias("url"), "first"
        )
        known_urls = scan_pages(self.spark, self.pages).select("url")
        self.discoveries.upsert(
            _merge_discoveries(links).join(known_urls, "url", "left_anti"), batch_id
        )
        # Keep tracking fetches of URLs that were discovered before they entered the page table.
        excluded_urls = known_urls.join(self.discoveries.unmerged(), "url", "left_anti")
        visits = batch.select("url", "fetched_at").distinct()
        self.visits.upsert(
            skew_join(visits, excluded_urls, "url", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        """Return each new URL's discovery time, source and first fetch in the follow-up window."""
        discoveries = self.discoveries.read().select(
            "url",
            F.col("first.fetched_at").alias("discovered_at"),
            F.col("first.url").alias("discovered_on"),
        )
        in_window = elapsed_seconds("discovered_at", "fetched_at").between(
            0, self.follow_up_seconds
        )
        visits = skew_join(self.visits.read(), discoveries, "url").filter(in_window)
        first_visits = visits.groupBy("url").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        return discoveries.join(first_visits, "url", "left")


def _explode_outlinks(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "src", "fetch", F.explode("outlinks").alias("dst", "anchor")
    ).select(
        "src",
        "dst",
        F.when(F.col("anchor").isNotNull(), F.struct("fetch", "anchor")).alias("label"),
        F.col("fetch.fetched_at").alias("first_seen"),
        F.col("fetch").alias("last_fetch"),
        F.lit(1).cast("long").alias("sightings"),
    )


def _merge_edges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.max("label").alias("label"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_fetch").alias("last_fetch"),
        F.sum("sightings").alias("sightings"),
    )


def _merge_discoveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url").agg(F.min("first").alias("first"))
