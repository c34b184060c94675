"""Streaming jobs that incrementally update the page table, index and ranks from the fetch log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex import schemas
from webindex.functions.links import link_urls, links_or_empty
from webindex.graph.convergence import iterate_to_convergence
from webindex.operators.clean import (
    LINK_MAP_COLUMNS,
    PAGE_FIELDS,
    fill_missing_text,
    filter_fetched,
    add_link_degrees,
)
from webindex.operators.fetches import (
    FETCH_ORDER,
    filter_invalid_fetches,
    filter_valid_fetches,
)
from webindex.operators.index import POSTING_KEY, build_index
from webindex.operators.keywords import url_keyword
from webindex.operators.link_graph import LinkGraph
from webindex.operators.skew import skew_join
from webindex.sources import snapshots
from webindex.sources.tables import (
    create_empty_table,
    read_table,
    scan_index,
    scan_pages,
)
from webindex.streaming.job import StreamJob
from webindex.streaming.upserts import keep_latest


class PageStream(StreamJob):
    """Upserts each fetch into a copy of the page table.

    A page's text and degrees come from its latest fetch. Links accumulate, and each anchor is
    versioned by its source fetch, so a late-arriving fetch adds links without overwriting newer
    data. Fetched rows missing a URL or timestamp are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, pages: str):
        super().__init__(spark, folder)
        self.quarantine = self.table(
            "quarantine", keep_latest(["fetch_id"], ["logged_at"])
        )
        self.pages = self.table("pages", _merge_pages)
        versioned_links = {
            name: F.transform_values(
                links_or_empty(name), lambda _, anchor: _sortable_anchor(anchor)
            )
            for name in LINK_MAP_COLUMNS
        }
        self.pages.start_with(
            _mark_as_unfetched(scan_pages(spark, pages)).withColumns(versioned_links)
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_fetched(log)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(filter_invalid_fetches(batch), batch_id)
        self.pages.upsert(
            _aggregate_page_updates(filter_valid_fetches(batch)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the page table with ``fetch_id`` and ``fetched_at`` of each page's last fetch."""
        anchor_maps = {
            name: F.transform_values(name, lambda _, link: link.anchor)
            for name in LINK_MAP_COLUMNS
        }
        pages = self.pages.read().withColumns(anchor_maps)
        return pages.select(*schemas.PAGES_SCHEMA.names, "fetch_id", "fetched_at")


class IndexStream(StreamJob):
    """Upserts the postings of re-fetched pages into a copy of the index.

    Each batch reads ranks from the page table snapshot that is current at processing time.
    """

    def __init__(self, spark: SparkSession, folder: str, pages: str, postings: str):
        super().__init__(spark, folder)
        self.pages = pages
        self.index = self.table("index", keep_latest(POSTING_KEY, FETCH_ORDER))
        self.index.start_with(_mark_as_unfetched(scan_index(spark, postings)))

    def prepare(self, log: DataFrame) -> DataFrame:
        keyword = url_keyword().alias("keyword")
        return filter_valid_fetches(log).select("url", keyword, "content", *FETCH_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ranks = scan_pages(self.spark, self.pages).select("url", "rank")
        ranked_pages = skew_join(self.index.merge(batch), ranks, "url")
        self.index.upsert(build_index(ranked_pages, *FETCH_ORDER), batch_id)

    def result(self) -> DataFrame:
        """Return the index with the source ``fetch_id`` of each posting written by the stream."""
        return self.index.read().select(*schemas.INDEX_SCHEMA.names, "fetch_id")


class RankStream(StreamJob):
    """Publishes the ``ranks`` table after each batch, warm-starting from the previous ranks.

    A page's links come from its latest fetch, falling back to the page table. The graph is stored
    with hashed node IDs, and each batch hashes and writes only its own pages. Ranking still takes
    several passes over the full graph, so use a long trigger interval.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pages: str, tolerance: float = 0.01
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.ranks = f"{folder}/ranks"
        self.nodes = self.table("nodes", keep_latest(["id"], ["is_page", *FETCH_ORDER]))
        self.nodes.start_with(
            self.nodes.merge(
                _build_graph_nodes(_mark_as_unfetched(scan_pages(spark, pages)))
            )
        )
        self._published: list[snapshots.ManagedSnapshot] = []

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_valid_fetches(log).select("url", "outlinks", *FETCH_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.nodes.upsert(_build_graph_nodes(batch), batch_id)
        rank_snapshot = snapshots.latest(self.spark, self.ranks)
        if rank_snapshot and rank_snapshot.facts["batch"] >= batch_id:
            return
        with self._graph(rank_snapshot).pinned() as graph:
            ranks = iterate_to_convergence(graph, self.tolerance)
        self._published.append(
            snapshots.publish(ranks, self.ranks, {"batch": batch_id})
        )
        # Retain the previous snapshot for in-flight readers.
        if len(self._published) > 2:
            self._published.pop(0).withdraw()

    def _graph(self, rank_snapshot: snapshots.Snapshot | None) -> LinkGraph:
        """Build the graph of all pages and their current link targets, with the previous ranks."""
        nodes = self.nodes.read()
        target_ids = nodes.select(
            F.explode("targets").alias("id"), F.lit(True).alias("linked")
        )
        ranks = (
            rank_snapshot.read()
            if rank_snapshot
            else create_empty_table(self.spark, schemas.RANKS_SCHEMA)
        )
        active_nodes = (
            nodes.join(target_ids.distinct(), "id", "left")
            .filter("is_page OR linked")
            .join(
                ranks.select(_stable_url_id(F.col("url")).alias("id"), "rank"),
                "id",
                "left",
            )
        )
        size_estimates = self.nodes.unmerged().agg(
            F.count("*"), F.zeroifnull(F.sum(F.size("targets")))
        )
        return LinkGraph(
            active_nodes.select("id", "url", "targets", "rank"), *size_estimates.first()
        )

    def result(self) -> DataFrame:
        """Return (url, rank) for all pages and link targets."""
        return read_table(self.spark, self.ranks, schemas.RANKS_SCHEMA)


def _mark_as_unfetched(rows: DataFrame) -> DataFrame:
    """Add null fetch-order columns so that existing rows sort before any fetch."""
    return rows.withColumns(
        {
            name: F.lit(None).cast(schemas.FETCH_LOG_SCHEMA[name].dataType)
            for name in FETCH_ORDER
        }
    )


def _stable_url_id(url: Column) -> Column:
    """Hash a URL to a node ID. At 128 bits, no collision check across batches is needed."""
    return F.unhex(F.md5(url))


def _build_graph_nodes(pages: DataFrame) -> DataFrame:
    """Build a node for each page, with IDs in ``targets``, and a stub node for each link target."""
    targets = F.transform(link_urls("outlinks"), _stable_url_id).alias("targets")
    target_urls = pages.select(F.explode(link_urls("outlinks")).alias("url")).distinct()
    nodes = pages.select("url", targets, *FETCH_ORDER).unionByName(
        target_urls, allowMissingColumns=True
    )
    return nodes.withColumns(
        {
            "id": _stable_url_id(F.col("url")),
            "is_page": F.col("targets").isNotNull(),
            "targets": F.coalesce("targets", F.array()),
        }
    )


def _sortable_anchor(anchor: Column) -> Column:
    """Wrap an anchor in a struct whose maximum is the latest non-null anchor."""
    return F.struct(
        anchor.isNotNull().alias("given"), *FETCH_ORDER, anchor.alias("anchor")
    )


def _aggregate_page_updates(fetches: DataFrame) -> DataFrame:
    """Aggregate a batch of fetches into one row per URL."""
    page_fields = add_link_degrees(fill_missing_text(fetches)).select(
        "url", *PAGE_FIELDS, *FETCH_ORDER
    )
    link_maps = F.create_map(
        *[expr for name in LINK_MAP_COLUMNS for expr in (F.lit(name), name)]
    )
    link_entry = F.when(F.col("other").isNotNull(), F.struct("other", "link"))
    links = (
        fetches.select(
            "url", *FETCH_ORDER, F.explode(link_maps).alias("map", "entries")
        )
        .select(
            "url",
            *FETCH_ORDER,
            "map",
            F.explode_outer("entries").alias("other", "anchor"),
        )
        .groupBy("url", "map", "other")
        .agg(F.max(_sortable_anchor(F.col("anchor"))).alias("link"))
        .groupBy("url")
        .agg(
            *[
                F.map_from_entries(
                    F.collect_list(F.when(F.col("map") == name, link_entry))
                ).alias(name)
                for name in LINK_MAP_COLUMNS
            ]
        )
    )
    null_cols = {
        "rank": F.lit(None).cast("double"),
        "keyword": F.lit(None).cast("string"),
    }
    return (
        keep_latest(["url"], FETCH_ORDER)(page_fields)
        .join(links, "url")
        .withColumns(null_cols)
    )


def _merge_pages(rows: DataFrame) -> DataFrame:
    """Merge the rows for each URL. Each table part contains at most one row per URL."""

    def merge_link_maps(acc: Column, link_map: Column) -> Column:
        return F.map_zip_with(
            acc, link_map, lambda _, left, right: F.greatest(left, right)
        )

    aggregated = rows.groupBy("url").agg(
        F.max_by(F.struct(*PAGE_FIELDS, *FETCH_ORDER), F.struct(*FETCH_ORDER)).alias(
            "latest"
        ),
        *[F.max(name).alias(name) for name in ("rank", "keyword")],
        *[F.collect_list(name).alias(name) for name in LINK_MAP_COLUMNS],
    )
    merged_links = [
        F.reduce(F.slice(name, 2, F.size(name)), F.col(name)[0], merge_link_maps).alias(
            name
        )
        for name in LINK_MAP_COLUMNS
    ]
    return aggregated.select("url", "latest.*", "rank", "keyword", *merged_links)
