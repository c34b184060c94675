"""Link graph keyed by numeric node IDs, which are several times cheaper to shuffle than URLs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import link_urls
from webindex.operators.loop import IterationContext, iterating
from webindex.operators.skew import skew_join
from webindex.sources.scratch import (
    materialize,
    save_with_metrics,
    new_scratch_path,
    temporary_path,
)


@dataclass(frozen=True)
class LinkGraph:
    """A materialized adjacency list, with its active iteration context (``loop``), if any.

    ``nodes`` has one row per node, with ``id``, ``url``, ``targets`` (outlink node IDs, never
    null) and any requested page columns, which are null for URLs that are only link targets.
    """

    nodes: DataFrame
    node_count: int
    link_count: int
    loop: IterationContext | None = None

    def edges(self) -> DataFrame:
        """Return the (src, dst) edge list, excluding self-links."""
        links = self.nodes.select(
            F.col("id").alias("src"), F.explode("targets").alias("dst")
        )
        return links.filter(F.col("src") != F.col("dst"))

    def named(self, values: DataFrame, how: str = "left") -> DataFrame:
        """Join each node's ``url`` with ``values`` on ``id``."""
        return self.nodes.select("id", "url").join(values, "id", how)

    @contextmanager
    def pinned(self) -> Iterator["LinkGraph"]:
        """Yield the graph partitioned by ``id`` and cached in a new iteration context."""
        with iterating(
            self.nodes.sparkSession, self.node_count + self.link_count
        ) as loop:
            yield replace(self, nodes=loop.pin(self.nodes, "id"), loop=loop)


@contextmanager
def link_graph(pages: DataFrame, keep: Sequence[str] = ()) -> Iterator[LinkGraph]:
    """Yield a cached graph of the pages' outlinks and delete its files on exit."""
    with (
        temporary_path(pages.sparkSession, "graph") as folder,
        build_link_graph(pages, keep, folder).pinned() as graph,
    ):
        yield graph


def build_link_graph(
    pages: DataFrame, keep: Sequence[str] = (), folder: str | None = None
) -> LinkGraph:
    """Build a graph from the pages' outlinks. Page URLs must be unique.

    Node IDs are URL hashes, so assigning them needs no join. URLs with hash collisions get new
    IDs, which are then remapped in the materialized table.
    """
    folder = folder or new_scratch_path(pages.sparkSession, "graph")
    nodes, counts = save_with_metrics(
        partial(materialize, path=f"{folder}/hashed"),
        _build_nodes(pages, keep),
        node_count=F.count("*"),
        link_count=F.zeroifnull(F.sum(F.size("targets"))),
    )
    if not _find_colliding_ids(nodes).isEmpty():
        nodes = materialize(
            _remap_node_ids(nodes, pages, _reassign_colliding_ids(nodes, folder)),
            f"{folder}/patched",
        )
    return LinkGraph(nodes, **counts)


def url_hash(*cols: Column) -> Column:
    """Return the 64-bit hash used as a URL's node ID unless it collides."""
    return F.xxhash64(*cols)


def _build_nodes(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    node_id = url_hash(F.col("url")).alias("id")
    targets = F.transform(link_urls("outlinks"), lambda url: url_hash(url)).alias(
        "targets"
    )
    target_nodes = pages.select(F.explode(link_urls("outlinks")).alias("url")).select(
        node_id, "url"
    )
    nodes = pages.select(node_id, "url", targets, *keep).join(
        target_nodes.distinct(), ["id", "url"], "full"
    )
    return nodes.withColumn("targets", F.coalesce("targets", F.array()))


def _find_colliding_ids(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").count().filter("count > 1").select("id")


def _reassign_colliding_ids(nodes: DataFrame, folder: str) -> DataFrame:
    """Rehash colliding URLs until each has an unused ID, and return (url, old_id, id)."""
    colliding_nodes = nodes.join(_find_colliding_ids(nodes), "id", "left_semi")
    pending = colliding_nodes.select("url", F.col("id").alias("old_id")).distinct()
    used_ids, resolved_dfs = nodes.select("id"), []
    for attempt in count():
        candidates = pending.select(
            "url", "old_id", url_hash(F.lit(attempt), F.col("url")).alias("id")
        )
        collisions = _find_colliding_ids(
            used_ids.union(candidates.select("id"))
        ).withColumn("taken", F.lit(True))
        save = partial(materialize, path=f"{folder}/attempt-{attempt}")
        candidates, metrics = save_with_metrics(
            save, candidates.join(collisions, "id", "left"), taken=F.count("taken")
        )
        resolved_dfs.append(
            candidates.filter("taken IS NULL").select("url", "old_id", "id")
        )
        if not metrics["taken"]:
            return reduce(DataFrame.union, resolved_dfs)
        pending = candidates.filter("taken")
        used_ids = used_ids.union(resolved_dfs[-1].select("id"))


def _remap_node_ids(
    nodes: DataFrame, pages: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Replace old node IDs with new ones in both the ``id`` and ``targets`` columns."""
    links = pages.select(
        F.col("url").alias("source"), F.explode(link_urls("outlinks")).alias("url")
    )
    changes = (
        skew_join(links, id_mapping, "url")
        .groupBy(F.col("source").alias("url"))
        .agg(
            F.collect_list("old_id").alias("old_ids"),
            F.collect_list("id").alias("new_ids"),
        )
        .join(id_mapping.select("url", F.col("id").alias("new_id")), "url", "full")
    )
    targets = F.concat(F.array_except("targets", "old_ids"), "new_ids")
    updated_cols = {
        "id": F.coalesce("new_id", "id"),
        "targets": F.coalesce(targets, "targets"),
    }
    return (
        nodes.join(changes, "url", "left")
        .withColumns(updated_cols)
        .select(nodes.columns)
    )
