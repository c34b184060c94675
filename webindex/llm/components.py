"""Connected components of an edge list, using joins and aggregations that tolerate degree skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.llm.workspace import SaveFn
from webindex.sources.scratch import save_with_metrics


def find_connected_components(edges: DataFrame, save: SaveFn) -> DataFrame:
    """Return (node, root) for each node in the edges (a, b), except each component's smallest.

    Each iteration points every node at its smallest neighbour and contracts each resulting tree
    into one node. Every node merges within two iterations, so the iteration count is logarithmic.
    """
    roots = None
    while True:
        directed_edges = edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
        parents = directed_edges.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        parents, metrics = save_with_metrics(
            save, parents, unused=F.count_if(F.col("root") != F.col("other"))
        )
        new_roots = find_roots(parents.drop("other"), save)
        roots = (
            new_roots
            if roots is None
            else relabel(roots, new_roots, "root").unionByName(new_roots)
        )
        if metrics["unused"]:
            contracted_edges = (
                relabel(relabel(edges, new_roots, "a"), new_roots, "b")
                .filter("a != b")
                .distinct()
            )
            edges, metrics = save_with_metrics(
                save, contracted_edges, unused=F.count("*")
            )
        if not metrics["unused"]:
            return roots


def find_roots(parents: DataFrame, save: SaveFn) -> DataFrame:
    """Resolve a forest of (node, root) parent pointers to its roots by pointer jumping."""
    while True:
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("root").alias("higher")
        )
        joined, metrics = save_with_metrics(
            save, parents.join(grandparents, "root", "left"), moved=F.count("higher")
        )
        parents = joined.select("node", F.coalesce("higher", "root").alias("root"))
        if not metrics["moved"]:
            return parents


def relabel(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("new_label")
    )
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)
