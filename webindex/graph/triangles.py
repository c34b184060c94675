"""Triangle counts and local clustering coefficients, used to detect link farms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.operators.link_graph import build_link_graph
from webindex.operators.skew import skew_join
from webindex.sources.scratch import materialize


def triangle_counts(pages: DataFrame) -> DataFrame:
    """Return (url, neighbours, triangles, clustering) for every node of the undirected graph.

    Each adjacency list holds only higher-degree neighbours, which bounds its length by the square
    root of twice the edge count and leaves the largest hub's list empty. Each triangle is then
    found exactly once, by intersecting two lists (Schank and Wagner, 2005).
    """
    graph = build_link_graph(pages)
    min_id = F.least("src", "dst").alias("a")
    max_id = F.greatest("src", "dst").alias("b")
    edges = materialize(graph.edges().select(min_id, max_id).distinct())
    degrees = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("neighbours"))
    )
    counts = _count_node_triangles(
        materialize(_build_oriented_adjacency(edges, degrees))
    )
    max_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    return (
        graph.named(degrees)
        .join(counts, "id", "left")
        .fillna(0, ["neighbours", "triangles"])
        .select(
            "url",
            "neighbours",
            "triangles",
            F.try_divide("triangles", max_triangles).alias("clustering"),
        )
    )


def _build_oriented_adjacency(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return (id, higher): each node's neighbours with a greater (degree, id), sorted by that key."""
    for endpoint in ("a", "b"):
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    a = F.struct(F.col("a_degree").alias("degree"), F.col("a").alias("id"))
    b = F.struct(F.col("b_degree").alias("degree"), F.col("b").alias("id"))
    return edges.groupBy(F.least(a, b)["id"].alias("id")).agg(
        F.sort_array(F.collect_list(F.greatest(a, b)))["id"].alias("higher")
    )


def _count_node_triangles(adjacency: DataFrame) -> DataFrame:
    """Return (id, triangles) for nodes that belong to at least one triangle."""
    remaining_neighbours = F.slice("higher", F.col("place") + 2, F.size("higher"))
    candidate_edges = (
        adjacency.select(F.col("id").alias("lowest"), "higher")
        .select("*", F.posexplode("higher").alias("place", "id"))
        .filter(F.col("place") + 1 < F.size("higher"))
        .select("lowest", "id", remaining_neighbours.alias("later"))
    )
    triangles = skew_join(candidate_edges, adjacency, "id").select(
        "lowest", "id", F.explode(F.array_intersect("later", "higher")).alias("highest")
    )
    return (
        triangles.select(F.explode(F.array("lowest", "id", "highest")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("triangles"))
    )
