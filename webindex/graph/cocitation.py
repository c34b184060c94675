"""Find related pages by co-citation: URLs linked from the same pages (Small, "Co-citation", 1973).

Targets with identical source sets form an equivalence class, and pages with identical class lists
are collapsed into one weighted row. The triangular matrix of class pairs is partitioned into tiles,
and each tile receives only the two stripes of a page's list that it covers. A tile therefore has
all the shared sources of its pairs. It counts them once for both directions and emits only the top
matches per class, so the full set of pairs is never shuffled or stored. The number of tasks scales
with the number of pairs, which keeps each task's aggregation state small.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webindex.operators.link_graph import build_link_graph
from webindex.operators.loop import estimate_num_partitions
from webindex.operators.skew import with_window_columns, skew_join, top_n_per_group
from webindex.sources.scratch import materialize, save_with_metrics

MIN_SHARED_SOURCES = 2
# Upper bound on tiling granularity, reached on graphs with many classes.
TILES_PER_TASK = 16
# Each task counts its pairs in hash tables, using up to 300 bytes per pair.
PAIRS_PER_TASK = 1_500_000


def related_pages(pages: DataFrame, limit: int = 5) -> DataFrame:
    """Return each link target's most similar targets, by Jaccard similarity of their sources."""
    graph = build_link_graph(pages)
    links = graph.edges().withColumnRenamed("dst", "id")
    targets = materialize(
        _assign_equivalence_classes(graph.named(_fingerprint_targets(links), "inner"))
    )
    classes = targets.filter("place = 1").select("id", "class", "sources", "has_next")
    pairs = _score_class_pairs(
        skew_join(links, classes, "id"),
        estimate_num_partitions(pages.sparkSession, graph.link_count),
    )

    # Keep limit + 1 rows, since a target may appear among its own matches.
    top_pairs = top_n_per_group(
        pairs, "a", [F.desc("similarity"), "b"], limit + 1
    ).drop("position")
    top_members = targets.filter(F.col("place") <= limit + 1).select("class", "url")
    candidates = skew_join(top_pairs, top_members.toDF("b", "related_url"), "b")
    members = targets.select(F.col("class").alias("a"), "url")
    related = members.join(candidates, "a").filter("url != related_url")
    # Each URL belongs to one class, so ranking can reuse the join's partitioning.
    ranked = top_n_per_group(
        related, ["a", "url"], [F.desc("similarity"), "related_url"], limit
    )
    return ranked.select(
        "url", "position", "related_url", "shared_sources", "similarity"
    )


def _fingerprint_targets(links: DataFrame) -> DataFrame:
    """Return (id, sources, fingerprint) for targets with enough sources, hashed to 128 bits."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "src")) for seed in (1, 2)]
    return (
        links.groupBy("id")
        .agg(F.count("*").alias("sources"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("sources") >= MIN_SHARED_SOURCES)
    )


def _assign_equivalence_classes(targets: DataFrame) -> DataFrame:
    """Assign each target a ``class`` and a row number in it (``place``), in URL order to break ties.

    A class fits in one task at any scale because all its members are in a single page's link map.
    """
    class_window = Window.partitionBy("fingerprint").orderBy("url")
    first_url = F.first("url").over(class_window).alias("first_url")
    row_number = F.row_number().over(class_window).alias("place")
    has_next = F.lead("id").over(class_window).isNotNull().alias("has_next")
    ranked = materialize(
        targets.select("id", "url", "sources", first_url, row_number, has_next)
    )
    ranked = ranked.withColumn("firsts", (F.col("place") == 1).cast("int"))
    numbered = with_window_columns(
        ranked, None, ["first_url", "place"], sums=["firsts"]
    )
    class_id = F.col("running_firsts").alias("class")
    return numbered.select("id", "url", "sources", class_id, "place", "has_next")


def _score_class_pairs(links: DataFrame, min_partitions: int) -> DataFrame:
    """Return (a, b, shared_sources, similarity) for related classes, in both directions.

    A class is paired with itself only if it has a second member, as indicated by ``has_next``.
    """
    entry = F.struct("class", "sources", "has_next")
    class_lists, metrics = save_with_metrics(
        materialize,
        links.groupBy("src")
        .agg(F.sort_array(F.collect_list(entry)).alias("members"))
        .filter(_has_member_pair("members"))
        .groupBy("members")
        .count(),
        pairs=F.zeroifnull(F.sum(F.size("members") ** 2)),
        classes=F.zeroifnull(F.max(F.array_max("members.class"))),
    )
    partitions = max(min_partitions, math.ceil(metrics["pairs"] / PAIRS_PER_TASK))
    num_stripes = _choose_stripe_count(partitions, metrics["classes"])
    num_tiles = num_stripes * (num_stripes + 1) // 2

    def get_stripe(member: Column) -> Column:
        return member["class"] % num_stripes

    stripes = F.transform(
        F.array_distinct(F.transform("members", get_stripe)),
        lambda stripe: F.filter("members", lambda member: get_stripe(member) == stripe),
    )
    row = get_stripe(F.col("rows")[0])
    column = get_stripe(F.col("columns")[0])
    stripe_pairs = (
        class_lists.withColumn("batch", F.pmod(F.hash("members"), F.lit(partitions)))
        .repartitionById(partitions, "batch")
        .select("batch", "count", stripes.alias("stripes"))
        .withColumn("rows", F.explode("stripes"))
        .withColumn("columns", F.explode("stripes"))
        .filter((row > column) | ((row == column) & _has_member_pair("rows")))
        # Popular targets co-occur on many pages, so pre-aggregate each batch before the shuffle.
        .groupBy("batch", "rows", "columns")
        .agg(F.sum("count").alias("count"))
        .withColumn("tile", (row * (row + 1) / 2 + column).cast("int"))
        .repartitionById(min(num_tiles, 2 * partitions), "tile")
    )
    union_size = F.col("a_sources") + F.col("b_sources") - F.col("shared_sources")
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        stripe_pairs.select("*", F.inline("rows").alias("a", "a_sources", "a_has_next"))
        .select("*", F.inline("columns").alias("b", "b_sources", "b_has_next"))
        # Diagonal tiles contain each pair twice, so keep only one ordering.
        .filter(
            (F.col("a") % num_stripes != F.col("b") % num_stripes)
            | (F.col("a") <= F.col("b"))
        )
        .filter("a != b OR a_has_next")
        .groupBy("tile", "a", "a_sources", "b", "b_sources")
        .agg(F.sum("count").alias("shared_sources"))
        .filter(F.col("shared_sources") >= MIN_SHARED_SOURCES)
        .withColumn("similarity", F.col("shared_sources") / union_size)
        .select(
            F.inline(F.array_distinct(both_directions)), "shared_sources", "similarity"
        )
    )


def _has_member_pair(members_col: str) -> Column:
    return (F.size(members_col) > 1) | F.col(members_col)[0]["has_next"]


def _choose_stripe_count(partitions: int, classes: int) -> int:
    """Choose just enough stripes for one tile per partition, since each replicates the long lists.

    A popular target pairs with an entire stripe in one tile, so very wide stripes are split further.
    """
    min_stripes = math.ceil(math.sqrt(2 * partitions))
    max_stripes = math.isqrt(TILES_PER_TASK * partitions)
    stripes_for_width_limit = math.ceil(classes * TILES_PER_TASK / PAIRS_PER_TASK)
    return max(min_stripes, min(stripes_for_width_limit, max_stripes))
