"""Tests for physical plan properties that matter at scale: pruning, shuffles and data skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.effort import recorded_events
from webindex.operators import clean, index, keywords, rank
from webindex.operators.loop import MAX_EDGES_PER_PARTITION, PartitionedEdges, iterating
from webindex.operators.skew import with_window_columns, skew_join
from webindex.queries import reports, steps
from webindex.queries.catalog import QUERIES
from webindex.queries.inputs import load
from webindex.session import session_settings

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_df(spark, num_rows: int = 90_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000 + 1) AS key"
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_clean_crawl_pushes_down_filter_and_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(clean.clean_crawl(load(spark, sample_dir, "crawl")))
    assert "EqualTo(status,2)" in plan and plan.count("Exchange") == 1
    assert re.search("(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_build_index_avoids_shuffle_and_prunes_outlinks(spark, sample_dir):
    pages_df = load(spark, sample_dir, "page_store")
    plan = get_executed_plan(index.build_index(keywords.extract_keywords(pages_df)))
    assert "Exchange" not in plan and "outlinks" not in plan


def test_reconcile_inlinks_sorts_only_once(spark, odd_dir):
    assert (
        get_executed_plan(QUERIES["reconcile_inlinks"](spark, odd_dir)).count("Sort [")
        == 1
    )


def test_rank_iteration_reads_cached_links_and_shuffles_only_partial_sums(
    spark, sample_dir
):
    with rank.open_ranking_graph(load(spark, sample_dir, "page_store")) as graph:
        *_, ranks_df = rank.iterate_ranks(graph, rank.PageRankConfig(iterations=3))
        plan = get_executed_plan(ranks_df)
    shuffle_inputs = re.findall(r"Exchange.*ENSURE_REQUIREMENTS.*\n(.*)", plan)
    assert len(shuffle_inputs) == 3 and all(
        "partial_sum" in node for node in shuffle_inputs
    )
    assert plan.count("InMemoryTableScan") == plan.count("FileScan") == 4
    assert "content" not in plan


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(reports, name) or hasattr(steps, name)]
)
def test_reports_and_steps_avoid_single_partitions_cross_joins_and_udfs(
    spark, odd_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_anchors",
        "approx_rank_quantiles",
        "approx_mirror_hosts",
        "related_pages_by_cocitation",
        "bm25_search",
        "stream_content_changes",
    ],
)
def test_jobs_avoid_cross_joins_udfs_and_expensive_global_aggregates(
    spark, odd_dir, name
):
    with recorded_events(spark) as events:
        collect_rows(QUERIES[name](spark, odd_dir))
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    assert nodes
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas|Arrow", node["nodeName"]
        )
        if "keys=[], functions" in node["simpleString"]:
            agg_functions = re.findall(r"partial_(\w+)", node["simpleString"])
            assert set(agg_functions) <= {"count", "sum", "avg", "min", "max"}


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    skewed_df = create_skewed_df(spark)
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert (
            max_partition_fraction(
                skewed_df.join(max_ids_df, "key").where("id <= last")
            )
            > 0.33
        )
        assert (
            max_partition_fraction(
                skew_join(skewed_df, max_ids_df, "key").where("id <= last")
            )
            < 0.15
        )


@pytest.mark.parametrize("key", ["key", None])
def test_with_window_columns_matches_native_window_functions(spark, key):
    skewed_df = create_skewed_df(spark, 6000).selectExpr(
        "*", "nullif(id % 2, 0) AS sparse"
    )
    window = Window.partitionBy(*[key] if key else [])
    ordered_window = window.orderBy(F.desc("id"))
    expected_df = skewed_df.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(window),
        F.sum("id").over(ordered_window),
        F.sum("id").over(window),
        F.lag("sparse").over(ordered_window),
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert_rows(
            with_window_columns(skewed_df, key, [F.desc("id")], ["id"], ["sparse"]),
            collect_rows(expected_df),
        )


def test_high_degree_node_is_spread_across_partitions(spark):
    skewed_df = create_skewed_df(spark)
    values_df = spark.range(1001).selectExpr("id", "id AS value")
    with iterating(spark, edges=16 * MAX_EDGES_PER_PARTITION) as loop:
        joined_df = PartitionedEdges(loop, skewed_df.toDF("dst", "src"), 90_000).carry(
            values_df
        )
        assert joined_df.where("src = value").count() == 90_000
        assert max_partition_fraction(joined_df) < 0.2


def test_ranking_recovers_from_lost_shuffle_files_and_cached_blocks(spark, odd_dir):
    pages_df = load(spark, odd_dir, "page_store")
    config = rank.PageRankConfig(iterations=7)
    expected = collect_rows(rank.compute_ranks(pages_df, config))
    spark_env = spark._jsc.sc().env()
    with rank.open_ranking_graph(pages_df) as graph:
        *_, ranks_df = rank.iterate_ranks(graph, config)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert_rows(ranks_df.select("url", "rank"), expected)


def test_loop_preserves_session_conf_and_unpersists_cache(spark):
    conf_before = spark.conf.getAll
    with pytest.raises(RuntimeError), iterating(spark, edges=10) as loop:
        cached_df = loop.pin(spark.range(10), "id")
        result_df = loop.finish(cached_df)
        conf_during = spark.conf.getAll
        raise RuntimeError
    assert conf_during == conf_before and not cached_df.storageLevel.useMemory
    assert result_df.sparkSession is spark and result_df.count() == 10
