"""Upper bounds on the rows that jobs scan, shuffle and write for adversarial inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_rows
from tests.effort import recorded_stages
from tests.tables import create_df, create_pages_df, read_rows, write_tables
from webindex import schemas
from webindex.graph import cocitation, mirrors, reach
from webindex.plans import build, cells, upkeep
from webindex.queries.catalog import QUERIES, SQL_STATEMENTS
from webindex.queries.inputs import get_table_path
from webindex.reports.links import frequent_anchors, reconcile_inlinks
from webindex.reports.ranks import rank_quantiles
from webindex.search import terms
from webindex.session import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Length of a hex SHA-512 digest, used to simulate text that a shuffle cannot compress.
DIGEST_BYTES = 128


@pytest.mark.parametrize("report", [rank_quantiles, frequent_anchors])
def test_global_aggregations_avoid_partition_skew(spark, report):
    pages = spark.range(0, 2_000_000, 1, 16).selectExpr(
        "concat('http://h', if(id % 3 = 0, 0, id % 1000), '.test/', id) AS url",
        "double(id) AS rank",
        "map('target', if(id % 3 = 0, 'home', string(id))) AS outlinks",
    )
    with session_settings(spark, NO_COALESCE_CONF), recorded_stages(spark) as stages:
        assert collect_rows(report(pages))
    large_stages = [stage for stage in stages if stage.received > 10_000]
    assert large_stages and all(
        stage.most_received < stage.received / 4 for stage in large_stages
    )


def test_related_pages_does_not_materialize_all_pairs_for_high_degree_pages(spark):
    rng = random.Random(1)
    targets = [f"t{i}" for i in range(2200)]
    pages = create_pages_df(
        spark, {f"map{i}": rng.sample(targets, 1100) for i in range(16)}
    )
    with recorded_stages(spark) as stages:
        assert len(collect_rows(cocitation.related_pages(pages))) > 10_000
    assert (
        sum(stage.shuffled + stage.written for stage in stages) < len(targets) ** 2 / 10
    )


def test_related_pages_bounds_task_memory_for_high_degree_pages(spark):
    rng = random.Random(1)
    targets = [f"t{i}" for i in range(2200)]
    pages = create_pages_df(
        spark, {f"map{i}": rng.sample(targets, 1100) for i in range(16)}
    )
    with recorded_stages(spark) as stages:
        assert collect_rows(cocitation.related_pages(pages))
    assert max(stage.most_memory for stage in stages) < 350e6


def test_related_pages_replicates_each_adjacency_list_to_few_tiles(spark):
    rng = random.Random(1)
    targets = [f"t{i}" for i in range(2000)]
    links = {f"s{i}": rng.sample(targets, 8) for i in range(3000)}
    with recorded_stages(spark) as stages:
        assert collect_rows(cocitation.related_pages(create_pages_df(spark, links)))
    assert max(stage.shuffled for stage in stages) <= 8 * len(links)


def test_related_pages_bounds_shuffle_count(spark):
    count = 3000
    links = {
        f"s{n}": [f"t{(n + offset) % count}" for offset in range(3)]
        for n in range(count)
    }
    with session_settings(spark, NO_BROADCAST_CONF), recorded_stages(spark) as stages:
        assert (
            len(collect_rows(cocitation.related_pages(create_pages_df(spark, links))))
            == 2 * count
        )
    assert sum(stage.shuffled >= count for stage in stages) <= 19


def test_mirror_candidates_are_bounded_when_hosts_link_only_to_popular_urls(spark):
    rng = random.Random(1)
    targets_by_host = {f"h{i}": rng.sample(range(60), 8) for i in range(8000)}
    for i in range(200):
        targets_by_host[f"whole{i}"] = rng.sample(range(60), 10)
        targets_by_host[f"part{i}"] = targets_by_host[f"whole{i}"][:7]
    rows = [
        (host, str(target))
        for host, targets in targets_by_host.items()
        for target in targets
    ]
    links = create_df(
        spark, rows, schemas.build_schema(host=schemas.STRING, dst=schemas.STRING)
    )
    candidates = set(collect_rows(mirrors.candidate_pairs(links, 0.7).select("a", "b")))
    assert len(candidates) < 100_000
    assert sum((f"part{i}", f"whole{i}") in candidates for i in range(200)) >= 195


def test_large_mirror_group_is_written_by_multiple_tasks(spark, tmp_path):
    targets = [f"http://far.test/{i}" for i in range(5)]
    pages = create_pages_df(spark, {f"http://h{i}.test/": targets for i in range(800)})
    with recorded_stages(spark) as stages:
        mirrors.mirror_hosts(pages).write.parquet(f"{tmp_path}/pairs")
    assert (
        stages[-1].written == 800 * 799 / 2
        and stages[-1].most_written < stages[-1].written / 3
    )


@pytest.mark.parametrize("search", [terms.search_by_rank, terms.search_by_relevance])
def test_search_does_not_materialize_all_matches_for_common_terms(spark, search):
    words = [f"w{i}" for i in range(16)]
    rows = [
        {"url": f"u{i}", "content": " ".join(words), "rank": 1.0} for i in range(3000)
    ]
    phrases = [(" ".join(combo),) for combo in combinations(words, 3)]
    phrases_df = create_df(spark, phrases, schemas.build_schema(phrase=schemas.STRING))
    with recorded_stages(spark) as stages:
        assert len(
            collect_rows(
                search(phrases_df, create_df(spark, rows, schemas.PAGES_SCHEMA))
            )
        ) == 10 * len(phrases)
    assert (
        sum(stage.shuffled + stage.written for stage in stages)
        < len(rows) * len(phrases) / 4
    )


def measure_search_stages(spark, search, phrase_count):
    """Return stage metrics for a search where every phrase matches all pages (~200 per shard)."""
    words = [f"w{i}" for i in range(24)]
    parallelism = spark.sparkContext.defaultParallelism
    rows = [
        {"url": f"u{n}", "content": " ".join(words), "rank": 1.0}
        for n in range(200 * parallelism)
    ]
    phrases = [(" ".join(combo),) for combo in combinations(words, 3)][:phrase_count]
    phrases_df = create_df(spark, phrases, schemas.build_schema(phrase=schemas.STRING))
    with recorded_stages(spark) as stages:
        assert (
            len(
                collect_rows(
                    search(phrases_df, create_df(spark, rows, schemas.PAGES_SCHEMA))
                )
            )
            == 10 * phrase_count
        )
    return stages


def test_search_task_memory_does_not_grow_with_match_count(spark):
    baseline_peak, scaled_peak = (
        max(
            stage.most_memory
            for stage in measure_search_stages(spark, terms.search_by_relevance, n)
        )
        for n in (20, 2000)
    )
    assert scaled_peak < 1.25 * baseline_peak


def test_search_does_not_spill_with_low_spill_threshold(spark):
    conf = spark._jsc.sc().env().conf()
    conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "100000")
    try:
        with session_settings(spark, NO_COALESCE_CONF):
            stages = measure_search_stages(spark, terms.search_by_rank, 2000)
    finally:
        conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
    assert sum(stage.spilled for stage in stages) == 0


@pytest.mark.parametrize("search", [terms.search_by_rank, terms.search_by_relevance])
def test_search_writes_top_matches_once_per_phrase_not_per_shard(
    spark, monkeypatch, search
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    stages = measure_search_stages(spark, search, 500)
    assert sum(stage.written for stage in stages) < 200 * 16 + 15 * 500
    assert sum(stage.shuffled for stage in stages) < 3 * 200 * 16 + 100 * 500


@pytest.mark.parametrize("name", ["term_search", "bm25_search"])
def test_batched_search_is_exact_and_reuses_one_page_shuffle(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(terms, "TERMS_PER_BLOCK", 100)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]

    def make_text(max_words):
        return " ".join(rng.choices(words, k=rng.randint(0, max_words)))

    pages = [
        {"url": f"u{n}", "content": make_text(50), "rank": float(n % 5)}
        for n in range(701)
    ]
    searches = [{"search_id": n, "phrase": make_text(9)} for n in range(80)]
    input_dir = write_tables(tmp_path, page_store=pages, search_log=searches)
    with recorded_stages(spark) as stages:
        result_df = QUERIES[name](spark, input_dir)
    assert_matches_sql(result_df.toArrow(), SQL_STATEMENTS[name], input_dir)
    # One shuffle is for the search itself; the other assigns page IDs.
    assert [stage.shuffled for stage in stages].count(len(pages)) == 2


@pytest.mark.parametrize("search", [terms.search_by_rank, terms.search_by_relevance])
def test_search_does_not_copy_long_page_per_term(spark, search):
    rows = [
        {
            "url": "long",
            "content": " ".join(f"w{n}" for n in range(100_000)),
            "rank": 1.0,
        }
    ]
    phrases = [
        (" ".join(f"w{n + offset}" for offset in range(n % 3 + 1)),)
        for n in range(3000)
    ]
    phrases_df = create_df(
        spark,
        [*phrases, ("w1 w2 w3 w4 w5",)],
        schemas.build_schema(phrase=schemas.STRING),
    )
    assert (
        len(
            collect_rows(
                search(phrases_df, create_df(spark, rows, schemas.PAGES_SCHEMA))
            )
        )
        == len(phrases) + 1
    )


@pytest.mark.parametrize("search", [terms.search_by_rank, terms.search_by_relevance])
def test_term_hash_collisions_do_not_cause_false_matches(spark, search):
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    words_by_hash = words.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash.filter("size(words) = 2").first().words
    texts = {"one": f"a b c {word_a}", "other": word_b, "both": f"{word_a} {word_b}"}
    rows = [{"url": url, "content": text, "rank": 1.0} for url, text in texts.items()]
    phrases = [(f"{prefix}{word_b}",) for prefix in ("", "a ", "a b ", "a b c ")]
    phrases_df = create_df(spark, phrases, schemas.build_schema(phrase=schemas.STRING))
    result_df = search(phrases_df, create_df(spark, rows, schemas.PAGES_SCHEMA)).select(
        "phrase", "url"
    )
    assert sorted(collect_rows(result_df)) == [(word_b, "both"), (word_b, "other")]


def test_deep_bfs_levels_scan_only_unvisited_links(spark, monkeypatch):
    leaves = [f"leaf{i}" for i in range(500)]
    edge_counts = []
    original_search = reach._search
    links = {f"deep{i}": [f"deep{i + 1}", "start"] for i in range(20)}
    pages = create_pages_df(
        spark, links | dict.fromkeys(leaves, ["start"]) | {"start": ["deep0", *leaves]}
    )

    def spy_search(graph, *args):
        edge_counts.append(graph.nodes.select(F.explode("targets")).count())
        return original_search(graph, *args)

    monkeypatch.setattr(reach, "_search", spy_search)
    reach.crawl_depths(
        pages, create_df(spark, [("start", None)], schemas.START_URLS_SCHEMA)
    )
    assert edge_counts == [1041, 13, 5]


def test_import_crawl_shuffles_cells_once_and_drops_stale_hot_row_versions_first(
    spark, tmp_path
):
    spark.range(0, 15_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'portal', string(id % 251)) AS row_key",
        "'ol' AS family",
        "string(if(id % 3 = 0, id % 10, id)) AS qualifier",
        "binary(sha2(string(id), 512)) AS value",
        "timestamp_seconds(id) AS written_at",
    ).write.parquet(f"{tmp_path}/dump")
    with session_settings(spark, NO_COALESCE_CONF), recorded_stages(spark) as stages:
        table = cells.import_crawl(spark, f"{tmp_path}/dump", f"{tmp_path}/crawl")
    assert table.read().agg(F.sum(F.size("outlinks"))).first()[0] == 10_010
    assert sum(stage.shuffled_bytes for stage in stages) < 1.5 * 10_010 * DIGEST_BYTES
    assert max(stage.most_received for stage in stages) < 2500


def test_reconcile_inlinks_shuffles_each_link_once_and_avoids_hot_key_skew(spark):
    count = 20_000
    pages = spark.range(0, count, 1, 4).selectExpr(
        "string(id) AS url",
        "'title' AS title",
        "map('0', 'a', string(id + 1), 'b') AS inlinks",
    )
    derived_inlinks = pages.selectExpr(
        "'0' AS url", "url AS source_url", "'a' AS anchor"
    )
    with session_settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        with recorded_stages(spark) as eager_stages:
            report = reconcile_inlinks(pages, derived_inlinks)
        with recorded_stages(spark) as stages:
            state_counts = Counter(row[2] for row in collect_rows(report))
    rare_state_counts = dict.fromkeys(
        ["confirmed", "anchor_differs", "unverifiable"], 1
    )
    assert state_counts == rare_state_counts | {
        "not_supplied": count - 2,
        "contradicted": 2 * count - 3,
    }
    assert not eager_stages
    # Each page contributes four shuffled rows: the page itself and its three links.
    assert sum(stage.shuffled for stage in stages) < 4.5 * count
    assert max(stage.most_received for stage in stages) < count / 2


def test_jobs_avoid_redundant_input_scans(spark, sample_dir, tmp_path):
    table_names = ("crawl", "page_store", "index_store")
    crawl_path, pages_path, index_path = (
        get_table_path(sample_dir, name) for name in table_names
    )
    crawl_count, page_count, _ = (
        len(read_rows(sample_dir, name)) for name in table_names
    )
    with recorded_stages(spark) as stages:
        cells.export_pages(spark, pages_path, f"{tmp_path}/cells")
    # One of the two scans samples keys to range-partition the sorted output.
    assert sum(stage.scanned for stage in stages) == 2 * page_count

    with recorded_stages(spark) as stages:
        validation = upkeep.validate_crawl(
            spark, crawl_path, f"{tmp_path}/rejected", f"{tmp_path}/counts"
        )
    first_write_idx = next(i for i, stage in enumerate(stages) if stage.written)
    assert (
        sum(stage.scanned for stage in stages[: first_write_idx + 1]) == 2 * crawl_count
    )
    assert not any(crawl_path in file for file in validation.report.inputFiles())

    merged = build.merge_index(spark, pages_path, index_path, f"{tmp_path}/index")
    assert set(merged.report.inputFiles()) == set(merged.table.read().inputFiles())
    assert merged.table.read().columns == schemas.INDEX_SCHEMA.names
