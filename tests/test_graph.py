"""Compare graph algorithms with brute force on typical, edge-case and adversarial graphs."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import create_df, create_pages_df, read_rows
from webindex import schemas
from webindex.errors import ConvergenceError
from webindex.graph import (
    cocitation,
    communities,
    components,
    convergence,
    mirrors,
    reach,
    scores,
    triangles,
)
from webindex.operators import link_graph, loop
from webindex.queries import graph


def make_random_links(num_nodes: int, degrees, seed: int = 1) -> dict:
    rng = random.Random(seed)
    urls = [f"p{i}" for i in range(num_nodes)]
    return {url: rng.sample(urls, rng.choice(degrees)) for url in urls}


def make_chain(prefix: str, length: int, closed: bool = False) -> dict:
    num_edges = length if closed else length - 1
    return {f"{prefix}{i}": [f"{prefix}{(i + 1) % length}"] for i in range(num_edges)}


def test_crawl_depths_match_brute_force(spark, data_dir):
    start_urls = [row["url"] for row in read_rows(data_dir, "start_urls")]
    expected = brute_force.expected_crawl_depths(
        brute_force.read_outlinks(data_dir), start_urls
    )
    assert_rows(graph.crawl_depth(spark, data_dir), expected)


def test_crawl_depth_has_no_limit(spark):
    links = make_chain("page", 45)
    start_urls = create_df(spark, [("page0", None)], schemas.START_URLS_SCHEMA)
    result_df = reach.crawl_depths(create_pages_df(spark, links), start_urls)
    assert_rows(result_df, brute_force.expected_crawl_depths(links, ["page0"]))


def test_connected_components_match_brute_force(spark, data_dir):
    expected = brute_force.expected_connected_components(
        brute_force.read_outlinks(data_dir)
    )
    assert_rows(graph.link_components(spark, data_dir), expected)


def test_connected_components_of_long_chains(spark):
    links = (
        make_chain("a", 3000)
        | make_chain("b", 500, closed=True)
        | {"alone": [], "self": ["self"]}
    )
    result_df = components.connected_components(create_pages_df(spark, links))
    assert_rows(result_df, brute_force.expected_connected_components(links))


def test_strong_components_match_brute_force(spark, data_dir):
    expected = brute_force.expected_strong_components(
        brute_force.read_outlinks(data_dir)
    )
    assert_rows(graph.strong_components_and_sinks(spark, data_dir), expected)


def test_strong_components_of_long_and_chained_cycles(spark):
    links = make_chain("ring", 200, closed=True) | make_chain("tail", 20)
    for i in range(10):
        links |= make_chain(f"loop{i}-", 3, closed=True)
        links[f"loop{i}-0"].append(f"loop{i + 1}-1" if i < 9 else "ring0")
    result_df = components.strong_components(create_pages_df(spark, links))
    assert_rows(result_df, brute_force.expected_strong_components(links))


def test_converged_ranks_match_exact_solution_within_tolerance(spark, data_dir):
    exact_ranks = brute_force.solve_exact_ranks(
        brute_force.read_outlinks(data_dir), jump_from_dead_ends=True
    )
    assert_rows(
        graph.rank_until_converged(spark, data_dir),
        exact_ranks.items(),
        tolerance=0.001,
    )


def test_ranks_converge_with_cyclic_rank_sinks(spark):
    links = {f"fan{n}": ["two0", "seven0", "long0"] for n in range(60)}
    links |= (
        make_chain("two", 2, True)
        | make_chain("seven", 7, True)
        | make_chain("long", 31, True)
    )
    ranks = convergence.converged_ranks(create_pages_df(spark, links), tolerance=0.01)
    assert_rows(ranks, brute_force.solve_exact_ranks(links).items(), tolerance=0.01)


def test_raises_when_not_converged_within_max_iterations(spark):
    pages = create_pages_df(spark, make_chain("page", 30))
    with pytest.raises(ConvergenceError):
        convergence.surfer_probabilities(pages, max_iterations=6)


def test_supporter_estimates_are_within_tolerance(spark, data_dir):
    links = brute_force.read_outlinks(data_dir)
    inlinks = brute_force.reverse_links(links)
    rows = collect_rows(graph.approx_supporters(spark, data_dir))
    assert sorted(row[0] for row in rows) == brute_force.get_nodes(links)
    for url, *counts in rows:
        exact_counts = [
            len(brute_force.bfs_distances(inlinks, [url], max_hops)) - 1
            for max_hops in (1, 2, 3)
        ]
        assert counts[0] == exact_counts[0] and counts == sorted(counts)
        assert counts == pytest.approx(exact_counts, rel=0.15)


def test_triangle_counts_for_clique_with_hub(spark):
    clique = [f"c{i}" for i in range(6)]
    links = {url: clique for url in clique} | {f"fan{n}": ["c0"] for n in range(20)}
    result_df = triangles.triangle_counts(create_pages_df(spark, links))
    counts = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert counts["c1"] == (5, 10, 1.0)
    assert counts["c0"] == (25, 10, pytest.approx(10 / 300))
    assert counts["fan0"] == (1, 0, None)


@pytest.mark.parametrize("tiles", [1, 16, 1000])
@pytest.mark.parametrize("pairs", [500, cocitation.PAIRS_PER_TASK])
def test_related_pages_are_exact_regardless_of_tiling(spark, monkeypatch, tiles, pairs):
    monkeypatch.setattr(cocitation, "TILES_PER_TASK", tiles)
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", pairs)
    links = make_random_links(60, [0, 2, 3, 6])
    links |= {f"map{size}": [f"p{i}" for i in range(size)] for size in (25, 70, 80)}
    links |= {f"copy{i}": ["p1", "p2", "p30"] for i in range(3)}
    inlinks = {
        url: set(sources) - {url}
        for url, sources in brute_force.reverse_links(links).items()
    }
    candidates_by_url = defaultdict(list)
    for url_a, url_b in permutations(inlinks, 2):
        shared_count = len(inlinks[url_a] & inlinks[url_b])
        if shared_count > 1:
            candidates_by_url[url_a].append(
                (
                    -shared_count / len(inlinks[url_a] | inlinks[url_b]),
                    url_b,
                    shared_count,
                )
            )
    expected = [
        (url, position, related_url, shared_count, -neg_similarity)
        for url, candidates in candidates_by_url.items()
        for position, (neg_similarity, related_url, shared_count) in enumerate(
            sorted(candidates)[:5], start=1
        )
    ]
    assert_rows(cocitation.related_pages(create_pages_df(spark, links)), expected)


def test_related_pages_ranks_targets_with_identical_sources_first(spark):
    menu_urls = [f"m{i}" for i in range(8)]
    pages = create_pages_df(
        spark, {"s": [*menu_urls, "a"], "t": [*menu_urls, "a"], "u": ["a"]}
    )
    expected = [
        (url, position, related_url, 2, 2 / 3 if url == "a" else 1.0)
        for url in ["a", *menu_urls]
        for position, related_url in enumerate(
            [other for other in menu_urls if other != url][:5], start=1
        )
    ]
    assert_rows(cocitation.related_pages(pages), expected)


def test_related_pages_handles_null_empty_and_duplicate_urls(spark):
    links = [
        (None, ["", "z"]),
        ("s", ["", "d", "z"]),
        ("t", ["", "d", "t", "z"]),
        ("d", []),
    ]
    rows = [{"url": url, "outlinks": dict.fromkeys(targets)} for url, targets in links]
    pages = create_df(
        spark, [*rows, {"url": "d", "outlinks": None}], schemas.PAGES_SCHEMA
    )
    related_by_url = {"": ["z", "d", "d"], "d": ["", "", "z", "z"], "z": ["", "d", "d"]}
    expected = [
        (
            url,
            position,
            related_url,
            *((2, 2 / 3) if "d" in (url, related_url) else (3, 1.0)),
        )
        for url, related_urls in related_by_url.items()
        for position, related_url in enumerate(related_urls, start=1)
    ]
    assert_rows(cocitation.related_pages(pages), expected)


def test_duplicate_page_counts_equally_for_identical_and_different_source_sets(spark):
    links = [*[(url, "xyz") for url in "sstu"], ("v", "z")]
    rows = [{"url": url, "outlinks": dict.fromkeys(targets)} for url, targets in links]
    related_df = cocitation.related_pages(create_df(spark, rows, schemas.PAGES_SCHEMA))
    assert_rows(
        related_df.filter("url = 'x'"), [("x", 1, "y", 6, 3.0), ("x", 2, "z", 6, 2.0)]
    )


def test_mirror_hosts_finds_all_pairs(spark):
    rng = random.Random(3)
    urls = [f"http://far.test/{i}" for i in range(14)]
    outlinks = {
        f"h{i}.test": set(rng.sample(urls, rng.randint(4, 12))) for i in range(60)
    }
    outlinks |= {f"copy{i}.test": set(urls[:10]) for i in range(4)}
    outlinks["edge.test"] = set(urls[:7])
    expected = [
        (a, b, len(outlinks[a] & outlinks[b]), similarity)
        for a, b in combinations(
            sorted(host for host in outlinks if len(outlinks[host]) >= 5), 2
        )
        if (
            similarity := len(outlinks[a] & outlinks[b])
            / len(outlinks[a] | outlinks[b])
        )
        >= 0.7
    ]
    pages = create_pages_df(
        spark, {f"http://{host}/": targets for host, targets in outlinks.items()}
    )
    assert ("copy0.test", "edge.test", 7, 0.7) in expected
    assert_rows(mirrors.mirror_hosts(pages), expected)


def test_planted_communities_are_detected_despite_shared_hub(spark):
    cliques = [
        [f"http://r{clique_id}-{site_id}.test/" for site_id in range(6)]
        for clique_id in range(5)
    ]
    links = {
        url: [*clique, "http://portal.test/"] for clique in cliques for url in clique
    }
    links["http://island.test/"] = ["#top"]
    result_df = communities.host_communities(create_pages_df(spark, links))
    rows_by_host = {row[0]: row[1:] for row in collect_rows(result_df)}
    label_sets = [
        {rows_by_host[brute_force.host_of(url)][0] for url in clique}
        for clique in cliques
    ]
    assert [len(labels) for labels in label_sets] == [1] * 5 and len(
        set.union(*label_sets)
    ) == 5
    assert rows_by_host["island.test"] == ("island.test", 1, None)


def test_communities_cover_all_hosts_with_modularity_near_sequential_louvain(
    spark, sample_dir
):
    links = brute_force.read_outlinks(sample_dir)
    community_by_host = {
        row[0]: row[1]
        for row in collect_rows(graph.link_communities(spark, sample_dir))
    }
    assert set(community_by_host) == set(
        map(brute_force.host_of, brute_force.get_nodes(links))
    ) - {None}
    baseline_modularity = brute_force.modularity(
        links, brute_force.sequential_louvain(links)
    )
    assert brute_force.modularity(links, community_by_host) > 0.93 * baseline_modularity


def test_each_isolated_host_pair_forms_a_community(spark):
    links = {f"http://h{i}.test/": [f"http://h{i ^ 1}.test/"] for i in range(2000)}
    result_df = communities.host_communities(create_pages_df(spark, links))
    assert_rows(
        result_df.groupBy("community_size", "internal_share").count(), [(2, 1.0, 2000)]
    )


def test_url_hash_collisions_do_not_merge_nodes(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "url_hash", lambda *cols: F.xxhash64(*cols) % 100)
    links = make_random_links(60, [0, 1])
    result_df = components.connected_components(create_pages_df(spark, links))
    assert_rows(result_df, brute_force.expected_connected_components(links))

    dense_links = make_random_links(60, [30])
    nodes = link_graph.build_link_graph(
        create_pages_df(spark, dense_links)
    ).nodes.collect()
    url_by_id = {node.id: node.url for node in nodes}
    actual_links = {
        node.url: sorted(map(url_by_id.get, node.targets)) for node in nodes
    }
    assert actual_links == {
        url: sorted(targets) for url, targets in dense_links.items()
    }


def test_splitting_hubs_does_not_change_scores(spark, monkeypatch):
    links = {
        url: [*targets, "hub"]
        for url, targets in make_random_links(200, [0, 1, 3]).items()
    }
    pages = create_pages_df(spark, links)
    unsplit_scores = collect_rows(scores.hub_and_authority_scores(pages, iterations=3))
    monkeypatch.setattr(loop, "MIN_EDGES_PER_PARTITION", 10)
    monkeypatch.setattr(loop, "MIN_HUB_EDGES", 10)
    assert_rows(scores.hub_and_authority_scores(pages, iterations=3), unsplit_scores)


def test_multi_pass_topic_ranks_match_single_pass(spark, monkeypatch):
    pages = create_pages_df(spark, make_random_links(30, [0, 1, 3]))
    start_urls = create_df(
        spark, [(f"p{n}", f"topic{n % 3}") for n in range(7)], schemas.START_URLS_SCHEMA
    )
    single_pass_ranks = collect_rows(
        scores.topic_ranks(pages, start_urls, iterations=2)
    )
    monkeypatch.setattr(scores, "TOPICS_PER_PASS", 2)
    assert_rows(scores.topic_ranks(pages, start_urls, iterations=2), single_pass_ranks)
