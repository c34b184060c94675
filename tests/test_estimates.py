"""Tests that compare approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import read_rows
from webindex.queries import reports
from webindex.reports.links import frequent_anchors


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_backlink_estimates_are_within_five_percent(spark, folder):
    links = brute_force.get_cross_host_links(brute_force.read_outlinks(folder))
    page_counts = Counter(dst for _, dst in {(url, dst) for url, _, dst in links})
    host_counts = Counter(dst for _, dst in {(src, dst) for _, src, dst in links})
    rows = collect_rows(reports.approx_host_backlinks(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(page_counts)
    for host, *estimates in rows:
        assert estimates == pytest.approx(
            [page_counts[host], host_counts[host]], rel=0.05
        )


def test_approx_quantiles_are_observed_values_within_error_bound(spark, folder):
    ranks_by_host = defaultdict(list)
    for page in read_rows(folder, "page_store"):
        if page["rank"] is not None:
            for host in {"", brute_force.host_of(page["url"]) or ""}:
                ranks_by_host[host].append(page["rank"])
    rows = collect_rows(reports.approx_rank_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (h, p) for h in sorted(ranks_by_host) for p in (50, 90, 99)
    ]
    for host, percentile, url_count, rank in rows:
        ranks = sorted(ranks_by_host[host])
        tolerance = 0.001 * url_count + 1
        first_pos = bisect_left(ranks, rank) + 1
        last_pos = bisect_right(ranks, rank)
        assert url_count == len(ranks) and first_pos <= last_pos
        assert (
            first_pos - tolerance
            <= url_count * percentile / 100
            <= last_pos + tolerance
        )


def test_frequent_anchors_are_found_in_long_tail_distribution(spark):
    anchor = F.expr(
        "CASE id % 1000 WHEN 0 THEN 'Rare ' WHEN 1 THEN 'more' WHEN 2 THEN 'MORE' END"
    )
    outlinks = F.create_map(F.lit("target"), F.coalesce(anchor, F.col("url"))).alias(
        "outlinks"
    )
    urls_df = spark.range(0, 200_000, 1, 4).selectExpr("id", "string(id) AS url")
    pages = urls_df.select("url", outlinks)
    assert_rows(
        frequent_anchors(pages), [("rare", 200, 200_000), ("more", 400, 200_000)]
    )
