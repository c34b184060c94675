"""Tests for job output, idempotency, resumption and failure handling."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.tables import SMALL_CRAWL, read_rows, write_rows
from webindex import schemas
from webindex.errors import ResumeError
from webindex.operators import index
from webindex.operators.rank import PageRankConfig
from webindex.plans import build, cells, exports, stages, upkeep
from webindex.plans.resumable_rank import rank_with_resume
from webindex.queries.inputs import get_table_path
from webindex.session import session_settings
from webindex.sources import snapshots
from webindex.sources.tables import scan_crawl, scan_index, scan_pages

SHORT_RANK_RULE = PageRankConfig(iterations=3)


@pytest.fixture
def small_crawl(tmp_path):
    return write_rows(tmp_path / "crawl.parquet", SMALL_CRAWL, schemas.CRAWL_SCHEMA)


@pytest.fixture
def crawl(odd_dir):
    return get_table_path(odd_dir, "crawl")


@pytest.fixture
def pages(spark, odd_dir, tmp_path):
    """Return the path to a temporary page table that a test may update in place."""
    snapshots.publish(
        scan_pages(spark, get_table_path(odd_dir, "page_store")), f"{tmp_path}/pages"
    )
    return f"{tmp_path}/pages"


@pytest.fixture
def postings(spark, odd_dir, tmp_path):
    """Return the path to a temporary index that a test may update in place."""
    snapshots.publish(
        scan_index(spark, get_table_path(odd_dir, "index_store")), f"{tmp_path}/index"
    )
    return f"{tmp_path}/index"


def failing_sort(postings):
    return postings.coalesce(1).withColumn(
        "content", F.raise_error("broken").cast("string")
    )


def test_merge_crawl_is_idempotent(spark, crawl, pages):
    first_run_rows = collect_rows(build.merge_crawl(spark, crawl, pages).table.read())
    build.merge_crawl(spark, crawl, pages)
    assert_rows(scan_pages(spark, pages), first_run_rows)


def test_merge_index_is_idempotent(spark, pages, postings):
    update = build.merge_index(spark, pages, postings)
    build.merge_index(spark, pages, postings)
    assert_rows(scan_index(spark, postings), collect_rows(update.report.drop("action")))


def test_rank_and_keyword_updates_preserve_other_columns(spark, pages):
    before_df = scan_pages(spark, pages).drop("rank", "keyword")
    build.rank_pages(spark, pages, rule=SHORT_RANK_RULE)
    build.renew_keywords(spark, pages)
    after_df = scan_pages(spark, pages).drop("rank", "keyword")
    assert_rows(after_df.join(before_df, "url", "left_semi"), collect_rows(before_df))
    assert {
        row[1:] for row in collect_rows(after_df.join(before_df, "url", "left_anti"))
    } == {(None,) * 6}


def test_refresh_all_matches_running_jobs_sequentially(
    spark, crawl, pages, postings, tmp_path
):
    output_paths = f"{tmp_path}/fresh-pages", f"{tmp_path}/fresh-index"
    build.refresh_all(spark, crawl, pages, postings, *output_paths, SHORT_RANK_RULE)
    build.merge_crawl(spark, crawl, pages)
    build.rank_pages(spark, pages, rule=SHORT_RANK_RULE)
    build.renew_keywords(spark, pages)
    build.merge_index(spark, pages, postings)
    assert_rows(
        scan_pages(spark, output_paths[0]), collect_rows(scan_pages(spark, pages))
    )
    assert_rows(
        scan_index(spark, output_paths[1]), collect_rows(scan_index(spark, postings))
    )


def test_prune_index_keeps_only_current_postings(spark, pages, postings):
    build.merge_index(spark, pages, postings)
    upkeep.prune_index(spark, postings, pages)
    second_run = upkeep.prune_index(spark, postings, pages)
    assert_rows(
        second_run.table.read(),
        collect_rows(index.build_index(scan_pages(spark, pages))),
    )
    assert_rows(second_run.report.select("verdict").distinct(), [("current",)])


def test_purge_removes_only_gone_urls(spark, odd_dir, crawl, pages, postings):
    def get_urls_with_status(status):
        return {
            row["base_url"]
            for row in read_rows(odd_dir, "crawl")
            if row["status"] == status
        }

    def drop_gone_links(links):
        return links and {
            url: anchor for url, anchor in links.items() if url not in gone_urls
        }

    gone_urls = get_urls_with_status(3) - get_urls_with_status(2) - {None, ""}
    expected_pages = [
        (
            page["url"],
            drop_gone_links(page["outlinks"]),
            drop_gone_links(page["inlinks"]),
        )
        for page in read_rows(odd_dir, "page_store")
        if page["url"] not in gone_urls
    ]
    expected_index = [
        row
        for row in collect_rows(scan_index(spark, postings))
        if row[1] not in gone_urls
    ]
    first_run_df = upkeep.purge_gone(spark, crawl, pages, postings).table.read()
    second_run_df = upkeep.purge_gone(spark, crawl, pages, postings).table.read()
    assert gone_urls
    assert_rows(first_run_df.select("url", "outlinks", "inlinks"), expected_pages)
    assert_rows(second_run_df, collect_rows(first_run_df))
    assert_rows(scan_index(spark, postings), expected_index)


@pytest.mark.parametrize("job", [upkeep.purge_gone, build.refresh_all, build.build_all])
def test_index_write_failure_leaves_both_tables_unchanged(
    spark, monkeypatch, crawl, pages, postings, job
):
    original_paths = [
        snapshots.latest(spark, table).path for table in (pages, postings)
    ]
    for module in (index, upkeep):
        monkeypatch.setattr(module, "sort_index", failing_sort)
    with pytest.raises(Exception, match="broken"):
        job(spark, crawl, pages, postings)
    assert [
        snapshots.latest(spark, table).path for table in (pages, postings)
    ] == original_paths


def test_rejected_crawl_rows_are_quarantined_unchanged_and_counted(
    spark, small_crawl, tmp_path
):
    counts_path = f"{tmp_path}/counts"
    update = upkeep.validate_crawl(
        spark, small_crawl, f"{tmp_path}/quarantine", counts_path
    )
    assert_rows(scan_crawl(spark, update.table.path), SMALL_CRAWL[7:])
    assert_rows(
        snapshots.latest(spark, counts_path).read(),
        [
            ("kept", 7),
            ("duplicate", 1),
            ("not_fetched", 1),
            ("no_status", 1),
            ("no_url", 1),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table", "keys"),
    [
        (build.index_pages, "page_store", ["keyword", "url"]),
        (exports.export_sorted_index, "index_store", ["keyword", "url"]),
        (exports.export_term_index, "page_store", ["term", "url"]),
        (exports.export_completions, "index_store", ["prefix", "position"]),
        (cells.export_pages, "page_store", ["row_key", "family", "qualifier"]),
        (cells.export_index, "index_store", ["row_key", "qualifier"]),
        (cells.clean_dump, "crawl_cells", ["row_key", "family", "qualifier"]),
    ],
)
def test_output_files_are_sorted_with_disjoint_key_ranges(
    spark, odd_dir, tmp_path, job, table, keys
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        snapshot = job(spark, get_table_path(odd_dir, table), str(tmp_path))
    files = sorted(Path(snapshot.path).glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [[row[key] for key in keys] for row in rows]
    assert len(files) > 1
    assert all(prev_key < next_key for prev_key, next_key in pairwise(sort_keys))


def test_edge_table_is_partitioned_by_direction(spark, pages, tmp_path):
    edges = exports.export_edges(spark, pages, f"{tmp_path}/edges")
    incoming_df = edges.read().filter("direction = 'in'").drop("direction")
    assert_rows(
        spark.read.parquet(f"{edges.path}/direction=in"), collect_rows(incoming_df)
    )


def test_restart_reruns_only_failed_stage(spark, monkeypatch, small_crawl, tmp_path):
    work_dir = f"{tmp_path}/staged"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken"):
        patch.setattr(stages, "sort_index", failing_sort)
        stages.run_stages(spark, small_crawl, work_dir, rule=SHORT_RANK_RULE)
    snapshots.SnapshotTransaction().write(spark.range(3), f"{work_dir}/index")
    committed_pages_path = snapshots.latest(spark, f"{work_dir}/pages").path

    expected = [
        ("clean", 1, 11, 7),
        ("rank", 1, 7, 7),
        ("keyword", 1, 8, 5),
        ("index", 2, 8, 3),
    ]
    for _ in range(2):
        assert_rows(
            stages.run_stages(spark, small_crawl, work_dir, rule=SHORT_RANK_RULE),
            expected,
        )
    assert snapshots.latest(spark, f"{work_dir}/pages").path == committed_pages_path

    baseline = build.build_all(
        spark, small_crawl, f"{tmp_path}/pages", f"{tmp_path}/index", SHORT_RANK_RULE
    )
    assert_rows(scan_index(spark, f"{work_dir}/index"), collect_rows(baseline.read()))
    assert_rows(
        scan_pages(spark, committed_pages_path),
        collect_rows(scan_pages(spark, f"{tmp_path}/pages")),
    )


def test_run_stages_rejects_missing_upstream_stage_or_different_crawl(
    spark, small_crawl, crawl, tmp_path
):
    work_dir = f"{tmp_path}/staged"
    assert_rows(
        stages.run_stages(spark, small_crawl, work_dir, only="clean"),
        [("clean", 1, 11, 7)],
    )
    with pytest.raises(ResumeError, match="needs stage rank"):
        stages.run_stages(spark, small_crawl, work_dir, only="keyword")
    with pytest.raises(ResumeError, match="another crawl"):
        stages.run_stages(spark, crawl, work_dir)


def test_restart_raises_if_crawl_or_applied_config_changed(
    spark, small_crawl, tmp_path
):
    restart = partial(stages.run_stages, spark, small_crawl, f"{tmp_path}/staged")
    restart(stop_after="keyword", rule=SHORT_RANK_RULE)
    with pytest.raises(ResumeError, match="another rank rule"):
        restart(rule=PageRankConfig(iterations=3, teleport=True))
    with pytest.raises(ResumeError, match="another keyword rule"):
        restart(rule=SHORT_RANK_RULE, keyword_rule="anchor")
    write_rows(small_crawl, SMALL_CRAWL[:2], schemas.CRAWL_SCHEMA)
    with pytest.raises(ResumeError, match="another crawl"):
        restart(rule=SHORT_RANK_RULE)


def test_ranking_does_not_resume_if_unversioned_input_changed(spark, tmp_path):
    pages_path = write_rows(
        tmp_path / "pages.parquet", [{"url": "a"}], schemas.PAGES_SCHEMA
    )
    rank_with_resume(
        spark, pages_path, f"{tmp_path}/ranks", SHORT_RANK_RULE, stop_after=1
    )
    write_rows(pages_path, [{"url": "a"}, {"url": "b"}], schemas.PAGES_SCHEMA)
    with pytest.raises(ResumeError):
        rank_with_resume(spark, pages_path, f"{tmp_path}/ranks", SHORT_RANK_RULE)


def test_ranking_resumes_from_last_committed_iteration(
    spark, monkeypatch, pages, tmp_path
):
    ranks_path = f"{tmp_path}/ranks"
    saved_iterations = []
    original_publish = snapshots.publish
    baseline_df = build.rank_pages(
        spark, pages, f"{tmp_path}/unbroken", SHORT_RANK_RULE
    ).read()

    def spy_publish(df, table, metadata):
        saved_iterations.append(metadata["iterations"])
        return original_publish(df, table, metadata)

    monkeypatch.setattr(snapshots, "publish", spy_publish)
    partial_snapshot = rank_with_resume(
        spark, pages, ranks_path, SHORT_RANK_RULE, stop_after=2
    )
    snapshots.SnapshotTransaction().write(
        partial_snapshot.read().withColumn("rank", F.lit(99.0)), ranks_path
    )
    final_snapshot = rank_with_resume(spark, pages, ranks_path, SHORT_RANK_RULE)
    assert (
        rank_with_resume(spark, pages, ranks_path, SHORT_RANK_RULE).path
        == final_snapshot.path
    )
    assert saved_iterations == [1, 2, 3]
    assert_rows(final_snapshot.read(), collect_rows(baseline_df.select("url", "rank")))
    with pytest.raises(ResumeError):
        rank_with_resume(spark, pages, ranks_path, PageRankConfig(damping=0.5))


def test_inlink_reconciliation_handles_null_empty_and_duplicate_urls(spark, tmp_path):
    rows = [
        (
            "a",
            "A",
            {"b": "x", "": None, "a": "self"},
            {"a": "self", "b": "y", "far": "z"},
        ),
        ("a", "A", {"b": "other", "": "again"}, None),
        ("b", None, {}, {"a": "x", "": None}),
        ("", "", None, {}),
        (None, "Lost", {"b": "n"}, {"a": "m"}),
    ]
    rows = [dict(zip(["url", "title", "outlinks", "inlinks"], row)) for row in rows]
    pages_path = write_rows(tmp_path / "pages.parquet", rows, schemas.PAGES_SCHEMA)
    expected = [
        *[("a", "a", "confirmed", "self", "self")] * 2,
        *[("b", "a", "confirmed", "x", "x"), ("b", "a", "anchor_differs", "other", "x")]
        * 2,
        *[(None, "a", "contradicted", None, "m")] * 2,
        ("a", "b", "unverifiable", None, "y"),
        ("a", "far", "unverifiable", None, "z"),
        ("b", "", "contradicted", None, ""),
        ("b", None, "not_supplied", "n", None),
        ("", "a", "not_supplied", "", None),
        ("", "a", "not_supplied", "again", None),
    ]
    assert_rows(
        upkeep.derive_inlinks(spark, pages_path, f"{tmp_path}/inlinks").report, expected
    )
