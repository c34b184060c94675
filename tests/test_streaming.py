"""Tests for streaming jobs with late data, duplicates, crashes and restarts."""

import random
from datetime import timedelta
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import START_TIME, create_df, read_rows, write_rows, write_tables
from webindex import schemas
from webindex.errors import LocationError, SchemaError
from webindex.queries import streams
from webindex.queries.inputs import get_table_path
from webindex.session import session_settings
from webindex.sources import snapshots
from webindex.sources.tables import read_table
from webindex.streaming.links import DiscoveryStream, LinkStream
from webindex.streaming.monitoring import CellStream, FetchCountStream, HistoryStream
from webindex.streaming.pages import IndexStream, PageStream, RankStream
from webindex.streaming.upserts import UpsertTable


def make_fetch_row(fetch_id, url, hour, title="", outlinks=None):
    fetched_at = None if hour is None else START_TIME + timedelta(hours=hour)
    return fetch_id, url, 2, title, None, outlinks, None, fetched_at, START_TIME


def deliver(source_dir, rows, schema=schemas.FETCH_LOG_SCHEMA):
    write_rows(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", rows, schema)
    return str(source_dir)


def inject_failure_after_batch(job, batch):
    """Make the job fail after applying the given batch, but before Spark commits it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == batch:
            raise RuntimeError("crash")

    job.apply = apply_and_crash
    return job


@pytest.mark.parametrize(
    ("kind", "stored", "statement"),
    [
        (PageStream, ["page_store"], streams.STREAM_CLEAN_PAGES_SQL),
        (IndexStream, ["page_store", "index_store"], streams.STREAM_INDEX_UPDATES_SQL),
        (LinkStream, [], streams.STREAM_LINK_TABLE_SQL),
        (DiscoveryStream, ["page_store"], streams.STREAM_LINK_DISCOVERY_SQL),
        (FetchCountStream, [], streams.STREAM_FETCH_COUNTS_SQL),
        (HistoryStream, [], streams.STREAM_CONTENT_CHANGES_SQL),
        (CellStream, [], streams.STREAM_CRAWL_CELLS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_out_of_order_data_and_restart(
    spark, odd_dir, tmp_path, kind, stored, statement
):
    def create_job():
        return kind(
            spark,
            f"{tmp_path}/job",
            *[get_table_path(odd_dir, table) for table in stored],
        )

    rows = read_rows(odd_dir, "crawl_cells" if kind is CellStream else "fetch_log")
    random.Random(2).shuffle(rows)
    for batch in (rows[0::2], rows[1::2], rows[0::3]):
        source_dir = deliver(tmp_path / "inbox", batch, kind.schema)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        with pytest.raises(StreamingQueryException, match="crash"):
            inject_failure_after_batch(create_job(), batch=1).catch_up(
                source_dir, files_per_batch=1
            )
        create_job().catch_up(source_dir, files_per_batch=1)
    assert_matches_sql(
        create_job().result().drop("outlinks", "inlinks"), statement, odd_dir
    )


def test_late_fetch_adds_links_without_overwriting_newer_values(spark, tmp_path):
    page_rows = [
        ("a", "Stored", "", 2, 0, {"old": "kept", "x": "stored"}, None, 0.5, "key")
    ]
    pages_path = write_rows(tmp_path / "pages.parquet", page_rows, schemas.PAGES_SCHEMA)
    job = PageStream(spark, f"{tmp_path}/job", pages_path)
    newer = make_fetch_row(1, "a", 9, "Newer", {"x": "newer", "y": None, "old": None})
    older = make_fetch_row(2, "a", 1, "Older", {"x": "older", "y": "older", "z": None})
    for batch in (
        [newer, make_fetch_row(3, "", 1)],
        [older, make_fetch_row(4, "a", None), make_fetch_row(3, "", 1)],
    ):
        job.catch_up(deliver(tmp_path / "inbox", batch))
    expected_links = {"old": "kept", "x": "newer", "y": "older", "z": None}
    expected_page = "a", "Newer", "", 3, 0, expected_links, {}, 0.5, "key", 1
    assert_rows(job.result().drop("fetched_at"), [expected_page])
    assert_rows(job.quarantine.read().select("fetch_id"), [(3,), (4,)])


def test_streamed_ranks_are_within_one_percent(spark, data_dir):
    links = brute_force.read_outlinks(data_dir)
    log_rows = read_rows(data_dir, "fetch_log")
    valid_rows = [
        row
        for row in log_rows
        if row["status"] == 2 and row["base_url"] and row["fetched_at"]
    ]
    for row in sorted(valid_rows, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        links[row["base_url"]] = list(row["outlinks"] or {})
    ranks_df = streams.stream_rank_refresh(spark, data_dir)
    assert_rows(ranks_df, brute_force.solve_exact_ranks(links).items(), tolerance=0.01)


def test_rank_stream_publishes_once_per_batch_and_drops_unlinked_targets(
    spark, tmp_path
):
    page_rows = [{"url": "a", "outlinks": {"stored": ""}}]
    pages_path = write_rows(tmp_path / "pages.parquet", page_rows, schemas.PAGES_SCHEMA)
    source_dir = deliver(
        tmp_path / "inbox", [make_fetch_row(1, "b", 1, outlinks={"a": ""})]
    )
    with pytest.raises(StreamingQueryException, match="crash"):
        inject_failure_after_batch(
            RankStream(spark, f"{tmp_path}/job", pages_path), batch=0
        ).catch_up(source_dir)
    job = RankStream(spark, f"{tmp_path}/job", pages_path)
    assert_rows(
        job.result(), [("b", 0.15), ("a", 0.2775), ("stored", 0.385875)], tolerance=0.01
    )
    job.catch_up(deliver(tmp_path / "inbox", [make_fetch_row(2, "a", 1)]))
    assert_rows(job.result(), [("b", 0.15), ("a", 0.2775)], tolerance=0.01)
    assert [
        snapshot.facts["batch"] for snapshot in snapshots.history(spark, job.ranks)
    ] == [1, 0]


def test_rank_stream_writes_only_batch_pages_and_expires_old_snapshots(spark, tmp_path):
    page_rows = [{"url": f"p{i}", "outlinks": {"hub": ""}} for i in range(100)]
    job = RankStream(
        spark,
        f"{tmp_path}/job",
        write_rows(tmp_path / "pages", page_rows, schemas.PAGES_SCHEMA),
    )
    for i in range(3):
        source_dir = deliver(
            tmp_path / "inbox", [make_fetch_row(i, f"p{i}", 1, outlinks={"new": ""})]
        )
    job.catch_up(source_dir, files_per_batch=1)
    assert_rows(
        snapshots.latest(spark, job.nodes.path).read().select("url"),
        [("p2",), ("new",)],
    )
    assert [
        snapshot.facts["batch"] for snapshot in snapshots.history(spark, job.ranks)
    ] == [2, 1]


def test_each_batch_reads_latest_page_snapshot(spark, tmp_path):
    def publish_pages(**ranks):
        rows = [{"url": url, "rank": rank} for url, rank in ranks.items()]
        return snapshots.publish(
            create_df(spark, rows, schemas.PAGES_SCHEMA), f"{tmp_path}/pages"
        )

    def process_batch(hour, links):
        rows = [
            make_fetch_row(10 * hour + i, url, hour, "T", links)
            for i, url in enumerate("abx"[:hour])
        ]
        source_dir = deliver(
            tmp_path / "inbox", [(*row[:6], {"s": ""}, *row[7:]) for row in rows]
        )
        index_job.catch_up(source_dir)
        discovery_job.catch_up(source_dir)

    old_snapshot = publish_pages(a=1.0, b=None)
    index_path = write_rows(tmp_path / "index.parquet", [], schemas.INDEX_SCHEMA)
    index_job = IndexStream(spark, f"{tmp_path}/index", f"{tmp_path}/pages", index_path)
    discovery_job = DiscoveryStream(
        spark, f"{tmp_path}/discoveries", f"{tmp_path}/pages"
    )
    process_batch(1, {"x": ""})
    publish_pages(a=9.0, b=5.0, x=None, y=None)
    old_snapshot.withdraw()
    process_batch(3, {"y": "", "z": ""})
    assert_rows(index_job.result().select("url", "rank"), [("a", 9.0), ("b", 5.0)])
    fetch_status_df = discovery_job.result().selectExpr("url", "fetched_at IS NOT NULL")
    assert_rows(fetch_status_df, [("x", True), ("z", False)])


def test_new_fetch_rewrites_at_most_two_history_versions(spark, tmp_path):
    job = HistoryStream(spark, f"{tmp_path}/job")
    history = [
        make_fetch_row(hour, "a", hour, f"title {hour // 2}") for hour in range(200)
    ]
    for batch in (history, [make_fetch_row(200, "a", 200, "new")]):
        job.catch_up(deliver(tmp_path / "inbox", batch))
    written_df = snapshots.latest(spark, job.history.path).read()
    assert_rows(
        written_df["version", "title", "fetches"],
        [(100, "title 99", 2), (101, "new", 1)],
    )


def test_history_stream_handles_late_fetches_and_timestamp_ties(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_fetch_row(
            fetch_id, rng.choice("abcd"), rng.randrange(30), rng.choice("xxy")
        )
        for fetch_id in range(150)
    ]
    rows_by_arrival = sorted(
        rows + rows[:20], key=lambda row: row[7] + timedelta(hours=rng.expovariate(0.3))
    )
    for batch in batched(rows_by_arrival, 19):
        source_dir = deliver(tmp_path / "inbox", batch)
    job = HistoryStream(spark, f"{tmp_path}/job")
    job.catch_up(source_dir, files_per_batch=1)
    tables_dir = write_tables(tmp_path / "tables", fetch_log=rows)
    assert_matches_sql(job.result(), streams.STREAM_CONTENT_CHANGES_SQL, tables_dir)


def test_rejects_log_with_missing_column(spark, tmp_path):
    source_dir = deliver(tmp_path / "inbox", [(1, "a")], schemas.FETCH_LOG_SCHEMA[:-1])
    with pytest.raises(SchemaError, match="logged_at is missing"):
        LinkStream(spark, f"{tmp_path}/job").catch_up(source_dir)


def test_compaction_counts_each_batch_exactly_once(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    table.start_with(spark.range(1000, 1001))
    for batch_id in [*range(8), 7, *range(8, 17)]:
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(1000 + sum(range(17)),)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 4
    assert len(list(tmp_path.iterdir())) == 4 + 7
    with pytest.raises(LocationError, match="working table of a stream"):
        read_table(spark, str(tmp_path), schemas.build_schema(id=schemas.LONG))
