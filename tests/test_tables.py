"""Tests for schema validation on read, atomic publishing and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.tables import SMALL_CRAWL, create_df, write_rows
from webindex import schemas
from webindex.errors import LocationError, SchemaError
from webindex.sources import snapshots
from webindex.sources.files import Location
from webindex.sources.scratch import materialize, scratch_scope, get_scratch_root
from webindex.sources.tables import read_table, scan_crawl, scan_pages

ID_SCHEMA = schemas.build_schema(id=schemas.LONG)


def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    crawl_df = create_df(spark, SMALL_CRAWL, schemas.CRAWL_SCHEMA)
    invalid_df = crawl_df.drop("title").withColumn(
        "status", F.col("status").cast("string")
    )
    invalid_df.write.parquet(f"{tmp_path}/crawl")
    with pytest.raises(
        SchemaError, match="status is string, not int; column title is missing"
    ):
        scan_crawl(spark, f"{tmp_path}/crawl")


def test_missing_rank_and_keyword_columns_read_as_null(spark, tmp_path):
    path = write_rows(
        tmp_path / "pages.parquet", [("a", "Alpha")], schemas.PAGES_SCHEMA[:-2]
    )
    assert_rows(
        scan_pages(spark, path).select("url", "rank", "keyword"), [("a", None, None)]
    )


def test_can_publish_to_table_being_read(spark, tmp_path):
    table_path = str(tmp_path)
    first_snapshot = snapshots.publish(spark.range(2), table_path, {"note": "first"})
    snapshots.publish(
        read_table(spark, table_path, ID_SCHEMA).selectExpr("id + 5 AS id"), table_path
    )
    assert_rows(read_table(spark, table_path, ID_SCHEMA), [(5,), (6,)])
    assert_rows(read_table(spark, first_snapshot.path, ID_SCHEMA), [(0,), (1,)])
    assert [snapshot.facts for snapshot in snapshots.history(spark, table_path)] == [
        {},
        {"note": "first"},
    ]


def test_failed_write_leaves_only_previous_snapshot(spark, tmp_path):
    previous_snapshot = snapshots.publish(spark.range(1), str(tmp_path))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken'), id) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        snapshots.publish(failing_df.coalesce(1), str(tmp_path))
    assert list(tmp_path.iterdir()) == [Path(previous_snapshot.path)]
    assert_rows(read_table(spark, str(tmp_path), ID_SCHEMA), [(0,)])


def test_uncommitted_snapshots_are_not_read(spark, tmp_path):
    table_path = str(tmp_path)
    snapshots.SnapshotTransaction().write(spark.range(7), table_path)
    with pytest.raises(LocationError, match="no finished table"):
        read_table(spark, table_path, ID_SCHEMA)
    snapshots.publish(spark.range(1), table_path)
    snapshots.SnapshotTransaction().write(spark.range(7), table_path)
    assert_rows(read_table(spark, table_path, ID_SCHEMA), [(0,)])


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path, monkeypatch):
    original_write_text = Location.write_text

    def fail_on_second_table(location, text):
        if "/second/" in location.path:
            raise OSError("disk full")
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", fail_on_second_table)
    with pytest.raises(OSError), snapshots.publishing() as transaction:
        transaction.write(spark.range(1), f"{tmp_path}/first")
        transaction.write(spark.range(1), f"{tmp_path}/second")
    assert not list(tmp_path.glob("*/*"))


def test_publish_rejects_path_with_non_snapshot_data(spark, tmp_path):
    write_rows(tmp_path / "part.parquet", [(1,)], ID_SCHEMA)
    with pytest.raises(LocationError, match="holds other data"):
        snapshots.publish(spark.range(1), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path), ID_SCHEMA), [(1,)])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_file = Location(spark, materialize(spark.range(1)).inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 1


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    assert get_scratch_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(LocationError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session(None))
