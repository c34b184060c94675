"""Tests for the command-line interface."""

import json

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.tables import SMALL_CRAWL, read_rows, write_rows
from webindex import cli, schemas
from webindex.queries.catalog import SQL_STATEMENTS
from webindex.sources.snapshots import latest


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> dict:
        assert cli.main(command_line.split(), spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize("command", cli.JOBS | cli.STREAMS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"webindex {command}" in capsys.readouterr().out


def test_build_applies_rank_and_keyword_options(spark, run, tmp_path):
    crawl_path = write_rows(
        tmp_path / "crawl.parquet", SMALL_CRAWL, schemas.CRAWL_SCHEMA
    )
    output = run(
        f"build --crawl {crawl_path} --pages-output {tmp_path}/pages --index-output {tmp_path}/index"
        " --teleport --iterations 1 --damping 0.5 --keyword-rule anchor"
    )
    assert_rows(
        spark.read.parquet(output["published"]).select("keyword", "rank"),
        [
            ("Alpha,home", 0.75),
            ("News,bee", 0.75),
            ("News,sea", 1.5),
            ("Delta,dee", 0.5),
        ],
    )


def test_single_stage_prints_run_metrics(run, tmp_path):
    crawl_path = write_rows(
        tmp_path / "crawl.parquet", SMALL_CRAWL, schemas.CRAWL_SCHEMA
    )
    output = run(f"stages --crawl {crawl_path} --folder {tmp_path}/build --only clean")
    expected_metrics = {
        "stage": "clean",
        "attempt": 1,
        "rows_read": 11,
        "rows_written": 7,
    }
    assert output["stages"] == [expected_metrics]


def test_named_query_publishes_result(spark, run, odd_dir, tmp_path):
    output = run(f"query --name host_summary --data {odd_dir} --output {tmp_path}")
    summary_df = spark.read.parquet(output["published"])
    assert_matches_sql(summary_df, SQL_STATEMENTS["host_summary"], odd_dir)


def test_merge_index_publishes_report(spark, run, odd_dir, tmp_path):
    run(
        f"merge-index --pages {odd_dir}/page_store.parquet --postings {odd_dir}/index_store.parquet"
        f" --output {tmp_path}/index --report {tmp_path}/report"
    )
    report_df = latest(spark, f"{tmp_path}/report").read()
    assert_matches_sql(report_df, SQL_STATEMENTS["merge_index"], odd_dir)


def test_stream_processes_backlog_and_publishes_result(spark, run, odd_dir, tmp_path):
    write_rows(
        tmp_path / "log/0.parquet",
        read_rows(odd_dir, "fetch_log"),
        schemas.FETCH_LOG_SCHEMA,
    )
    for log_option in (f"--log {tmp_path}/log", ""):
        output = run(
            f"follow-counts {log_option} --folder {tmp_path}/job --output {tmp_path}/counts"
        )
        counts_df = spark.read.parquet(output["published"])
        assert_matches_sql(counts_df, SQL_STATEMENTS["stream_fetch_counts"], odd_dir)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("clean --crawl {new}/none --output {new}/pages", "no finished table"),
        (
            "clean --crawl {data}/index_store.parquet --output {new}/pages",
            "row_key is missing",
        ),
        ("rank --pages {data}/page_store.parquet", "holds other data"),
        ("rank --pages {new}/pages --iterations 0", "need iterations >= 1"),
        (
            "build --crawl {data}/crawl.parquet --pages-output {new} --index-output {new}",
            "its own",
        ),
    ],
)
def test_invalid_arguments_report_error_and_write_nothing(
    spark, capsys, odd_dir, tmp_path, line, message
):
    assert cli.main(line.format(data=odd_dir, new=tmp_path).split(), spark) == 1
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
