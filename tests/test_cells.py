"""Test cell dump imports against a pure Python reference implementation."""

import math
import re
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.tables import START_TIME, read_rows, write_rows
from webindex import schemas
from webindex.functions.links import links_or_empty
from webindex.functions.text import or_empty
from webindex.operators import cells, skew
from webindex.plans.cells import import_index, validate_dump
from webindex.queries import cells as queries
from webindex.queries.inputs import load, get_table_path
from webindex.sources.snapshots import latest


def read_latest_cells(data_dir: str, table: str) -> dict[str, dict]:
    rows = defaultdict(dict)
    for cell in sorted(read_rows(data_dir, table), key=lambda cell: cell["written_at"]):
        rows[cell["row_key"]][cell["family"], cell["qualifier"]] = cell["value"]
    return rows


def text(row: dict, *column: str) -> str | None:
    return row[column].decode(errors="replace") if column in row else None


def decode_number(row: dict, struct_format: str, *column: str):
    value = row.get(column, b"")
    return (
        struct.unpack(struct_format, value)[0]
        if len(value) == struct.calcsize(struct_format)
        else None
    )


def decode_link_lists(row: dict) -> list[list]:
    return [
        [
            {"url": column[1], "anchor": text(row, *column)}
            for column in sorted(row)
            if column[0] == family
        ]
        for family in ("ol", "il")
    ]


def test_crawl_import(spark, data_dir):
    expected = [
        (
            row_key,
            text(row, "f", "bas"),
            decode_number(row, ">i", "f", "st"),
            *[text(row, "p", qualifier) for qualifier in "tc"],
            *decode_link_lists(row),
        )
        for row_key, row in read_latest_cells(data_dir, "crawl_cells").items()
    ]
    assert_rows(queries.import_crawl_cells(spark, data_dir), expected)


@pytest.mark.parametrize("hot_keys", [1, 20, 1000])
def test_import_is_independent_of_hot_key_selection(
    spark, odd_dir, tmp_path, monkeypatch, hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", 1000)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    edge_case_cells = [
        *[(None, "p", "t", b"no key", START_TIME)] * 50,
        ("unknown cells", "x", "y", b"", START_TIME),
        ("no names", None, None, b"", START_TIME),
        ("no value", "ol", "a", None, START_TIME),
        ("no time", "p", "t", b"title", None),
        *read_rows(odd_dir, "crawl_cells"),
    ]
    dump_df = spark.read.parquet(
        write_rows(tmp_path / "dump.parquet", edge_case_cells, schemas.CELLS_SCHEMA)
    )
    expected = collect_rows(
        cells.cells_to_rows(cells.get_latest_cells(dump_df), cells.CRAWL_LAYOUT)
    )
    assert {None, "", "unknown cells", "no names"} <= {row[0] for row in expected}
    assert_rows(cells.dump_to_rows(dump_df, cells.CRAWL_LAYOUT), expected)


def test_page_import(spark, data_dir):
    expected = [
        (
            url,
            *[text(row, "page", qualifier) for qualifier in "tc"],
            *[
                decode_number(row, ">i", "page", qualifier)
                for qualifier in ("oln", "iln")
            ],
            *decode_link_lists(row),
            decode_number(row, ">d", "page", "rank"),
            text(row, "page", "key"),
        )
        for url, row in read_latest_cells(data_dir, "page_cells").items()
    ]
    assert_rows(queries.import_page_cells(spark, data_dir), expected, tolerance=0)


def test_index_import(spark, data_dir):
    def parse_payload(payload: str) -> tuple:
        match = re.fullmatch(
            r"(?s)([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)##(.*)", payload
        )
        is_valid = bool(match) and math.isfinite(float(match[1]))
        return (True, float(match[1]), match[2]) if is_valid else (False, None, None)

    expected = [
        (keyword, url, *parse_payload(text(row, family, url)))
        for keyword, row in read_latest_cells(data_dir, "index_cells").items()
        for family, url in row
        if family == "page"
    ]
    assert_rows(queries.import_index_cells(spark, data_dir), expected)


def test_malformed_index_cells_are_quarantined_unmodified(spark, odd_dir, tmp_path):
    dump_path = get_table_path(odd_dir, "index_cells")
    quarantine_path = f"{tmp_path}/quarantine"
    update = import_index(spark, dump_path, f"{tmp_path}/index", quarantine_path)
    raw_cells = read_latest_cells(odd_dir, "index_cells")
    report_rows = collect_rows(update.report)
    rejected_rows = [
        (keyword, url, raw_cells[keyword]["page", url])
        for keyword, url, is_valid, *_ in report_rows
        if not is_valid
    ]
    assert rejected_rows
    assert_rows(latest(spark, quarantine_path).read(), rejected_rows)
    assert_rows(
        update.table.read(), [(*row[:2], *row[3:]) for row in report_rows if row[2]]
    )


def test_validation_errors_are_counted_by_type(spark, odd_dir, tmp_path):
    dump_path = get_table_path(odd_dir, "crawl_cells")
    counts_path = f"{tmp_path}/counts"
    errors_df = validate_dump(
        spark, dump_path, f"{tmp_path}/findings", counts_path
    ).read()
    counts_by_type = dict(collect_rows(latest(spark, counts_path).read()))
    assert set(counts_by_type) == {"missing", "bad_width", "empty", "bad_utf8"}
    assert sum(counts_by_type.values()) == errors_df.count()


def test_pages_round_trip_through_cells(spark, odd_dir):
    pages_df = load(spark, odd_dir, "page_store")
    round_trip_df = cells.cells_to_rows(
        cells.rows_to_cells(pages_df, cells.PAGE_LAYOUT), cells.PAGE_LAYOUT
    )
    # The cell format cannot distinguish a null map or anchor from an empty one.
    null_filled_columns = {
        name: F.transform_values(
            links_or_empty(name), lambda _, anchor: or_empty(anchor)
        )
        for name in cells.LINK_FAMILIES
    }
    assert_rows(
        round_trip_df.select(*pages_df.columns),
        collect_rows(pages_df.withColumns(null_filled_columns)),
        tolerance=0,
    )
