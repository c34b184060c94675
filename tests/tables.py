"""Small test tables and helpers. All URLs, texts and corrupt bytes are synthetic."""

import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webindex import schemas
from webindex.queries.inputs import TABLE_SCHEMAS, get_table_path

START_TIME = datetime(2024, 3, 9, tzinfo=UTC)

# Single letters are placeholders for URLs.
SMALL_CRAWL = [
    ("01", "a", 2, "Alpha", "text a", {"b": "bee", "c": ""}, {"c": "home"}),
    ("02", "b", 2, "News", None, {"c": "sea"}, {"a": "bee"}),
    (
        "03",
        "c",
        2,
        "\t News",
        "text c",
        {"a": "home", "x": "away"},
        dict(d="see", b="sea", a=""),
    ),
    ("04", "d", 2, "Delta", "text d", {"c": "see", "e": "eee"}, {"u": "dee"}),
    ("05", "e", 2, None, "text e", None, {"d": "eee"}),
    ("06", "f", 2, "Fox", "text f", {"f": "self", "g": "gee"}, {}),
    ("07", "g", 2, " ", "text g", {}, {"": ""}),
    ("08", "a", 2, "Copy", "dup", {"e": "dup"}, {}),
    ("09", "u", 1, "Later", None, {"d": "dee"}, {}),
    ("10", "v", None, None, None, {}, {}),
    ("11", None, 2, "Lost", None, {}, {}),
]

# U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16 code unit order.
EDGE_CASE_URLS = [
    *(
        f"http://{host}.test/{path}"
        for host in "abcdef"
        for path in ("", "x", "y/", "～", "🙂")
    ),
    *("http://a.test", "HTTPS://A.TEST//", "http://a.test/#top", "http://a.test:80/"),
    *(
        "http://a.test?Q=1/",
        "http://É.test/X",
        "http://é.test/X/",
        "http://b.test/line\nbreak",
    ),
    *(
        "",
        " ",
        "#top",
        "#x://y",
        "mailto:a",
        "file:///",
        "http://c.test/?next=http://d.test/",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\x01",
        "\u00a0",
        "Home",
        "home",
        " Home\n",
        "\u3000Home",
        "a##b",
        "🙂",
        "～",
    ),
    *(
        "red fox",
        "Red, red FOX!",
        "fox_2 ½ ٣",
        "cafe\u0301 café",
        "Жук 東京",
        "blue fox " * 300,
    ),
]
EDGE_CASE_RANKS = [0.0, 5e-324, 1e-9, 0.15, 0.15, 0.4250005, 0.9999995, 1.0, 12345.678]
EDGE_CASE_GRADES = [None, -1, 0, 0, 1, 2, 3, 4]
EDGE_CASE_BYTES = [
    b"",
    b"ok",
    "é🙂".encode(),
    b"\xff",
    b"a\xe2\x82",
    b"\xed\xa0\x80",
    b"\xc0\x80b",
]
EDGE_CASE_INTS = [
    *(struct.pack(">i", n) for n in (2, 2, 2, 2, 0, -1, -(2**31))),
    b"\x02",
    b"",
    bytes(8),
]
EDGE_CASE_DOUBLES = [
    *(struct.pack(">d", rank) for rank in EDGE_CASE_RANKS),
    b"\x3f\xeb",
    bytes(9),
]
EDGE_CASE_PAYLOADS = [
    *(
        b"1##",
        b"0.5##a##b",
        b"1e-3###",
        b"2E+2##\xff",
        b"007##x",
        b"1e-999##x",
        b"1e999##x",
    ),
    *(
        b"",
        b"1.5",
        b"##x",
        b"NaN##x",
        b"-1##x",
        b"1.##x",
        b".5##x",
        b" 1##x",
        b"1\n##x",
        b"1d##x",
    ),
    "٣##x".encode(),
]


def to_arrow(rows, schema: StructType) -> pa.Table:
    """Convert tuple or dict rows to an Arrow table, filling missing fields with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_rows(path: Path | str, rows, schema: StructType) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **rows) -> str:
    """Write all standard tables to a data directory. Tables without given rows are empty."""
    for table, schema in TABLE_SCHEMAS.items():
        write_rows(get_table_path(str(folder), table), rows.get(table, []), schema)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist(
        maps_as_pydicts="strict"
    )


def create_pages_df(spark: SparkSession, outlinks_by_url: dict) -> DataFrame:
    """Create a pages DataFrame from a mapping of each URL to its link targets."""
    rows = [
        {
            "url": url,
            "title": url,
            "out_degree": len(set(targets)),
            "outlinks": dict.fromkeys(targets, ""),
        }
        for url, targets in outlinks_by_url.items()
    ]
    return create_df(spark, rows, schemas.PAGES_SCHEMA)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables of random edge-case values, enforcing only their key constraints."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_links():
        urls = rng.sample(EDGE_CASE_URLS, pick([0, 1, 1, 2, 3, 5, 9]))
        return pick(
            [None, {"": ""}, *[{url: pick(EDGE_CASE_TEXTS) for url in urls}] * 6]
        )

    def random_text_pair():
        return pick(EDGE_CASE_TEXTS), pick(EDGE_CASE_TEXTS)

    def random_timestamp():
        hours = pick([0, 1, 2, 24, 25, 48, 72])
        return START_TIME + timedelta(hours=hours, microseconds=pick([0, 0, 1]))

    def random_status():
        return pick([2, 2, 2, 2, 2, 3, 3, 4, 5, 1, -7, None])

    def random_url():
        return pick([None, *EDGE_CASE_URLS, *EDGE_CASE_URLS[:2] * 10])

    def make_page_row(url):
        degrees = pick([None, 0, 1, 3]), pick([None, 0, 2])
        rank = pick([None, *EDGE_CASE_RANKS])
        keyword = pick(EDGE_CASE_TEXTS)
        return (
            url,
            *random_text_pair(),
            *degrees,
            random_links(),
            random_links(),
            rank,
            keyword,
        )

    def make_fetch_row(fetch_id):
        text_pair = pick([random_text_pair(), ("Home", None), ("Home", "")])
        return (
            fetch_id,
            random_url(),
            random_status(),
            *text_pair,
            random_links(),
            random_links(),
            pick([None, *[random_timestamp()] * 9]),
            random_timestamp(),
        )

    def with_duplicates(rows):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 4)]
        return rng.sample(rows, len(rows))

    def make_cell_dump(values_by_column: dict[str, list], count: int):
        cells = {}
        for column in rng.choices(list(values_by_column), k=count):
            family, qualifier = column.split(":")
            key = (
                pick(EDGE_CASE_URLS),
                family,
                qualifier or pick(EDGE_CASE_URLS[-12:]),
                random_timestamp(),
            )
            cells[key] = (*key[:3], pick(values_by_column[column]), key[3])
        return with_duplicates(list(cells.values()))

    crawl_cell_values = dict.fromkeys(
        ["f:bas", "p:t", "p:c", "ol:", "il:", "mk:st"], EDGE_CASE_BYTES
    )
    page_cell_values = dict.fromkeys(
        ["page:t", "page:c", "page:key", "ol:", "il:", "x:t"], EDGE_CASE_BYTES
    )
    page_cell_values |= {
        "page:oln": EDGE_CASE_INTS,
        "page:iln": EDGE_CASE_INTS,
        "page:rank": EDGE_CASE_DOUBLES,
    }
    posting_keys = sorted(
        {
            (pick(EDGE_CASE_TEXTS[1:] + ["Home"] * 9), pick(EDGE_CASE_URLS))
            for _ in range(90)
        }
    )
    topics = [None, "arts", "Arts", "", "food"]
    return {
        "crawl": [
            (
                f"{pick('aZ～🙂')}{n}",
                random_url(),
                random_status(),
                *random_text_pair(),
                random_links(),
                random_links(),
            )
            for n in range(130)
        ],
        "page_store": [make_page_row(url) for url in rng.sample(EDGE_CASE_URLS, 38)],
        "index_store": [
            (*key, pick(EDGE_CASE_RANKS), pick(EDGE_CASE_TEXTS[1:]))
            for key in posting_keys
        ],
        "crawl_cells": make_cell_dump(
            crawl_cell_values | {"f:st": EDGE_CASE_INTS}, 700
        ),
        "page_cells": make_cell_dump(page_cell_values, 500),
        "index_cells": make_cell_dump(
            {"page:": EDGE_CASE_PAYLOADS, "other:": EDGE_CASE_PAYLOADS}, 400
        ),
        "fetch_log": with_duplicates(
            [make_fetch_row(fetch_id) for fetch_id in range(160)]
        ),
        "search_log": with_duplicates(
            [(n, pick([*EDGE_CASE_TEXTS, "FOX red"]), None) for n in range(80)]
        ),
        "start_urls": [
            (pick([*EDGE_CASE_URLS[:6], "unknown"]), pick(topics)) for _ in range(9)
        ],
        "page_reviews": [
            (
                n,
                pick([*EDGE_CASE_URLS, "unknown"]),
                pick(topics),
                pick([None, True, False, False]),
            )
            for n in range(-5, 70)
        ],
        "judgments": [
            (
                n,
                pick(EDGE_CASE_TEXTS[1:] + ["fox"] * 9),
                pick(EDGE_CASE_URLS),
                pick(EDGE_CASE_GRADES),
            )
            for n in range(150)
        ],
    }
