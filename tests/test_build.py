"""Test the clean, rank, keyword and index jobs on a crawl small enough to verify by hand."""

import random

import pytest

from tests.compare import assert_rows, collect_rows
from tests.tables import SMALL_CRAWL, create_df, generate_edge_case_tables, write_rows
from webindex import schemas
from webindex.functions.codecs import posting_payload
from webindex.operators import clean, index, keywords
from webindex.operators.rank import TELEPORT_CONFIG, PageRankConfig, pagerank
from webindex.plans.exports import export_grouped_index


@pytest.fixture(scope="module")
def pages(spark):
    return clean.clean_crawl(create_df(spark, SMALL_CRAWL, schemas.CRAWL_SCHEMA))


@pytest.fixture(scope="module")
def described(pages):
    return keywords.extract_keywords(pagerank(pages))


def collect_by_url(pages, column):
    return [value for _, value in sorted(collect_rows(pages.select("url", column)))]


def test_clean_crawl_keeps_first_fetched_row_per_url(pages):
    assert_rows(
        pages.drop("outlinks", "inlinks"),
        [
            ("a", "Alpha", "text a", 2, 1),
            ("b", "News", "", 1, 1),
            ("c", "\t News", "text c", 2, 3),
            ("d", "Delta", "text d", 2, 1),
            ("e", "", "text e", 0, 1),
            ("f", "Fox", "text f", 2, 0),
            ("g", " ", "text g", 0, 1),
        ],
    )


def test_classify_crawl_rows_reports_rejection_reasons(spark):
    classified_df = clean.classify_crawl_rows(
        create_df(spark, SMALL_CRAWL, schemas.CRAWL_SCHEMA)
    )
    assert_rows(
        classified_df.filter("verdict != 'kept'").select(
            "row_key", "verdict", "kept_row_key"
        ),
        [
            ("08", "duplicate", "01"),
            ("09", "not_fetched", None),
            ("10", "no_status", None),
            ("11", "no_url", None),
        ],
    )


@pytest.mark.parametrize(
    ("rule", "a", "b", "c", "d", "e", "f"),
    [
        (PageRankConfig(iterations=1), 0.425, 0.425, 1.7, None, 0.425, 0.425),
        (
            PageRankConfig(iterations=2),
            0.7225,
            0.180625,
            0.966875,
            None,
            0.425,
            0.180625,
        ),
        (
            PageRankConfig(),
            0.283476760,
            0.124560324,
            0.659553229,
            None,
            0.425,
            0.000452377,
        ),
        (
            TELEPORT_CONFIG,
            0.452157414,
            0.343310849,
            0.702306915,
            0.15,
            0.21375,
            0.261011671,
        ),
        (
            PageRankConfig(iterations=1, damping=0.5, initial=4.0),
            1.0,
            1.0,
            4.0,
            None,
            1.0,
            1.0,
        ),
    ],
)
def test_pagerank_matches_expected_ranks(pages, rule, a, b, c, d, e, f):
    g, uncrawled = f, a
    expected = [a, b, c, d, e, f, g, uncrawled]
    assert collect_by_url(pagerank(pages, rule), "rank") == pytest.approx(
        expected, abs=1e-9
    )


def test_uncrawled_link_target_has_only_url_and_rank(described):
    row = described.filter("url = 'x'").first().asDict()
    assert {name for name, value in row.items() if value is not None} == {"url", "rank"}


def test_resumed_pagerank_matches_single_run(pages, described):
    resumed_df = pagerank(
        pagerank(pages, PageRankConfig(iterations=4)), PageRankConfig(iterations=5)
    )
    assert collect_by_url(resumed_df, "rank") == pytest.approx(
        collect_by_url(described, "rank")
    )


@pytest.mark.parametrize(
    "wrong", [{"iterations": 0}, {"damping": 1.5}, {"initial": -1.0}]
)
def test_pagerank_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        PageRankConfig(**wrong)


def test_extracts_link_and_anchor_keywords(pages, described):
    link_keywords = ["Alphac", "Newsa", "\t Newsa", "Deltau", None, None, " ", None]
    anchor_keywords = [
        "Alpha,home",
        "News,bee",
        "\t News,sea",
        "Delta,dee",
        None,
        None,
        " ",
    ]
    assert collect_by_url(described, "keyword") == link_keywords
    assert (
        collect_by_url(keywords.extract_anchor_keywords(pages), "keyword")
        == anchor_keywords
    )


def test_build_index(described):
    assert_rows(
        index.build_index(described).select(
            "keyword", "url", posting_payload("rank", "content")
        ),
        [
            ("Alphac", "a", "0.283477##text a"),
            ("Newsa", "b", "0.124560##"),
            ("Newsa", "c", "0.659553##text c"),
        ],
    )


def test_recrawl_upsert_accumulates_links_and_postings(spark, described):
    recrawl_df = create_df(
        spark,
        [("01", "a", 2, "New", None, {"c": "cee", "b": None})],
        schemas.CRAWL_SCHEMA,
    )
    merged_df = clean.upsert_pages(described, clean.clean_crawl(recrawl_df))
    assert_rows(
        merged_df.filter("url = 'a'"),
        [
            (
                "a",
                "New",
                "",
                2,
                0,
                {"b": "bee", "c": "cee"},
                {"c": "home"},
                0.28347676,
                "Alphac",
            )
        ],
        tolerance=1e-8,
    )
    rebuilt_index_df = index.build_index(keywords.extract_keywords(merged_df))
    postings_df = index.upsert_index(
        index.build_index(described), rebuilt_index_df
    ).filter("url = 'a'")
    assert_rows(
        postings_df.select("keyword", "action"),
        [("Alphac", "kept"), ("Newc", "inserted")],
    )


def test_index_is_independent_of_row_order_map_order_and_partitioning(spark):
    def build_index_from_rows(rows, num_partitions):
        crawl_df = create_df(spark, rows, schemas.CRAWL_SCHEMA).repartition(
            num_partitions
        )
        return index.build_index(
            keywords.extract_keywords(pagerank(clean.clean_crawl(crawl_df)))
        )

    rows = generate_edge_case_tables()["crawl"]
    shuffled_rows = [
        (*row[:5], *(links and dict(reversed(links.items())) for links in row[5:]))
        for row in random.Random(1).sample(rows, len(rows))
    ]
    assert_rows(
        build_index_from_rows(shuffled_rows, 5),
        collect_rows(build_index_from_rows(rows, 1)),
    )


def test_hot_keyword_exports_as_single_record_or_ordered_blocks(spark, tmp_path):
    rows = [("Home", f"u{i:04}", float(i), "x" * 995) for i in range(3000)]
    shuffled_rows = [*random.Random(1).sample(rows, len(rows)), ("Rare", "u", 1.0, "")]
    index_path = write_rows(
        tmp_path / "index.parquet", shuffled_rows, schemas.INDEX_SCHEMA
    )
    for block_bytes, expected_count in [(None, 1), (300_000, 10)]:
        exported_df = export_grouped_index(
            spark, index_path, f"{tmp_path}/{expected_count}", block_bytes
        ).read()
        home_rows = (
            exported_df.filter("keyword = 'Home'")
            .orderBy(exported_df.columns[:-1])
            .collect()
        )
        assert [(row.page_count, row.best_rank) for row in home_rows] == [
            (3000, 2999.0)
        ] * expected_count
        flattened_postings = [
            tuple(posting) for row in home_rows for posting in row.postings
        ]
        assert flattened_postings == [row[1:] for row in rows]
