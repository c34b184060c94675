"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.samples import generate_text, read_rows, with_conflicting_columns
from webindex.llm import extraction, queries
from webindex.llm.extraction import longest_common_subsequence, extract_main_text
from webindex.llm.markup import text_lines


def run_extraction(spark, pages: list[tuple]) -> Counter:
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).repartition(3)
    return Counter(
        collect_rows(
            extract_main_text(with_conflicting_columns(pages_df)).select(
                "page_id", "url", "text"
            )
        )
    )


def make_non_semantic_page(section: str, article: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        f"Welcome to {section}",
        "Home and away",
        *article.split("\n"),
        "Share this",
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_diffing_detects_section_templates_without_markup_hints(spark):
    articles = {
        (page_id, f"https://site.test/{section}/{page_id:03}"): generate_text(
            f"{section}{page_id}", 40
        )
        for section in ("blog", "shop")
        for page_id in range(60)
    }
    pages = [
        (*key, make_non_semantic_page(key[1].split("/")[3], text))
        for key, text in articles.items()
    ]
    # At a section boundary the neighbouring pages have different greetings, so the greeting is kept.
    articles[59, "https://site.test/blog/059"] = "Welcome to blog\n" + generate_text(
        "blog59", 40
    )
    articles[0, "https://site.test/shop/000"] = "Welcome to shop\n" + generate_text(
        "shop0", 40
    )
    assert run_extraction(spark, pages) == Counter(
        (*key, text) for key, text in articles.items()
    )


def test_distinguishes_interleaved_templates_by_menu(spark):
    pages, expected = [], []
    for page_id in range(20):
        url = f"http://site.test/{page_id:02}"
        article = generate_text(page_id, 40)
        template = f"design {page_id % 4}"
        pages.append(
            (
                page_id,
                url,
                f"<a href=/>{template}</a>{make_non_semantic_page(template, article)}",
            )
        )
        expected.append((page_id, url, article))
    assert run_extraction(spark, pages) == Counter(expected)


def test_duplicate_pages_and_other_hosts_do_not_remove_content(spark):
    article = generate_text("story", 40)
    other_article = generate_text("other", 40)
    text_by_path = {
        "/a": article,
        "/a#top": article,
        "/a?print": article,
        "/b": other_article,
    }
    pages = [
        (1, f"http://one.test{path}", make_non_semantic_page("one", text))
        for path, text in text_by_path.items()
    ]
    expected = [
        (1, f"http://one.test{path}", text) for path, text in text_by_path.items()
    ]
    pages.append((2, "http://lone.test/a", "<p>Imprint<p>Nothing to compare with"))
    expected.append((2, "http://lone.test/a", "Imprint\nNothing to compare with"))
    assert run_extraction(spark, pages) == Counter(expected)


def test_removes_dynamic_boilerplate_and_keeps_repeated_prose(spark):
    template = """<title>Site</title><body class=has-sidebar><form>
        <div id=cookie-notice>Notice {0}</div>
        <ul><li><a href=/next>Next: {0}</a></ul><div class="ad slot">Buy {0}</div>
        <article><header><h1>Story {0}</h1></header><p>A saying<div>Print this</div><p>Text {0}
        <section class=comments><article><p>First {0}</article></section></article>
        <aside>See {0}</aside><label>Search {0}</label></form><footer>Page {0}</footer>"""
    pages = [(i, f"http://site.test/{i}", template.format(i)) for i in range(4)]
    expected = [
        (page_id, url, f"Story {page_id}\nA saying\nText {page_id}")
        for page_id, url, _ in pages
    ]
    assert run_extraction(spark, pages) == Counter(expected)


def test_edge_case_pages_and_empty_input(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, None, None, ""),
        (1, "http://odd.test/empty", "", ""),
        (2, "http://odd.test/null", None, ""),
        (3, "no host", "plain\ttext", "plain text"),
        (4, "http://odd.test/twice", "<p>Twice", "Twice"),
        (4, "http://odd.test/twice", "<p>Twice", "Twice"),
        (
            5,
            "",
            "<div class=sidebar-left>Links<article><h1>Wrapped</h1><aside>Advert",
            "Wrapped",
        ),
        (4, "http://odd.test/long", long_text.replace("\n", "<p><b>"), long_text),
    ]
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert not run_extraction(spark, [])


def test_main_text_query(spark, sample_dir):
    expected = set()
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert {
        row[:4] for row in collect_rows(queries.main_text(spark, sample_dir))
    } == expected


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("a<b>b</b> <i>c</i><br>d", ["ab c", "d"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&unknown;",
            ["<p> &amp; é😀 &unknown;"],
        ),
        ('<script>x = "</p><p>"</SCRIPT >a<style>p{}</style><!-- <p>b -->', ["a"]),
        (
            "<p title='1 > 0'>1 < 2</q></p><p hidden>no<p>yes<script>open",
            ["1 < 2", "yes"],
        ),
        ("<svg/><table><tr><td>a<td>b</table>c<!-- open", ["a", "b", "c"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_text_lines_handles_markup_edge_cases(markup, lines):
    assert [text for text, _ in text_lines(markup)] == lines


@settings(deadline=None)
@given(*[st.lists(st.sampled_from([0, 1, 2, 2**64 - 1]), max_size=25)] * 2)
def test_lcs_returns_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize("width", [1, 7, 64])
def test_lcs_is_independent_of_strip_width(monkeypatch, width):
    left, right = (random.Random(seed).choices(range(12), k=300) for seed in (1, 2))
    single_strip_result = longest_common_subsequence(left, right)
    monkeypatch.setattr(extraction, "LINES_PER_STRIP", width)
    assert longest_common_subsequence(left, right) == single_strip_result
