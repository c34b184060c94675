"""Derive one keyword per page from its title and first inlink."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import first_anchor, first_inlink, link_count
from webindex.functions.text import compose_keyword, or_empty


def is_keyword_candidate() -> Column:
    """Return whether a page has a title and at least one inlink. Never null."""
    return (or_empty("title") != "") & (link_count("inlinks") > 0)


def url_keyword() -> Column:
    """Concatenate the title and first inlink URL. Null for non-candidate pages."""
    return F.when(
        is_keyword_candidate(), compose_keyword("title", first_inlink("inlinks"))
    )


def anchor_keyword(sep: str = ",") -> Column:
    """Concatenate the title and first inlink anchor text. Null for non-candidate pages."""
    return F.when(
        is_keyword_candidate(), compose_keyword("title", first_anchor("inlinks"), sep)
    )


def filter_keyword_candidates(pages: DataFrame) -> DataFrame:
    """Return the pages that are eligible for a keyword."""
    return pages.filter(is_keyword_candidate())


def extract_keywords(pages: DataFrame) -> DataFrame:
    """Recompute page keywords from the title and first inlink URL, without a shuffle."""
    return _update_keywords(pages, url_keyword())


def extract_anchor_keywords(pages: DataFrame, sep: str = ",") -> DataFrame:
    """Recompute page keywords from the title and anchor text, giving searchable phrases."""
    return _update_keywords(pages, anchor_keyword(sep))


def upsert_keywords(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Apply precomputed keywords to existing pages. Expects one (url, keyword) row per URL."""
    updates = keywords.select("url", F.col("keyword").alias("new_keyword"))
    return _update_keywords(
        pages.join(updates, "url", "left"), F.col("new_keyword")
    ).drop("new_keyword")


def _update_keywords(pages: DataFrame, keyword: Column) -> DataFrame:
    """Set the ``keyword`` column, keeping the existing value where the new one is null."""
    fallback_cols = ["keyword"] if "keyword" in pages.columns else []
    return pages.withColumn("keyword", F.coalesce(keyword, *fallback_cols))
