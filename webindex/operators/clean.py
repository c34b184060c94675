"""Clean raw crawl rows into a page table with one fetched page per URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import link_count, links_or_empty, merge_links
from webindex.operators.skew import skew_join, top_n_per_group
from webindex.schemas import STATUS_FETCHED

PAGE_FIELDS = ("title", "content", "out_degree", "in_degree")
LINK_MAP_COLUMNS = ("outlinks", "inlinks")


def filter_fetched(crawl: DataFrame, status: int = STATUS_FETCHED) -> DataFrame:
    """Return the rows that the crawler fetched. Rows with a null status are dropped."""
    return crawl.filter(F.col("status") == status)


def rekey_by_url(crawl: DataFrame) -> DataFrame:
    """Use the base URL as the key, without normalizing it, and drop null or empty URLs."""
    return crawl.withColumnRenamed("base_url", "url").filter(F.col("url") != "")


def dedup_pages(df: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the entire row with the lowest row key."""
    return top_n_per_group(df, "url", ["row_key"], 1).drop("position")


def fill_missing_text(df: DataFrame) -> DataFrame:
    """Replace a null title or content with an empty string."""
    return df.fillna("", ["title", "content"])


def add_link_degrees(df: DataFrame) -> DataFrame:
    """Add ``out_degree`` and ``in_degree``, and replace null link maps with empty ones."""
    return df.withColumns(
        {
            "out_degree": link_count("outlinks"),
            "in_degree": link_count("inlinks"),
            **{name: links_or_empty(name) for name in LINK_MAP_COLUMNS},
        }
    )


def clean_crawl(crawl: DataFrame) -> DataFrame:
    """Return the deduplicated fetched pages of a crawl, with their text, links and degrees."""
    pages = dedup_pages(rekey_by_url(filter_fetched(crawl)))
    return add_link_degrees(fill_missing_text(pages)).select(
        "url", *PAGE_FIELDS, *LINK_MAP_COLUMNS
    )


def upsert_pages(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cleaned pages into the page table.

    Text and degrees are overwritten, links are merged, and ranks and keywords are preserved.
    """
    return (
        existing.alias("old")
        .join(updates.alias("new"), "url", "full")
        .select(
            "url",
            *[
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in PAGE_FIELDS
            ],
            *[
                merge_links(f"old.{name}", f"new.{name}").alias(name)
                for name in LINK_MAP_COLUMNS
            ],
            "old.rank",
            "old.keyword",
        )
    )


def upsert_action(in_target: Column, in_source: Column) -> Column:
    """Return the upsert action for a key: 'inserted', 'updated' or 'kept'."""
    return (
        F.when(in_target & in_source, "updated")
        .when(in_source, "inserted")
        .otherwise("kept")
    )


def classify_page_upserts(existing: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the ``action`` that upserting the crawl into the existing pages takes for each URL."""
    fetched_urls = rekey_by_url(filter_fetched(crawl)).select(
        "url", F.lit(True).alias("new")
    )
    return (
        fetched_urls.unionByName(existing.select("url", F.lit(False).alias("new")))
        .groupBy("url")
        .agg(upsert_action(~F.bool_and("new"), F.bool_or("new")).alias("action"))
    )


def classify_crawl_rows(crawl: DataFrame) -> DataFrame:
    """Label each crawl row with its cleaning outcome (``verdict``) and its URL's ``kept_row_key``."""
    retained_keys = (
        rekey_by_url(filter_fetched(crawl))
        .groupBy("url")
        .agg(F.min("row_key").alias("kept_row_key"))
    )
    is_fetched = F.col("status") == STATUS_FETCHED
    outcome = (
        F.when(F.col("status").isNull(), "no_status")
        .when(~is_fetched, "not_fetched")
        .when(F.col("kept_row_key").isNull(), "no_url")
        .when(F.col("kept_row_key") != F.col("row_key"), "duplicate")
        .otherwise("kept")
    )
    joined = skew_join(
        crawl.withColumn("url", F.when(is_fetched, F.col("base_url"))),
        retained_keys,
        "url",
        "left",
    )
    return joined.select(*crawl.columns, outcome.alias("verdict"), "kept_row_key")


def filter_crawled(pages: DataFrame) -> DataFrame:
    """Return the pages fetched at least once. All other rows are rank-only, with a null title."""
    return pages.filter(F.col("title").isNotNull())
