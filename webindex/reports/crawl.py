"""Crawl reports: page and link changes, broken links and the crawl frontier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import link_urls, links_or_empty
from webindex.functions.ranks import INITIAL_RANK, apply_damping, rank_contribution
from webindex.functions.text import fingerprint, or_empty, trim_keyword
from webindex.functions.urls import host_of
from webindex.operators.clean import clean_crawl, filter_crawled
from webindex.operators.keywords import url_keyword
from webindex.operators.links import explode_links
from webindex.operators.skew import with_window_columns, skew_join
from webindex.operators.upkeep import get_url_states


def classify_index_outcomes(crawl: DataFrame) -> DataFrame:
    """Return (url, outcome, linking_pages) for each fetched page.

    ``outcome`` is "indexed" if a build from scratch would index the page, or else the reason
    it would be excluded.
    """
    pages = clean_crawl(crawl)
    inlink_counts = explode_links(pages).groupBy(F.col("dst").alias("url")).count()
    outcome = (
        F.when(F.col("title") == "", "no_title")
        .when(F.col("in_degree") == 0, "no_inlinks")
        .when(F.col("count").isNull(), "no_rank")
        .when(trim_keyword(url_keyword()) == "", "blank_keyword")
        .otherwise("indexed")
    )
    return pages.join(inlink_counts, "url", "left").select(
        "url", outcome.alias("outcome"), F.zeroifnull("count").alias("linking_pages")
    )


def detect_page_changes(crawl: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Classify each URL as new, missing, changed or unchanged, and flag the changed fields."""
    fields = {
        "title": or_empty("title"),
        "content": fingerprint("content"),
        "links": fingerprint(F.to_json(F.sort_array(link_urls("outlinks")))),
    }
    old = (
        filter_crawled(stored_pages)
        .withColumns(fields)
        .select("url", *fields)
        .alias("old")
    )
    new = clean_crawl(crawl).withColumns(fields).select("url", *fields).alias("new")
    field_changed = {
        field: F.col(f"old.{field}") != F.col(f"new.{field}") for field in fields
    }
    change_type = (
        F.when(F.col("old.title").isNull(), "new")
        .when(F.col("new.title").isNull(), "missing")
        .when(F.greatest(*field_changed.values()), "changed")
        .otherwise("unchanged")
    )
    flags = [flag.alias(f"{field}_changed") for field, flag in field_changed.items()]
    return old.join(new, "url", "full").select(
        "url", change_type.alias("change"), *flags
    )


def detect_link_changes(crawl: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Return added, removed and relabelled outlinks of re-crawled pages, with old and new anchors."""

    def anchor_map(side: str) -> Column:
        return F.transform_values(
            links_or_empty(f"{side}.outlinks"), lambda _, text: or_empty(text)
        )

    anchor_pairs = F.map_zip_with(
        anchor_map("old"),
        anchor_map("new"),
        lambda _, old, new: F.struct(old.alias("old_anchor"), new.alias("new_anchor")),
    )
    change_type = (
        F.when(F.col("anchors.old_anchor").isNull(), "added")
        .when(F.col("anchors.new_anchor").isNull(), "removed")
        .otherwise("relabelled")
    )
    return (
        filter_crawled(stored_pages)
        .alias("old")
        .join(clean_crawl(crawl).alias("new"), "url")
        .select(
            F.col("url").alias("src"), F.explode(anchor_pairs).alias("dst", "anchors")
        )
        .select("src", "dst", change_type.alias("change"), "anchors.*")
        .filter(~F.col("old_anchor").eqNullSafe(F.col("new_anchor")))
    )


def build_crawl_frontier(crawl: DataFrame) -> DataFrame:
    """Queue link targets that are neither fetched nor gone, per host, by descending inlink count."""
    contribution = rank_contribution(F.lit(INITIAL_RANK), "out_degree")
    fetched_or_gone = get_url_states(crawl).filter(
        F.col("state").isin("fetched", "gone")
    )
    frontier = (
        clean_crawl(crawl)
        .select(contribution.alias("share"), link_urls("outlinks").alias("targets"))
        .select("share", F.explode("targets").alias("url"))
        .groupBy("url")
        .agg(
            F.count("*").alias("linking_pages"),
            apply_damping(F.sum("share")).alias("first_rank"),
        )
        .join(fetched_or_gone, "url", "left_anti")
        .select("url", host_of("url").alias("host"), "linking_pages", "first_rank")
        .filter(F.col("host").isNotNull())
    )
    queued = with_window_columns(frontier, "host", [F.desc("linking_pages"), "url"])
    return queued.select(*frontier.columns, F.col("position").alias("queue_position"))


def find_broken_links(crawl: DataFrame) -> DataFrame:
    """Return links from fetched pages to gone or redirected URLs, with the link count per target."""
    broken_urls = (
        get_url_states(crawl)
        .filter(F.col("state") != "fetched")
        .toDF("dst", "target_state")
    )
    links = explode_links(clean_crawl(crawl))
    targets = broken_urls.join(
        links.groupBy("dst").agg(F.count("*").alias("links_to_target")), "dst"
    )
    return skew_join(links, targets, "dst").select(
        *links.columns, "target_state", "links_to_target"
    )
