"""Column expressions for link maps (URL to anchor text). A null map is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName


def links_or_empty(links: ColumnOrName) -> Column:
    """Return the link map, or an empty map if it is null."""
    return F.coalesce(links, F.create_map())


def link_count(links: ColumnOrName) -> Column:
    """Return the number of links in the map."""
    return F.size(links_or_empty(links))


def link_urls(links: ColumnOrName) -> Column:
    """Return the URLs as an unordered array."""
    return F.map_keys(links_or_empty(links))


def sorted_link_entries(links: ColumnOrName) -> Column:
    """Return an array of (url, anchor) structs sorted by URL. Unlike a map, it is comparable."""
    entries = F.map_entries(links_or_empty(links)).cast(
        "array<struct<url:string,anchor:string>>"
    )
    return F.sort_array(entries)


def merge_links(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Merge two link maps, preferring non-null new anchors. Return null if both maps are null."""
    merged = F.map_zip_with(
        old, new, lambda _, old_anchor, new_anchor: F.coalesce(new_anchor, old_anchor)
    )
    return F.coalesce(merged, new, old)


def remove_links(links: ColumnOrName, urls: ColumnOrName) -> Column:
    """Remove ``urls``, which must be distinct, from the map in time linear in both inputs."""
    flagged = F.map_zip_with(
        links,
        F.map_from_arrays(urls, urls),
        lambda _, anchor, matched_url: F.struct(
            anchor.alias("anchor"), matched_url.isNull().alias("stays")
        ),
    )
    retained = F.map_filter(flagged, lambda _, entry: entry["stays"])
    return F.transform_values(retained, lambda _, entry: entry["anchor"])


def first_inlink(inlinks: ColumnOrName) -> Column:
    """Return the smallest non-empty URL in byte order, or null if there is none."""
    return F.array_min(F.array_remove(F.map_keys(inlinks), ""))


def first_anchor(inlinks: ColumnOrName) -> Column:
    """Return the first non-empty anchor text in URL order, or null if there is none."""
    entries_with_anchor = F.filter(
        F.map_entries(inlinks), lambda entry: entry["value"] != ""
    )
    return F.array_min(entries_with_anchor)["value"]
