"""Lenient URL parsing. Crawled URLs are often malformed, so these functions never reject one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host between the first '://' and any of '/?#:', or null if absent."""
    return F.lower(F.nullif(F.regexp_extract(url, "://([^/?#:]*)", 1), F.lit("")))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path and query string, excluding the fragment, or '' if both are absent."""
    return F.regexp_extract(F.substring_index(url, "#", 1), "(?s)://[^/?]*(.*)", 1)


def address_of(url: ColumnOrName) -> Column:
    """Strip the scheme, fragment and trailing slashes and lowercase the host; null if empty."""
    authority = F.regexp_extract(F.substring_index(url, "#", 1), "://([^/?]*)", 1)
    address = F.rtrim(F.concat(F.lower(authority), url_path(url)), F.lit("/"))
    return F.nullif(address, F.lit(""))
