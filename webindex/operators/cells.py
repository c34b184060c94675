"""Conversions between typed tables and the cells of a wide-column store."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions import codecs
from webindex.functions.links import links_or_empty
from webindex.operators import clean
from webindex.operators.skew import skew_join, split_hot_keys
from webindex.sources.scratch import materialize

CELL_KEY_COLUMNS = ["row_key", "family", "qualifier"]
CELL_LIST_TYPE = "array<struct<family: string, qualifier: string, value: binary>>"

# In these column families, the qualifier is a URL and the value is its anchor text.
LINK_FAMILIES = {"outlinks": "ol", "inlinks": "il"}
DEGREE_FAMILIES = {"out_degree": "ol", "in_degree": "il"}
INDEX_FAMILY = "page"


@dataclass(frozen=True)
class Codec:
    """Functions that encode a column's values to bytes and decode them back."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


TEXT_CODEC = Codec(codecs.encode_text, codecs.decode_text)
VALID_TEXT_CODEC = Codec(codecs.encode_text, codecs.decode_valid_text)
# Spark strings can hold arbitrary bytes, so this passes invalid UTF-8 through unchanged.
RAW_TEXT_CODEC = Codec(codecs.encode_text, lambda value: value.cast("string"))
INT_CODEC = Codec(codecs.encode_int, codecs.decode_int)
DOUBLE_CODEC = Codec(codecs.encode_double, codecs.decode_double)


@dataclass(frozen=True)
class CellMapping:
    """The column family, qualifier and codec used to store a column in a wide row."""

    family: str
    qualifier: str
    codec: Codec

    def matches(self) -> Column:
        return (F.col("family") == self.family) & (F.col("qualifier") == self.qualifier)


@dataclass(frozen=True)
class TableLayout:
    """Schema of a wide-column table: the row key column and the other columns' cell mappings."""

    key: str
    cells: Mapping[str, CellMapping]


def build_crawl_layout(
    url: Codec = TEXT_CODEC, text: Codec = TEXT_CODEC
) -> TableLayout:
    """Build the crawl table layout. The codecs control how strictly URLs and text are decoded."""
    mappings = {
        "base_url": CellMapping("f", "bas", url),
        "status": CellMapping("f", "st", INT_CODEC),
        "title": CellMapping("p", "t", text),
        "content": CellMapping("p", "c", text),
    }
    return TableLayout("row_key", mappings)


CRAWL_LAYOUT = build_crawl_layout()

PAGE_LAYOUT = TableLayout(
    "url",
    {
        "title": CellMapping("page", "t", TEXT_CODEC),
        "content": CellMapping("page", "c", TEXT_CODEC),
        "out_degree": CellMapping("page", "oln", INT_CODEC),
        "in_degree": CellMapping("page", "iln", INT_CODEC),
        "rank": CellMapping("page", "rank", DOUBLE_CODEC),
        "keyword": CellMapping("page", "key", TEXT_CODEC),
    },
)


def is_link_cell() -> Column:
    return F.col("family").isin(*LINK_FAMILIES.values())


def link_cell_counts() -> list[Column]:
    """Return aggregates that count a row's link cells as ``out_degree`` and ``in_degree``."""
    return [
        F.count_if(F.col("family") == family).cast("int").alias(degree)
        for degree, family in DEGREE_FAMILIES.items()
    ]


def get_latest_cells(dump: DataFrame) -> DataFrame:
    """Return the latest version of each cell.

    Map-side aggregation reduces frequently updated cells before the shuffle.
    """
    return dump.groupBy(*CELL_KEY_COLUMNS).agg(
        F.max_by("value", "written_at").alias("value")
    )


def cells_to_rows(cells: DataFrame, layout: TableLayout) -> DataFrame:
    """Pivot unversioned cells into one typed row per row key. Unknown cells are ignored."""
    link = F.struct("qualifier", codecs.decode_text(F.col("value")))
    link_maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == family, link))
        ).alias(name)
        for name, family in LINK_FAMILIES.items()
    ]
    return _pivot_cells(cells, layout, link_maps)


def dump_to_rows(dump: DataFrame, layout: TableLayout) -> DataFrame:
    """Pivot the latest version of each cell into one typed row per row key.

    Deduplication and pivoting share a single shuffle by row key. That would send every version of a
    hot key to one task, so hot keys are first deduplicated in a separate shuffle by cell key.
    """
    hot_cells, other_cells = split_hot_keys(dump, "row_key")
    rows = cells_to_rows(get_latest_cells(other_cells.repartition("row_key")), layout)
    return rows.unionByName(cells_to_rows(get_latest_cells(hot_cells), layout))


def rows_to_cells(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Unpivot rows to one (row_key, family, qualifier, value) cell per link and non-null column."""
    row_key = F.col(layout.key).alias("row_key")
    scalar_cells = [
        F.struct(
            F.lit(cell.family).alias("family"),
            F.lit(cell.qualifier).alias("qualifier"),
            cell.codec.encode(F.col(name)).alias("value"),
        )
        for name, cell in layout.cells.items()
        if name in rows.columns
    ]
    link_maps = {
        LINK_FAMILIES[name]: links_or_empty(name)
        for name in LINK_FAMILIES
        if name in rows.columns
    }
    link_cells = [
        F.arrays_zip(
            F.array_repeat(F.lit(family), F.size(links)),
            F.map_keys(links),
            F.map_values(links),
        )
        for family, links in link_maps.items()
    ]
    cells = F.concat(
        *[part.cast(CELL_LIST_TYPE) for part in (F.array(*scalar_cells), *link_cells)]
    )
    value = F.coalesce("value", F.when(is_link_cell(), F.lit(b"")))
    return (
        rows.select(row_key, F.inline(cells))
        .withColumn("value", value)
        .dropna(subset="value")
    )


def clean_crawl_dump(dump: DataFrame) -> DataFrame:
    """Convert a crawl dump to page table cells, copying text byte for byte.

    Link cells are only counted and rekeyed, never collected, so a row may have any number of them.
    """
    layout = build_crawl_layout(url=VALID_TEXT_CODEC, text=RAW_TEXT_CODEC)
    is_known_cell = reduce(
        operator.or_, [cell.matches() for cell in layout.cells.values()], is_link_cell()
    )
    cells = materialize(get_latest_cells(dump.filter(is_known_cell)))
    fetched = clean.rekey_by_url(
        clean.filter_fetched(_pivot_cells(cells, layout, link_cell_counts()))
    )
    pages = materialize(clean.fill_missing_text(clean.dedup_pages(fetched)))
    links = skew_join(
        cells.filter(is_link_cell()), pages.select("row_key", "url"), "row_key"
    )
    return rows_to_cells(pages, PAGE_LAYOUT).unionByName(
        links.select(F.col("url").alias("row_key"), "family", "qualifier", "value")
    )


def postings_to_cells(postings: DataFrame) -> DataFrame:
    """Convert postings to one wide row per keyword, with a ``rank##content`` cell per URL."""
    return postings.select(
        F.col("keyword").alias("row_key"),
        F.lit(INDEX_FAMILY).alias("family"),
        F.col("url").alias("qualifier"),
        codecs.encode_text(codecs.posting_payload("rank", "content")).alias("value"),
    )


def cells_to_postings(dump: DataFrame) -> DataFrame:
    """Parse the latest index cells into postings, with the raw ``value`` and a ``valid`` flag."""
    payload = codecs.decode_text(F.col("value"))
    is_valid = F.col("rank").isNotNull()
    return (
        get_latest_cells(dump.filter(F.col("family") == INDEX_FAMILY))
        .withColumn("rank", codecs.payload_rank(payload))
        .select(
            F.col("row_key").alias("keyword"),
            F.col("qualifier").alias("url"),
            is_valid.alias("valid"),
            "rank",
            F.when(is_valid, codecs.payload_content(payload)).alias("content"),
            "value",
        )
    )


def find_invalid_crawl_cells(dump: DataFrame) -> DataFrame:
    """Return one row per crawl cell that is missing or whose latest version cannot be decoded."""
    predicates = {name: cell.matches() for name, cell in CRAWL_LAYOUT.cells.items()}
    is_text = (
        predicates["base_url"]
        | predicates["title"]
        | predicates["content"]
        | is_link_cell()
    )
    size = F.length("value")
    problem = (
        F.when(predicates["status"] & (size != 4), "bad_width")
        .when(predicates["base_url"] & (size == 0), "empty")
        .when(is_text & ~F.is_valid_utf8(F.col("value").cast("string")), "bad_utf8")
    )
    # Validate every version map-side so that the results are shuffled instead of the cell values.
    validation_result = F.struct(problem.alias("problem"), size.alias("value_bytes"))
    invalid_cells = (
        dump.select(*CELL_KEY_COLUMNS, "written_at", validation_result.alias("finding"))
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(F.max_by("finding", "written_at").alias("finding"))
        .select(*CELL_KEY_COLUMNS, "finding.*")
        .filter(F.col("problem").isNotNull())
    )
    required = [CRAWL_LAYOUT.cells["status"], CRAWL_LAYOUT.cells["base_url"]]
    return invalid_cells.unionByName(
        _find_missing_cells(dump, required), allowMissingColumns=True
    )


def _pivot_cells(
    cells: DataFrame, layout: TableLayout, link_aggregates: list[Column]
) -> DataFrame:
    pivoted = cells.groupBy(F.col("row_key").alias(layout.key)).agg(
        *[
            F.max(F.when(cell.matches(), F.col("value"))).alias(name)
            for name, cell in layout.cells.items()
        ],
        *link_aggregates,
    )
    return pivoted.withColumns(
        {name: cell.codec.decode(F.col(name)) for name, cell in layout.cells.items()}
    )


def _find_missing_cells(dump: DataFrame, required: list[CellMapping]) -> DataFrame:
    checks = [
        F.struct(
            F.lit(cell.family).alias("family"),
            F.lit(cell.qualifier).alias("qualifier"),
            F.bool_or(cell.matches()).alias("present"),
        )
        for cell in required
    ]
    return (
        dump.groupBy("row_key")
        .agg(F.array(*checks).alias("checks"))
        .select("row_key", F.inline("checks"))
        .filter(~F.col("present"))
        .select(*CELL_KEY_COLUMNS, F.lit("missing").alias("problem"))
    )
