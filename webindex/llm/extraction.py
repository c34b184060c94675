"""Extract the main text of web pages by diffing each page against its nearest URLs.

Pages that are adjacent in a host's path order almost always share a template. Each page's lines are
aligned with those of its two nearest addresses by longest common subsequence (LCS), and the shared
lines are removed. Requiring a match in both neighbours prevents a duplicate page or a chance match
from removing content. If a host uses several templates, the neighbours are the nearest addresses
with the same navigation menu.

Diffing cannot detect boilerplate that varies between pages, such as adverts and reader comments,
and does not apply to pages without neighbours. Remaining lines are therefore also dropped if the
markup labels them as boilerplate. Prose inside a marked article is never treated as template, even
if it also appears in the neighbours.

Neighbours are compared by shuffling line hashes rather than text, and a host may span any number
of tasks.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from webindex.functions.urls import host_of, url_path
from webindex.llm.batches import Batches, slice_batches
from webindex.llm.columns import text_or_empty
from webindex.llm.markup import (
    ARTICLE,
    FORM,
    HEADLINE,
    LINK,
    PROSE,
    furniture_depth,
    text_lines,
)
from webindex.llm.workspace import hint_shuffle_hash, ship_code, store, working_tables
from webindex.operators.skew import with_window_columns, skew_join

# A neighbour sharing this fraction of a page's text is a near-duplicate and is ignored when diffing.
COPY_SHARE = 0.95
# A page's first MENU_LINKS links count as its menu if at least MIN_MENU_PAGES host pages share them.
MENU_LINKS = 3
MIN_MENU_PAGES = 3
# Aligning a strip of this many lines uses about 20 MB of bit masks.
LINES_PER_STRIP = 1 << 14

OUTLINE = np.dtype([("hash", "<u8"), ("length", "<u4")])
PAGE = ["address", "content"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_template_lines, n_furniture_lines) for every input row.

    The text has one line per block. ``n_template_lines`` counts the lines removed by diffing, and
    ``n_furniture_lines`` counts the additional boilerplate lines removed based on the markup.

    Null HTML produces an empty text. A page whose URL is null or has no host has no neighbours.
    Pages with the same host and path are not neighbours of each other, and duplicate rows get the
    same result. Ids may be null or duplicated. Other columns are ignored. Long pages are not
    truncated, and empty input returns no rows.
    """
    ship_code(pages.sparkSession)
    host = host_of("url").alias("host")
    path = url_path("url").alias("path")
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").alias("html"),
        F.xxhash64(host, path).alias("address"),
        F.xxhash64("html").alias("content"),
    )
    with working_tables(pages.sparkSession) as save:
        pages_with_host = keyed_pages.select(*PAGE, host, path, "html").filter(
            "host IS NOT NULL"
        )
        schema = "address long, content long, host string, path string, menu long, outline binary"
        outlines = save(pages_with_host.mapInArrow(_build_outlines, schema))
        with_neighbours = skew_join(
            outlines.dropDuplicates(PAGE),
            _collect_neighbour_outlines(outlines),
            "address",
        )
        diff_input = with_neighbours.select(*PAGE, "outline", "neighbours")
        shared_lines = store(
            diff_input.mapInArrow(
                _find_template_lines, "address long, content long, shared array<int>"
            )
        )
    schema = "page_id long, url string, text string, n_template_lines long, n_furniture_lines long"
    return keyed_pages.join(hint_shuffle_hash(shared_lines), PAGE, "left").mapInArrow(
        _extract_text_batches, schema
    )


def longest_common_subsequence(
    left_hashes: Sequence[int], right_hashes: Sequence[int]
) -> list[int]:
    """Return the indices in ``left_hashes`` of an LCS of two sequences of 64-bit hashes."""
    common_hashes = set(left_hashes).intersection(right_hashes)
    positions = [i for i, h in enumerate(left_hashes) if h in common_hashes]
    left = [left_hashes[i] for i in positions]
    right = [h for h in right_hashes if h in common_hashes]
    if left == right:
        return positions
    return [
        positions[index]
        for index in _hirschberg_align(
            np.array(left, np.uint64), np.array(right, np.uint64)
        )
    ]


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    min_length = min(len(left), len(right))
    start = int(np.argmin(np.append(left[:min_length] == right[:min_length], False)))
    matched, left, right = list(range(start)), left[start:], right[start:]
    if len(left) < 2 or not len(right):
        return matched + [start] * bool(np.isin(left, right).any())
    middle = len(left) // 2
    forward = _lengths(left[:middle], right)
    backward = _lengths(left[middle:][::-1], right[::-1])
    split = np.argmax(forward + backward[::-1])
    matched += [
        start + index for index in _hirschberg_align(left[:middle], right[:split])
    ]
    return matched + [
        start + middle + index
        for index in _hirschberg_align(left[middle:], right[split:])
    ]


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCS length of ``left`` and each prefix of ``right``.

    Each row of the dynamic programming table is a bit vector, with a bit set wherever the length
    does not increase (Crochemore et al., "A fast and practical bit-vector algorithm for the longest
    common subsequence problem", 2001). Columns are processed in strips, and each row propagates its
    carry to the next strip.
    """
    left_hashes = left.tolist()
    carries = [0] * len(left)
    increments = [0]
    for strip in batched(right.tolist(), LINES_PER_STRIP):
        match_masks: dict[int, int] = {}
        for column, line_hash in enumerate(strip):
            match_masks[line_hash] = match_masks.get(line_hash, 0) | 1 << column
        row_bits = full_mask = (1 << len(strip)) - 1
        for row, line_hash in enumerate(left_hashes):
            matches = row_bits & match_masks.get(line_hash, 0)
            if matches or carries[row]:
                total = row_bits + matches + carries[row]
                row_bits, carries[row] = (
                    total | row_bits ^ matches
                ) & full_mask, total >> len(strip)
        increments += [bit == "0" for bit in reversed(f"{row_bits:0{len(strip)}b}")]
    return np.cumsum(increments)


def _collect_neighbour_outlines(outlines: DataFrame) -> DataFrame:
    """Return (address, neighbours) with the outlines of the previous and next addresses.

    The first and last addresses in a group use the two nearest addresses on one side instead.
    """
    representative = F.min(F.struct("content", "menu")).alias("example")
    addresses = (
        outlines.groupBy("host", "path", "address")
        .agg(representative)
        .select("*", "example.*")
    )
    menus = (
        addresses.groupBy("host", "menu")
        .count()
        .filter(F.col("count") >= MIN_MENU_PAGES)
    )
    site = F.concat_ws(
        "/", "host", F.when(F.col("count").isNotNull(), F.col("menu"))
    ).alias("site")
    site_pages = skew_join(addresses, menus, ["host", "menu"], "left").select(
        site, "path", *PAGE
    )
    ranked = with_window_columns(site_pages, "site", ["path"])

    position = F.col("position")
    group_size = F.col("group_size")
    window_start = F.greatest(F.lit(1), F.least(position - 1, group_size - 2))
    neighbour_positions = F.array_remove(
        F.sequence(window_start, F.least(window_start + 2, group_size)), position
    )
    neighbour_keys = ranked.select(
        "address", "site", F.explode(neighbour_positions).alias("position")
    )
    ranked_outlines = ranked.join(
        outlines.select(*PAGE, "outline").dropDuplicates(PAGE), PAGE
    )
    joined = neighbour_keys.join(
        ranked_outlines.select("site", "position", "outline"), ["site", "position"]
    )
    return joined.groupBy("address").agg(F.collect_list("outline").alias("neighbours"))


def _build_outlines(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        menu_hashes, outlines = [], []
        for lines in map(text_lines, batch["html"].to_pylist()):
            links = [text for text, roles in lines if roles & LINK]
            menu_hashes.append(
                xxh3_64_intdigest("\n".join(links[:MENU_LINKS]).encode()) >> 1
            )
            hashed_lines = [
                (xxh3_64_intdigest(text.encode()), len(text)) for text, _ in lines
            ]
            outlines.append(np.array(hashed_lines, OUTLINE).tobytes())
        with_menu = batch.drop_columns("html").append_column(
            "menu", pa.array(menu_hashes)
        )
        yield with_menu.append_column("outline", pa.array(outlines))


def _find_template_lines(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "outline"):
        shared_lines = map(
            _find_shared_lines,
            batch["outline"].to_pylist(),
            batch["neighbours"].to_pylist(),
        )
        yield batch.select(PAGE).append_column(
            "shared", pa.array(shared_lines, pa.list_(pa.int32()))
        )


def _find_shared_lines(outline: bytes, neighbours: list[bytes]) -> list[int]:
    page_lines = np.frombuffer(outline, OUTLINE)
    match_sets = []
    for neighbour in neighbours:
        neighbour_lines = np.frombuffer(neighbour, OUTLINE)
        lcs_indices = longest_common_subsequence(
            page_lines["hash"].tolist(), neighbour_lines["hash"].tolist()
        )
        if (
            page_lines["length"][lcs_indices].sum()
            < COPY_SHARE * page_lines["length"].sum()
        ):
            match_sets.append(set(lcs_indices))
    return sorted(set.intersection(*match_sets)) if match_sets else []


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        results = []
        for html, shared_indices in zip(
            batch["html"].to_pylist(), batch["shared"].to_pylist()
        ):
            lines = text_lines(html)
            template_indices = {
                i for i in shared_indices or () if ~lines[i][1] & (ARTICLE | PROSE)
            }
            remaining_lines = [
                line for i, line in enumerate(lines) if i not in template_indices
            ]
            main_lines = _remove_boilerplate(remaining_lines)
            results.append(
                (
                    "\n".join(main_lines),
                    len(template_indices),
                    len(remaining_lines) - len(main_lines),
                )
            )
        column_names = [
            "page_id",
            "url",
            "text",
            "n_template_lines",
            "n_furniture_lines",
        ]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *map(pa.array, zip(*results))],
            column_names,
        )


def _remove_boilerplate(lines: list[tuple[str, int]]) -> list[str]:
    """Drop lines labelled as boilerplate, and link-only lines outside the article.

    If the entire article, including its headline, is nested in a boilerplate element, that element
    is treated as a layout wrapper. If the article contains most of the remaining text, only
    headlines are kept from outside it.
    """
    article_roles = [roles for _, roles in lines if roles & ARTICLE]
    has_headline = any(roles & HEADLINE for roles in article_roles)
    layout_depth = min(map(furniture_depth, article_roles)) if has_headline else 0

    def is_boilerplate(roles: int) -> bool:
        if roles & ARTICLE:
            return furniture_depth(roles) > layout_depth
        return furniture_depth(roles) > 0 or roles & (LINK | HEADLINE) == LINK

    lines = [
        (text, roles)
        for text, roles in lines
        if not (roles & FORM or is_boilerplate(roles))
    ]
    net_article_chars = sum(
        len(text) if roles & ARTICLE else -len(text) for text, roles in lines
    )
    return [
        text
        for text, roles in lines
        if net_article_chars <= 0 or roles & (ARTICLE | HEADLINE)
    ]
