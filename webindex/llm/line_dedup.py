"""Removing repeated groups of lines by content-defined chunking, with built-in functions only.

Chunk boundaries depend on nothing but the nearby lines. A passage is therefore cut the same way
wherever it stands, and its inner chunks are found again however far it has shifted.

The ends of a passage share their chunks with its surroundings, and a short one has no inner chunk.
What the chunks leave is therefore compared in overlapping windows, one from each line with words.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm.columns import (
    KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    select_keyed_texts,
    evaluate_once,
    unpack_row,
    pack_row,
)
from webindex.llm.workspace import hint_shuffle_hash, store, working_tables
from webindex.operators.skew import skew_join

# Of a window's ``n_lines``, only the first ``n_compared`` must match; the rest are blank.
# ``within`` is the first line of the chunk that holds them all, or null across a boundary.
SPAN_COLUMNS = ["first_line", "n_lines", "n_compared", "is_window", "within"]


@dataclass(frozen=True)
class ChunkingConfig:
    """A chunk ends where the hash of the last ``hash_lines`` lines has a local minimum.

    The minimum holds over ``min_lines - 1`` lines on either side, so chunks have at least
    ``min_lines`` lines and about twice as many on average. Along a run of equal lines the hash
    stands still and has no minimum, so there a chunk ends every ``min_lines`` lines.

    Only lines with words count in all this. A blank line belongs to the chunk of the line before
    it, so paragraphs are chunked alike however they are spaced. A window has ``min_lines`` lines.
    """

    hash_lines: int = 2
    min_lines: int = 2

    def __post_init__(self):
        if not 1 <= self.hash_lines <= 64 or self.min_lines < 2:
            raise OptionError("hash 1 to 64 lines, and ask for chunks of at least 2")


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Every row of ``docs`` with its ``text`` cleaned, plus ``n_lines`` and ``n_removed_lines``.

    A passage of ``min_lines`` or more lines with words goes if it stands, byte for byte, under a
    smaller ``doc_id`` or wholly before it in the same text. So does a repeated chunk with two or
    more such lines. Blank lines go with the line before them. All other lines stay as they are.

    A null text stays null and has no lines; an empty text has one. A null id counts as the largest.
    Rows with the same id and text are one document and get the same result; other rows that share
    an id are ordered by a hash of their text. Results replace input columns of the same name. Long
    texts are chunked to their end, and an empty table gives no rows.
    """
    results = {name: F.col(name) for name in ("text", "n_lines", "n_removed_lines")}
    return unpack_row(_deduplicate_chunks(docs, chunking), **results)


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """The columns of ``docs``, cleaned likewise, without the rows that thereby lose all words.

    If there is a column ``n_chars``, it gets the new length of each text that has changed.
    """
    unchanged = F.col("n_removed_lines") == 0
    results = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.when(unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    rows = _deduplicate_chunks(docs, chunking).filter(
        unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(rows, **results)


def line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """(doc, variant, first_line, n_lines, chunk) for chunks with two or more lines of words."""
    chunks = _extract_chunks_and_windows(docs, chunking).filter("NOT is_window")
    return chunks.select(*KEY_COLUMNS, "first_line", "n_lines", "chunk")


def _extract_chunks_and_windows(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """The key, the :data:`PLACE` and the compared text, ``chunk``, of each chunk and window."""

    def chunks(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        worded = F.filter(
            numbers, lambda number: F.get(lines, number).rlike(WORD_PATTERN)
        )
        return evaluate_once(
            worded, lambda places: _chunk_lines(lines, places, chunking)
        )

    rows = select_keyed_texts(docs).select(
        *KEY_COLUMNS, F.inline(evaluate_once(F.split("text", "\n"), chunks))
    )
    return rows.filter("worded >= 2").drop("worded")


def _chunk_lines(lines: Column, worded: Column, chunking: ChunkingConfig) -> Column:
    """The chunks and windows of one text, from its lines and the numbers of those with words."""

    def describe(start: Column, end: Column, is_window: bool, within: Column) -> Column:
        first = F.get(worded, start)
        count = F.coalesce(F.get(worded, end), F.size(lines)) - first
        compared = F.get(worded, end - 1) + 1 - first if is_window else count
        return F.struct(
            first.alias("first_line"),
            count.alias("n_lines"),
            compared.alias("n_compared"),
            F.lit(is_window).alias("is_window"),
            within.alias("within"),
            _join_line_range(lines, first, compared).alias("chunk"),
            (end - start).alias("worded"),
        )

    def with_windows(start: Column, end: Column) -> Column:
        width = chunking.min_lines
        first = F.get(worded, start)
        starts = F.filter(
            F.sequence(start, end - 1), lambda own: own + width <= F.size(worded)
        )
        windows = F.transform(
            starts,
            lambda own: describe(
                own, own + width, True, F.when(own + width <= end, first)
            ),
        )
        return F.concat(F.array(describe(start, end, False, first)), windows)

    def between(cuts: Column) -> Column:
        starts = F.array_prepend(cuts, 0)
        ends = F.array_append(cuts, F.size(worded))
        return F.flatten(F.zip_with(starts, ends, with_windows))

    hashes = F.transform(worded, lambda number: F.xxhash64(F.get(lines, number)))
    rolling = evaluate_once(
        hashes, lambda own: _rolling_hashes(own, chunking.hash_lines)
    )
    return evaluate_once(
        evaluate_once(
            rolling, lambda own: _find_chunk_boundaries(own, chunking.min_lines)
        ),
        between,
    )


def _join_line_range(lines: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, count), "\n")


def _with_chunk_text(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The places with their ``chunk``. Each text is shuffled once, however its windows overlap."""

    def spell(lines: Column) -> Column:
        def with_chunk(own: Column) -> Column:
            return own.withField(
                "chunk", _join_line_range(lines, own["first_line"], own["n_compared"])
            )

        return F.transform("places", with_chunk)

    wanted = places.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct(*SPAN_COLUMNS)).alias("places")
    )
    texts = select_keyed_texts(docs).join(hint_shuffle_hash(wanted), KEY_COLUMNS)
    return texts.select(
        *KEY_COLUMNS, F.inline(evaluate_once(F.split("text", "\n"), spell))
    )


def _deduplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """(row, text, n_lines, n_removed_lines). Only places whose hash recurs are compared."""
    with working_tables(docs.sparkSession) as save:
        chunks = _extract_chunks_and_windows(docs, chunking)
        places = save(
            chunks.select(
                *KEY_COLUMNS, *SPAN_COLUMNS, F.xxhash64("chunk").alias("digest")
            )
        )
        recurring = (
            places.groupBy("digest").count().filter("count > 1").select("digest")
        )
        matched = skew_join(places, hint_shuffle_hash(recurring), "digest", "left_semi")
        suspects = save(_with_chunk_text(matched, docs))
        copies = save(_find_duplicate_spans(suspects.filter("NOT is_window")))
        # A window within a copied chunk goes with it, and cannot be the first of its kind.
        rest = suspects.filter("is_window").join(
            hint_shuffle_hash(copies), [*KEY_COLUMNS, "within"], "anti"
        )
        removed = store(
            _spans_to_line_numbers(copies.union(_find_duplicate_spans(save(rest))))
        )
    text = F.col("row.text")
    cleaned = evaluate_once(
        F.split(text, "\n"), lambda lines: _remove_lines(lines, F.col("removed"))
    )
    rows = docs.select(*document_key(), pack_row()).join(
        hint_shuffle_hash(removed), KEY_COLUMNS, "left"
    )
    return rows.select(
        "row",
        F.when(F.col("removed").isNull(), text).otherwise(cleaned).alias("text"),
        F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def _rolling_hashes(hashes: Column, width: int) -> Column:
    """For each line, the XOR of the last ``width`` line hashes, each rotated by its distance."""

    def rotated(place: Column, back: int) -> Column:
        value = F.coalesce(F.get(hashes, place - back), F.lit(0))
        return F.shiftleft(value, back).bitwiseOR(
            F.shiftrightunsigned(value, 64 - back)
        )

    def combined(own: Column, place: Column) -> Column:
        earlier = [rotated(place, back) for back in range(1, width)]
        return reduce(lambda total, value: total.bitwiseXOR(value), earlier, own)

    return F.transform(hashes, combined)


def _find_chunk_boundaries(rolling: Column, min_lines: int) -> Column:
    """The numbers of lines after which a chunk ends, other than the end of the text."""

    def is_minimum(end: Column) -> Column:
        own = F.get(rolling, end - 1)
        tests = [end.between(min_lines, F.size(rolling) - min_lines)]
        for step in range(1, min_lines):
            tests += [
                own < F.get(rolling, end - 1 - step),
                own <= F.get(rolling, end - 1 + step),
            ]
        return reduce(operator.and_, tests)

    def from_minimum(start: Column, end: Column) -> Column:
        # Counted from the last minimum, the cuts in a run shift along with their passage.
        steps = F.sequence(start, F.greatest(start, end - min_lines), F.lit(min_lines))
        return F.filter(
            steps,
            lambda cut: (cut == start)
            | (F.get(rolling, cut - 1) == F.get(rolling, cut)),
        )

    def with_runs(minima: Column) -> Column:
        starts = F.array_prepend(minima, 0)
        ends = F.array_append(minima, F.size(rolling))
        return F.array_remove(F.flatten(F.zip_with(starts, ends, from_minimum)), 0)

    return evaluate_once(
        F.filter(F.sequence(F.lit(1), F.size(rolling)), is_minimum), with_runs
    )


def _find_duplicate_spans(suspects: DataFrame) -> DataFrame:
    """The keys and places of the suspects whose bytes also stand wholly before them."""
    start = F.struct(*KEY_COLUMNS, F.col("first_line").alias("line"))
    end = F.struct(
        *KEY_COLUMNS, (F.col("first_line") + F.col("n_compared")).alias("line")
    )
    earliest = suspects.groupBy("chunk").agg(F.min(end).alias("earliest"))
    copies = skew_join(suspects, earliest.hint("merge"), "chunk").filter(
        start >= F.col("earliest")
    )
    return copies.select(*KEY_COLUMNS, *SPAN_COLUMNS).distinct()


def _spans_to_line_numbers(copies: DataFrame) -> DataFrame:
    """(doc, variant, removed): the numbers of the lines that the copies cover, each once."""
    numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removed = F.array_distinct(F.flatten(F.collect_list(numbers)))
    return copies.groupBy(*KEY_COLUMNS).agg(removed.alias("removed"))


def _remove_lines(lines: Column, removed: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(kept, lambda number: F.get(lines, number)), "\n")
