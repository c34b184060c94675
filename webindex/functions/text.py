"""Column functions for keyword normalization, tokenization and text hashing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName

# The space and all control characters below it. Other whitespace, such as U+00A0, is not trimmed.
TRIM_CHARS = "".join(map(chr, range(0x21)))

TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_keyword(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters in the range U+0000..U+0020."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def compose_keyword(title: ColumnOrName, part: ColumnOrName, sep: str = "") -> Column:
    """Concatenate ``title``, ``sep`` and ``part``, or return just the title if ``part`` is null."""
    return F.concat_ws(sep, title, part)


def normal_anchor(anchor: ColumnOrName) -> Column:
    """Trim and lowercase the anchor text, returning null if the result is empty."""
    return F.lower(F.nullif(trim_keyword(anchor), F.lit("")))


def terms(*texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase alphanumeric terms, preserving order and skipping nulls."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(TERM_PATTERN), 0
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return the SHA-256 of the text (null as ''), to compare texts without shuffling them."""
    return F.unhex(F.sha2(or_empty(text), 256))


def term_positions(tokens: ColumnOrName) -> Column:
    """Return (term, positions) for each distinct token, with 1-based positions, in O(n log n)."""
    indexed = F.transform(
        tokens, lambda term, i: F.struct(term.alias("term"), (i + 1).alias("at"))
    )

    def group_by_term(entries: Column) -> Column:
        def build_posting(start: Column, end: Column) -> Column:
            positions = F.slice(entries, start + 1, end - start)["at"]
            return F.struct(
                entries[start]["term"].alias("term"), positions.alias("positions")
            )

        def split_at(boundaries: Column) -> Column:
            count = F.greatest(F.size(boundaries) - 1, F.lit(0))
            return F.zip_with(
                F.slice(boundaries, 1, count),
                F.slice(boundaries, 2, count),
                build_posting,
            )

        def is_boundary(index: Column) -> Column:
            return ~F.get(entries, index - 1)["term"].eqNullSafe(
                F.get(entries, index)["term"]
            )

        return _evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(entries)), is_boundary), split_at
        )

    return _evaluate_once(F.sort_array(indexed), group_by_term)


def bucket_positions(tokens: ColumnOrName, bucket_size: int) -> Column:
    """Group 1-based token positions by token hash into buckets of about ``bucket_size``."""

    def assign_buckets(num_buckets: Column) -> Column:
        bucket_ids = F.transform(
            tokens, lambda token: F.pmod(F.hash(token), num_buckets)
        )
        # Append every bucket id as a sentinel so that empty buckets keep their index.
        return F.concat(bucket_ids, F.sequence(F.lit(0), num_buckets - 1))

    buckets = term_positions(
        _evaluate_once((F.size(tokens) / bucket_size).cast("int") + 1, assign_buckets)
    )
    return F.transform(
        buckets["positions"],
        lambda positions: F.slice(positions, 1, F.size(positions) - 1),
    )


def gather_groups(values: ColumnOrName, groups: ColumnOrName) -> Column:
    """Look up the values for each group of 1-based positions."""

    def gather(array: Column, positions: Column) -> Column:
        return F.transform(positions, lambda position: F.element_at(array, position))

    return _evaluate_once(
        values,
        lambda array: F.transform(groups, lambda positions: gather(array, positions)),
    )


def _evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per inner-loop element."""
    return F.transform(F.array(value), func)[0]
