"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_ID = (1 << 63) - 1
KEY_COLUMNS = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> list[Column]:
    """Build the :data:`KEY_COLUMNS`, which identify and order documents even with duplicate ids.

    A null id sorts last. Rows that share an id are distinguished by a hash of their text, and rows
    with the same id and text are treated as the same document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select (doc, variant, text) and any extra columns for every row."""
    return docs.select(*document_key(), text_or_empty().alias("text"), *extra_columns)


def null_safe_key(name: str) -> Column:
    """Encode a string column as a non-null key that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(name)), F.lit("1"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of about ``total_rows`` rows, taking the smallest key hashes.

    Keys are assumed to be distinct. Rows are pre-filtered so that the data collected into a single
    task does not grow with the table.
    """
    key_hash = F.xxhash64(key)
    is_candidate = key_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(total_rows, 1)
    return rows.filter(is_candidate).orderBy(key_hash).limit(max_rows)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with working columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse :func:`pack_row`. Each result replaces the column of the same name or is appended."""
    columns = []
    for name in rows.schema["row"].dataType.names:
        result = results.pop(name.lower(), None)
        columns.append((F.col("row")[name] if result is None else result).alias(name))
    return rows.select(
        *columns, *[result.alias(name) for name, result in results.items()]
    )
