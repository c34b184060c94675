"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go ku la me ni po ru sa té vi wo zü an er in ol us".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """row doc variant chunk removed size draw target copies source_key budget score words
lines edges positions node digest component kept item shard offset col count _hash""".split()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, words_per_line: int = 12) -> str:
    """Generate ``n_words`` synthetic words, split into lines that end with a full stop."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = [
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def mutate_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words and rejoin the text with single spaces."""
    rng = random.Random(seed)
    words = tokenize_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every field, blank and very long texts, duplicate IDs and rows."""
    shared_text = generate_text("shared", 90)
    long_text = generate_text("long", 30_000)
    return [
        (1, None, None, None),
        (2, "", "en", None),
        (3, " \t\r\n\x0b\x0c ", None, "web"),
        (4, "one", "en", ""),
        (5, "Twö\u00a0wörds\u2003only 😀 \x00", "de", "web"),
        (-6, shared_text, "en", "web"),
        (7, shared_text, "en", "news"),
        (7, shared_text, "en", "news"),
        (8, generate_text("first of an id", 60), "en", "web"),
        (8, generate_text("second of an id", 60), "en", "web"),
        (9, generate_text("twice", 60), "en", "web"),
        (9, generate_text("twice", 60), "en", "web"),
        (10, long_text, "en", "books"),
        (11, f"{generate_text('opening', 30)}\n{long_text}", "en", "books"),
        (12, "a" * 3000, "en", "web"),
        (13, "a" * 70, "en", "web"),
        (14, "spam " * 500, "en", "web"),
        (None, shared_text, "en", "web"),
        (None, generate_text("nameless", 60), "en", "web"),
        (None, None, None, None),
    ]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
