"""Named queries that apply each corpus operator to the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.llm.classifier import is_held_out, score_documents, train_classifier
from webindex.llm.extraction import extract_main_text
from webindex.llm.line_dedup import remove_repeated_chunks
from webindex.llm.minhash import Similarity
from webindex.llm.mixing import Mixture, mix_sources
from webindex.llm.near_dedup import near_duplicate_groups
from webindex.llm.neighbours import Search, nearest_neighbours
from webindex.llm.packing import pack_pieces
from webindex.llm.quality_rules import evaluate_quality_rules
from webindex.llm.spans import total_span_length
from webindex.llm.substring_dedup import remove_repeated_words
from webindex.llm.suffix_dedup import remove_repeated_bytes
from webindex.llm.tokens import get_default_tokenizer_path, tokenize_documents
from webindex.queries.inputs import get_table_path

STANDARD_MIXTURE = Mixture(weights=(1, 2, 3), max_epochs=3)
MIN_QUALITY_SCORE = 0.3
SEQUENCE_LENGTH = 1024


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, table))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(load(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_template_lines", "n_furniture_lines"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality signals against the thresholds for its language and source."""
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality_rules(load(spark, data_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on 80% of the labels."""
    docs = load(spark, data_dir, "documents")
    scored = score_documents(
        docs, train_classifier(docs, load(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that also occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and summarise the result."""
    return remove_repeated_bytes(
        load(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that also occur earlier in the corpus, and summarise the result."""
    return remove_repeated_words(load(spark, data_dir, "documents"), window=20).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 85% word-trigram similarity."""
    groups = near_duplicate_groups(
        load(spark, data_dir, "documents"), Similarity(3, 85)
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_representative)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a source mixture the size of the corpus."""
    mixed = mix_sources(load(spark, data_dir, "documents"), STANDARD_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the documents and return each piece's position in the packed training sequences."""
    pieces = tokenize_documents(
        load(spark, data_dir, "documents"),
        get_default_tokenizer_path(),
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), Search(k=10)
    )


QUERIES = {
    query.__name__: query
    for query in (
        main_text,
        quality_rules,
        quality_scores,
        line_dedup,
        suffix_dedup,
        substring_dedup,
        near_duplicates,
        source_mix,
        packed_sequences,
        nearest_vectors,
    )
}
