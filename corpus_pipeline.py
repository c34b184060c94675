"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in the shared directory and read back, so losing an executor never
recomputes an earlier stage. All stages but the last preserve their input columns, regardless of
column names. Every stage processes long texts untruncated and returns no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.llm.classifier import filter_by_score, train_classifier
from webindex.llm.cli import main
from webindex.llm.line_dedup import drop_repeated_chunks
from webindex.llm.minhash import Similarity
from webindex.llm.mixing import resample_documents
from webindex.llm.near_dedup import drop_near_duplicates
from webindex.llm.packing import pack_pieces
from webindex.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_LENGTH,
    STANDARD_MIXTURE,
    load,
)
from webindex.llm.tokens import get_default_tokenizer_path, tokenize_documents
from webindex.llm.workspace import store, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels table and filter by score. Null text is treated as empty."""
    model = train_classifier(docs, load(spark, sf_dir, "labels"))
    return filter_by_score(docs, model, MIN_QUALITY_SCORE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents left empty. Blank texts pass through."""
    return drop_repeated_chunks(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest ID. Blank texts are never grouped."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words."""
    return resample_documents(docs, STANDARD_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicate and empty ones, and pack the pieces into sequences."""
    pieces = tokenize_documents(docs, get_default_tokenizer_path(), SEQUENCE_LENGTH)
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(
        *["doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")],
        *["sequence_id", "offset", "ids"],
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    sys.exit(main({"run": run}))
