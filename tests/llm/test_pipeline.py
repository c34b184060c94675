"""Per-stage and end-to-end tests for the corpus pipeline."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.samples import (
    create_documents_df,
    mutate_words,
    odd_rows,
    read_rows,
    with_conflicting_columns,
    tokenize_words,
)
from webindex.llm.cli import main
from webindex.llm.queries import QUERIES
from webindex.llm.workspace import store


def run_stages(spark, docs_df, data_dir: str) -> dict[str, list[tuple]]:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        results[name] = collect_rows(docs_df)
    return results


def test_each_stage_produces_expected_output(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    high_quality_text = next(
        text
        for doc_id, text, *_ in rows
        if labels.get(doc_id) and len(tokenize_words(text)) > 500
    )
    # Inject synthetic rows: an exact duplicate, a near-duplicate and a spam document.
    rows += [
        (10_001, high_quality_text),
        (10_002, mutate_words(high_quality_text, 0, 3)),
        (10_003, "BUY!! NOW$$$ " * 200),
    ]
    edge_case_rows = [
        (doc_id and doc_id + 20_000, *rest) for doc_id, *rest in odd_rows()
    ]
    results = run_stages(
        spark,
        with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows)),
        sample_dir,
    )
    ids_by_stage = {
        name: Counter(row[0] for row in result) for name, result in results.items()
    }

    confusion_matrix = Counter(
        (label, doc_id in ids_by_stage["quality_classifier"])
        for doc_id, label in labels.items()
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    remaining_injected_ids = [
        {10_001, 10_002, 10_003}.intersection(ids) for ids in ids_by_stage.values()
    ]
    assert remaining_injected_ids == [{10_001, 10_002}, {10_002}, set(), set(), set()]
    words_before, words_after = (
        sum(len(tokenize_words(row[1])) for row in results[name])
        for name in ("near_dedup", "source_mixing")
    )
    assert (
        words_after == pytest.approx(words_before, rel=0.1)
        and max(ids_by_stage["source_mixing"].values()) > 1
    )
    assert (
        Counter(row[0] for row in results["packing"] if row[1] == 0)
        == ids_by_stage["source_mixing"]
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_publishes_result_or_reports_error(spark, sample_dir, tmp_path, capsys):
    command = ["quality_scores", "--data", sample_dir, "--output"]
    assert main(QUERIES, [*command, f"{tmp_path}/scores"], spark) == 0
    published_df = spark.read.parquet(json.loads(capsys.readouterr().out)["published"])
    assert published_df.count() == len(read_rows(sample_dir, "documents", "doc_id"))
    assert main(QUERIES, [*command, str(tmp_path)], spark) == 1
    assert "holds other data" in capsys.readouterr().err
