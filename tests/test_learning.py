"""Tests for the ML models: test set metrics, label leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.tables import START_TIME, create_df, create_pages_df, read_rows
from webindex import schemas
from webindex.learning import changes, relevance, spam, topics
from webindex.plans import learning
from webindex.queries import learning as queries
from webindex.queries.inputs import load, get_table_path


def held_out(snapshot):
    """Return the test split, asserting that it is large enough and that the saved model loads."""
    test_pdf = snapshot.read().where("split = 'test'").toPandas()
    assert PipelineModel.load(snapshot.facts["model"]).stages
    assert snapshot.facts["test_rows"] == len(test_pdf) >= 500
    return test_pdf


def area_under_roc(labels, scores) -> float:
    labels = labels.to_numpy(bool)
    scores = scores.to_numpy()
    return float(
        np.mean(np.sign(np.subtract.outer(scores[labels], scores[~labels])) + 1) / 2
    )


def latest_labels(data_dir: str, label_col: str) -> dict:
    reviews = sorted(
        read_rows(data_dir, "page_reviews"), key=lambda row: row["review_id"]
    )
    labels = {
        row["url"]: ("train" if row["review_id"] % 5 else "test", row[label_col])
        for row in reviews
        if row[label_col] is not None
    }
    return defaultdict(lambda: ("unlabelled", None), labels)


def test_spam_model_meets_auc_threshold(spark, large_dir, tmp_path):
    inputs = get_table_path(large_dir, "page_store"), get_table_path(
        large_dir, "page_reviews"
    )
    snapshot = learning.train_spam_model(spark, *inputs, str(tmp_path))
    test_pdf = held_out(snapshot)
    auc = area_under_roc(test_pdf.is_spam, test_pdf.spam_score)
    assert auc >= 0.8 and snapshot.facts["held_out"] == pytest.approx(auc, abs=0.01)


def test_topic_model_meets_accuracy_threshold(spark, large_dir, tmp_path):
    inputs = get_table_path(large_dir, "page_store"), get_table_path(
        large_dir, "page_reviews"
    )
    snapshot = learning.train_topic_model(spark, *inputs, str(tmp_path))
    test_pdf = held_out(snapshot)
    accuracy = (test_pdf.topic == test_pdf.predicted_topic).mean()
    assert accuracy >= 0.7 and snapshot.facts["held_out"] == pytest.approx(accuracy)


def test_relevance_model_beats_mean_baseline(spark, large_dir, tmp_path):
    inputs = get_table_path(large_dir, "judgments"), get_table_path(
        large_dir, "page_store"
    )
    snapshot = learning.train_relevance_model(spark, *inputs, str(tmp_path))
    test_pdf = held_out(snapshot)
    mean = snapshot.read().where("split = 'train'").agg(F.avg("grade")).first()[0]
    rmse, baseline_rmse = (
        np.sqrt(np.mean((test_pdf.grade - pred) ** 2))
        for pred in (test_pdf.score, mean)
    )
    assert rmse <= 0.8 * baseline_rmse and snapshot.facts["held_out"] == pytest.approx(
        rmse
    )


def test_change_model_meets_auc_threshold(spark, large_dir, tmp_path):
    log_path = get_table_path(large_dir, "fetch_log")
    snapshot = learning.train_change_model(
        spark, log_path, queries.CHANGE_TEST_START, str(tmp_path)
    )
    test_pdf = held_out(snapshot)
    auc = area_under_roc(test_pdf.changed, test_pdf.change_score)
    assert auc >= 0.7 and snapshot.facts["held_out"] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    ("learn", "label", "changed_label"),
    [
        (spam.learn_spam, "is_spam", "NOT is_spam"),
        (topics.learn_topics, "topic", "topic || '!'"),
    ],
)
def test_held_out_reviews_do_not_leak_into_scores(
    spark, odd_dir, tmp_path, learn, label, changed_label
):
    pages_df = load(spark, odd_dir, "page_store")
    reviews_df = load(spark, odd_dir, "page_reviews")
    scores_df = learn(pages_df, reviews_df, str(tmp_path)).read()
    labels = latest_labels(odd_dir, label)
    page_rows = read_rows(odd_dir, "page_store")
    urls = [
        page["url"]
        for page in page_rows
        if label == "is_spam" or page["title"] is not None
    ]
    assert_rows(
        scores_df.select("url", "split", label), [(url, *labels[url]) for url in urls]
    )
    assert None not in [row[-1] for row in collect_rows(scores_df)]

    relabelled_df = reviews_df.withColumn(
        label, F.expr(f"if(review_id % 5 = 0, {changed_label}, {label})")
    )
    rescored_df = learn(pages_df, relabelled_df, str(tmp_path)).read()
    assert_rows(rescored_df.drop(label), collect_rows(scores_df.drop(label)))


def test_held_out_grades_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    judgments_df = load(spark, odd_dir, "judgments")
    pages_df = load(spark, odd_dir, "page_store")
    grades_by_pair = defaultdict(list)
    ids_by_phrase = defaultdict(list)
    for judgment_id, phrase, url, grade in collect_rows(
        judgments_df.where("grade BETWEEN 0 AND 3")
    ):
        grades_by_pair[phrase, url].append(grade)
        ids_by_phrase[phrase].append(judgment_id)
    test_phrases = [
        phrase for phrase in ids_by_phrase if min(ids_by_phrase[phrase]) % 5 == 0
    ]
    scores_df = relevance.learn_relevance(judgments_df, pages_df, str(tmp_path)).read()
    assert test_phrases and all(0 <= row[-1] <= 3 for row in collect_rows(scores_df))
    splits = {
        phrase: "test" if phrase in test_phrases else "train"
        for phrase in ids_by_phrase
    }
    expected = [
        (*pair, splits[pair[0]], np.mean(grades))
        for pair, grades in grades_by_pair.items()
    ]
    assert_rows(scores_df.drop("score"), expected)

    flipped_grade = F.when(
        F.col("phrase").isin(test_phrases), 3 - F.col("grade")
    ).otherwise(F.col("grade"))
    rescored = relevance.learn_relevance(
        judgments_df.withColumn("grade", flipped_grade), pages_df, str(tmp_path)
    )
    assert_rows(rescored.read().drop("grade"), collect_rows(scores_df.drop("grade")))


def test_target_fetch_does_not_leak_into_change_score(spark, tmp_path):
    def compute_scores(last_content):
        contents = [None, "", "new", "new", "newer", last_content]
        times = [START_TIME + timedelta(hours=hour) for hour in range(len(contents))]
        rows = [
            (i, "a", 2, "", contents[i], None, None, ts, ts)
            for i, ts in enumerate(times)
        ]
        log_df = create_df(spark, rows + rows[:2], schemas.FETCH_LOG_SCHEMA)
        return sorted(
            collect_rows(changes.learn_changes(log_df, times[-1], str(tmp_path)).read())
        )

    unchanged = compute_scores("newer")
    changed = compute_scores("newest")
    labels = [
        ("train", False),
        ("train", True),
        ("train", False),
        ("train", True),
        ("test", False),
    ]
    assert [row[2:4] for row in unchanged] == labels and changed[-1][3] is True
    assert [row[4] for row in changed] == pytest.approx([row[4] for row in unchanged])


@pytest.mark.parametrize("review_id", [1, 5], ids=["one training label", "none"])
def test_models_score_every_page_with_one_or_no_training_labels(
    spark, tmp_path, review_id
):
    pages_df = create_pages_df(spark, {"a": ["b"], "b": []})
    output_dir = str(tmp_path)
    reviews_df = create_df(
        spark, [(review_id, "a", "arts", False)], schemas.PAGE_REVIEWS_SCHEMA
    )
    judgments_df = create_df(
        spark, [(review_id, "a", "unknown", 0)], schemas.JUDGMENTS_SCHEMA
    )
    assert (
        spam.learn_spam(pages_df, reviews_df, output_dir)
        .read()
        .where("spam_score <= 0.5")
        .count()
        == 2
    )
    relevance_df = relevance.learn_relevance(judgments_df, pages_df, output_dir).read()
    assert relevance_df.where("score <= 3").count() == 1
    topics_df = (
        topics.learn_topics(pages_df, reviews_df, output_dir)
        .read()
        .select("predicted_topic")
    )
    assert_rows(topics_df, [("arts" if review_id == 1 else None,)] * 2)


def test_clustering_returns_one_row_per_keyword_with_cluster_size(spark, data_dir):
    rows = collect_rows(queries.learn_keyword_clusters(spark, data_dir))
    keywords = {posting["keyword"] for posting in read_rows(data_dir, "index_store")}
    sizes = Counter(cluster for _, cluster, *_ in rows if cluster is not None)
    assert sorted(row[0] for row in rows) == sorted(keywords) and len(sizes) > 1
    assert all(size == sizes.get(cluster) for _, cluster, size, _ in rows)
