"""Held-out accuracy tests for positive-unlabelled learning and the toxicity and quality classifiers."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from epimart.llm import pu_learning, queries
from epimart.llm.quality import drop_low_quality, score_quality, train_quality
from epimart.llm.toxicity import score_toxicity, train_toxicity
from epimart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_kept,
    counted,
    make_documents_df,
    generate_text,
    read_table_rows,
)

CLASSIFIERS = [(train_toxicity, score_toxicity), (train_quality, score_quality)]
QUERIES = [
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    (queries.quality_scores, "quality", 5, 0, 0.3),
]


def ids(spark, doc_ids):
    return create_small_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        return (
            rng.normal(size=(len(is_positive), 4))
            + np.outer(is_positive, [4, 4, 0, 0])
            - 2
        )

    true_labels = rng.random(4000) < prior
    model = pu_learning.fit(
        sample_features(np.ones(1500)), sample_features(true_labels), ridge=1e-3
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (model.score(sample_features(true_labels) @ model.weights) > 0.5)
            == true_labels
        )
        > 0.98
    )


@pytest.mark.parametrize(("query", "label", "n_folds", "fold", "threshold"), QUERIES)
def test_held_out_accuracy(spark, large_dir, query, label, n_folds, fold, threshold):
    label_rows = read_table_rows(large_dir, "labels", "doc_id", "quality", "toxic")
    # Exclude low-quality toxic documents from the toxicity evaluation: text that only repeats
    # a few words often no longer contains the words it was labelled toxic for.
    labels = {
        doc_id: quality if label == "quality" else toxic
        for doc_id, quality, toxic in label_rows
        if label == "quality" or quality or not toxic
    }
    result = query(spark, large_dir).collect()
    assert len(result) == len(read_table_rows(large_dir, "documents", "doc_id"))
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert row.predicted == (row.score >= threshold)
    for class_label in (0, 1):
        class_rows = [
            row
            for row in result
            if row.held_out and labels.get(row.doc_id) == class_label
        ]
        assert np.mean([row.predicted == class_label for row in class_rows]) > 0.95


@pytest.mark.parametrize(("query", "label", "n_folds", "fold", "threshold"), QUERIES)
def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, medium_dir, tmp_path, query, label, n_folds, fold, threshold
):
    is_held_out = crc32(col("doc_id").cast("string")) % n_folds == fold
    flipped_label = when(is_held_out, 1 - col(label)).otherwise(col(label))
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = queries.read_corpus_table(
        spark, medium_dir, "documents"
    ).repartition(5)
    documents_df.drop("lang", "source").write.parquet(f"{tmp_path}/documents.parquet")
    modified, original = (
        query(spark, data_dir).collect() for data_dir in (str(tmp_path), medium_dir)
    )
    assert counted(modified) == counted(original)


def test_detects_toxic_word_variants_including_at_end_of_long_text(spark):
    # The toxic word is synthetic.
    rows = [
        (n, generate_text(n) + f" xyxwug{n % 50}" * (n % 8 == 0)) for n in range(800)
    ]
    model = train_toxicity(
        make_documents_df(spark, rows), ids(spark, range(0, 800, 24))
    )
    assert model.classifier.prior == pytest.approx(1 / 8, abs=0.02)
    texts = [
        generate_text("new", 30_000),
        generate_text("new", 30_000) + " XYXWUGS!",
        "xyxwugly",
    ]
    scored_rows = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.score >= 0.7 for row in scored_rows] == [False, True, True]


def test_drops_only_low_quality_documents(spark):
    high_quality_rows = [(n, generate_text(n, 60 + n)) for n in range(400)]
    high_quality_rows += [(None, generate_text("no id")), high_quality_rows[0]]
    low_quality_rows = [
        (1000 + n, generate_text(n).upper().replace(" ", "!! ")) for n in range(30)
    ]
    low_quality_rows += [(2000 + n, f"{generate_text(n, 1)} " * 200) for n in range(30)]
    documents_df = make_documents_df(spark, high_quality_rows + low_quality_rows)
    model = train_quality(documents_df, ids(spark, range(0, 400, 2)))
    assert_rows_kept(drop_low_quality(documents_df, model), high_quality_rows)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_every_edge_case_row(spark, train, score):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result = score(
        documents_df, train(documents_df, ids(spark, [None, 1000, 2000, 2000, 2001, 9]))
    ).collect()
    assert counted(row[:1] for row in result) == counted(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in result)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_one_half_without_positives(spark, train, score, rows):
    documents_df = make_documents_df(spark, rows)
    result = score(documents_df, train(documents_df, ids(spark, []))).collect()
    assert sorted(result) == [(doc_id, 0.5) for doc_id, _ in rows]


def test_training_sample_size_is_capped(spark):
    documents_df = make_documents_df(spark, [(n, "text") for n in range(100)])
    examples = pu_learning.sample_training_examples(
        documents_df, ids(spark, range(50, 200)), 20
    ).collect()
    assert [row.doc_id >= 50 for row in examples if row.is_positive] == [True] * 20
    assert sum(row.is_unlabelled for row in examples) == 20
