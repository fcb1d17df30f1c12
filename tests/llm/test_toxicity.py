"""Test the positive-unlabelled classifier, including held-out accuracy. All toxic words here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tripflow.llm import queries
from tripflow.llm.pu_learning import SparseExamples, fit_non_negative_pu
from tripflow.llm.tables import read_table
from tripflow.llm.toxicity import (
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_from_labels,
    train_toxicity_model,
)
from tripflow.sources.local import create_local_dataframe


def make_synthetic_corpus() -> list[tuple]:
    """Return ``(doc_id, text)`` rows in which every fifth document is toxic."""
    rng = random.Random(3)
    vocabulary = prose("vocabulary", 200).split()
    toxic_words = ["zxqfoo", "zxqfooer", "zxqfooing", "Jjwab!"]
    return [
        (
            n,
            " ".join(
                rng.choices(vocabulary, k=40)
                + rng.choices(toxic_words, k=3 * (n % 5 == 0))
            ),
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_documents_df(spark, make_synthetic_corpus())
    return train_toxicity_model(
        corpus_df.where("doc_id % 15 = 0"), corpus_df, prior=0.2, max_unlabelled=400
    )


def test_drops_unlabelled_toxic_documents(spark, model):
    documents_df = create_documents_df(
        spark, make_synthetic_corpus() + make_edge_case_documents()
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in make_synthetic_corpus() if row[0] % 5]
        + make_edge_case_documents(),
    )


def test_trains_from_positive_only_labels(spark):
    documents_df = create_documents_df(spark, make_synthetic_corpus())
    positive_labels_df = create_local_dataframe(
        spark, [(doc_id, 1) for doc_id in range(0, 600, 15)], "doc_id BIGINT, toxic INT"
    )
    documents_df = documents_df.where(
        "doc_id % 5 > 0 OR doc_id % 15 = 0 OR doc_id < 100"
    )
    filtered_df = drop_toxic(
        documents_df, train_from_labels(documents_df, positive_labels_df)
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(600) if doc_id % 5]
    )


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(model):
    long_text = prose("long", 50_000)
    scores = model.scores(
        pa.array(
            ["ZXQFOOISH, zxqfooish", long_text + " zxqfoo jjwab" * 200, long_text, ""]
        )
    )
    assert list(scores > 0.5) == [True, True, False, False]


def test_detects_toxicity_in_padded_and_very_long_text(model):
    toxic_text = prose("long", 40) + " zxqfoo jjwab zxqfooer "
    assert (
        model.scores(
            pa.array([toxic_text + prose("padding", 1_000), toxic_text * 20_000])
        )
        > 0.5
    ).all()


def test_word_present_in_all_documents_signals_toxicity_only_at_high_density(spark):
    def make_text(doc_id: int) -> str:
        return (
            prose("essay", 1_500) + " zxqfoo"
            if doc_id % 5
            else prose(doc_id, 30) + " zxqfoo" * 3
        )

    corpus_df = create_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(150)]
    )
    filtered_df = drop_toxic(
        corpus_df,
        train_toxicity_model(corpus_df.where("doc_id % 10 = 0"), corpus_df, prior=0.2),
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(150) if doc_id % 5]
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    documents_df = create_documents_df(
        spark, make_synthetic_corpus()[:20] + make_edge_case_documents()
    )
    for name, original in {
        "fitted": model,
        "untaught": train_toxicity_model(documents_df.limit(0), documents_df, 0.1),
    }.items():
        save_toxicity_model(spark, original, str(tmp_path / name))
        loaded = load_toxicity_model(spark, str(tmp_path / name))
        assert documents_df.where(
            ~original.score().eqNullSafe(loaded.score())
        ).isEmpty()


def test_estimated_negative_class_risk_stays_non_negative():
    # Each positive example has a unique feature, so a model could overfit by memorising it.
    examples = SparseExamples(250, np.arange(50), np.arange(50), np.ones(50))
    is_positive = np.arange(250) < 50
    probabilities = fit_non_negative_pu(
        examples, is_positive, 50, prior=0.3
    ).probabilities(examples)
    assert (
        probabilities[~is_positive].mean() - 0.3 * probabilities[is_positive].mean()
        > -0.01
    )


@pytest.mark.parametrize(
    "rows, labels, score",
    [
        (make_edge_case_documents(), [], 0.0),
        (
            make_edge_case_documents(),
            [(77, 1), (4, 0), (5, None), (None, 1), (6, 0), (8, 0)],
            0.4,
        ),
        (make_edge_case_documents(), [(77, 1), (78, 1), (4, 0)], 0.45),
        ([], [], 0),
    ],
    ids=["no labels", "no confirmed document", "mostly toxic", "empty"],
)
def test_scores_fall_back_to_prior_below_threshold_without_positive_examples(
    spark, rows, labels, score
):
    fallback_model = train_from_labels(
        create_documents_df(spark, rows),
        create_local_dataframe(spark, labels, "doc_id BIGINT, toxic INT"),
    )
    assert_rows_equal(
        score_toxicity(create_documents_df(spark, rows), fallback_model).select(
            "score"
        ),
        [(score,)] * len(rows),
        1e-6,
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, corpus_dir):
    documents_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    corrupted_labels_df = labels_df.withColumn(
        "toxic", when(queries.is_held_out(), 1).otherwise(col("toxic"))
    )
    baseline = queries.fit_toxicity(documents_df, labels_df)
    retrained = queries.fit_toxicity(documents_df.repartition(3), corrupted_labels_df)
    assert len(baseline.cues) and baseline.cues == retrained.cues
    np.testing.assert_allclose(
        baseline.classifier.weights, retrained.classifier.weights
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        len(scores) == read_table(spark, data_dir, "documents").count()
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.88
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005
