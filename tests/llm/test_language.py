"""Tests for language identification: finite-difference gradient checks and predictions on unseen text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm import gru
from kickstand.llm.language import (
    fit_language_model,
    filter_by_language,
    language_spans,
    predicted_language,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
    documents_from_texts,
)
from tests.support import bag

# The classes are imbalanced: one language dominates and another is rare.
LABELS = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 10
LABELLED = [
    document(doc_id, prose(doc_id, 20, lang), lang)
    for doc_id, lang in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(documents(spark, LABELLED + EDGE_CASE_ROWS)),
        sample_rows=60,
        steps=60,
    )


def collect_predictions(docs, model) -> list:
    return (
        docs.select("text", predicted_language(model).alias("found"))
        .select("text", "found.*")
        .collect()
    )


def test_backprop_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(rng.normal(0, 0.7, param.shape) for param in gru.initial_weights(3, 3, rng))
    )
    symbols = rng.integers(4, size=(6, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, 0] = gru.PADDING
    _, gradient = gru.loss_and_gradient(weights, symbols, labels)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                weights._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (param + delta, param - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(getattr(gradient, name), delta), rel=1e-5
        )


def test_byte_prediction_uses_bidirectional_context():
    weights = gru.initial_weights(4, 2, np.random.default_rng(0))
    middle_byte_probs = gru.label_probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[0, 1]
    assert len(set(middle_byte_probs)) == 3


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    expected = {
        prose(1000 + seed, 12, lang): lang for seed in range(20) for lang in SYLLABLES
    }
    assert {
        row.text: row.lang_pred
        for row in collect_predictions(
            documents_from_texts(spark, list(expected)), model
        )
    } == expected


def test_predicts_from_full_text_and_locates_language_spans(spark, model):
    prefix = prose(1, 500, "bb")
    body = prose(2, 3000, "aa")
    docs = documents_from_texts(spark, [prefix + body, "", None])
    prefix_bytes = len(prefix.encode())
    total_bytes = len((prefix + body).encode())
    assert collect_predictions(docs, model)[0][1:] == (
        "aa",
        pytest.approx(1 - prefix_bytes / total_bytes, abs=0.05),
    )

    spans = language_spans(docs, model).orderBy("start").collect()
    assert [span.start for span in spans] + [total_bytes] == [0] + [
        span.end for span in spans
    ]
    labels = np.repeat(
        [span.lang for span in spans], [span.end - span.start for span in spans]
    )
    assert (
        np.mean(labels == np.where(np.arange(total_bytes) < prefix_bytes, "bb", "aa"))
        > 0.98
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_filter_keeps_high_confidence_texts_in_target_languages_in_one_pass(
    spark, model
):
    multilingual_text = "".join(
        prose(1, 400, lang).encode()[:2000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = with_conflicting_columns(
        documents_from_texts(
            spark, [prose(1), prose(2, lang="bb"), multilingual_text, "123", None]
        )
    )
    filtered_df = filter_by_language(docs, model)
    assert (filtered_df.columns, set(bag(filtered_df, "doc_id"))) == (
        docs.columns,
        {(0,), (1,)},
    )
    assert (
        get_physical_plan(filtered_df).count("ArrowEvalPython"),
        "Exchange" in get_physical_plan(filtered_df),
    ) == (1, False)
    assert set(bag(filter_by_language(docs, model, languages=["bb"]), "doc_id")) == {
        (1,)
    }


def test_model_depends_only_on_texts_and_labels(spark, model):
    modified_docs = documents(spark, EDGE_CASE_ROWS + LABELLED[::-1]).withColumns(
        {"doc_id": F.lit(1), "source": F.lit("x")}
    )
    retrained = fit_language_model(modified_docs, sample_rows=60, steps=60)
    assert all(map(np.array_equal, retrained.weights, model.weights))


def test_model_fit_without_labels_predicts_undetermined(spark):
    untrained = fit_language_model(documents(spark, [document(1, "word", lang=None)]))
    docs = documents_from_texts(spark, ["a", "1"])
    assert {row[1:] for row in collect_predictions(docs, untrained)} == {("und", 0)}
    assert bag(filter_by_language(docs, untrained), "text") == {("a",): 1}
    assert language_spans(docs, untrained).isEmpty()
