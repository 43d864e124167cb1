from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from cartrank.llm.chain import ChainPosterior
from cartrank.llm.language_id import fit_language_model
from tests.llm.builders import (
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(10)
    rows = [
        (doc_id, generate_text(rng, 50, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 40)
    ]
    return documents(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "aa"),
            (200, "123", "digits"),
            (201, "kakiku", None),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(with_clashing_columns(training))


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, 1, 6, 0, 7, 2, 5, 7])
    emissions = rng.normal(0, 2, (3, bounds[-1]))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, stop in pairwise(np.unique(bounds)):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        positions = np.arange(start, stop)
        weights = np.exp(
            emissions[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path, positions] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = ChainPosterior.of(emissions, transitions, bounds)
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.expected_transitions(), transition_counts)


def test_labels_language_spans_in_code_switched_text(spark, model):
    rng = Random(11)
    segment_specs = [("cc", 10), ("aa", 30_000), ("bb", 8), ("cc", 45_000)]
    segments = [
        (lang, generate_text(rng, num_words, lang)) for lang, num_words in segment_specs
    ]
    text = " ".join(segment for _, segment in segments)
    row = model.label(documents(spark, [(1, text)])).first()
    assert [
        (span.lang, text.encode()[span.start : span.stop].decode())
        for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.01))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_keeps_multilingual_text_without_majority_language(spark, model):
    rng = Random(12)
    docs_df = documents(
        spark, [(1, " ".join(generate_text(rng, 30, lang) for lang in SYLLABLES))]
    )
    row = model.label(docs_df).first()
    assert row.score < 0.4 and row.certainty > 0.9
    assert model.keep_identified(docs_df).count() == 1


def test_labels_and_filters_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- 😀 ²"),
        (None, "schung berlich", None, None),
        (5, "Kakiku!"),
        (5, "Kakiku!"),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (6, "漢字")]))
    predictions = model.label(docs_df).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
    ]
    assert predictions[6].lang_pred in model.languages == tuple(SYLLABLES)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    assert all(row["a.b"] == row.size == "mine" for row in predictions)
    assert [row.doc_id for row in model.keep_identified(docs_df).collect()] == [
        None,
        5,
        5,
    ]


def test_training_sample_is_independent_of_ids_and_row_order(training):
    shuffled_df = training.withColumn("doc_id", -training.doc_id).repartition(3)
    original_model, shuffled_model = (
        fit_language_model(df, passages_per_language=10)
        for df in (training, shuffled_df)
    )
    np.testing.assert_array_equal(original_model.weights, shuffled_model.weights)


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "kaki"), (2, "7")])
    assert [row.lang_pred for row in untrained_model.label(docs_df).collect()] == [
        "und",
        "und",
    ]
    assert [
        row.doc_id for row in untrained_model.keep_identified(docs_df).collect()
    ] == [1]
    assert untrained_model.label(documents(spark, [])).isEmpty()
