"""Tests for the toxicity model. The insults and the slur 'zorblax' are synthetic test data."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartrank.functions.frames import create_small_df
from cartrank.llm.toxicity import fit_toxicity
from tests.llm.builders import documents, generate_text, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: Random, is_toxic: bool) -> str:
    return " ".join(
        [
            generate_text(rng, rng.randint(5, 60)),
            "you zorblax, zorblax!" * is_toxic,
            generate_text(rng, 5),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    rows = [(doc_id, text(rng, doc_id % 5 == 0)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(410)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (5, 0),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[0], (401, None), (402, ""), (None, "no id")])
    )
    labels = with_clashing_columns(create_small_df(spark, labels, LABEL_SCHEMA))
    return fit_toxicity(docs_df, labels, trees=4, max_examples=350)


def test_detects_plain_and_obfuscated_learned_slur_in_unseen_texts(spark, model):
    rng = Random(13)
    texts = [text(rng, i % 2 == 1) for i in range(40)]
    texts += [original.replace("zorblax", "Z0RBL4X") for original in texts[:4]]
    scores = np.array(
        [row.score for row in model.score(documents(spark, enumerate(texts))).collect()]
    )
    assert 0 <= scores[0::2].max() < 0.1 < 0.9 < scores[1::2].min() <= 1


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    rows = [
        (1, None),
        (None, "", None, None),
        (2, " "),
        (3, "ß" * 300_000),
        (4, generate_text(Random(0), 50_000)),
        (1, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == 6 and scored_rows[0].score == scored_rows[1].score
    assert all(0 <= row.score < 0.5 and row.features == "mine" for row in scored_rows)
    assert model.score(documents(spark, [])).isEmpty()


def test_lexicon_features_match_expected_values(model):
    texts = [
        "you are an IDIOT!",
        "an idiot a b c d e f you",
        "idiot",
        "you m.o.r.o.n stuuupid 2024",
    ]
    texts.append("x " * 9999 + "jerk")
    features = replace(model.lexicon, terms=model.lexicon.terms[:0]).measure(
        pa.array(texts), np.full(5, -1)
    )
    assert features["insult_density"].tolist() == [1 / 4, 1 / 9, 1, 2 / 4, 1e-4]
    assert features["aimed_hostility_rate"].tolist() == [1 / 4, 0, 0, 2 / 4, 0]
    assert features["disguised_rate"].tolist() == [0, 0, 0, 2 / 4, 0]
    assert (
        features["shouted_rate"][0],
        features["capital_rate"][0],
        features["outcry_rate"][0],
    ) == (1 / 4, 5 / 17, 1 / 17)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (9, 0)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs_df = documents(spark, [(1, "kaki"), (2, None)])
    model = fit_toxicity(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [expected] * 2


def test_fits_with_only_two_examples(spark):
    docs_df = documents(spark, [(1, "kaki"), (2, None)])
    model = fit_toxicity(
        docs_df, create_small_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA), trees=2
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs_df).collect())
