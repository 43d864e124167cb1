from __future__ import annotations

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartrank.llm.context_mixing import (
    ContextMixingModel,
    ContextTableLayout,
    Mixer,
    fit_context_mixing,
    compute_window_log_loss,
)
from cartrank.llm.unigram import compute_unigram_scores
from tests.llm.builders import (
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

SMALL_CONTEXTS = ContextTableLayout(table_bits=18)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(14)
    rows = [(None, None), *((1, generate_text(rng, 80, "bb")) for _ in range(300))]
    return fit_context_mixing(documents(spark, rows), SMALL_CONTEXTS)


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_unigram_scores_match_additive_smoothing_formula(spark, common_words):
    rng = Random(15)
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(80)] + [
        None,
        "",
        "KA É\xa0é",
        generate_text(rng, 20_000),
    ]
    texts += ["x" * 5000 + suffix for suffix in "aab"]
    rows = [*enumerate(texts), (1, texts[1]), (None, "ka ki unseen")]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if (doc_id or 0) % 3
        for token in [*split_words(text), None]
    )
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "original", col("text")
    )
    scored_rows = compute_unigram_scores(
        docs_df, col("doc_id") % 3 != 0, common_words=common_words
    ).collect()
    assert Counter((row.doc_id, row.original) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        token_counts = [
            train_counts[token] for token in [*split_words(row.original), None]
        ]
        log_prob = sum(
            log10(
                (count + 0.1) / (train_counts.total() + 0.1 * (len(train_counts) + 1))
            )
            for count in token_counts
        )
        assert row[-4:] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            train_counts.total(),
            pytest.approx(log_prob, rel=1e-11),
        )


def test_windows_contain_each_byte_and_its_preceding_context():
    blocks, bounds = ContextTableLayout(orders=(0, 2)).windows(
        pa.array(["Abc", None, "é"]), block=3
    )
    expected = [b"\xfe\xfea", b"\xfeab", b"abc", b"bc\xff", b"\xfe\xfe\xff"]
    expected += [b"\xfe\xfe\xc3", b"\xfe\xc3\xa9", b"\xc3\xa9\xff"]
    assert [
        window.to_bytes(3) for block in blocks for window in block.tolist()
    ] == expected
    assert bounds.tolist() == [0, 4, 5, 8]


@pytest.mark.parametrize("context", [b" lich", b"qqqqq", b"\xfe" * 5])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp(
        -compute_window_log_loss(SMALL_CONTEXTS, model.counts(), model.mixer, windows)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_in_domain_text_has_lowest_loss_and_mixer_training_reduces_it(spark, model):
    rng = Random(16)
    in_domain_text = generate_text(rng, 3000, "bb")
    docs_df = documents(
        spark,
        enumerate(
            [
                in_domain_text,
                "".join(rng.sample(in_domain_text, len(in_domain_text))),
                generate_text(rng, 3000, "aa"),
            ]
        ),
    )
    in_domain_loss, shuffled_loss, other_lang_loss = (
        row.bits_per_byte for row in model.score(docs_df).collect()
    )
    untrained_row = (
        ContextMixingModel(
            SMALL_CONTEXTS, model.counts, Mixer.untrained(len(SMALL_CONTEXTS.orders))
        )
        .score(docs_df)
        .first()
    )
    assert in_domain_loss < 1.2 < 4 < min(shuffled_loss, other_lang_loss)
    assert in_domain_loss < untrained_row.bits_per_byte


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    long_text = generate_text(Random(17), 60_000, "bb")
    rows = [
        (1, None),
        (None, ""),
        (2, "SCHung"),
        (2, "schung"),
        (3, long_text),
        (4, long_text + " qx"),
    ]
    scored_rows = model.score(with_clashing_columns(documents(spark, rows))).collect()
    scores = [row.score for row in scored_rows]
    assert (
        scores[0] == scores[1] < 0
        and scores[2] == scores[3]
        and scores[4] > scores[5] + 1
    )
    assert [
        row.score for row in model.score(documents(spark, rows).coalesce(1)).collect()
    ] == scores


def test_empty_training_set_gives_uniform_probabilities(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "abc")])
    untrained_model = fit_context_mixing(empty_df, SMALL_CONTEXTS)
    assert untrained_model.score(docs_df).first().bits_per_byte == pytest.approx(8)
    assert compute_unigram_scores(docs_df, lit(False)).first()[-4:] == (2, 0, 0, 0.0)
    assert compute_unigram_scores(untrained_model.score(empty_df), lit(True)).isEmpty()
