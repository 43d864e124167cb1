from __future__ import annotations

import re
from collections import Counter
from itertools import cycle
from random import Random

import pytest

from cartrank.functions.frames import create_small_df
from cartrank.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.builders import (
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
    split_words,
)

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def reference_mixture_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_plan_meets_source_budgets_regardless_of_partitioning(spark, uncoalesced):
    rng = Random(2)
    sources = [None, "", "Z", "a", "é", "\uffff", "😀", *(f"s{i}" for i in range(150))]
    rows = [
        (doc_id, rng.choice(["hot", *rng.sample(sources, 2)]), rng.randint(0, 90))
        for doc_id in range(3000)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "a", 7),
        (None, "a", 7),
        (3001, "empty", None),
        (3002, "giant", 50_000),
    ]
    docs_df = with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SIZE_SCHEMA))
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    plan_rows = plan_df.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    partial_doc_counts = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
        partial_doc_counts[row.source] += bool(row.size and row.taken % row.size)
    targets = reference_mixture_targets(source_sizes)

    assert len(plan_rows) == len(rows) and plan_df.columns == [
        *docs_df.columns,
        "source_size",
        "target",
        "taken",
    ]
    assert all(row.target == pytest.approx(targets[row.source]) for row in plan_rows)
    assert all(row.source_size == source_sizes[row.source] for row in plan_rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )
    assert all(0 <= row.taken <= 2 * (row.size or 0) for row in plan_rows)
    assert max(partial_doc_counts.values()) == 1
    assert Counter(
        plan_mix(
            docs_df.repartition(5), assign_cyclic_weights(docs_df, (5, 2, 1))
        ).collect()
    ) == Counter(plan_rows)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(plan_df)
    )


def test_mixed_documents_match_target_word_counts(spark):
    rng = Random(3)
    rows = [
        (
            doc_id,
            f" {generate_text(rng, 9)}\n\t{generate_text(rng, 4)} ",
            "aa",
            f"s{doc_id % 3}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (60, None, None, None),
        (61, " ", "aa", "s0"),
        (62, generate_text(rng, 30_000), "aa", "s2"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    original_texts = {row[0]: row[1] for row in rows}
    mixed_df = mix_documents(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in mixed_df.collect():
        sampled_sizes[row.source] += len(split_words(row.text))
        assert original_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
    assert mixed_df.columns == docs_df.columns
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5
        for source, target in reference_mixture_targets(source_sizes).items()
    )


def test_plan_skips_unweighted_sources_and_caps_epochs_when_volume_is_unreachable(
    spark,
):
    docs_df = create_small_df(
        spark, [(1, "a", 10), (2, "b", 10), (3, "c", 10)], DOCUMENT_SIZE_SCHEMA
    )
    weights_df = create_small_df(
        spark, [("a", 1.0), ("b", 0.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs_df, weights_df, volume=5, max_epochs=3)
    assert dict(plan_df.select("doc_id", "taken").collect()) == {1: 30, 2: 0, 3: 0}


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()
