"""Integration tests for the queries and the corpus pipeline, using the shared test tables."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from cartrank.llm import queries, queries_sql
from cartrank.llm.corpus import read_table
from cartrank.sources.scratch import materialise
from tests.compare import assert_same_rows, run_sql
from tests.llm.builders import (
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return {
        row.doc_id: row for row in read_table(spark, data_dir, "documents").collect()
    }


def collect_per_document(result_df, docs, fold=None):
    """Collect rows, asserting one per document and, if given, that ``held_out`` matches ``fold`` (count, index)."""
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert not fold or all(
        row.held_out == (crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    return rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["url_verdicts", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_held_out_toxic_documents_score_higher(spark, data_dir, docs):
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    rows = [
        row
        for row in collect_per_document(
            queries.toxicity_scores(spark, data_dir), docs, (5, 0)
        )
        if row.held_out
    ]
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.8
    assert (clean_scores >= 0.5).mean() < 0.05
    assert all(row.predicted == (row.score >= 0.5) for row in rows)


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, docs):
    rows = collect_per_document(
        queries.document_languages(spark, data_dir), docs, (4, 2)
    )
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id].lang for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_text_has_low_bits_per_byte(spark, data_dir, docs):
    rows = collect_per_document(
        queries.text_probabilities(spark, data_dir), docs, (10, 0)
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.4
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, data_dir, docs):
    rows = collect_per_document(queries.near_duplicates(spark, data_dir), docs)
    assert all(
        row.fingerprint == f"{reference_simhash(docs[row.doc_id].text) % 2**64:016x}"
        for row in rows[:100]
    )


def test_span_dedup_empties_later_duplicates_and_leaves_most_documents_unchanged(
    spark, data_dir, docs
):
    rows = collect_per_document(queries.texts_without_repeats(spark, data_dir), docs)
    first_id_by_text = {
        docs[doc_id].text: doc_id for doc_id in sorted(docs, reverse=True)
    }
    duplicates = [
        row
        for row in rows
        if first_id_by_text[text := docs[row.doc_id].text] != row.doc_id
        and len(text.split()) >= 25
    ]
    assert duplicates and all(not row.text.strip() for row in duplicates)
    assert np.mean([row.text == docs[row.doc_id].text for row in rows]) > 0.75


def test_source_mix_is_one_and_a_half_times_corpus_size(spark, data_dir, docs):
    rows = collect_per_document(queries.source_mix(spark, data_dir), docs)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=10
    )


def test_similar_vectors_meets_recall_target(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    exact_neighbours = np.argsort(
        -vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    )[:, 1:6]
    rows = queries.similar_vectors(spark, data_dir).collect()
    assert len(rows) == 5 * len(vectors[::50])
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows]) >= 0.9
    )


def test_packing_uses_at_most_one_extra_sequence(spark, data_dir, docs):
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows if row.piece == 0) == sorted(docs)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(row.length for row in rows) // 4096 + 2
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark):
    rng = Random(20)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    ]
    long_text = generate_text(rng, 20_000)
    multilingual_text = " ".join(generate_text(rng, 30, lang) for lang in SYLLABLES)
    rows += [
        (50, None),
        (51, "12 34"),
        (52, "漢字", None),
        (53, long_text),
        (54, long_text + " kaki"),
        (55, rows[0][1].upper()),
    ]
    rows += [
        rows[1],
        (56, multilingual_text, None),
        (None, generate_text(rng, 50), None, None),
    ]
    df, id_counts = with_clashing_columns(documents(spark, rows)), [
        Counter(row[0] for row in rows)
    ]
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialise(stage(spark, df, "unused"))
        assert df.dtypes == input_dtypes
        id_counts.append(Counter(row.doc_id for row in df.collect()))
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [{50, 51, 52}, {0, 1}, {54}]
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, df, "unused").collect()
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == id_counts[4]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
