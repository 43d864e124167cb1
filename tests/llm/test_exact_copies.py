from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from cartrank.llm import exact_copies
from cartrank.llm.corpus import LAP_ROWS
from cartrank.llm.exact_copies import (
    POINT,
    PRIMES,
    find_exact_duplicates,
    drop_exact_duplicates,
    fingerprints,
)
from cartrank.llm.joins import bloom_prefilter
from cartrank.sources.scratch import materialise
from tests.llm.builders import (
    documents,
    ascii_lower,
    generate_text,
    with_clashing_columns,
)

LARGE_TEXT = generate_text(Random(4), 40_000, "cc")
ROWS = [
    *enumerate([None, "", " ", "Abc", "aBC", "abc ", "É", "é", "a\x00", "a"]),
    *enumerate(
        [LARGE_TEXT, LARGE_TEXT.replace("q", "Q"), LARGE_TEXT[:-1] + "x"], start=10
    ),
    *[
        (20, "twice"),
        (20, "twice"),
        (21, "one id"),
        (21, "two texts"),
        (None, "abc"),
        (None, "only null"),
    ],
    *((doc_id, "A hot text") for doc_id in range(100, 400)),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


def found(groups_df):
    return Counter(map(tuple, groups_df.drop("text_key").collect()))


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    assert found(
        find_exact_duplicates(with_clashing_columns(documents(spark, ROWS)))
    ) == Counter(reference_exact_dedup(ROWS))


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rows = list(
        enumerate(["aaaaaac", "aaaaaae", "AAAAAAC", "caaaaaa", "aaaaaaE", "aaaaaac"])
    )
    texts_df = documents(spark, rows).selectExpr("doc_id AS document", "text")
    assert (
        fingerprints(texts_df, primes=[2]).select("fingerprint").distinct().count() == 1
    )
    assert found(
        find_exact_duplicates(documents(spark, rows), chunk_bytes=3, primes=[2])
    ) == Counter(reference_exact_dedup(rows))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 65536])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    text = LARGE_TEXT[: chunk_bytes * 3 + 50].title()
    data, residues = ascii_lower(text).encode(), []
    for prime in PRIMES:
        value = 0
        for byte in reversed(data):
            value = (value * POINT + byte) % prime
        residues.append(value)
    texts_df = documents(spark, [(1, text)] * 2).selectExpr(
        "doc_id AS document", "text"
    )
    assert tuple(fingerprints(texts_df, chunk_bytes).first()) == (
        1,
        2,
        (len(data), *residues),
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row[0] for row in reference_exact_dedup(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_heavily_duplicated_row_preserves_count_and_is_marked_kept_once(spark):
    num_copies = 2 * LAP_ROWS + 1
    groups_df = find_exact_duplicates(
        documents(spark, [(1, "again")] * num_copies)
    ).select("keep_id", "group_size", "kept")
    assert Counter(map(tuple, groups_df.collect())) == {
        (1, num_copies, True): 1,
        (1, num_copies, False): num_copies - 1,
    }


def test_duplicates_are_verified_without_materialising_text(spark, monkeypatch):
    materialised_types = set()

    def materialise_spy(df):
        materialised_types.update(dtype for _, dtype in df.dtypes)
        return materialise(df)

    monkeypatch.setattr(exact_copies, "materialise", materialise_spy)
    rows = [(1, "Größe"), (2, "gRößE"), (3, "GRÖßE"), (4, "größe"), (4, "größe")]
    assert found(
        find_exact_duplicates(documents(spark, rows), chunk_bytes=3)
    ) == Counter(reference_exact_dedup(rows))
    assert materialised_types and not materialised_types & {"binary", "string"}


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 5000, 10)) and len(candidate_ids) < 510
