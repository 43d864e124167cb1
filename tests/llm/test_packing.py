from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartrank.functions.frames import create_small_df
from cartrank.llm.packing import best_fit, lower_bound, pack_pieces
from cartrank.llm.tokens import CachingTokenizer, tokenize_into_pieces
from tests.llm.builders import documents, generate_text, with_clashing_columns

CHUNK_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_STRINGS = [
    *"ab'sS.,1éΣİ漢😀 \t\n\x0b\x1c\x85\xa0\u0301\u0338=\x00",
    "<|endoftext|>",
    "'ll",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return CachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=15).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    caching_tokenizer, reference_tokenizer = encoders
    token_ids, bounds = caching_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, bounds)[1:-1]] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=6))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths):
    min_bins = min(
        len(set(best_fit(np.array(order), 20))) for order in permutations(lengths)
    )
    assert -(-sum(lengths) // 20) <= lower_bound(np.array(lengths, int), 20) <= min_bins


def test_lower_bound_can_be_tighter_than_volume_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 6), 100) == 6


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit(np.array([7, 6, 6, 4, 3, 3, 2, 1]), 10).tolist() == [
        0,
        1,
        2,
        2,
        0,
        1,
        3,
        1,
    ]


def test_exchanges_reduce_sequence_count_and_keep_packing_valid(spark):
    rng = Random(18)
    rows = [(doc_id, 0, rng.randint(15, 70)) for doc_id in range(1500)] + [
        (None, 0, 100),
        (1, 0, 1),
        (1, 0, 1),
    ]
    chunks_df = with_clashing_columns(create_small_df(spark, rows, CHUNK_SCHEMA))
    baseline, repacked = (
        pack_pieces(chunks_df, 100, partition_pieces=60, exchanges=count)
        for count in (0, 3)
    )
    packed_rows = repacked.pieces.orderBy("offset").collect()
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append(row)
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= 100
    certificates = repacked.certificates.collect()
    assert all(row.bins >= row.lower_bound for row in certificates)
    assert sum(row.bins for row in certificates) == len(sequences)
    assert len(sequences) < sum(row.bins for row in baseline.certificates.collect())


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rng = Random(19)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000, "bb"),
        *(generate_text(rng, size) for size in range(40)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)), tokenizer_path, 64, 1
    )
    packing = pack_pieces(chunks_df, 64)
    actual = Counter()
    for row in packing.sequences().collect():
        chunks = np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        actual.update(
            (doc_id, *chunk.tolist()) for doc_id, chunk in zip(row.doc_ids, chunks)
        )
    assert actual == expected
    assert packing.pieces.filter("start != 64 * piece").isEmpty()


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert pack_pieces(create_small_df(spark, [], CHUNK_SCHEMA), 10).pieces.isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], CHUNK_SCHEMA
            ),
            10,
        )


def test_hot_doc_id_does_not_cause_partition_skew(spark):
    rows = [(doc_id, 0, 10) for doc_id in range(300)] + [(7, 0, 10)] * 900
    packing = pack_pieces(
        create_small_df(spark, rows, CHUNK_SCHEMA), 10, partition_pieces=100
    )
    packed_rows = packing.pieces.collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert len({row.sequence_id for row in packed_rows}) == len(rows)
    assert max(row.bins for row in packing.certificates.collect()) <= 200
