from __future__ import annotations

import os
import sys
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartrank.llm import texts, tokens
from cartrank.llm.queries import TOKENIZER_NAME
from cartrank.llm.tokens import CachingTokenizer

WORDS = list(map("".join, product("abdeiklmno", repeat=4)))


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).read_text("utf-8")


def test_word_cache_avoids_per_word_python_allocations(definition):
    encoder = CachingTokenizer(definition)
    batch = pa.array([" ".join(WORDS)])
    blocks_before = sys.getallocatedblocks()
    encoder.encode(batch)
    assert len(encoder._remembered) > 0.9 * len(WORDS)
    assert sys.getallocatedblocks() - blocks_before < len(WORDS) / 4


@pytest.mark.parametrize(("slots", "room"), [(7, 100), (4096, 100), (4096, 10_000)])
def test_token_ids_are_correct_with_hash_collisions_or_full_cache(
    definition, monkeypatch, slots, room
):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", slots)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", room)
    encoder = CachingTokenizer(definition)
    text = " ".join([*WORDS[:500], "x1", "Größe?!", "long" * 20])
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert encoder.goes_by_word
    assert [encoder.encode(pa.array([text]))[0].tolist() for _ in range(2)] == [
        expected
    ] * 2


def test_split_batches_releases_unused_memory_after_each_slice(monkeypatch):
    release_calls = []
    monkeypatch.setattr(texts, "SLICE_BYTES", 4)
    monkeypatch.setattr(
        pa,
        "default_memory_pool",
        lambda: SimpleNamespace(release_unused=lambda: release_calls.append(1)),
    )
    assert (
        len(list(texts.split_batches([pa.record_batch({"text": WORDS[:3]})])))
        == len(release_calls)
        == 3
    )
