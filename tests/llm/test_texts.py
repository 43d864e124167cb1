from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartrank.llm import texts
from cartrank.llm.texts import Words
from tests.llm.builders import split_words


@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0abé😀\x00", max_size=12), max_size=6
    )
)
def test_words_are_split_on_ascii_whitespace(batch):
    words = Words.of(pa.array(["skipped", *batch], pa.string())[1:])
    vocabulary, codes = words.vocabulary()
    decoded_words = vocabulary.take(codes).to_pylist()
    assert [decoded_words[start:stop] for start, stop in pairwise(words.bounds)] == [
        split_words(text) for text in batch
    ]
    nonempty_indices = np.flatnonzero(np.diff(words.bounds))
    expected_phrases = [
        " ".join(split_words(batch[i])).encode() for i in nonempty_indices
    ]
    assert (
        list(
            words.phrases(
                words.bounds[nonempty_indices], words.bounds[nonempty_indices + 1]
            )
        )
        == expected_phrases
    )


def test_lowercases_and_replaces_invalid_utf8_in_sliced_batch():
    # The invalid UTF-8 bytes are synthetic test data.
    sliced_batch = pa.array([b"Skipped", "ÉA".encode(), None, b"B\xffC"]).view(
        pa.string()
    )[1:]
    assert texts.replace_invalid_utf8(texts.ascii_lower(sliced_batch)).to_pylist() == [
        "Éa",
        "",
        "b\ufffdc",
    ]


def test_slices_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    batch = pa.array(["abcd", None, "efgh", "x" * 35, "", "abcdefgh", "ab"])
    slices = [batch[row_slice].to_pylist() for row_slice in texts.slice_by_bytes(batch)]
    assert sum(slices, []) == batch.to_pylist()
    assert len(slices) == 3
