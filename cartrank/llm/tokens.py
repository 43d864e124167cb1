"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartrank.llm.texts import (
    Words,
    lengths_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    cache_per_worker,
    split_batches,
    to_bytes,
    replace_invalid_utf8,
)

REMEMBERED_WORDS = 800_000
LONGEST_REMEMBERED_BYTES = 32

_ID = np.dtype("<u4")
_CALL_TEXTS, _LINE_WORDS = 256, 64
_WORD_SLOTS = 1 << 22
# Words made up of Latin-1 letters, and the punctuation that may follow them.
_PLAIN_WORD, _MARKS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$", ".,;:!?#$%&*"
_TRIAL_TEXT = " It's a\ttest,\n\n of  12 34 -- Größe?! spaces.\r\n\x0b\x0c" + " ".join(
    f"a{mark}" for mark in _MARKS
)


class _TokenIdCache:
    """Cache of token ids for short words, stored in flat arrays that use far less memory than Python objects.

    Each slot holds the first word that hashes to it. Later words that collide with it are not cached.
    """

    def __init__(self) -> None:
        self._places = np.zeros(_WORD_SLOTS, np.int32)
        self._words = self._ids = pa.array([None], pa.large_binary())

    def __len__(self) -> int:
        return len(self._words) - 1

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null on a cache miss."""
        indices = self._places[self._slots(words)]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, 0)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if len(self) >= REMEMBERED_WORDS:
            return
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= LONGEST_REMEMBERED_BYTES
        )
        slots, first_indices = np.unique(
            self._slots(words.take(cacheable)), return_index=True
        )
        free = np.flatnonzero(self._places[slots] == 0)[: REMEMBERED_WORDS - len(self)]
        self._places[slots[free]] = len(self._words) + np.arange(len(free))
        self._words = pa.concat_arrays(
            [self._words, words.take(cacheable[first_indices[free]])]
        )
        self._ids = pa.concat_arrays(
            [self._ids, ids.take(cacheable[first_indices[free]])]
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        ) % len(self._places)


class CachingTokenizer:
    """Wrapper that encodes each distinct word only once, if the tokenizer marks word ends and ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = _TokenIdCache()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_TRIAL_TEXT])
        self.goes_by_word = bool(suffix) and self._by_word(probe).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and each text's offsets."""
        data, offsets = to_bytes(
            (self._by_word if self.goes_by_word else self._whole)(
                replace_invalid_utf8(texts)
            )
        )
        return data.view(_ID), offsets // _ID.itemsize

    def _whole(self, texts: pa.Array) -> pa.Array:
        """Encode whole texts. Like the methods below, return each text's token ids as one binary value."""
        encoded = []
        strings = texts.fill_null("").to_pylist()
        for start in range(0, len(strings), _CALL_TEXTS):
            batch = self._tokenizer.encode_batch_fast(
                strings[start : start + _CALL_TEXTS], add_special_tokens=False
            )
            encoded += [array("I", encoding.ids).tobytes() for encoding in batch]
        return pa.array(encoded, pa.large_binary())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode word by word, splitting trailing punctuation from plain words to reduce cache key cardinality."""
        words = Words.of(texts)
        vocabulary, codes = words.vocabulary()
        (data, offsets), stripped = to_bytes(vocabulary), pc.ascii_rtrim(
            vocabulary, _MARKS
        )
        part_offsets = np.repeat(offsets, 2)[1:]
        part_offsets[1::2] = np.where(
            _is_plain_word(stripped),
            offsets[:-1] + pc.binary_length(stripped).to_numpy(),
            offsets[1:],
        )
        parts = from_bytes(data, part_offsets).dictionary_encode()
        word_token_ids = _concat_segments(
            self._look_up(parts.dictionary).take(parts.indices),
            np.arange(0, len(part_offsets), 2),
        )
        return _concat_segments(word_token_ids.take(codes), words.bounds)

    def _look_up(self, parts: pa.Array) -> pa.Array:
        keys = parts.view(pa.large_binary())
        cached = self._remembered.get(keys)
        misses = np.flatnonzero(cached.is_null().to_numpy(zero_copy_only=False))
        is_plain = _is_plain_word(parts.take(misses))
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        encoded = pa.concat_arrays(
            [
                self._in_lines(parts.take(plain_misses)),
                self._whole(parts.take(other_misses)),
            ]
        )
        misses = np.append(plain_misses, other_misses)
        indices = np.arange(len(parts))
        self._remembered.add(keys.take(misses), encoded)
        indices[misses] = len(parts) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _in_lines(self, plain_words: pa.Array) -> pa.Array:
        """Encode multiple plain words as one text, then split the token ids at end-of-word tokens."""
        lines = pa.LargeListArray.from_arrays(
            [*range(0, len(plain_words), _LINE_WORDS), len(plain_words)],
            plain_words.cast(pa.string()),
        )
        data, _ = to_bytes(self._whole(pc.binary_join(lines, " ")))
        word_ends = np.flatnonzero(self._ends_word[data.view(_ID)]) + 1
        if len(word_ends) != len(plain_words):
            return self._whole(plain_words)
        return from_bytes(data, np.append(0, word_ends * _ID.itemsize)).view(
            pa.large_binary()
        )


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)


def _concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each segment without copying."""
    data, byte_offsets = to_bytes(values)
    return from_bytes(data, byte_offsets[offsets]).view(pa.large_binary())


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return one row per piece with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is encoded as the token ids of its full ``text`` followed by ``eos_token_id``; a null or empty text
    yields only that id. Only documents longer than ``max_tokens`` are split, into pieces of that length plus a
    remainder. ``start`` is the piece's token offset in the document, and ``token_ids`` holds its ids as little-endian
    uint32 values. Every row is a separate document, even with a duplicate or null id, and extra columns are ignored.
    ``tokenizer_file`` is a local file in the ``tokenizers`` format and is broadcast to the executors.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession, Path(tokenizer_file).read_text("utf-8"), CachingTokenizer
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-token_counts // max_tokens))
            row_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_tokens, max_tokens
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "token_ids": from_bytes(
                    ids, lengths_to_offsets(lengths) * _ID.itemsize
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = f"{docs.select('doc_id').schema.toDDL()}, piece int, start long, length long, token_ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)
