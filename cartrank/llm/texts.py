"""Flat-array representations of the bytes and words in a batch of texts, for executor-side kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Built = TypeVar("Built")

SLICE_BYTES = 1 << 21


def slice_by_bytes(texts: pa.Array, scale: int = 1) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``scale * SLICE_BYTES`` to limit kernel memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // (scale * SLICE_BYTES))) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_releasing_memory(chunks: Iterable[slice]) -> Iterator[slice]:
    """Yield the chunks, releasing unused Arrow memory to the OS after each one.

    Otherwise Arrow's pool retains the memory, leaving it unavailable to NumPy as the worker goes on to other kernels.
    """
    for chunk in chunks:
        yield chunk
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_releasing_memory(slice_by_bytes(batch["text"], scale))
    )


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps a text column, plus any extra columns, to one value per row."""

    @arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_releasing_memory(slice_by_bytes(columns[0]))
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return apply


def cache_per_worker(
    spark: SparkSession, payload: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter for use in kernels that lazily computes and caches ``build(payload)``.

    The payload is broadcast. Workers retain broadcasts across tasks, so ``build`` runs only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value.pop("payload"))
        return broadcast.value["built"]

    return get_or_build


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def fibonacci_hash(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values to ``bits``-bit slots by multiplying by 2**64 divided by the golden ratio."""
    return (
        values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    ).view(np.int64)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and each text's offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z in string or binary values; nulls become empty. Arrow's kernel needs offsets that start at 0."""
    return pc.ascii_lower(from_bytes(*to_bytes(texts)))


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes in the texts with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.large_string()
        )
    return texts


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Return each value's index in ``known``, or ``len(known)`` if it is not found."""
    return pc.index_in(values, known.cast(values.type)).fill_null(len(known)).to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, byte_offsets = to_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            byte_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's dictionary index, so per-word work runs once per distinct word."""
        encoded = from_bytes(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their offsets in the result."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        joined = np.full(offsets[-1], 0x20, np.uint8)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        joined[in_word] = self.data[self.in_word]
        return joined.tobytes(), offsets

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``start:stop`` range, joined by single spaces."""
        joined, offsets = self.spaced()
        return map(
            joined.__getitem__,
            map(slice, memoryview(offsets[starts]), memoryview(offsets[stops] - 1)),
        )


def count_terms_per_text(
    owners: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, word code) pairs and their counts."""
    pairs, counts = np.unique(owners << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
