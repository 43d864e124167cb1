"""A byte-level language model based on online logistic context mixing.

Each bit of a text is predicted from several hashed contexts: the preceding 0 to 5 bytes. A mixer combines the
predictions in the logistic domain, using a weight set gated by context confidence, and an adaptive probability map
(APM) refines the result.

A prediction depends only on the byte's *window*: the byte and its longest context. Spark can therefore count the
distinct windows in the corpus, build the context tables from those counts, and train the mixer and APM online on
shuffled shards of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartrank.llm.corpus import repeated, unpack_row, pack_row
from cartrank.llm.texts import (
    lengths_to_offsets,
    fibonacci_hash,
    ascii_lower,
    text_udf,
    cache_per_worker,
    split_batches,
    to_bytes,
)
from cartrank.sources.scratch import materialise

ORDERS = (0, 1, 2, 3, 4, 5)
TABLE_BITS = 22
SHARD_VISITS = 500_000

# Start- and end-of-text sentinels. These bytes never occur in valid UTF-8.
_START, _END = 0xFE, 0xFF
_PRIOR = 0.25
_CONFIDENCE_LEVELS = 8
_MAP_POINTS, _MAP_LIMIT = 25, 12.0
# Sizes in windows: a task's count buffer flush threshold, then the lookup, prediction and training batch sizes.
_HELD_WINDOWS = 1 << 20
_LOOKUP_WINDOWS = 1 << 16
_BLOCK_WINDOWS = 1 << 12
_STEP_WINDOWS = 1 << 8
_MEMO_BITS = 21
_MEMO_ENTRY = np.dtype([("window", np.int64), ("cost", np.int64)])
# Costs are quantised to integer multiples of this many nats, so their sums do not depend on batch boundaries.
_COST_UNIT = 2.0**-24
_STRIPE_CELLS, _CODEC = 1 << 17, "zstd"
_LEARNING_RATE = 0.06


@dataclass(frozen=True)
class ContextTableLayout:
    """Layout of the zero/one counts: one hash table per order, stored contiguously. Lower orders need fewer slots."""

    orders: Sequence[int] = ORDERS
    table_bits: int = TABLE_BITS

    def __post_init__(self) -> None:
        if (
            list(self.orders) != sorted(self.orders)
            or not 0 <= self.orders[0] <= self.orders[-1] <= 6
        ):
            raise ValueError("orders must rise from at least 0 to at most 6")

    @property
    def bits(self) -> list[int]:
        max_order = self.orders[-1]
        return [
            max(self.table_bits - 2 * (max_order - order), 8) for order in self.orders
        ]

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets([(1 << bits) + 256 for bits in self.bits])

    def windows(
        self, texts: pa.Array, block: int
    ) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return the windows for all bytes and end-of-text sentinels, and each text's offsets into them.

        The current byte is the least significant byte of its window. Windows are yielded in blocks of at most
        ``block``, regardless of text length.
        """
        data, offsets = to_bytes(ascii_lower(texts))
        mask = 256 ** (self.orders[-1] + 1) - 1
        pad_size = 7
        sentinels = np.tile(
            np.array([_END] + [_START] * pad_size, np.uint8), len(offsets)
        )
        padded = np.insert(data, np.repeat(offsets, pad_size + 1), sentinels)[1:]
        offsets = offsets + np.arange(len(offsets))
        is_target = np.ones(len(padded) - pad_size, bool)
        is_target[
            (offsets[1:] + pad_size * np.arange(len(texts)))[:, None]
            + np.arange(pad_size)
        ] = False
        parts = zip(
            _blocks(np.ndarray(len(is_target), ">i8", padded, strides=1), block),
            _blocks(is_target, block),
        )
        return (
            raw_windows[target_mask] & mask for raw_windows, target_mask in parts
        ), offsets

    def locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-order slots, bit prefixes and bit values for the eight bits of each window's current byte."""
        marked_bytes = (windows[:, None] & 0xFF) | 0x100
        shifts = np.arange(8, 0, -1)
        prefixes = marked_bytes >> shifts
        slots = np.empty((len(self.orders), len(windows), 8), np.int64)
        for row, order, bits, start in zip(slots, self.orders, self.bits, self.bounds):
            np.add(
                fibonacci_hash(windows >> 8 & 256**order - 1, bits)[:, None] + start,
                prefixes,
                out=row,
            )
        return (
            slots.reshape(len(self.orders), -1),
            prefixes.ravel(),
            (marked_bytes >> shifts - 1 & 1).ravel(),
        )


@dataclass(frozen=True)
class Mixer:
    """Trainable parameters: a weight per order and gate, and an APM correction per bit prefix and logit knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, num_orders: int) -> Mixer:
        weights = np.full(
            (num_orders, (num_orders + 1) * _CONFIDENCE_LEVELS),
            1.5 / num_orders,
            np.float32,
        )
        return cls(weights, np.zeros(256 * _MAP_POINTS, np.float32))

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return (self.weights.take(gates, axis=1) * inputs).sum(axis=0)

    def refine(
        self, logits: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM and return the refined logits, lower knot indices and interpolation fractions."""
        position = (logits.clip(-_MAP_LIMIT, _MAP_LIMIT - 1e-3) + _MAP_LIMIT) * (
            (_MAP_POINTS - 1) / (2 * _MAP_LIMIT)
        )
        lower = np.floor(position)
        knots = prefixes * _MAP_POINTS + lower.astype(np.int64)
        frac = position - lower
        return (
            logits
            + self.corrections[knots] * (1 - frac)
            + self.corrections[knots + 1] * frac,
            knots,
            frac,
        )


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: the hash table layout, a loader for the ``counts``, and the trained ``mixer``."""

    contexts: ContextTableLayout
    counts: Callable[[], np.ndarray]
    mixer: Mixer

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of ``text`` including its end sentinel, and ``bits_per_byte``.

        ASCII letters are lowercased, the sentinel counts as one byte, and null is treated as empty. The model is frozen
        during scoring, so scores do not depend on row order or partitioning. Existing columns with these names are
        replaced.
        """
        layout = self.contexts
        get_counts = self.counts
        mixer = self.mixer
        get_cache = cache_per_worker(
            docs.sparkSession,
            1 << _MEMO_BITS,
            lambda size: np.full(size, -1, _MEMO_ENTRY),
        )

        def get_costs(windows: np.ndarray) -> np.ndarray:
            """Return each window's cost, using a direct-mapped cache since most windows were seen recently."""
            cached = get_cache().take(fibonacci_hash(windows, _MEMO_BITS))
            misses = np.flatnonzero(cached["window"] != windows)
            uncached, inverse = np.unique(windows[misses], return_inverse=True)
            nats = np.concatenate(
                [
                    compute_window_log_loss(layout, get_counts(), mixer, block)
                    for block in _blocks(uncached)
                ]
            )
            entries = np.rec.fromarrays(
                [uncached, np.ceil(nats / _COST_UNIT)], _MEMO_ENTRY
            )
            get_cache()[fibonacci_hash(uncached, _MEMO_BITS)], cached[misses] = (
                entries,
                entries[inverse],
            )
            return cached["cost"]

        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            (blocks, offsets), totals = layout.windows(
                texts, _LOOKUP_WINDOWS
            ), np.zeros(len(texts), np.int64)
            for block in blocks:
                totals += np.diff(
                    lengths_to_offsets(get_costs(block))[offsets.clip(0, len(block))]
                )
                offsets = offsets - len(block)
            return pa.array(totals * _COST_UNIT / log(2))

        num_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 1
        scored = docs.select(
            pack_row(),
            text_udf(compute_code_lengths, "double")("text").alias("bits"),
            num_bytes.alias("n"),
        )
        score_cols = {
            "score": -log10(2) * col("bits"),
            "bits_per_byte": col("bits") / col("n"),
        }
        return unpack_row(scored.withColumns(score_cols), *score_cols)


def fit_context_mixing(
    docs: DataFrame, layout: ContextTableLayout = ContextTableLayout(), seed: int = 42
) -> ContextMixingModel:
    """Fit a model on every byte of ``text`` in ``docs``. If ``docs`` is empty, each byte costs eight bits.

    The window counts grow with the corpus and stay distributed. Only the hash tables are broadcast. Their size
    depends solely on ``layout`` and defaults to 45 MB before compression.
    """
    window_counts = materialise(_count_windows(docs, layout))
    get_counts = _build_count_tables(window_counts, layout)
    return ContextMixingModel(
        layout, get_counts, _train_mixer(window_counts, layout, get_counts, seed)
    )


def _blocks(values: np.ndarray, size: int = _BLOCK_WINDOWS) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def _evidence(
    counts: np.ndarray, slots: np.ndarray, own: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-order logits of a 1 bit and the gate indices. Bits in ``own`` are subtracted (leave-one-out)."""
    bit_counts = counts.take(slots, axis=0)
    zeros = bit_counts[..., 0]
    ones = bit_counts[..., 1]
    if own is not None:
        zeros = zeros - (own == 0)
        ones = ones - (own == 1)
    totals = zeros + ones
    confidence = (
        np.log2(1 + totals[-1]).astype(np.int64).clip(max=_CONFIDENCE_LEVELS - 1)
    )
    return (
        np.log((ones + _PRIOR) / (zeros + _PRIOR)),
        (totals > 0).sum(axis=0) * _CONFIDENCE_LEVELS + confidence,
    )


def compute_window_log_loss(
    layout: ContextTableLayout, counts: np.ndarray, mixer: Mixer, windows: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood, in nats, of each window's current byte."""
    slots, prefixes, bits = layout.locate(windows)
    logits, _, _ = mixer.refine(mixer.mix(*_evidence(counts, slots)), prefixes)
    return (
        np.log1p(np.exp(logits.clip(-30, 30) * (1.0 - 2 * bits)))
        .reshape(-1, 8)
        .sum(axis=1)
    )


def _count_windows(docs: DataFrame, layout: ContextTableLayout) -> DataFrame:
    """Return each distinct ``window`` with its count as ``times``. Tasks pre-aggregate in a bounded buffer."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = counts = empty = np.empty(0, np.int64)
        blocks = (
            layout.windows(batch["text"], 3 * _HELD_WINDOWS)[0]
            for batch in split_batches(batches)
        )
        for block in chain.from_iterable(blocks):
            block_windows, block_counts = np.unique(block, return_counts=True)
            buffered = np.concatenate([buffered, block_windows])
            counts = np.concatenate([counts, block_counts])
            sort_order = np.argsort(buffered, kind="stable")
            group_starts = np.flatnonzero(np.diff(buffered[sort_order], prepend=-1))
            buffered = buffered[sort_order[group_starts]]
            counts = np.add.reduceat(counts[sort_order], group_starts)
            if len(buffered) > _HELD_WINDOWS:
                yield pa.record_batch({"window": buffered, "times": counts})
                buffered = counts = empty
        yield pa.record_batch({"window": buffered, "times": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "window long, times long"
    )
    return partial_counts.groupBy("window").agg(F.sum("times").alias("times"))


def _build_count_tables(
    window_counts: DataFrame, layout: ContextTableLayout
) -> Callable[[], np.ndarray]:
    """Build the zero/one counts per context slot and return their loader. One task sums and compresses each stripe."""
    num_stripes = -(-2 * int(layout.bounds[-1]) // _STRIPE_CELLS)
    entry_dtype = np.dtype([("cell", "<i4"), ("times", "<f8")])

    def build_partial_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros((num_stripes, _STRIPE_CELLS))
        for batch in batches:
            slots, _, bits = layout.locate(batch["window"].to_numpy())
            counts = np.repeat(batch["times"].to_numpy().astype(float), 8)
            for row in slots:
                np.add.at(table.ravel(), 2 * row + bits, counts)
        for stripe, row in enumerate(table):
            if len(nonzero := np.flatnonzero(row > 0)):
                entries = np.rec.fromarrays(
                    [nonzero, row[nonzero]], entry_dtype
                ).tobytes()
                yield pa.record_batch({"stripe": [stripe], "entries": [entries]})

    def merge_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_STRIPE_CELLS)
        for batch in batches:
            for packed in batch["entries"]:
                entries = np.frombuffer(packed.as_buffer(), entry_dtype)
                totals[entries["cell"]] += entries["times"]
        compressed = pa.compress(totals.astype("<f4"), _CODEC, asbytes=True)
        yield pa.record_batch({"stripe": [key[0].as_py()], "cells": [compressed]})

    def decompress_stripes(compressed_stripes: dict[int, bytes]) -> np.ndarray:
        cells = np.zeros((num_stripes, _STRIPE_CELLS), "<f4")
        for stripe, compressed in compressed_stripes.items():
            cells[stripe] = np.frombuffer(
                pa.decompress(compressed, cells[stripe].nbytes, _CODEC), cells.dtype
            )
        return cells.reshape(-1, 2)

    partial_stripes = window_counts.mapInArrow(
        build_partial_stripes, "stripe long, entries binary"
    )
    merged_stripes = (
        partial_stripes.groupBy("stripe")
        .applyInArrow(merge_stripe, "stripe long, cells binary")
        .collect()
    )
    return cache_per_worker(
        window_counts.sparkSession, dict(merged_stripes), decompress_stripes
    )


def _train_mixer(
    window_counts: DataFrame,
    layout: ContextTableLayout,
    get_counts: Callable[[], np.ndarray],
    seed: int,
) -> Mixer:
    """Run one online pass per shard, then average the parameters, weighted by their AdaGrad accumulators.

    Frequent windows are replicated, with their weight split across replicas, so each shard is representative of the
    corpus.
    """
    initial = Mixer.untrained(len(layout.orders))
    num_windows, mean_count = window_counts.agg(count("*"), avg("times")).first()
    if not num_windows:
        return initial
    num_replicas = ceil(col("times") / mean_count)
    replicated = repeated(window_counts, num_replicas, "visit")
    weight = col("times") / num_replicas / mean_count
    shuffle_key = xxhash64(lit(seed), "window", "visit")
    shard = pmod(shuffle_key, lit(2 * num_windows // SHARD_VISITS + 1))
    sharded = replicated.select(
        "window",
        weight.alias("weight"),
        shuffle_key.alias("draw"),
        shard.alias("shard"),
    )

    def train_shard(samples: pa.Table) -> pa.Table:
        shuffled = samples.sort_by("draw")
        return _run_online_pass(
            layout,
            get_counts(),
            shuffled["window"].to_numpy(),
            shuffled["weight"].to_numpy(),
        )

    shard_params = sharded.groupBy("shard").applyInArrow(
        train_shard, "parameter long, value double, evidence double"
    )
    means = (
        shard_params.groupBy("parameter")
        .agg(expr("sum(value * evidence) / sum(evidence) AS value"))
        .toArrow()
    )
    weights, corrections = np.split(
        means.sort_by("parameter")["value"].to_numpy(), [initial.weights.size]
    )
    return Mixer(
        weights.reshape(initial.weights.shape).astype(np.float32),
        corrections.astype(np.float32),
    )


def _run_online_pass(
    layout: ContextTableLayout,
    counts: np.ndarray,
    windows: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    """Train the mixer and APM with one pass of mini-batch AdaGrad on leave-one-out predictions."""
    mixer = Mixer.untrained(len(layout.orders))
    parameters = (mixer.weights, mixer.corrections)
    accumulators = [np.ones(parameter.shape) for parameter in parameters]
    for block, block_weights in zip(
        _blocks(windows, _STEP_WINDOWS), _blocks(weights, _STEP_WINDOWS)
    ):
        slots, prefixes, bits = layout.locate(block)
        inputs, gates = _evidence(counts, slots, own=bits)
        mixed = mixer.mix(inputs, gates)
        refined, knots, frac = mixer.refine(mixed, prefixes)
        mixed_error, error = (
            bits - (1 + np.tanh(np.array([mixed, refined]) / 2)) / 2
        ) * np.repeat(block_weights, 8)
        gradients = (
            np.array(
                [
                    np.bincount(gates, row * mixed_error, mixer.weights.shape[1])
                    for row in inputs
                ]
            ),
            np.bincount(
                np.append(knots, knots + 1),
                (error * [1 - frac, frac]).ravel(),
                len(mixer.corrections),
            ),
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    values, squared_grad_sums = (
        np.concatenate(parts, axis=None, dtype=float)
        for parts in (parameters, accumulators)
    )
    return pa.table(
        {
            "parameter": np.arange(len(values)),
            "value": values,
            "evidence": squared_grad_sums,
        }
    )
