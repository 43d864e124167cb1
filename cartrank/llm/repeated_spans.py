"""Deduplicate repeated passages using sliding spans of sentences.

A span is a minimal sequence of consecutive sentences with at least ``span_words`` words, so a few short sentences that
recur by chance are not treated as duplicates. Every sentence starts one span and ends one. All spans are hashed and
matched across the corpus, and the sentences of every occurrence after the first are removed.

Passages need not align with sentence boundaries, so every *window* of ``2 * span_words + 1`` consecutive words is also
a span. A window's *anchor* is the minimum hash of its ``span_words``-word shingles, so equal windows have equal
anchors. Adjacent windows with the same anchor form a *run*, which is compared as a unit. Individual windows only need
to be compared when runs with the same anchor differ.

As in a partial aggregation, each task first marks the duplicates among its own spans. Even if a third of all documents
share a passage, only one occurrence per million spans has to be compared globally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    isnull,
    length,
    lit,
    rank,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cartrank.llm.corpus import DOC_KEY, with_doc_key, join_decisions, unpack_row
from cartrank.llm.texts import (
    Words,
    lengths_to_offsets,
    ascii_lower,
    offsets_to_segment_ids,
    split_batches,
)
from cartrank.sources.scratch import materialise

SPAN_WORDS = 25
COMBINE_BUFFER_SPANS = 1_000_000

_BATCH_SPANS = 1 << 16
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITION_KEY = (*DOC_KEY, "start")
# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


def remove_repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Return ``docs`` with every word in a previously seen span removed from ``text``.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Spans are compared by a 96-bit
    hash of their ASCII-lowercased words, and runs by a 64-bit hash and their anchor. A sentence ends at ``.``, ``!`` or
    ``?`` followed by whitespace, or at a line break. Sentences longer than ``span_words`` words are split into chunks,
    counting from the end. A repeated passage of more than twice that length is removed in full, regardless of sentence
    boundaries.

    Adds or overwrites two columns: ``removed``, the disjoint UTF-8 byte ranges that were removed (including trailing
    whitespace), and ``removed_bytes``. All other bytes are preserved. Null texts and texts shorter than a span are
    unchanged. Duplicate rows are treated as one document and get the same result.
    """
    keyed_docs = with_doc_key(docs)
    window_words = 2 * span_words + 1

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combine_batches(
            (
                _extract_sentence_spans(batch, span_words)
                for batch in split_batches(batches)
            ),
            _mark_local_repeats,
        )

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(map(_unpack_batch, batches))
        return _combine_batches(
            (_extract_window_spans(batch, window_words) for batch in chunks),
            _mark_local_repeats,
        )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combine_batches(
            (
                _extract_anchor_runs(batch, span_words, window_words)
                for batch in split_batches(batches)
            ),
            _mark_local_anchors,
        )

    base_schema = f"{keyed_docs.select(*DOC_KEY).schema.toDDL()}, start int, stop int, digest long"
    span_schema = f"{base_schema}, check int, is_repeat boolean"
    run_schema = f"{base_schema}, anchor long, is_repeat boolean, is_first boolean, varies boolean"
    sentence_ranges = materialise(
        _find_repeated_ranges(keyed_docs.mapInArrow(find_spans, span_schema))
    )
    run_ranges = materialise(
        _find_repeated_runs(keyed_docs.mapInArrow(find_runs, run_schema))
    )
    # Both joins use full rows so that they can reuse a single shuffle of the texts.
    unresolved_docs = join_decisions(
        docs, run_ranges.filter("size(unsettled) > 0").drop("covered"), "inner"
    )
    window_ranges = _find_repeated_ranges(
        unresolved_docs.mapInArrow(find_windows, span_schema)
    )
    all_ranges = sentence_ranges.unionByName(window_ranges).unionByName(
        run_ranges.filter("size(covered) > 0").drop("unsettled")
    )
    doc_ranges = (
        all_ranges.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_list("covered")).alias("covered"))
    )
    return _remove_byte_ranges(
        join_decisions(docs, _merge_overlapping_ranges(doc_ranges), "left")
    )


def _find_repeated_ranges(spans: DataFrame) -> DataFrame:
    """Return the byte ranges ``covered`` by previously seen spans in each document."""
    # Known repeats need no further comparison, so salt them by position to avoid hot keys.
    salted_key = when(col("is_repeat"), xxhash64(*_POSITION_KEY)).otherwise(
        col("digest")
    )
    digest_window = Window.partitionBy("digest", "check", "is_repeat").orderBy(
        *map(asc_nulls_last, _POSITION_KEY)
    )
    ranked = spans.withColumn("digest", salted_key).withColumn(
        "occurrence", rank().over(digest_window)
    )
    return _collect_ranges(ranked, covered="is_repeat OR occurrence > 1")


def _find_repeated_runs(runs: DataFrame) -> DataFrame:
    """Return the byte ranges ``covered`` by previously seen runs in each document, and its ``unsettled`` runs.

    An ``unsettled`` run is not a repeat but shares its anchor with a different run, so some of its windows may repeat.
    """
    salted_key = when(col("is_first"), col("anchor")).otherwise(
        xxhash64(*_POSITION_KEY)
    )
    anchor_window = Window.partitionBy("anchor")
    digest_window = Window.partitionBy("anchor", "digest").orderBy(
        *map(asc_nulls_last, _POSITION_KEY)
    )
    flags = {
        "varies": F.max("varies").over(anchor_window)
        | (F.min("digest").over(anchor_window) != F.max("digest").over(anchor_window)),
        "is_repeat": col("is_repeat") | (rank().over(digest_window) > 1),
    }
    flagged = (
        runs.withColumn("anchor", salted_key).repartition("anchor").withColumns(flags)
    )
    return _collect_ranges(
        flagged, covered="is_repeat", unsettled="varies AND NOT is_repeat"
    )


def _collect_ranges(spans: DataFrame, **conditions: str) -> DataFrame:
    """Collect each document's matching ``start:stop`` ranges into one column per named condition."""
    span = struct("start", "stop")
    aggregations = (
        collect_set(when(expr(condition), span)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        spans.filter(" OR ".join(conditions.values()))
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(*aggregations)
    )


def _extract_anchor_runs(
    batch: pa.RecordBatch, anchor_words: int, window_words: int
) -> pa.RecordBatch:
    """Return one span per run of windows with their ``anchor`` at the same word. Windows within a run are distinct."""
    words = Words.of(ascii_lower(batch["text"]))
    vocabulary, codes = words.vocabulary()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    word_hashes = np.pad(word_hashes[codes], (0, window_words))
    shingles_per_window = window_words - anchor_words + 1
    shingle_hashes = np.zeros(len(words) + shingles_per_window, np.uint64)
    for shift in range(anchor_words):
        shingle_hashes += word_hashes[shift : shift + len(shingle_hashes)]
        shingle_hashes *= _HASH_BASE
    anchors = shingle_hashes[: len(words)].copy()
    for shift in range(1, shingles_per_window):
        np.minimum(anchors, shingle_hashes[shift : shift + len(words)], out=anchors)
    is_run_start = np.zeros(len(words) + 1, bool)
    is_run_start[1:] = anchors == shingle_hashes[: len(words)]
    is_run_start[1:-1] |= anchors[1:] != anchors[:-1]
    is_run_start[words.bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    row_indices = np.searchsorted(words.bounds, run_offsets[:-1], "right") - 1
    starts = run_offsets[:-1]
    stops = np.minimum(
        run_offsets[1:] - 1 + window_words, words.bounds[row_indices + 1]
    )
    is_complete = stops - starts >= window_words
    spans = _build_span_batch(
        batch, words, starts[is_complete], stops[is_complete], row_indices[is_complete]
    ).drop_columns("check")
    return spans.append_column(
        "anchor", pa.array(anchors[starts[is_complete]].view(np.int64))
    )


def _extract_sentence_spans(batch: pa.RecordBatch, span_words: int) -> pa.RecordBatch:
    words = Words.of(ascii_lower(batch["text"]))
    return _build_span_batch(batch, words, *_span_word_bounds(words, span_words))


def _unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    key_columns = {name: batch["document"].field(name) for name in DOC_KEY}
    return pa.record_batch(
        key_columns
        | {"text": batch["row"].field("text"), "unsettled": batch["unsettled"]}
    )


def _extract_window_spans(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Return one span per window in the ``unsettled`` runs of each text."""
    words = Words.of(ascii_lower(batch["text"]))
    runs = batch["unsettled"].flatten()
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(batch["unsettled"].value_lengths().to_numpy())
    )
    text_starts = words.byte_bounds[row_indices]
    run_starts, run_stops = (
        np.searchsorted(words.starts, text_starts + offsets.to_numpy())
        for offsets in runs.flatten()
    )
    window_offsets = lengths_to_offsets(run_stops - run_starts - window_words + 1)
    run_ids = offsets_to_segment_ids(window_offsets)
    window_starts = (
        run_starts[run_ids] + np.arange(len(run_ids)) - window_offsets[run_ids]
    )
    return _build_span_batch(
        batch, words, window_starts, window_starts + window_words, row_indices[run_ids]
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    row_indices: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per span with its ``DOC_KEY``, ``start:stop`` byte range and hash (``digest`` and ``check``)."""
    hashes = np.frombuffer(
        b"".join(map(xxh3_128_digest, words.phrases(starts, stops))), np.int64
    )
    text_starts = words.byte_bounds[row_indices]
    text_ends = words.byte_bounds[row_indices + 1]
    next_word_starts = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends
    )
    span_columns = {
        "start": (words.starts[starts] - text_starts).astype(np.int32),
        "stop": (next_word_starts - text_starts).astype(np.int32),
        "digest": hashes[0::2],
        "check": hashes[1::2].astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOC_KEY} | span_columns
    )


def _combine_batches(
    batches: Iterable[pa.RecordBatch], combiner: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Buffer the batches and apply ``combiner`` to about ``COMBINE_BUFFER_SPANS`` rows at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= COMBINE_BUFFER_SPANS:
            yield from combiner(
                pa.Table.from_batches(buffer).combine_chunks()
            ).to_batches(_BATCH_SPANS)
            buffer = []
    if buffer:
        yield from combiner(pa.Table.from_batches(buffer).combine_chunks()).to_batches(
            _BATCH_SPANS
        )


def _mark_local_repeats(spans: pa.Table) -> pa.Table:
    """Set ``is_repeat`` on all but the first local occurrence of each span, and drop spans from duplicate rows."""
    spans = spans.sort_by(
        [(name, "ascending") for name in ("digest", "check", *_POSITION_KEY)]
    )
    is_repeat = _equals_previous_row(spans, "digest", "check")
    is_duplicate_row = is_repeat & _equals_previous_row(spans, *_POSITION_KEY)
    return spans.append_column("is_repeat", pa.array(is_repeat)).filter(
        ~is_duplicate_row
    )


def _mark_local_anchors(runs: pa.Table) -> pa.Table:
    """Like ``_mark_local_repeats``; also set ``is_first`` on an anchor's first run and ``varies`` if its runs differ."""
    sort_keys = ("anchor", "digest", *_POSITION_KEY)
    runs = runs.sort_by([(name, "ascending") for name in sort_keys])
    runs = runs.filter(~_equals_previous_row(runs, *sort_keys))
    is_first = ~_equals_previous_row(runs, "anchor")
    is_repeat = _equals_previous_row(runs, "anchor", "digest")
    group_ids = np.cumsum(is_first)
    flags = {
        "is_repeat": is_repeat,
        "is_first": is_first,
        "varies": np.isin(group_ids, group_ids[~is_first & ~is_repeat]),
    }
    return pa.table({name: runs[name] for name in runs.column_names} | flags)


def _equals_previous_row(table: pa.Table, *column_names: str) -> np.ndarray:
    is_equal = np.arange(len(table)) > 0
    for column in table.select(column_names).columns:
        previous, current = column[:-1], column[1:]
        is_equal[1:] &= pc.coalesce(
            pc.equal(previous, current), pc.and_(previous.is_null(), current.is_null())
        ).to_numpy()
    return is_equal


def _sentence_bounds(words: Words, max_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    penultimate_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    is_start = np.zeros(len(words) + 1, bool)
    is_start[1:] = np.isin(last_byte, _STOPS) | (
        np.isin(last_byte, _CLOSERS) & np.isin(penultimate_byte, _STOPS)
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_start[words.bounds] = True
    offsets = np.flatnonzero(is_start)
    words_to_end = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(words))
    is_start[:-1] |= words_to_end % max_words == 0
    return np.flatnonzero(is_start)


def _span_word_bounds(
    words: Words, span_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``start:stop`` word range and row index of each distinct span."""
    offsets = _sentence_bounds(words, span_words)
    indices = np.arange(len(offsets))
    forward_stops = np.searchsorted(offsets, offsets + span_words)
    backward_starts = np.searchsorted(offsets, offsets - span_words, "right") - 1
    starts_span = forward_stops < len(offsets)
    ends_extra_span = (backward_starts >= 0) & (
        forward_stops[backward_starts] != indices
    )
    starts = offsets[
        np.concatenate([indices[starts_span], backward_starts[ends_extra_span]])
    ]
    stops = offsets[
        np.concatenate([forward_stops[starts_span], indices[ends_extra_span]])
    ]
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    within_text = stops <= words.bounds[row_indices + 1]
    return starts[within_text], stops[within_text], row_indices[within_text]


def _merge_overlapping_ranges(doc_ranges: DataFrame) -> DataFrame:
    """Merge overlapping ``covered`` ranges. Sorting starts and stops independently also handles nested ranges."""
    endpoints = doc_ranges.selectExpr(
        *DOC_KEY,
        "sort_array(covered.start) AS starts",
        "sort_array(covered.stop) AS stops",
    )
    return endpoints.selectExpr(
        *DOC_KEY,
        "filter(starts, (edge, i) -> i = 0 OR edge > get(stops, i - 1)) AS start",
        "filter(stops, (edge, i) -> i + 1 = size(stops) OR edge < get(starts, i + 1)) AS stop",
    )


def _remove_byte_ranges(df: DataFrame) -> DataFrame:
    """Remove the byte ranges given by the ``start`` and ``stop`` arrays from each text."""
    df = df.withColumn("content", col("row.text").cast("binary"))
    retained_segments = zip_with(
        array_prepend("stop", 0),
        array_append("start", length("content")),
        lambda start, stop: substring("content", start + 1, stop - start).cast(
            "string"
        ),
    )
    text = when(isnull("start"), col("row.text")).otherwise(
        array_join(retained_segments, "")
    )
    removed = coalesce(arrays_zip("start", "stop"), array())
    cleaned = df.select(
        col("row").withField("text", text).alias("row"), removed.alias("removed")
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return unpack_row(
        cleaned.withColumn("removed_bytes", removed_bytes), "removed", "removed_bytes"
    )
