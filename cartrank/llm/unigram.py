"""Smoothed word-unigram scores, used as a baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
)

from cartrank.llm.corpus import unpack_row, pack_row
from cartrank.llm.texts import (
    Words,
    count_terms_per_text,
    lists,
    ascii_lower,
    offsets_to_segment_ids,
    text_udf,
    lookup_indices,
    records,
    split_batches,
)
from cartrank.sources.scratch import materialise

MAX_COMMON_WORDS = 1 << 19
MAX_WORD_BYTES = 64


def compute_unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace ``text`` in ``docs`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Each text is tokenised into ASCII-lowercased words plus an end token; null is treated as empty. Given ``N``
    training tokens and vocabulary size ``V``, a token with count ``c`` has probability ``(c + s) / (N + s * (V + 1))``,
    where ``s`` is ``smoothing``. ``base_score`` is the sum of the log10 probabilities. Rows with duplicate or null ids
    are included. Existing columns with the output names are overwritten.

    The ``common_words`` most frequent words use a broadcast lookup and the rest use a join, which therefore has no
    hot keys. This setting affects only the query plan, not the results.
    """
    counts = materialise(
        _count_words(
            docs.select("text", coalesce(is_training, lit(False)).alias("trains"))
        )
    )
    end_tokens = docs.filter(is_training).count()
    total_words, train_words, vocab_size = counts.agg(
        F.sum("seen"), F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = (train_words or 0) + end_tokens
    log_total = log10(train_tokens + smoothing * (vocab_size + (end_tokens > 0) + 1))

    # At most 32 * common_words words can pass this filter, which bounds the input to the top-k task.
    frequent = counts.filter(col("seen") * (32.0 * common_words) >= (total_words or 0))
    common_counts = (
        frequent.orderBy(desc("seen"), "word")
        .limit(common_words)
        .select("word", "trained")
        .toArrow()
    )
    common_scores = _score_common_words(docs, common_counts.combine_chunks(), smoothing)
    partial_scores = docs.select(
        pack_row().dropFields("text").alias("row"), common_scores.alias("local")
    )
    partial_scores = materialise(
        partial_scores.select(
            "row", "local.*", monotonically_increasing_id().alias("row_id")
        )
    )

    gain = col("times") * F.log10(1 + col("trained") / smoothing)
    rare_matches = partial_scores.select("row_id", inline("rare")).join(
        counts.filter("trained > 0").hint("shuffle_hash"), "word"
    )
    rare_scores = rare_matches.groupBy("row_id").agg(
        F.sum("times").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )
    joined = (
        partial_scores.drop("rare")
        .join(rare_scores, "row_id", "left")
        .fillna(0, ["rare_known", "rare_gain"])
    )
    total_gain = col("gain") + col("rare_gain") + log10(1 + end_tokens / smoothing)
    scores = {
        "n_tokens": col("words") + 1,
        "n_known": col("known") + col("rare_known") + int(end_tokens > 0),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": total_gain + (col("words") + 1) * (log10(smoothing) - log_total),
    }
    return unpack_row(joined.withColumns(scores), *scores)


def _build_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode words, replacing long ones with a space-prefixed hash to bound the bytes per entry."""
    vocabulary, codes = words.vocabulary()
    is_long = pc.greater(pc.binary_length(vocabulary), MAX_WORD_BYTES)
    hashes = [
        f" {sha256(word.as_buffer()).hexdigest()}"
        for word in vocabulary.filter(is_long)
    ]
    return (
        pc.replace_with_mask(vocabulary, is_long, pa.array(hashes, vocabulary.type))
        if hashes
        else vocabulary
    ), codes


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` in all texts (``seen``) and in training texts (``trained``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, scale=4):
            words = Words.of(ascii_lower(batch["text"]))
            vocabulary, codes = _build_vocabulary(words)
            is_training = np.repeat(
                batch["trains"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
            )
            counts = [
                np.bincount(subset, minlength=len(vocabulary))
                for subset in (codes, codes[is_training])
            ]
            yield pa.record_batch(
                [vocabulary.cast(pa.string()), *counts], ["word", "seen", "trained"]
            )

    partial_counts = texts.mapInArrow(
        count_batches, "word string, seen long, trained long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _score_common_words(
    docs: DataFrame, common_counts: pa.Table, smoothing: float
) -> Column:
    """Score each text's common words using a broadcast lookup table.

    Return a struct of the word count (``words``), the count of common words seen in training (``known``), their
    log-probability ``gain`` over unseen words, and the ``rare`` words missing from the table.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(ascii_lower(texts))
        table = broadcast_counts.value
        vocabulary, codes = _build_vocabulary(words)
        counts = np.full(len(vocabulary) + 1, -1)
        text_ids = offsets_to_segment_ids(words.bounds)
        counts[lookup_indices(table["word"], vocabulary)] = table["trained"].to_numpy()
        train_counts = counts.clip(0)
        is_rare = (counts < 0)[codes]
        rare_text_ids, rare_codes, rare_counts = count_terms_per_text(
            text_ids[is_rare], codes[is_rare]
        )
        return records(
            words=np.diff(words.bounds),
            known=np.bincount(
                text_ids[(train_counts > 0)[codes]], minlength=len(texts)
            ),
            gain=np.bincount(
                text_ids, np.log10(1 + train_counts / smoothing)[codes], len(texts)
            ).astype(float),
            rare=lists(
                records(
                    word=vocabulary.take(rare_codes).cast(pa.string()),
                    times=rare_counts,
                ),
                np.searchsorted(rare_text_ids, np.arange(len(texts) + 1)),
            ),
        )

    schema = "struct<words long, known long, gain double, rare array<struct<word string, times long>>>"
    return text_udf(score_batch, schema)("text")
