"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its byte n-grams and its entry in a lexicon of frequent words. Each document has only
one label, so the CRF is trained on synthetic code-switched sequences spliced from passages of different documents. The
learned transitions keep the label stable across ambiguous words while still allowing a switch, such as for a quotation.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from cartrank.llm.chain import ChainPosterior
from cartrank.llm.corpus import unpack_row, pack_row
from cartrank.llm.texts import (
    Words,
    lengths_to_offsets,
    fibonacci_hash,
    lists,
    offsets_to_segment_ids,
    text_udf,
    lookup_indices,
    records,
    to_bytes,
    replace_invalid_utf8,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_GRAM_BYTES = (1, 2, 3, 4)
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_SLOT_BITS = 17
_SAMPLE_HASH_RANGE = 1 << 62
_PASSAGE_CHARACTERS = 400
_MEAN_RUN_WORDS, _RUNS_PER_CHAIN = 30, 4
_EPOCHS, _BATCHES, _LEARNING_RATE = 4, 8, 0.08


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: one row per language, with one column per feature slot or next language."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score``, ``certainty`` and ``lang_spans`` columns of ``docs``.

        Predictions use the full ``text`` and no other column. ``lang_pred`` is the language with the largest expected
        share of the words that contain a letter, with ties broken in code point order, and ``score`` is that share.
        ``lang_spans`` lists the UTF-8 byte ranges over which the most likely language is constant, and ``certainty``
        is the mean probability of each word's most likely language. Null texts and texts without letters are labelled
        ``und`` with score and certainty 0, as is every text if the model has no languages.
        """
        labelled = docs.select(pack_row(), self._prediction().alias("found")).select(
            "row", "found.*"
        )
        return unpack_row(labelled, "lang_pred", "score", "certainty", "lang_spans")

    def keep_identified(self, docs: DataFrame, min_certainty: float = 0.5) -> DataFrame:
        """Return the rows whose ``certainty`` exceeds ``min_certainty``.

        Texts that switch between known languages are kept, even if no language covers a majority of the words. If the
        model has no languages, return the rows whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(_LETTER_PATTERN))
        return docs.filter(self._prediction()["certainty"] > min_certainty)

    def _prediction(self) -> Column:
        spans_ddl = "lang_spans array<struct<lang string, start int, stop int>>"
        return text_udf(
            self.predict,
            f"struct<lang_pred string, score double, certainty double, {spans_ddl}>",
        )("text")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``label`` for one batch of texts."""
        words = Words.of(replace_invalid_utf8(texts))
        vocabulary, word_ids = words.vocabulary()
        valid_indices = np.flatnonzero(
            _has_letter(vocabulary)[word_ids] & bool(self.languages)
        )
        offsets = np.searchsorted(valid_indices, words.bounds)
        text_ids = offsets_to_segment_ids(offsets)
        word_counts = np.diff(offsets)
        emissions = (
            _Features.of(vocabulary, self.lexicon)
            .emissions(self.weights)
            .take(word_ids[valid_indices], axis=1)
        )
        marginals = ChainPosterior.of(emissions, self.transitions, offsets).marginals()

        lang_names = pa.array([*self.languages, UNDETERMINED])
        shares = (
            np.array([np.bincount(text_ids, row, len(texts)) for row in marginals])
            / word_counts.clip(1)
        ).round(9)
        labels = marginals.argmax(axis=0)
        span_offsets = np.flatnonzero(
            np.diff(text_ids * len(lang_names) + labels, prepend=-1, append=-1)
        )
        span_starts = span_offsets[:-1]
        text_starts = words.byte_bounds[text_ids[span_offsets[:-1]]]
        spans = records(
            lang=lang_names.take(labels[span_starts]),
            start=(words.starts[valid_indices[span_starts]] - text_starts).astype(
                np.int32
            ),
            stop=(words.ends[valid_indices[span_offsets[1:] - 1]] - text_starts).astype(
                np.int32
            ),
        )
        return records(
            lang_pred=lang_names.take(
                np.where(word_counts > 0, shares.argmax(axis=0), len(self.languages))
            ),
            score=shares.max(axis=0),
            certainty=(
                np.bincount(text_ids, marginals.max(axis=0), len(texts))
                / word_counts.clip(1)
            ).round(9),
            lang_spans=lists(spans, np.searchsorted(span_starts, offsets)),
        )


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = 1000,
    lexicon_size: int = 20_000,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a bounded sample: for each language, one passage at a random offset from each of at most
    ``passages_per_language`` distinct texts. Sampling is by text hash, so it is independent of ids and partitioning.
    """
    sample = _sample_passages(docs, passages_per_language, seed)
    languages, passage_labels = np.unique(
        sample["lang"].to_numpy(), return_inverse=True
    )
    words = Words.of(replace_invalid_utf8(sample["passage"].combine_chunks()))
    vocabulary, word_ids = words.vocabulary()
    has_letter = _has_letter(vocabulary)[word_ids]
    word_ids = word_ids[has_letter]
    passage_ids = offsets_to_segment_ids(words.bounds)[has_letter]

    counts = pa.Table.from_struct_array(
        _normalise_words(vocabulary).take(word_ids).value_counts()
    )
    frequent = counts.filter(pc.field("counts") > 1).sort_by(
        [("counts", "descending"), ("values", "ascending")]
    )
    lexicon = pa.array(frequent["values"][:lexicon_size].to_pylist(), pa.string())
    num_labels = max(len(languages), 1)
    weights = np.zeros((num_labels, (1 << _SLOT_BITS) + len(lexicon) + 1), np.float32)
    model = LanguageModel(
        tuple(languages), lexicon, weights, np.zeros((num_labels, num_labels))
    )
    if len(word_ids):
        _train(
            model,
            vocabulary,
            word_ids,
            passage_labels[passage_ids],
            passage_ids,
            np.random.default_rng(seed),
        )
    return model


def _sample_passages(docs: DataFrame, per_language: int, seed: int) -> pa.Table:
    """Sample passages from each language's lowest-hash texts. An approximate distinct count sets the hash threshold."""
    labelled = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    hashed = labelled.withColumn(
        "draw", pmod(xxhash64(lit(seed), "text"), lit(_SAMPLE_HASH_RANGE))
    )
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    pool_size = 2 * per_language + 50
    thresholds = (
        lit(value)
        for lang, n in counts
        for value in (lang, _SAMPLE_HASH_RANGE * pool_size // max(n, pool_size))
    )
    sample = hashed.filter(
        col("draw") < create_map(*thresholds).cast("map<string, long>")[col("lang")]
    )
    start = (
        pmod("draw", greatest(length("text") - _PASSAGE_CHARACTERS, lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    passages = sample.select(
        "lang", "draw", substring("text", start, _PASSAGE_CHARACTERS).alias("passage")
    )
    candidates = (
        passages.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    langs = candidates["lang"].to_numpy()
    return candidates.filter(
        np.arange(len(candidates)) - np.searchsorted(langs, langs) < per_language
    )


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation)


def _slots(values: np.ndarray, feature_type: int) -> np.ndarray:
    """Hash features of up to seven bytes to slots. Slot 0 marks an absent feature, and its weight stays 0."""
    return fibonacci_hash(values | np.uint64(feature_type << 56), _SLOT_BITS)


@dataclass(frozen=True)
class _Features:
    """Feature slots for a batch of words: n-grams (one column per byte), and lexicon and affixes (one per word)."""

    of_bytes: np.ndarray
    of_words: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon: pa.Array) -> _Features:
        normalised = _normalise_words(words)
        data, offsets = to_bytes(normalised)
        word_ids = offsets_to_segment_ids(offsets)
        lengths = np.diff(offsets)
        windows = np.ndarray(
            len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1
        ).copy()
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        ngram_slots = []
        word_slots = [(1 << _SLOT_BITS) + lookup_indices(normalised, lexicon)]
        for size in _GRAM_BYTES:
            ngram_slots.append(
                _slots(windows[:-1] & np.uint64(256**size - 1), size)
                * (remaining_bytes >= size)
            )
        for size in _AFFIX_BYTES:
            for kind, starts in ((8, offsets[:-1]), (16, (offsets[1:] - size).clip(0))):
                word_slots.append(
                    _slots(windows[starts] & np.uint64(256**size - 1), kind + size)
                    * (lengths >= size)
                )
        return cls(np.array(ngram_slots), np.array(word_slots), word_ids)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        num_words = self.of_words.shape[1]
        ngram_scores = [
            np.bincount(self.owners, row.take(self.of_bytes).sum(axis=0), num_words)
            for row in weights
        ]
        return np.array(ngram_scores) + weights.take(self.of_words, axis=1).sum(axis=1)

    def gradient(self, errors: np.ndarray, num_slots: int) -> np.ndarray:
        """Compute one language's weight gradient by accumulating per-word errors into feature slots."""
        gradient = np.bincount(
            self.of_words.ravel(), np.tile(errors, len(self.of_words)), num_slots
        )
        gradient += np.bincount(
            self.of_bytes.ravel(),
            np.tile(errors[self.owners], len(self.of_bytes)),
            num_slots,
        )
        gradient[0] = 0
        return gradient


def _train(
    model: LanguageModel,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    passage_ids: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place with AdaGrad, maximising conditional likelihood on sequences resampled each epoch."""
    num_languages, num_slots = model.weights.shape
    parameters = (model.weights, model.transitions)
    learning_rates = (_LEARNING_RATE, 8 * _LEARNING_RATE)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(_EPOCHS):
        is_boundary = (np.diff(passage_ids) != 0) | (
            rng.random(len(word_ids) - 1) < 1 / _MEAN_RUN_WORDS
        )
        runs = np.split(np.arange(len(word_ids)), np.flatnonzero(is_boundary) + 1)
        for batch in np.array_split(
            rng.permutation(len(runs)), min(_BATCHES, len(runs))
        ):
            indices = np.concatenate([runs[run] for run in batch])
            offsets = np.append(
                lengths_to_offsets([len(runs[run]) for run in batch])[
                    ::_RUNS_PER_CHAIN
                ],
                len(indices),
            )
            unique_ids, inverse = np.unique(word_ids[indices], return_inverse=True)
            features = _Features.of(vocabulary.take(unique_ids), model.lexicon)
            posterior = ChainPosterior.of(
                features.emissions(model.weights)[:, inverse],
                model.transitions,
                offsets,
            )

            targets = np.eye(num_languages)[:, labels[indices]]
            errors = [
                np.bincount(inverse, row) for row in targets - posterior.marginals()
            ]
            gradients = (
                np.array([features.gradient(row, num_slots) for row in errors]),
                (targets[:, :-1] * ~posterior.is_first[1:]) @ targets[:, 1:].T
                - posterior.expected_transitions(),
            )
            for parameter, rate, accumulator, gradient in zip(
                parameters, learning_rates, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += rate * gradient / np.sqrt(accumulator)
