"""Dense text features for the toxicity classifier, and the lexicon used to compute them."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length

from cartrank.llm.texts import (
    Words,
    lengths_to_offsets,
    count_terms_per_text,
    from_bytes,
    lists,
    offsets_to_segment_ids,
    text_udf,
    lookup_indices,
    split_batches,
    to_bytes,
    replace_invalid_utf8,
)

# Common insults in English, German, French and Spanish. Corpus-specific terms are learned from the labels.
INSULTS = """
    asshole bastard bitch creep dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid
    abschaum arschloch depp dumm trottel vollidiot
    abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves youre u ur
    du dich dir dein deine euch
    tu toi te ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "outcry": "!?",
}
STEM_LENGTHS = (5, 7)
MAX_TERM_BYTES = 64
PROXIMITY_WORDS = 5
# Strength rescales the lower confidence bound of a term's toxic rate: 0 is the corpus rate, 1 is always toxic.
# A term must reach the lowest threshold to be included in the lexicon.
STRENGTH_THRESHOLDS = (0.15, 0.35, 0.55)

_CONFIDENCE_Z = 2.0


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, decode leetspeak, strip symbols and collapse runs of three or more identical letters.

    Return the normalised words and a mask of those that were obfuscated, ignoring case and surrounding punctuation.
    """
    trimmed = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    raw_bytes, offsets = to_bytes(trimmed)
    data = np.frombuffer(LEETSPEAK_TABLE, np.uint8)[raw_bytes]
    word_ids = offsets_to_segment_ids(offsets)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_repeat = np.zeros(len(data) + 2, bool)
    is_repeat[2:-1] = (
        (data[1:] == data[:-1]) & (word_ids[1:] == word_ids[:-1]) & is_letter[1:]
    )
    keep_mask = (is_letter | (data >= 0x80)) & ~(
        is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:])
    )
    normalised = from_bytes(data[keep_mask], lengths_to_offsets(keep_mask)[offsets])
    has_letter = (
        np.diff(lengths_to_offsets(is_letter & (data == raw_bytes))[offsets]) > 0
    )
    return normalised, has_letter & pc.not_equal(normalised, trimmed).to_numpy(
        zero_copy_only=False
    )


def _extract_term_forms(words: pa.Array) -> list[pa.Array]:
    """Return one array of terms per form: the whole words, then their prefixes for each stem length."""
    return [
        words,
        *(
            pc.utf8_slice_codeunits(words, 0, stem_length)
            for stem_length in STEM_LENGTHS
        ),
    ]


def _wilson_lower_bound(
    toxic: Column | np.ndarray, clean: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the lower bound of the Wilson score interval for the toxic rate."""
    total = toxic + clean + 1e-9
    z_squared = _CONFIDENCE_Z**2
    return (
        toxic
        + z_squared / 2
        - _CONFIDENCE_Z * (toxic * clean / total + z_squared / 4) ** 0.5
    ) / (total + z_squared)


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxic texts: ``form``, ``term``, and ``toxic`` and ``clean`` document frequencies."""

    terms: pa.Table
    toxic_share: float

    @classmethod
    def learn(cls, examples: DataFrame, toxic_share: float, max_terms: int) -> Lexicon:
        """Count document frequencies in ``examples`` by ``label`` and keep the ``max_terms`` most toxic terms."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = Words.of(replace_invalid_utf8(batch["text"]))
                is_toxic = batch["label"].to_numpy() == 1
                vocabulary, codes = words.vocabulary()
                for form, terms in enumerate(
                    _extract_term_forms(_normalise_words(vocabulary)[0])
                ):
                    encoded = terms.cast(pa.string()).dictionary_encode()
                    terms = encoded.dictionary
                    text_ids, term_ids, _ = count_terms_per_text(
                        offsets_to_segment_ids(words.bounds),
                        encoded.indices.to_numpy()[codes],
                    )
                    counts = np.bincount(
                        2 * term_ids + is_toxic[text_ids], minlength=2 * len(terms)
                    )
                    columns = [
                        np.full(len(terms), form, np.int32),
                        terms,
                        counts[1::2],
                        counts[0::2],
                    ]
                    yield pa.record_batch(columns, ["form", "term", "toxic", "clean"])

        schema = "form int, term string, toxic long, clean long"
        partial_counts = examples.select("text", "label").mapInArrow(
            count_terms, schema
        )
        counts = partial_counts.groupBy("form", "term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        # Leave-one-out scoring also needs terms that only reach the threshold once a clean text is excluded.
        lower_bound = _wilson_lower_bound(
            col("toxic"), greatest(col("clean") - 1, lit(0))
        )
        threshold = toxic_share + min(STRENGTH_THRESHOLDS) * (1 - toxic_share)
        toxic_terms = counts.filter(
            (lower_bound >= threshold) & (octet_length("term") <= MAX_TERM_BYTES)
        )
        return cls(
            toxic_terms.orderBy(lower_bound.desc(), "form", "term")
            .limit(max_terms)
            .toArrow(),
            toxic_share,
        )

    def features(self, text: Column | str, train_label: Column) -> Column:
        """Return each text's feature vector. Texts counted under ``train_label`` use leave-one-out counts."""

        def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
            matrix = np.column_stack(
                list(self.measure(texts, labels.fill_null(-1).to_numpy()).values())
            )
            return lists(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])

        return text_udf(extract_features, "array<double>")(
            text, train_label.cast("int")
        )

    def measure(
        self, texts: pa.Array, train_labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the features for one batch, keyed by name. All are 0 for a text without words."""
        words = Words.of(replace_invalid_utf8(texts))
        vocabulary, codes = words.vocabulary()
        normalised, is_obfuscated = _normalise_words(vocabulary)
        text_ids = offsets_to_segment_ids(words.bounds)
        word_counts = np.diff(words.bounds)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids[positions], minlength=len(texts))

        def find_positions(word_list: list[str]) -> np.ndarray:
            return np.flatnonzero(
                (lookup_indices(normalised, pa.array(word_list)) < len(word_list))[
                    codes
                ]
            )

        matches = {"insult": find_positions(INSULTS)}
        for form, terms in enumerate(_extract_term_forms(normalised)):
            positions, strengths = self._leaning(
                form, terms, codes, train_labels[text_ids]
            )
            matches |= {
                f"form_{form}_strength_{level}": positions[strengths >= threshold]
                for level, threshold in enumerate(STRENGTH_THRESHOLDS)
            }
        features = {"log_words": np.log1p(word_counts)}
        for name, positions in matches.items():
            features[f"{name}_density"] = count_per_text(positions) / word_counts.clip(
                1
            )
            features[f"{name}_evidence"] = count_per_text(positions) / np.sqrt(
                word_counts.clip(1)
            )

        hostile_idx = np.union1d(matches["insult"], matches["form_0_strength_1"])
        pronoun_idx = find_positions(SECOND_PERSON)
        window_start = np.maximum(
            hostile_idx - PROXIMITY_WORDS, words.bounds[text_ids[hostile_idx]]
        )
        window_end = np.minimum(
            hostile_idx + PROXIMITY_WORDS + 1, words.bounds[text_ids[hostile_idx] + 1]
        )
        rate_selectors = {
            "second_person": pronoun_idx,
            "aimed_hostility": hostile_idx[
                np.searchsorted(pronoun_idx, window_end)
                > np.searchsorted(pronoun_idx, window_start)
            ],
            "disguised": is_obfuscated[codes],
            "disguised_hostility": hostile_idx[is_obfuscated[codes[hostile_idx]]],
            "shouted": pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)[
                codes
            ],
        }
        features |= {
            f"{name}_rate": count_per_text(selector) / word_counts.clip(1)
            for name, selector in rate_selectors.items()
        }

        (data, offsets), byte_lengths = to_bytes(vocabulary), np.diff(words.byte_bounds)
        for name, chars in CHARACTER_CLASSES.items():
            char_counts = np.diff(
                lengths_to_offsets(np.isin(np.arange(256), list(chars.encode()))[data])[
                    offsets
                ]
            )
            features[f"{name}_rate"] = np.bincount(
                text_ids, char_counts[codes], len(texts)
            ) / byte_lengths.clip(1)
        return features

    def _leaning(
        self, form: int, terms: pa.Array, codes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words matching the lexicon in this form, and their leave-one-out strengths."""
        form_terms = self.terms.filter(pc.field("form") == form)
        term_ids = lookup_indices(terms, form_terms["term"].combine_chunks())[codes]
        positions = np.flatnonzero(term_ids < len(form_terms))
        toxic = form_terms["toxic"].to_numpy()[term_ids[positions]] - (
            labels[positions] == 1
        )
        clean = form_terms["clean"].to_numpy()[term_ids[positions]] - (
            labels[positions] == 0
        )
        return positions, (_wilson_lower_bound(toxic, clean) - self.toxic_share) / (
            1 - self.toxic_share
        )
