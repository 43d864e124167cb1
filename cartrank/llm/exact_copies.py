"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the polynomial with its bytes as coefficients, evaluated at a fixed point modulo several primes.
Each chunk contributes its own polynomial times ``point ** offset``, so the chunks of a large text can be hashed by
different tasks and summed. Matching fingerprints only identify candidate duplicates, whose texts are then compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    decode,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    translate,
)

from cartrank.functions.frames import union_all
from cartrank.llm.corpus import DOC_KEY, with_doc_key, filter_kept_docs, repeated
from cartrank.llm.joins import bloom_prefilter, salted_join
from cartrank.llm.texts import lists, ascii_lower, text_udf, to_bytes
from cartrank.sources.scratch import materialise

# Primes below 2**29 and chunks of at most 2**16 bytes keep a chunk's dot product exact in double precision.
PRIMES = (536870909, 536870879, 536870869)
POINT = 387420499
CHUNK_BYTES = 1 << 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return the ``DOC_KEY`` columns, ``keep_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group keeps the row with the
    largest ``doc_id``; null ids sort lowest. Repeated rows all count towards ``group_size``, but at most one is kept.
    Other columns are ignored. Fingerprint collisions cost an extra pass but never change the result.
    """
    texts = with_doc_key(docs).select(struct(*DOC_KEY).alias("document"), "text")
    hashed = materialise(fingerprints(texts, chunk_bytes, primes))
    matches = _verify_duplicates(texts, hashed, chunk_bytes)
    group_sizes = materialise(
        matches.groupBy("leader").agg(F.sum("rows").alias("size"))
    )
    grouped = hashed.join(
        salted_join(matches.drop("rows"), group_sizes, "leader", ["document"]),
        "document",
        "left",
    )
    representative = coalesce("leader", "document")
    return repeated(grouped, col("rows"), "copy").select(
        "document.*",
        representative["doc_id"].alias("keep_id"),
        coalesce("size", "rows").alias("group_size"),
        ((representative == col("document")) & (col("copy") == 1)).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their columns."""
    return filter_kept_docs(docs, find_exact_duplicates(docs))


def fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return the row count and text ``fingerprint`` of each ``document``. The result is independent of chunk size."""
    if not 0 < chunk_bytes <= CHUNK_BYTES or max(primes) >= 1 << 29:
        raise ValueError(
            f"chunks hold 1 to {CHUNK_BYTES} bytes, and primes lie below 2**29"
        )
    is_large = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    large_text_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("document", "offset")
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).union(
        large_text_chunks
    )
    terms = chunks.select(
        "document",
        "offset",
        length("chunk").alias("length"),
        _polynomial_hash_terms(primes).alias("terms"),
    )
    sums = terms.groupBy("document").agg(
        count_if(col("offset") == 0).alias("rows"),
        F.max(col("offset") + col("length")).alias("length"),
        *(F.sum(col("terms")[i]).alias(f"sum_{i}") for i in range(len(primes))),
    )
    residues = (
        expr(f"sum_{i} div rows % {prime} AS residue_{i}")
        for i, prime in enumerate(primes)
    )
    return sums.select(
        "document", "rows", struct("length", *residues).alias("fingerprint")
    )


def normalised_sha256(text: Column | str) -> Column:
    """Return the hex SHA-256 of the text as normalised for comparison: ASCII-lowercased, with null treated as empty."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        data, bounds = to_bytes(ascii_lower(texts))
        return pa.array(
            [sha256(data[start:stop]).hexdigest() for start, stop in pairwise(bounds)],
            pa.string(),
        )

    return text_udf(compute_digests, "string")(text)


def _equals_ignore_case(left: str, right: str) -> Column:
    """Compare two chunks ignoring ASCII case. Decodes as Latin-1 because a chunk may split a multi-byte character."""
    lowered = [
        translate(decode(name, "ISO-8859-1"), ascii_uppercase, ascii_lowercase)
        for name in (left, right)
    ]
    return (col(left) == col(right)) | (lowered[0] == lowered[1])


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per binary ``chunk``, with its ``offset``. An empty text yields one chunk."""
    binary_texts = texts.withColumn("text", coalesce("text", lit("")).cast("binary"))
    offsets = sequence(lit(0), greatest(length("text") - 1, lit(0)), lit(chunk_bytes))
    chunks = transform(
        offsets,
        lambda pos: struct(
            pos.alias("offset"), substring("text", pos + 1, chunk_bytes).alias("chunk")
        ),
    )
    return binary_texts.select("*", inline_outer(chunks)).drop("text")


def _polynomial_hash_terms(primes: Sequence[int]) -> Column:
    """Return the contribution of the ``chunk`` at ``offset`` to its text's polynomial hash, modulo each prime."""

    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        moduli = np.array(primes)
        powers = np.ones((len(primes), 1), np.int64)
        data, bounds = to_bytes(ascii_lower(chunks))
        while powers.shape[1] < np.diff(bounds).max(initial=0):
            multipliers = np.array(
                [pow(POINT, powers.shape[1], prime) for prime in primes]
            )
            powers = np.hstack(
                [powers, powers * multipliers[:, None] % moduli[:, None]]
            )
        factors = powers.astype(float)
        hashes = np.array(
            [
                factors[:, : stop - start] @ data[start:stop]
                for start, stop in pairwise(bounds)
            ],
            np.int64,
        )
        shifts = np.array(
            [
                [pow(POINT, offset, prime) for prime in primes]
                for offset in offsets.to_pylist()
            ]
        )
        return lists(
            (hashes % moduli * shifts % moduli).ravel(),
            np.arange(len(bounds)) * len(primes),
        )

    return text_udf(hash_chunks, "array<long>")("chunk", "offset")


def _verify_duplicates(
    texts: DataFrame, doc_fingerprints: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Verify documents that share a fingerprint and return their ``document``, ``rows`` and ``leader``.

    Each candidate is compared chunk by chunk with its group's representative (``leader``), the document with the
    largest key. Candidates that do not match are regrouped and compared in the next pass.
    """
    verified, pending = [], doc_fingerprints
    while not verified or not pending.isEmpty():
        groups = pending.groupBy("fingerprint").agg(
            F.max("document").alias("leader"), count("*").alias("size")
        )
        groups = materialise(groups.filter("size > 1"))
        members = materialise(
            salted_join(pending, groups, "fingerprint", ["document"]).drop("size")
        )
        compared = materialise(
            _compare_with_representatives(
                texts, members.filter("document <> leader"), chunk_bytes
            )
        )
        for matches in (
            members.filter("document = leader"),
            compared.filter("is_equal"),
        ):
            verified.append(matches.select("document", "rows", "leader"))
        pending = compared.filter("NOT is_equal").select(*doc_fingerprints.columns)
    return union_all(verified)


def _compare_with_representatives(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add ``is_equal`` to ``candidates``: whether each ``document`` matches its representative (``leader``).

    The join key is the candidate's ``text_key``, which is available on its row without another join. Each candidate's
    text is therefore shuffled once, no text is materialised, and non-duplicates are prefiltered before the shuffle.
    """
    text_key = col("document.text_key").alias("text_key")
    variants = materialise(
        candidates.groupBy(text_key, "leader").agg(count("*").alias("size"))
    )
    rep_texts = bloom_prefilter(
        texts.withColumnRenamed("document", "leader"), variants, "leader"
    )
    rep_texts = rep_texts.join(
        variants.drop("size").hint("shuffle_hash"), "leader"
    ).dropDuplicates(["leader", "text_key"])
    rep_chunks = _split_into_chunks(rep_texts, chunk_bytes).withColumnRenamed(
        "chunk", "original"
    )
    chunks = _split_into_chunks(
        bloom_prefilter(texts, candidates, "document").select("*", text_key),
        chunk_bytes,
    )
    key_sizes = variants.groupBy("text_key").agg(F.sum("size").alias("size"))
    chunk_pairs = salted_join(
        chunks,
        rep_chunks,
        "text_key",
        ["document"],
        sizes=key_sizes,
        also_on=["offset"],
    )
    is_equal = bool_and(_equals_ignore_case("chunk", "original")).alias("is_equal")
    return candidates.join(
        chunk_pairs.groupBy("document", "leader").agg(is_equal), ["document", "leader"]
    )
