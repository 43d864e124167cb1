"""Pipeline that turns raw documents into packed training sequences using the ``cartrank.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All stages except the last
preserve the columns of ``docs``, including any extra ones, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartrank.llm.corpus import read_table
from cartrank.llm.exact_copies import drop_exact_duplicates
from cartrank.llm.mixing import assign_cyclic_weights, mix_documents
from cartrank.llm.queries import (
    SOURCE_WEIGHTS,
    train_language_identifier,
    build_packing_manifest,
)
from cartrank.llm.simhash import drop_near_duplicates
from cartrank.sources.scratch import materialise


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters.

    A null ``lang`` or mixed-language text does not exclude a document. Duplicate rows are all kept or all dropped.
    """
    return train_language_identifier(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each connected component of SimHash matches."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to reach each source's target word count. Repeats keep the original ID.

    A null source is treated as its own source, and documents with no words are dropped.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 4096-token sequences, one row per chunk. Null text counts as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
