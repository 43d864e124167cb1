"""Queries that run each corpus operator on its full table with production settings. Each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    greatest,
    inline,
    lit,
    lower,
    lpad,
    size,
    struct,
)

from cartrank.llm.context_mixing import fit_context_mixing
from cartrank.llm.corpus import DOC_KEY, with_doc_key, in_fold, read_table
from cartrank.llm.exact_copies import find_exact_duplicates, normalised_sha256
from cartrank.llm.language_id import LanguageModel, fit_language_model
from cartrank.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from cartrank.llm.neighbours import find_nearest_neighbours
from cartrank.llm.packing import pack_pieces
from cartrank.llm.repeated_spans import remove_repeated_spans
from cartrank.llm.simhash import find_near_duplicates
from cartrank.llm.tokens import tokenize_into_pieces
from cartrank.llm.toxicity import fit_toxicity
from cartrank.llm.unigram import compute_unigram_scores
from cartrank.llm.url_rules import apply_url_rules
from cartrank.sources.scratch import materialise

# (number of folds, held-out fold) for each trained model.
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
PERPLEXITY_FOLD = (10, 0)
# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_MODULUS = 50
TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, with at most 2 epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models, fit with a tenth held out."""
    is_training = ~in_fold(*PERPLEXITY_FOLD)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (~is_training).alias("held_out"), "text"
    )
    scored = compute_unigram_scores(
        fit_context_mixing(docs.filter(is_training)).score(docs), is_training
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, its share of the words, and the number of language switches."""
    docs = read_table(spark, data_dir, "documents")
    labelled = train_language_identifier(docs).label(
        docs.select("doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), "text")
    )
    num_switches = greatest(size("lang_spans") - 1, lit(0))
    return labelled.select(
        "doc_id", "held_out", "lang_pred", "score", num_switches.alias("switches")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's retained row, and its normalised text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    join_key = struct(*DOC_KEY).alias("document")
    digests = (
        with_doc_key(docs)
        .select(join_key, normalised_sha256("text").alias("text_sha256"))
        .distinct()
    )
    groups = find_exact_duplicates(docs).select("*", join_key).join(digests, "document")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest cosine neighbours of each embedding whose id is divisible by ``QUERY_ID_MODULUS``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), k=5
    ).rows


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token training sequences, with a checksum of its token ids."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Train the language identifier, holding out a quarter of the documents."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the ``packed_sequences`` output for any documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    ).pieces
