"""Mix sources to target weights using distributed prefix sums and native DataFrame functions.

Each document gets a pseudorandom hash key. Each source is range-partitioned and sorted by that key, and each range
is offset by the cumulative size of the preceding ranges. The source is then repeated for as many full epochs as fit
its budget, followed by a partial epoch that ends at the word where the budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from cartrank.functions.frames import array_literal
from cartrank.llm.corpus import unpack_row, pack_row
from cartrank.llm.ranges import estimate_num_ranges, exclusive_running_sum, with_rank
from cartrank.sources.scratch import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sort_key = coalesce(
        concat(lit(b"\x00"), col("source").cast("binary")), lit(b"\x01")
    )
    sources = materialise(docs.select("source").distinct().withColumn("key", sort_key))
    weight = get(
        array_literal(weights, "double"), (col("rank") % len(weights)).cast("int")
    )
    return with_rank(sources, "key").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute how much of each document (``doc_id``, ``source``, ``size``) to include in the mix.

    The total budget, ``volume`` times the sum of all sizes, is allocated by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Adds or
    overwrites ``source_size``, the source's ``target``, and ``taken``, the amount sampled including repeats. Within a
    source, ``taken`` sums to the rounded target and at most one document is partially sampled.

    A null source forms its own group, a null size counts as 0, and sources without a positive weight get no budget.
    Every row counts as a document, even with a duplicate or null id. The result is independent of row order and
    partitioning.
    """
    size = coalesce(col("size").cast("long"), lit(0))
    keyed_docs = docs.select(
        pack_row(),
        struct("source").alias("origin"),
        size.alias("size"),
        xxhash64(lit(seed), "doc_id", size).alias("key"),
    )
    range_bits = (estimate_num_ranges(docs.sparkSession, docs.count()) - 1).bit_length()
    bucketed_docs = keyed_docs.withColumn("range", shiftright("key", 64 - range_bits))
    range_sizes = materialise(
        bucketed_docs.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    range_offsets = range_sizes.select(
        "origin",
        "range",
        exclusive_running_sum("size", ["origin"], ["range"]).alias("earlier"),
    )
    targets = _compute_source_targets(range_sizes, weights, volume, max_epochs)
    docs_with_targets = bucketed_docs.join(
        range_offsets.join(targets, "origin"), ["origin", "range"]
    )

    doc_offset = col("earlier") + exclusive_running_sum(
        "size", ["origin", "range"], ["key", "size"]
    )
    partial_epoch_size = least(
        greatest(col("remainder") - doc_offset, lit(0)), col("size")
    )
    plan = docs_with_targets.withColumn(
        "taken", col("epochs") * col("size") + partial_epoch_size
    )
    return unpack_row(plan, "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Apply ``plan_mix`` by word count and return one row per sampled copy, with the columns of ``docs``.

    The document that exhausts a budget is truncated at that word, and its ``n_chars`` is updated if present.
    Documents with no words contribute nothing to the mix and are dropped.
    """
    sized_docs = docs.select(
        "doc_id", "source", word_count("text").alias("size"), pack_row()
    )
    sampled = plan_mix(sized_docs, weights, volume, max_epochs, seed).filter(
        "taken > 0"
    )
    copies = sampled.select(
        "row", "size", explode(sequence("taken", lit(1), -col("size"))).alias("words")
    )
    truncated_text = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("words").cast("int")), ""
    )
    truncated = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    return unpack_row(
        copies.select(
            when(col("words") < col("size"), truncated)
            .otherwise(col("row"))
            .alias("row")
        )
    )


def _compute_source_targets(
    range_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's size and target, with the target split into full ``epochs`` and a ``remainder``."""
    sizes = range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialise(
        sizes.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(volume)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped

    return sources.select(
        "origin", "source_size", least(weight * words_per_weight, cap).alias("target")
    ).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
