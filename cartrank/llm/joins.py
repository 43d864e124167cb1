"""Lookup join helpers for skewed keys, such as duplicate groups, and for highly selective joins on wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

ROWS_PER_SALT = 64
MAX_SALTS = 4096
MAX_HOT_KEYS = 16384
BITMAP_WORDS = 1 << 18


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` may be in ``lookup``, without shuffling ``df``.

    The lookup keys are hashed into a broadcast bitmap of bounded size. There are no false negatives, but the false
    positive rate rises as the bitmap fills.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6) % BITMAP_WORDS
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return df.join(
        bitmap,
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``, salting hot keys with a hash of ``salt_cols`` to mitigate skew.

    ``sizes``, which defaults to ``lookup``, has one row per key with its row count in ``size``. Only the
    ``MAX_HOT_KEYS`` largest keys are broadcast and salted. Keys beyond that limit are joined unsalted, since each
    accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    skewed = (lookup if sizes is None else sizes).filter(col("size") > ROWS_PER_SALT)
    hot_salts = least(ceil(col("size") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = broadcast(
        skewed.orderBy(desc("size"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, hot_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, *also_on, "_salt"], how)
        .drop("_salt")
    )
