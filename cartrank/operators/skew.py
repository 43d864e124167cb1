"""Salted lookup joins and repartitioning that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartrank.functions.frames import get_cluster_parallelism, estimate_num_partitions

HOT_KEY_THRESHOLD = 0.05
# Fraction of rows sampled to detect skewed groups. Any group large enough to matter appears many times in the sample.
PROBE_FRACTION = 0.01
# The minimum support that Spark's freqItems accepts.
_MIN_SHARE = 1e-4


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that may each account for at least ``HOT_KEY_THRESHOLD`` of the rows.

    Milder skew is left to adaptive query execution.
    """

    column: str
    values: tuple

    @classmethod
    def find(
        cls, df: DataFrame, column: str, support: float = HOT_KEY_THRESHOLD
    ) -> HotKeys:
        """Detect hot keys in one scan without a shuffle. No hot key is missed, and false positives are harmless."""
        return cls(column, tuple(df.freqItems([column], support).first()[0]))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted join on the column, or on the composite join key ``on``, which must include it.

        Rows with a hot key are salted by a hash of all their columns, and their lookup rows are replicated per salt.
        """
        is_hot = col(self.column).isin(list(self.values))
        num_salts = get_cluster_parallelism(df.sparkSession)
        salted_df = df.withColumn(
            "_salt",
            when(is_hot, pmod(F.hash(*df.columns), lit(num_salts))).otherwise(0),
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        )
        return salted_df.join(
            replicated_df, [*(on or [self.column]), "_salt"], how
        ).drop("_salt")


def repartition_groups(
    df: DataFrame, group_col: str, member_col: str, growth_factor: int = 1
) -> DataFrame:
    """Repartition like ``repartition_for_compute``, but by ``group_col`` and a new salt column, ``part``.

    Downstream aggregations should include ``part`` in their keys. Co-located rows compress well and are cheap to
    collect later, so only groups that would fill much of a partition are split, by a hash of ``member_col``.
    """
    num_partitions = estimate_num_partitions(df, growth=growth_factor)
    hot_keys = HotKeys.find(
        df.select(group_col).sample(PROBE_FRACTION, seed=0),
        group_col,
        max(0.5 / num_partitions, _MIN_SHARE),
    )
    salt = when(
        col(group_col).isin(list(hot_keys.values)),
        pmod(F.hash(member_col), lit(4 * num_partitions)),
    ).otherwise(0)
    return df.withColumn("part", salt).repartition(num_partitions, group_col, "part")


def salted_lookup(
    df: DataFrame,
    key_col: str,
    row_id_col: str,
    build_lookup: Callable[[DataFrame], DataFrame],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute a lookup row once per distinct ``key_col`` value and join it to every row with that key.

    ``build_lookup`` receives the distinct keys with the ``agg_exprs`` aggregates, and returns them with added columns.
    Rows are salted by ``row_id_col``, and each lookup row is replicated only to the salts present for its key:
    a hot key is distributed across the whole cluster, while a rare one is not replicated at all.
    """
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(row_id_col), lit(get_cluster_parallelism(df.sparkSession))),
    )
    keys_df = salted_df.groupBy(key_col).agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    lookup_df = build_lookup(keys_df).withColumn("_salt", explode("_salt"))
    return salted_df.join(lookup_df.hint("merge"), [key_col, "_salt"]).drop("_salt")
