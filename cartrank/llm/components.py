"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from cartrank.llm.joins import salted_join
from cartrank.sources.scratch import materialise


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges point from a child to a smaller parent. Each iteration links children to their parent's smallest parent
    (large-star), then links a node's parents to the smallest of them (small-star), until only stars remain. The
    iteration count is logarithmic in component size. Each iteration is materialised, and no step collects all of a
    node's neighbours in one task.
    """
    src, dst = pairs_df.columns
    directed_df = pairs_df.select(
        greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    )
    edges_df = materialise(directed_df.filter("child != parent").distinct())
    while True:
        endpoints_df = edges_df.select(
            explode(array("child", "parent")).alias("node"), "parent"
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), count("*").alias("size")
        )
        internal_nodes_df = materialise(
            degrees_df.filter("size > 1").withColumnRenamed("node", "parent")
        )
        if internal_nodes_df.filter("lowest < parent").isEmpty():
            return edges_df.toDF("node", "root")
        large_star_df = salted_join(
            edges_df, internal_nodes_df, "parent", ["child"], "left"
        )
        large_star_df = large_star_df.select(
            "child", coalesce("lowest", "parent").alias("parent")
        )
        edges_df = materialise(_small_star_step(large_star_df))


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    min_parents_df = edges_df.groupBy("child").agg(
        F.min("parent").alias("lowest"), count("*").alias("size")
    )
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    joined_df = salted_join(edges_df, min_parents_df, "child", ["parent"])
    return joined_df.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()
