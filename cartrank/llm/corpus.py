"""Helpers for reading corpus tables and joining per-document decisions back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from cartrank.sources import files
from cartrank.sources.scratch import materialise

DOC_KEY = ("doc_id", "text_key")
SMALL_BYTES_PER_CORE = 1 << 23
LAP_ROWS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to yield one input split per core."""
    path = files.join(data_dir, f"{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < num_cores
        and files.get_size_bytes(spark, path) < num_cores * SMALL_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``. The text hash disambiguates rows with duplicate or null ids."""
    return docs.select("doc_id", xxhash64("text").alias("text_key"), "text")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct, so input column names cannot collide with internal ones."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``pack_row`` struct and append ``added_cols``, which replace any fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def repeated(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times, numbering the copies from 1 in ``index_col``.

    ``count`` must be positive. Rows are exploded in two stages to keep the intermediate arrays small.
    """
    chunks = df.withColumn(index_col, explode(sequence(lit(1), count, lit(LAP_ROWS))))
    return chunks.withColumn(
        index_col,
        explode(sequence(index_col, least(col(index_col) + LAP_ROWS - 1, count))),
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join packed rows to a narrow table on ``DOC_KEY``. A shuffle hash join shuffles texts once and avoids a sort."""
    packed = docs.select(
        pack_row(),
        struct("doc_id", xxhash64("text").alias("text_key")).alias("document"),
    )
    keyed_decisions = decisions.withColumn("document", struct(*DOC_KEY)).drop(*DOC_KEY)
    return packed.join(keyed_decisions.hint("shuffle_hash"), "document", how)


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by key. ``decisions`` must have one row per input row."""
    summary = decisions.groupBy(*DOC_KEY).agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = materialise(summary.filter("NOT kept OR rows > 1"))
    result = join_decisions(docs, dropped_or_duplicated, "left_anti")
    duplicates = dropped_or_duplicated.filter("kept")
    if not duplicates.isEmpty():
        result = result.unionByName(
            join_decisions(docs, duplicates, "left_semi").dropDuplicates(["document"])
        )
    return unpack_row(result)
