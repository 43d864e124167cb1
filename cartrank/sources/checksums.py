"""Checksums of stored datasets, computed on the executors that read the files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
)

from cartrank.sources import files

_HEX_DIGITS_PER_WORD = 16


def get_file_stats(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[int]]:
    """Return each path's size and modification time, to detect changed input without reading it."""
    return {
        path: [
            files.get_size_bytes(spark, path),
            files.get_modification_time(spark, path),
        ]
        for path in paths
    }


def make_cache_key(*parts: object) -> str:
    """Hash the given values into a cache key that can be used as a folder name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _combine_digests(*group_cols: str) -> Column:
    """Build an order-independent aggregate hash of the ``digest`` values and the given grouping columns."""
    word_sums = (
        F.sum(
            conv(substring("digest", start, _HEX_DIGITS_PER_WORD), 16, 10).cast(
                "decimal(38, 0)"
            )
        )
        for start in range(1, 65, _HEX_DIGITS_PER_WORD)
    )
    return sha2(concat_ws(":", *group_cols, count("*"), *word_sums), 256).alias(
        "digest"
    )


def files_match(spark: SparkSession, paths: Sequence[str], sha256: str) -> bool:
    """Return whether the files match the given checksum. Missing or unreadable files count as a mismatch."""
    return (
        all(files.exists(spark, path) for path in paths)
        and files_sha256(spark, paths, skip_damaged=True) == sha256
    )


def files_sha256(
    spark: SparkSession, paths: Sequence[str], skip_damaged: bool = False
) -> str:
    """Compute one content checksum over all data files at ``paths``, independent of file names and listing order.

    Every file, regardless of size, is read in Spark input splits as LF-delimited lines. Each line is hashed with its
    line number, and each file with its size. Any changed, moved or missing byte therefore changes the checksum,
    while the split size does not. Only one row per split is shuffled.
    """
    reader = spark.read.option("ignoreCorruptFiles", skip_damaged)
    lines = reader.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary"),
    )
    split_keys = ["file_path", "file_block_start"]
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("pieces"), F.max("place").alias("last")
    )
    running_line_count = F.sum("pieces").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    # Safe to broadcast: this is no larger than the list of splits that Spark already holds to plan the scan.
    offsets = broadcast(
        split_stats.select(
            *split_keys, (running_line_count - col("last")).alias("shift")
        )
    )
    line_prefix = concat((col("place") + col("shift")).cast("string"), lit(":")).cast(
        "binary"
    )
    hashed = lines.join(offsets, split_keys).withColumn(
        "digest", sha2(concat(line_prefix, "value"), 256)
    )
    return (
        hashed.groupBy("file_path", "file_size")
        .agg(_combine_digests("file_size"))
        .agg(_combine_digests())
        .first()[0]
    )
