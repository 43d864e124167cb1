"""A log-structured Parquet table, updated by appending versioned change sets instead of rewriting in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from cartrank.functions.frames import create_small_df
from cartrank.sources import files

VERSION = "version"
_FOLDER_PREFIX = "changes-"


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as one folder per version. Rewriting a version overwrites it, so replays are idempotent.

    Without a ``key``, the table is the union of its versions. With one, reads return the latest row per key, so an
    upsert only has to write the changed rows.

    Versions are compacted in tiers. With ``fan_in`` 32, version 32 also contains the rows of the previous 31, version
    1024 those of the previous 1023, and so on. Each row is rewritten once per tier, and a reader opens fewer than
    ``fan_in`` folders per tier. If set, ``still_needed`` is a retention filter for earlier rows during compaction.
    """

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...] = ()
    fan_in: int = 32
    still_needed: Callable[[DataFrame, int], DataFrame] | None = None

    def write(self, version: int, changes: DataFrame) -> None:
        """Write one version's changes, compacting if due. Versions must be written in ascending order."""
        df = changes.withColumn(VERSION, lit(version).cast("bigint"))
        versions_to_compact = list(
            self._live_versions(before=version, start=self._first_held(version))
        )
        if versions_to_compact:
            previous_df = self._scan(versions_to_compact)
            df = df.unionByName(
                self.still_needed(previous_df, version)
                if self.still_needed
                else previous_df
            )
            df = (self._latest(df) if self.key else df).hint("rebalance")
        df.write.mode("overwrite").parquet(self._folder(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version ``before`` was written."""
        versions = list(self._live_versions(before))
        df = self._scan(versions)
        return (self._latest(df) if self.key and len(versions) > 1 else df).drop(
            VERSION
        )

    def read_last_changes(self, before: int | None = None) -> DataFrame:
        """Read only the rows inserted or updated by the latest version."""
        latest_version = list(islice(self._live_versions(before), 1))
        return (
            self._scan(latest_version)
            .filter(col(VERSION).isin(latest_version))
            .drop(VERSION)
        )

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"{_FOLDER_PREFIX}{version:08d}")

    def _first_held(self, version: int) -> int:
        """Return the earliest version whose rows are stored in this version's folder."""
        span = 1
        while version and version % (span * self.fan_in) == 0:
            span *= self.fan_in
        return 0 if version == span > 1 else version - span + 1

    def _live_versions(self, before: int | None, start: int = 0) -> Iterator[int]:
        """Yield committed versions in ``[start, before)``, newest first, skipping those superseded by compaction."""
        names = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
        before = inf if before is None else before
        for version in sorted(
            (int(name.removeprefix(_FOLDER_PREFIX)) for name in names), reverse=True
        ):
            if start <= version < before and files.is_write_complete(
                self.spark, self._folder(version)
            ):
                yield version
                before = self._first_held(version)

    def _scan(self, versions: list[int]) -> DataFrame:
        schema = f"{self.columns}, {VERSION} bigint"
        if not versions:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, versions))

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            max_by(name, VERSION).alias(name)
            for name in df.columns
            if name not in self.key
        )
        return df.groupBy(*self.key).agg(*agg_exprs).select(df.columns)
