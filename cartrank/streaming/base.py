"""Base class for restartable streaming jobs, and helpers to read and deduplicate their input."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartrank.functions.frames import get_cluster_parallelism
from cartrank.sources import files
from cartrank.sources.change_log import ChangeLog
from cartrank.sources.checksums import get_file_stats
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.tables import SourceSchemaError, SourceTable

BACKFILL_BATCHES = 3
BATCH_BYTES_PER_TASK = 1 << 28
# By default Spark skips files more than a week older than the newest file it has seen.
_ANY_AGE = "36500d"


def stream_table(
    run: RunFolder, data_dir: str, table: SourceTable, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Read a stored table as a stream with its declared schema.

    Existing data is backfilled in about ``batches`` micro-batches, or more if needed to stay within
    ``BATCH_BYTES_PER_TASK`` across the cluster. A folder of Parquet or CSV files is streamed in place, and files added
    later are picked up. A single file is streamed from a staged copy and must not change afterwards.
    """
    spark = run.spark
    path = table.path(run.spark, data_dir)
    if not files.is_folder(spark, path):
        path = _stage_source_files(run, data_dir, table)
    options = table.reader_options(path)
    static_df = spark.read.load(path, **options)
    batches = max(
        batches,
        files.get_size_bytes(spark, path)
        / (BATCH_BYTES_PER_TASK * get_cluster_parallelism(spark)),
    )
    files_per_batch = max(round(len(static_df.inputFiles()) / batches), 1)
    reader = spark.readStream.schema(static_df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_ANY_AGE
    )
    return table.conform(reader.load(path, **options))


def _stage_source_files(run: RunFolder, data_dir: str, table: SourceTable) -> str:
    """Stage a single file once as several files in the run folder, since Spark cannot split a file across batches."""
    spark = run.spark
    source_path = table.path(run.spark, data_dir)
    staging_path = run.path("landing", f"{table.name}.parquet")
    stats_artifact = f"landing/{table.name}"
    source_stats = get_file_stats(spark, [source_path])
    if not files.is_write_complete(spark, staging_path):
        df = table.read(spark, data_dir)
        run.write_document(stats_artifact, source_stats)
        df.write.mode("overwrite").option(
            "maxRecordsPerFile", -(-df.count() // BACKFILL_BATCHES)
        ).parquet(staging_path)
    elif run.find_document(stats_artifact) != source_stats:
        raise SourceSchemaError(
            f"{source_path} has changed since {run.root} began to stream it; "
            "deliver new rows as further files of a folder, or use a new run folder"
        )
    return staging_path


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``key`` (default: all columns), emitting each row in the batch where it first arrives.

    Streaming deduplication has no partial aggregation step, so rows are first deduplicated locally in each task.
    Otherwise a heavily duplicated row would overload the single task that holds its state.
    """
    return rows.mapInArrow(_distinct_within_batches, rows.schema).dropDuplicates(key)


class StreamJob(ABC):
    """A streaming query that maintains tables in a run folder with exactly-once semantics.

    Spark replays an interrupted batch from its checkpoint with the same batch ID. Every job uses that ID as the
    ``ChangeLog`` version and builds only on earlier versions, so a replay idempotently overwrites the first attempt.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, run: RunFolder) -> None:
        self.run = run

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last stored batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Without a trigger it stops once all available input is processed."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.run.path("streams", self.name, "checkpoint")
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.table()

    def change_log(self, name: str, schema: str, **options: Any) -> ChangeLog:
        """Return a ``ChangeLog`` owned by this job, stored next to its checkpoint."""
        return ChangeLog(
            self.run.spark, self.run.path("streams", self.name, name), schema, **options
        )
