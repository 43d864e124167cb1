"""The output folder for a run's tables, artifacts, models and results."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartrank.functions.sorting import stable_sort
from cartrank.sources import files, scratch

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class MissingArtifactError(FileNotFoundError):
    """Raised when the output of an upstream job is missing or incomplete."""


@dataclass(frozen=True)
class RunFolder:
    """Reads and writes named outputs under one root. Writing to an existing name overwrites only that output.

    ``tables/`` holds Parquet tables, ``artifacts/`` JSON documents, ``models/`` saved models and
    ``results/`` CSV tables with their schemas.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> RunFolder:
        """Return a run folder at ``output_dir``, defaulting to a new path in the session's shared scratch space."""
        return cls(
            spark,
            (
                str(output_dir)
                if output_dir
                else scratch.unique_scratch_path(spark, "run")
            ),
        )

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def finished_path(self, *parts: str) -> str:
        """Return the path of a Spark output folder, raising if it is missing or incomplete."""
        path = self.path(*parts)
        if not files.is_write_complete(self.spark, path):
            raise MissingArtifactError(
                f"{path} is missing or unfinished; run the job that writes it first"
            )
        return path

    def has_table(self, name: str) -> bool:
        return files.is_write_complete(self.spark, self.path("tables", name))

    def write_table(
        self, name: str, df: DataFrame, order_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back. ``order_by`` enables file skipping for later time filters."""
        if order_by:
            df = stable_sort(df, order_by)
        path = self.path("tables", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.finished_path("tables", name))

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        text = json.dumps(
            document, indent=2, default=lambda timestamp: timestamp.isoformat()
        )
        files.write_text(
            self.spark, self.path("artifacts", f"{name}.json"), text + "\n"
        )

    def find_document(self, name: str) -> dict[str, Any] | None:
        """Return a stored JSON document, or None if it is missing or corrupt."""
        path = self.path("artifacts", f"{name}.json")
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else None
            )
        except (files.CorruptFileError, json.JSONDecodeError):
            return None

    def read_document(self, name: str) -> dict[str, Any]:
        document = self.find_document(name)
        if document is None:
            raise MissingArtifactError(
                f"{self.root} has no artifact {name}.json; run the job that writes it first"
            )
        return document

    def document_frame(self, name: str, schema: str) -> DataFrame:
        """Read a JSON document as a single-row DataFrame with the given schema."""
        return self.spark.read.json(
            self.path("artifacts", f"{name}.json"),
            schema,
            multiLine=True,
            mode="FAILFAST",
        )

    def write_status(self, job_name: str, passed: bool, **details: Any) -> None:
        """Record the overall result of a job that reports failures instead of raising them."""
        self.write_document(f"{job_name}_status", {"passed": passed, **details})

    def has_passed(self, job_name: str) -> bool:
        return self._outcome(job_name) is True

    def has_failed(self, job_name: str) -> bool:
        return self._outcome(job_name) is False

    def _outcome(self, job_name: str) -> bool | None:
        return (self.find_document(f"{job_name}_status") or {}).get("passed")

    def write_manifest(self, name: str, entries: DataFrame) -> DataFrame:
        """Write a manifest that grows with the data as a folder of JSON Lines files, and read it back."""
        path = self.path("artifacts", name)
        entries.write.mode("overwrite").json(path, ignoreNullFields=False)
        return self.spark.read.schema(entries.schema).json(path)

    def write_result(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result as CSV files with headers and a sidecar schema file, and read it back."""
        files.write_text(
            self.spark, self.path("results", f"{name}.schema.json"), df.schema.json()
        )
        df.write.mode("overwrite").options(**_CSV_DIALECT).csv(
            self.path("results", name)
        )
        return self.read_result(name)

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small, fixed-size result as a single CSV file sorted by its first two columns."""
        return self.write_result(
            name, df.repartition(1).sortWithinPartitions(df.columns[:2])
        )

    def read_result(self, name: str) -> DataFrame:
        """Read a result. CSV cannot distinguish null from empty strings; results only ever contain the latter."""
        path = self.finished_path("results", name)
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{path}.schema.json"))
        )
        reader = self.spark.read.schema(schema).options(
            **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(path).fillna("")
