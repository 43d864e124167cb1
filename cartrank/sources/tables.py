"""Raw input tables, each stored as ``NAME.parquet`` or as ``NAME.csv`` with a header (a file or a folder)."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartrank.sources import files


class SourceSchemaError(ValueError):
    """Raised when a raw table does not match its declared schema."""


def _normalise_column_name(name: str) -> str:
    """Normalise a column name so that 'InvoiceNo', 'Invoice No' and 'invoice_no' compare equal."""
    return re.sub(r"[\W_]", "", name).lower()


@dataclass(frozen=True)
class SourceTable:
    """A raw table with a declared schema. Columns are matched by name, and undeclared ones are ignored."""

    name: str
    columns: str
    synonyms: Mapping[str, str] = field(default_factory=dict, hash=False)
    has_free_text: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def find(self, spark: SparkSession, data_dir: str) -> str | None:
        """Return the table's path in ``data_dir``, or None if it is missing. Parquet takes precedence over CSV."""
        paths = (
            files.join(data_dir, f"{self.name}.{suffix}")
            for suffix in ("parquet", "csv")
        )
        return next(
            (
                files.qualify_path(spark, path)
                for path in paths
                if files.exists(spark, path)
            ),
            None,
        )

    def path(self, spark: SparkSession, data_dir: str) -> str:
        """Like ``find``, but raise ``FileNotFoundError`` if the table is missing."""
        if path := self.find(spark, data_dir):
            return path
        raise FileNotFoundError(
            f"{data_dir} holds neither {self.name}.parquet nor {self.name}.csv"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. A CSV row with too many or too few fields fails the job."""
        path = self.path(spark, data_dir)
        return self.conform(spark.read.load(path, **self.reader_options(path)))

    def reader_options(self, path: str) -> dict[str, str | bool]:
        """Return the batch or streaming reader options for the table at ``path``."""
        if path.endswith(".parquet"):
            return {"format": "parquet"}
        # Spark validates field counts only with column pruning off, and file headers only with enforceSchema off.
        strict_options = {
            "mode": "FAILFAST",
            "columnPruning": False,
            "enforceSchema": False,
        }
        # Multiline CSV files are not splittable, so enable multiLine only for tables with free-text columns.
        return {
            "format": "csv",
            "header": True,
            "escape": '"',
            "multiLine": self.has_free_text,
            **strict_options,
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast a batch or streaming DataFrame to the declared schema. Raise if a column is missing."""
        name_lookup = {_normalise_column_name(name): name for name in df.columns}
        projection = []
        for target in self.schema:
            synonym = self.synonyms.get(target.name, target.name)
            source_name = name_lookup.get(
                _normalise_column_name(target.name)
            ) or name_lookup.get(_normalise_column_name(synonym))
            if source_name is None:
                raise SourceSchemaError(
                    f"{self.name} lacks the column {target.name}; it has {df.columns}"
                )
            projection.append(
                col(f"`{source_name}`").cast(target.dataType).alias(target.name)
            )
        return df.select(projection)


INVOICE_LINES = SourceTable(
    "invoice_lines",
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "unit_price double, customer_id double",
    has_free_text=True,
)
INVOICE_FILES = SourceTable(
    "invoice_files",
    "file_id bigint, file_path string, delivered_at timestamp_ntz, csv_text string",
    has_free_text=True,
)
LEDGER_YEAR_ONE = SourceTable(
    "ledger_year_one",
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_no double",
    synonyms={"customer_no": "customer_id"},
    has_free_text=True,
)
LEDGER_YEAR_TWO = SourceTable(
    "ledger_year_two",
    "invoice string, description string, stock_code string, quantity bigint, invoice_date timestamp_ntz, "
    "customer_no double, price double, country string",
    synonyms={"customer_no": "customer_id"},
    has_free_text=True,
)
VISITOR_EVENTS = SourceTable(
    "visitor_events",
    "timestamp_ms bigint, visitorid bigint, event_type string, itemid bigint, transactionid bigint",
    synonyms={"timestamp_ms": "timestamp", "event_type": "event"},
)
GROCERY_ORDERS = SourceTable(
    "grocery_orders",
    "order_id bigint, user_id bigint, order_number int, order_dow int, order_hour_of_day int, "
    "days_since_prior_order double",
)
GROCERY_ORDER_LINES = SourceTable(
    "grocery_order_lines",
    "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
)
RECOMMENDATION_REQUESTS = SourceTable(
    "recommendation_requests",
    "request_id bigint, customer_id string, top_k int, requested_at timestamp_ntz",
)
