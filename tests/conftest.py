from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartrank.plans.study import PurchaseStudy
from cartrank.session import build_session
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from tests.builders import FAST_SETTINGS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a DST time zone and small Arrow batches, since results must not depend on either."""
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1500",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Iterator[str]:
    """Yield a directory containing the smallest test tables with edge-case rows added.

    The tables never change, so one study is cached per settings value and shared by all queries on them.
    """
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", tables_dir)
    read_uncached = PurchaseStudy.read
    read_cached = cache(PurchaseStudy.read)

    def read(
        spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> PurchaseStudy:
        return (read_cached if data_dir == str(tables_dir) else read_uncached)(
            spark, data_dir, settings
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PurchaseStudy, "read", staticmethod(read))
        yield str(tables_dir)


@pytest.fixture(scope="session")
def study(spark: SparkSession, odd_dir: str) -> PurchaseStudy:
    return PurchaseStudy.read(spark, odd_dir, FAST_SETTINGS)


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> RunFolder:
    return RunFolder.at(spark, str(tmp_path / "run"))


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
