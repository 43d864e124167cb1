"""Test physical plan properties that drive cost on a large cluster but are not visible in results on small data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from cartrank.functions import frames
from cartrank.functions.frames import get_cluster_parallelism, estimate_num_partitions
from cartrank.models.forest import ForestRanker
from cartrank.models.lists import explode_recommendations
from cartrank.operators import affinity, core_filter, features, pair_store
from cartrank.operators.ordering import OrderStatistics
from cartrank.operators.windows import TimeSplit
from cartrank.plans import feature_tables, splits
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import INVOICE_LINES
from cartrank.streaming import base
from cartrank.streaming.purchases import InvoiceIngestion


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _get_scan_attribute(plan: str, name: str) -> str:
    return re.search(rf"^{name}: (.*)$", plan, re.MULTILINE)[1]


def test_cutoffs_share_one_scan_with_date_filter_pushdown(study, plan_of):
    plan = plan_of(features.pair_features(study.log, study.cutoffs))
    assert (
        _count_operators(plan, "Scan parquet"),
        _count_operators(plan, "Exchange"),
    ) == (1, 2)
    assert "LessThan(invoice_date" in _get_scan_attribute(plan, "PushedFilters")
    assert "description" not in _get_scan_attribute(plan, "ReadSchema")


def test_pair_feature_table_uses_one_shuffle(study, plan_of):
    plan = plan_of(
        features.FeatureTables.of(study.log, study.cutoffs, store=False).pairs
    )
    assert (
        _count_operators(plan, "Scan parquet"),
        _count_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "LessThan(invoice_date" in _get_scan_attribute(plan, "PushedFilters")
    assert "description" not in _get_scan_attribute(plan, "ReadSchema")


def test_profiles_are_shuffled_once_without_sort_or_broadcast(study, plan_of):
    plan = plan_of(
        study.scoring_features.with_grid_input(study.customers("test"), "profile")
    )
    assert [
        _count_operators(plan, operator)
        for operator in ("Exchange", "Sort", "BroadcastExchange")
    ] == [2, 0, 0]


def test_unselected_aggregates_are_pruned(study, plan_of):
    pairs_df = features.pair_features(study.log, study.cutoffs)
    assert "spend" in plan_of(pairs_df) and "spend" not in plan_of(
        pairs_df.select("pair_repeat_indicator")
    )


def test_cutoff_search_pushes_down_range_filters_after_first_pass(
    study, plan_of, monkeypatch
):
    original_histogram = OrderStatistics._histogram
    pushed_filters = []

    def histogram_spy(df: DataFrame, *bucket: str) -> list:
        pushed_filters.append(_get_scan_attribute(plan_of(df), "PushedFilters"))
        return original_histogram(df, *bucket)

    monkeypatch.setattr(OrderStatistics, "_histogram", staticmethod(histogram_spy))
    assert (
        TimeSplit.of_timestamps(
            study.log, "invoice_date", study.settings.split_quantiles
        )
        == study.split
    )
    first_pass_filters, *later_pass_filters = pushed_filters
    assert "invoice_date" not in first_pass_filters and later_pass_filters
    assert all(
        "GreaterThanOrEqual(invoice_date" in filters for filters in later_pass_filters
    )


def test_oversized_invoices_are_truncated_before_shuffle(study, plan_of):
    lines_df = affinity.invoice_items(study.log, study.cutoffs)
    plan = plan_of(
        affinity.baskets(lines_df, study.cutoffs, collect_list("stock_code"))
    )
    assert f"row_number(), {affinity.MAX_BASKET_ITEMS + 1}, Partial" in plan
    assert _count_operators(plan, "Exchange") == 2


def test_forest_ranks_all_candidates_without_exploding_the_grid(study, plan_of):
    recs_df = ForestRanker(study.fit_forest(), study.scoring_features).recommend(
        study.customers("test"), 20
    )
    assert _count_operators(plan_of(recs_df), "Generate") == 0
    assert (
        _count_operators(
            plan_of(explode_recommendations(recs_df, study.candidates)),
            "ArrowEvalPython",
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [feature_tables.scoring_grid_features, feature_tables.pair_affinity]
)
def test_grid_expansion_of_small_input_uses_full_cluster_parallelism(
    spark, odd_dir, query
):
    assert query(spark, odd_dir).rdd.getNumPartitions() == get_cluster_parallelism(
        spark
    )


def test_partition_estimate_scales_with_input_file_size(spark, study, monkeypatch):
    assert (
        estimate_num_partitions(study.log)
        == estimate_num_partitions(spark.range(10**12))
        == get_cluster_parallelism(spark)
    )
    monkeypatch.setattr(frames, "HEAVY_TASK_BYTES", 1000)
    assert (
        estimate_num_partitions(study.log.join(study.log, "customer_id"))
        == estimate_num_partitions(study.log)
        > 4 * get_cluster_parallelism(spark)
    )


def test_large_backlog_is_split_into_micro_batches(
    spark, odd_dir, run, tmp_path, monkeypatch
):
    INVOICE_LINES.read(spark, odd_dir).repartition(6).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    monkeypatch.setattr(base, "BATCH_BYTES_PER_TASK", 1)
    query = InvoiceIngestion(run).start(
        base.stream_table(run, str(tmp_path), INVOICE_LINES)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 6


def test_score_grid_is_shuffled_once_and_aggregated_to_positive_thresholds(
    spark, study, plan_of
):
    customers_df = study.customers("test")
    counts_df = study.fit_item_cf().score_counts(customers_df)
    n_rows, n_pairs, n_positives = counts_df.agg(
        count("*"), F.sum("pairs"), F.sum("positives")
    ).first()
    assert _count_operators(plan_of(counts_df), "Exchange") == 2
    assert (
        n_pairs == customers_df.count() * len(study.candidates)
        and n_rows <= 2 * n_positives + get_cluster_parallelism(spark) + 1
    )


def test_refresh_scans_existing_lines_once_and_filters_with_broadcast_join(
    study, plan_of
):
    lines_df = materialise(
        study.log.select("customer_id", "stock_code", "invoice_no").distinct()
    )
    plan = plan_of(
        pair_store._find_overlapping_lines(materialise(lines_df.limit(5)), lines_df)
    )
    assert plan.count(lines_df.inputFiles()[0].split("/")[-2]) == 1
    assert re.search(
        r"BroadcastHashJoin\nLeft keys \[1\]: \[xxhash64\(invoice_no", plan
    )


def test_k_core_filter_reads_source_once(study, monkeypatch):
    input_files = []
    monkeypatch.setattr(
        core_filter,
        "materialise",
        lambda df: input_files.append(df.inputFiles()) or materialise(df),
    )
    input_files.append(
        core_filter.filter_k_core(study.rows("train"), 3, 4).inputFiles()
    )
    assert (
        len(input_files) > 4
        and [
            any("invoice_lines" in path for path in paths) for paths in input_files
        ].count(True)
        == 1
    )
