from __future__ import annotations

import re
import shutil
from collections import Counter
from dataclasses import replace
from itertools import chain

import pytest

from cartrank.cli import main
from cartrank.functions.frames import create_small_df
from cartrank.models.forest import Forest
from cartrank.operators import candidate_features
from cartrank.operators.features import FeatureTables
from cartrank.plans import artifacts, comparison, ingestion, reports_sql, serving
from cartrank.plans.recommenders_sql import ITEM_CF_TOPK, POPULARITY_TOPK
from cartrank.plans.serving import RESPONSE_COLUMNS, RecommendationService
from cartrank.plans.study import PurchaseStudy
from cartrank.sources.run_folder import MissingArtifactError, RunFolder
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import RECOMMENDATION_REQUESTS
from cartrank.streaming.requests import RequestServing, stream_recommendation_requests
from tests.builders import FAST_SETTINGS, collect_by_key, item_sets
from tests.compare import assert_same_rows, run_sql
from tests.test_streaming import run_with_interruptions


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    return RunFolder.at(spark, str(tmp_path_factory.mktemp("serving")))


@pytest.fixture(scope="module")
def answers(spark, odd_dir, trained):
    return materialise(
        serving.recommend_for_requests(spark, odd_dir, trained.root, FAST_SETTINGS)
    )


def test_each_valid_request_gets_exactly_top_k_recommendations(spark, odd_dir, answers):
    requests = (
        RECOMMENDATION_REQUESTS.read(spark, odd_dir)
        .filter("customer_id IS NOT NULL")
        .collect()
    )
    top_k_by_request = {
        row.request_id: min(10 if row.top_k is None else row.top_k, 1000)
        for row in requests
    }
    ranks = {
        key: [row.rec_rank for row in rows]
        for key, rows in collect_by_key(answers, "request_id", "rec_rank").items()
    }
    assert ranks == {
        key: list(range(1, top_k + 1))
        for key, top_k in top_k_by_request.items()
        if top_k > 0
    }


def test_responses_include_customer_history(odd_dir, study, answers):
    history = item_sets(study, "history")
    profiles = run_sql(odd_dir, reports_sql.CUSTOMER_PROFILES).to_pylist()
    summaries = {row["customer_id"]: tuple(row.values())[1:4] for row in profiles}
    descriptions = dict(
        row.values()
        for row in run_sql(odd_dir, reports_sql.ITEM_DESCRIPTIONS).to_pylist()
    )
    for row in answers.collect():
        assert row.is_repeat == (row.stock_code in history[row.customer_id])
        assert row.description == descriptions[row.stock_code]
        assert row[-3:] == pytest.approx(summaries.get(row.customer_id, (0, 0, 0)))


def test_requests_for_same_customer_share_ranking(study, answers):
    by_request = collect_by_key(answers, "request_id", "rec_rank")
    short_ranking, full_ranking, misspelt_id_ranking, blank_id_ranking = (
        [
            (-row.score, study.candidates.codes.index(row.stock_code))
            for row in by_request[9_000_000 + offset]
        ]
        for offset in (1, 2, 4, 5)
    )
    assert (
        full_ranking == sorted(set(full_ranking)) and short_ranking == full_ranking[:10]
    )
    assert misspelt_id_ranking == blank_id_ranking != full_ranking[:3]


def test_streaming_responses_match_batch_after_restart(
    odd_dir, trained, answers, tmp_path
):
    job = RequestServing(trained, RecommendationService.load(trained))
    result_df = run_with_interruptions(job, RECOMMENDATION_REQUESTS, odd_dir, tmp_path)
    assert_same_rows(result_df, answers.select(*RESPONSE_COLUMNS))


def test_dashboard_flags_hits_for_returning_customers(
    spark, odd_dir, study, trained, answers
):
    history = item_sets(study, "history")
    test_items = item_sets(study, "test")
    by_customer = collect_by_key(
        serving.dashboard_recommendations(spark, odd_dir, trained.root),
        "customer_id",
        "rec_rank",
    )
    assert set(by_customer) == set(history) & set(test_items)
    response_rows = collect_by_key(answers, "request_id", "rec_rank")[9_000_001]
    assert [row.stock_code for row in by_customer["7"]] == [
        row.stock_code for row in response_rows
    ]
    for customer_id, rows in by_customer.items():
        assert [row.is_hit for row in rows] == [
            row.stock_code in test_items[customer_id] for row in rows
        ]


def test_side_by_side_columns_match_per_model_recommendations(
    spark, odd_dir, study, trained, answers
):
    comparison_df = materialise(
        comparison.side_by_side_recommendations(
            spark, odd_dir, trained.root, FAST_SETTINGS
        )
    )
    for model, sql in {"popularity": POPULARITY_TOPK, "item_cf": ITEM_CF_TOPK}.items():
        expected = run_sql(
            odd_dir,
            f"SELECT customer_id, rec_rank, stock_code FROM ({sql}) WHERE rec_rank <= 10",
        )
        assert_same_rows(
            comparison_df.selectExpr(
                "customer_id", "rec_rank", f"{model}_item AS stock_code"
            ),
            expected,
        )

    by_customer = collect_by_key(comparison_df, "customer_id", "rec_rank")
    test_items = item_sets(study, "test")
    response_rows = collect_by_key(answers, "request_id", "rec_rank")[9_000_001]
    assert [row.forest_item for row in by_customer["7"]] == [
        row.stock_code for row in response_rows
    ]
    for row in comparison_df.collect():
        for item, is_hit in zip(row[2::2], row[3::2], strict=True):
            assert item in study.candidates.codes and is_hit == (
                item in test_items[row.customer_id]
            )


def test_cli_recommends_for_single_customer(odd_dir, trained, answers, capsys):
    assert main(["recommend", "7", "--output", trained.root, "--top-k", "3"]) == 0
    totals, history, recommendations = (
        [
            [cell.strip() for cell in line.split("|")]
            for line in table.splitlines()
            if line.startswith("|")
        ][1:]
        for table in capsys.readouterr().out.strip().split("\n\n")
    )
    response_rows = collect_by_key(answers, "request_id", "rec_rank")[9_000_001][:3]
    history_sql = f"FROM ({reports_sql.CUSTOMER_FIRST_PURCHASES}) WHERE customer_id = '7' AND in_report ORDER BY item_no"
    assert totals[0][1:4] == [
        "7",
        str(response_rows[0].history_invoices),
        str(response_rows[0].history_items),
    ]
    assert [cells[2] for cells in history] == run_sql(odd_dir, history_sql)[
        "stock_code"
    ].to_pylist()
    assert [cells[3] for cells in recommendations] == [
        row.stock_code for row in response_rows
    ]


def test_batch_scans_requested_profiles_once_without_reading_purchases(
    spark, trained, answers, monkeypatch
):
    monkeypatch.delattr(FeatureTables, "of")
    requests_df = create_small_df(
        spark,
        [(1, "7", 3), (2, "it's", 3)],
        "request_id bigint, customer_id string, top_k int",
    )
    response_df = RecommendationService.load(trained).answer(requests_df)
    scans = re.findall(
        r"FileScan parquet .*",
        response_df._jdf.queryExecution().executedPlan().toString(),
    )
    (profile_scan,) = [scan for scan in scans if "description" not in scan]
    assert len(scans) == 2 and "In(customer_id, [7,it's])" in profile_scan


def test_responses_are_unchanged_when_customers_exceed_in_filter_limit(
    spark, odd_dir, trained, answers, monkeypatch
):
    monkeypatch.setattr(candidate_features, "LISTED_CUSTOMERS", 2)
    assert_same_rows(
        serving.recommend_for_requests(spark, odd_dir, trained.root, FAST_SETTINGS),
        answers,
    )


def test_streaming_query_serves_from_copied_run_folder(
    spark, odd_dir, trained, answers, tmp_path
):
    copy = shutil.copytree(
        trained.root, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    assert_same_rows(
        stream_recommendation_requests(spark, odd_dir, str(copy), FAST_SETTINGS),
        answers.select(*RESPONSE_COLUMNS),
    )


def test_failed_forest_validation_preserves_current_release(
    study, trained, answers, monkeypatch
):
    release = artifacts.current_release(trained)
    manifest = trained.read_document("split_manifest")
    forest = artifacts.load_forest(trained)
    original_save = Forest.save
    other_study = PurchaseStudy.of_purchases(
        study.log, replace(FAST_SETTINGS, split_quantiles=(0.5, 0.6))
    )
    # Simulate corruption by halving every node value on save.
    corrupted_forest = replace(
        forest, nodes=forest.nodes.withColumn("value", forest.nodes.value / 2)
    )
    monkeypatch.setattr(
        Forest, "save", lambda _, path: original_save(corrupted_forest, path)
    )
    with pytest.raises(artifacts.OutputValidationError, match="differ"):
        artifacts.release_forest(trained, other_study, forest, study.train_matrix)
    assert (
        artifacts.current_release(trained) == release
        and trained.read_document("split_manifest") == manifest
    )
    assert (
        artifacts.load_study(trained, FAST_SETTINGS).split
        == study.split
        != other_study.split
    )


def test_exclusion_audit_item_counts_match_side_by_side_recommendations(
    spark, odd_dir, study, trained, answers
):
    comparison_rows = comparison.side_by_side_recommendations(
        spark, odd_dir, trained.root, FAST_SETTINGS
    ).collect()
    counters = [
        Counter(chain(*item_sets(study, window).values()))
        for window in ("history", "test")
    ]
    for model in ("popularity", "item_cf", "forest", "two_tower"):
        counters += [
            Counter(
                row[f"{model}_item"]
                for row in comparison_rows
                if row[f"{model}_hit"] >= hit
            )
            for hit in (0, 1)
        ]
    ranks = {code: rank for rank, code in enumerate(study.candidates.codes, start=1)}
    expected = [
        (code, ranks.get(code), *(counter[code] for counter in counters))
        for code in counters[0] + counters[1]
    ]
    assert sorted(
        comparison.item_exclusion_audit(
            spark, odd_dir, trained.root, FAST_SETTINGS
        ).collect()
    ) == sorted(expected)


def test_service_load_raises_when_purchases_or_model_are_missing(spark, odd_dir, run):
    with pytest.raises(MissingArtifactError, match="purchases"):
        RecommendationService.load(run)
    ingestion.ingest_invoices(spark, odd_dir, run.root)
    with pytest.raises(MissingArtifactError, match="forest"):
        RecommendationService.load(run)
