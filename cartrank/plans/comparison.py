"""Compare the recommenders on the held-out test window: quality, stability across seeds, and cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    stddev_samp,
    when,
)

from cartrank.functions.concurrency import map_concurrently, run_concurrently
from cartrank.functions.frames import (
    create_small_df,
    union_with_tag,
    explode_with_position,
)
from cartrank.models.embeddings import EmbeddingScorer
from cartrank.models.forest import Forest, ForestRanker
from cartrank.models.lists import StorableRecommender
from cartrank.operators import exposure, sampling
from cartrank.operators.bootstrap import bootstrap_means
from cartrank.operators.curves import compute_auc
from cartrank.operators.histograms import score_distribution
from cartrank.operators.ranking_metrics import (
    METRICS,
    PRIMARY_K,
    compute_list_hits,
    mean_metrics_at_k,
    metric_at_k,
)
from cartrank.plans import artifacts, reports
from cartrank.plans.evaluation import metrics_by_depth, publish_five_cases
from cartrank.plans.forest_reports import importance_table, publish_export
from cartrank.plans.splits import compute_label_balance
from cartrank.plans.study import LIST_LENGTH, PurchaseStudy
from cartrank.plans.training import trained_study
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources import files
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise

DETERMINISTIC_MODELS = {
    "popularity": PurchaseStudy.fit_popularity,
    "item_cf": PurchaseStudy.fit_item_cf,
}
SEEDED_MODELS = {"als": PurchaseStudy.fit_als, "two_tower": PurchaseStudy.fit_two_tower}
MODELS = (*DETERMINISTIC_MODELS, *SEEDED_MODELS)
COMPARED_MODELS = ("forest", "popularity", "item_cf", "two_tower")


def _max_list_length(study: PurchaseStudy) -> int:
    return max(LIST_LENGTH, *study.settings.depths)


def _materialise_hits(recs_df: DataFrame) -> DataFrame:
    return materialise(
        compute_list_hits(recs_df).select(
            "customer_id", "ranks", "positives", "hit_places"
        )
    )


@dataclass(frozen=True)
class Trial:
    """A fitted model, its test recommendations with their hits, and its training and scoring times."""

    model: StorableRecommender
    hits: DataFrame
    train_seconds: float
    scoring_seconds: float


class TrialRunner:
    """Runs and caches trials: one per deterministic model, and one per seed for each seeded model."""

    def __init__(self, study: PurchaseStudy) -> None:
        self.study = study
        self._done: dict[tuple, Trial] = {}

    def get(self, name: str, seed: int | None = None) -> Trial:
        """Return a model's trial, running it on first access. ``seed`` defaults to the configured seed."""
        key = self._key(name, self.study.settings.seed if seed is None else seed)
        if key not in self._done:
            self._done[key] = self._run(*key)
        return self._done[key]

    def for_seeds(self, seeds: tuple[int, ...]) -> DataFrame:
        """Return the hits for every ``model`` and ``seed``, running uncached trials concurrently."""
        trial_keys = dict.fromkeys(
            self._key(name, seed) for name, seed in product(MODELS, seeds)
        )
        map_concurrently(self.study.spark, trial_keys, lambda key: self.get(*key))
        hits_by_model = {
            name: union_with_tag(
                {seed: self.get(name, seed).hits for seed in seeds}, "seed"
            )
            for name in MODELS
        }
        return union_with_tag(hits_by_model, "model")

    @staticmethod
    def _key(name: str, seed: int) -> tuple:
        return (name, seed) if name in SEEDED_MODELS else (name,)

    def _run(self, name: str, *seed: int) -> Trial:
        study = self.study
        train_start = time.perf_counter()
        model = (SEEDED_MODELS | DETERMINISTIC_MODELS)[name](study, *seed)
        train_end = time.perf_counter()
        hits_df = _materialise_hits(
            model.recommend(study.customers("test"), _max_list_length(study))
        )
        return Trial(
            model, hits_df, train_end - train_start, time.perf_counter() - train_end
        )


def publish_efficiency(run: RunFolder, runner: TrialRunner) -> DataFrame:
    """Time the models sequentially on precomputed inputs, and save each one to measure its size."""
    spark, study = run.spark, runner.study
    num_customers, _ = run_concurrently(
        spark, lambda: study.customers("test").count(), lambda: study.train_labels
    )
    trials = {name: runner.get(name) for name in MODELS}

    def measure_cost(name: str) -> tuple:
        trial = trials[name]
        path = run.path("models", name)
        trial.model.parameters(spark).write.mode("overwrite").parquet(path)
        ms_per_customer = 1000 * trial.scoring_seconds / max(num_customers, 1)
        return (
            name,
            num_customers,
            trial.train_seconds,
            ms_per_customer,
            files.get_size_bytes(spark, path),
        )

    schema = "model string, customers bigint, train_seconds double, scoring_ms_per_customer double, model_bytes bigint"
    costs_df = create_small_df(
        spark, map_concurrently(spark, MODELS, measure_cost).values(), schema
    )
    hits_df = union_with_tag(
        {name: trial.hits for name, trial in trials.items()}, "model"
    )
    coverage_df = exposure.concentration(hits_df, study.candidates).select(
        "model", "coverage_10"
    )
    return run.write_summary(
        "model_efficiency", costs_df.join(coverage_df, "model", "left").fillna(0.0)
    )


def publish_seed_benchmark(run: RunFolder, runner: TrialRunner) -> DataFrame:
    """Write each model's per-seed recall, metric statistics across seeds and a confidence interval for recall."""
    settings = runner.study.settings
    hits_df = runner.for_seeds(settings.benchmark_seeds)
    metric_exprs = mean_metrics_at_k(
        PRIMARY_K, "recall", "ndcg", "precision", "hit_rate"
    )
    per_seed_df = hits_df.groupBy("model", "seed").agg(
        count("*").alias("customers"), *metric_exprs
    )
    summary_df = per_seed_df.groupBy("model").agg(
        F.max("customers").alias("customers"),
        *(
            F.max(when(col("seed") == seed, col("recall_10"))).alias(
                f"recall_seed_{seed}"
            )
            for seed in settings.benchmark_seeds
        ),
        avg("recall_10").alias("mean_recall_10"),
        stddev_samp("recall_10").alias("std_recall_10"),
        avg("ndcg_10").alias("mean_ndcg_10"),
        stddev_samp("ndcg_10").alias("std_ndcg_10"),
        avg("precision_10").alias("mean_precision_10"),
        avg("hit_rate_10").alias("mean_hit_rate_10"),
    )
    recall_df = hits_df.groupBy("model", "customer_id").agg(
        avg(metric_at_k("recall", PRIMARY_K)).alias("value")
    )
    intervals_df = bootstrap_means(
        recall_df,
        ["model"],
        settings.bootstrap_resamples,
        settings.bootstrap_confidence,
        settings.seed,
    ).select(
        "model",
        col("ci_lower").alias("recall_ci_lower"),
        col("ci_upper").alias("recall_ci_upper"),
    )
    return run.write_summary(
        "multi_seed_benchmark", summary_df.join(intervals_df, "model")
    )


def _score_pairs(study: PurchaseStudy, scorer: EmbeddingScorer) -> DataFrame:
    pairs_df = sampling.explode_labeled_pairs(scorer.score_ranks(study.labeled("test")))
    return pairs_df.select("label", element_at("scores", col("pair_no")).alias("score"))


def _build_comparison_table(
    hits_by_model: Mapping[str, DataFrame], pair_scores: Mapping[str, DataFrame]
) -> DataFrame:
    grouped_hits = union_with_tag(hits_by_model, "model").groupBy("model")
    metrics_df = grouped_hits.agg(
        count("*").alias("customers"),
        *mean_metrics_at_k(5, "precision", "recall", "hit_rate"),
        *mean_metrics_at_k(10, "precision", "recall", "hit_rate", "ap", "ndcg"),
        *mean_metrics_at_k(20, "precision", "recall"),
    )
    pr_auc_by_model = {
        model: auc.pr_auc for model, auc in compute_auc(pair_scores).items()
    }
    pr_auc_by_model["forest_sampled"] = pr_auc_by_model["forest"]
    pr_auc_df = create_small_df(
        metrics_df.sparkSession, pr_auc_by_model.items(), "model string, pr_auc double"
    )
    return metrics_df.join(pr_auc_df, "model", "left").withColumnRenamed(
        "ap_10", "map_10"
    )


def _chart_table_builders(
    study: PurchaseStudy,
    forest: Forest,
    forest_scores_df: DataFrame,
    hits_by_model: Mapping[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    activity_df = reports.train_activity(study)
    compared_hits = {name: hits_by_model[name] for name in ("popularity", "forest")}
    return {
        "weekly_invoice_volume": lambda: reports.weekly_invoices(study.log),
        "top_items": lambda: reports.best_sellers(study.rows("train")),
        "purchase_frequency_histogram": lambda: reports.frequency_histogram(
            activity_df
        ),
        "rfm_histograms": lambda: reports.rfm_distributions(activity_df),
        "class_balance": lambda: compute_label_balance(study),
        "forest_feature_importance": lambda: importance_table(forest),
        "quality_by_depth": lambda: metrics_by_depth(
            compared_hits, study.settings.depths
        ),
        "forest_score_distribution": lambda: score_distribution(forest_scores_df),
        "exposure_lorenz_curve": lambda: exposure.lorenz_curve(
            union_with_tag(hits_by_model, "model"), study.candidates
        ),
    }


def publish_evaluation(run: RunFolder, study: PurchaseStudy) -> DataFrame:
    """Evaluate the run's saved forest against the other recommenders and write all result tables."""
    spark = run.spark
    forest = artifacts.load_forest(run)
    runner = TrialRunner(study)
    publish_efficiency(run, runner)
    forest_recs_df, forest_scores_df, _ = run_concurrently(
        spark,
        lambda: materialise(study.forest_lists(forest, _max_list_length(study))),
        lambda: forest.scored_pairs(study.test_pairs),
        lambda: publish_seed_benchmark(run, runner),
    )
    hits_by_model = {
        name: runner.get(name).hits for name in ("popularity", "item_cf", "two_tower")
    }
    hits_by_model["forest"] = _materialise_hits(forest_recs_df)

    def publish_comparison() -> DataFrame:
        sampled_hits_df = _materialise_hits(
            study.sampled_lists(forest_scores_df, "test")
        )
        pair_scores = {
            "forest": forest_scores_df.select("label", "score"),
            "two_tower": _score_pairs(study, runner.get("two_tower").model),
        }
        return run.write_summary(
            "evaluate_models",
            _build_comparison_table(
                hits_by_model | {"forest_sampled": sampled_hits_df}, pair_scores
            ),
        )

    def publish_charts() -> None:
        builders = _chart_table_builders(study, forest, forest_scores_df, hits_by_model)
        map_concurrently(
            spark,
            builders,
            lambda name: run.write_summary(f"charts/{name}", builders[name]()),
        )

    comparison_df, *_ = run_concurrently(
        spark,
        publish_comparison,
        publish_charts,
        lambda: publish_export(run, study, forest_recs_df),
        lambda: publish_five_cases(
            run, "forest_five_case_audit", study, forest_recs_df
        ),
    )
    return comparison_df


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the recommenders on the held-out test window and publish the result and chart tables.

    Uses the forest saved in ``output_dir``; if there is none, the default forest is trained and saved.
    'forest_sampled' ranks only a customer's labelled pairs, showing how much that easier task inflates the metrics.
    """
    run = RunFolder.at(spark, output_dir)
    return publish_evaluation(run, trained_study(run, data_dir, settings))


def multi_seed_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each recommender's test metrics across three seeds, with a bootstrap confidence interval for recall.

    One row per ``model``. ALS and the two-tower network are retrained for each seed; the others are deterministic.
    """
    runner = TrialRunner(PurchaseStudy.read(spark, data_dir, settings))
    return publish_seed_benchmark(RunFolder.at(spark, output_dir), runner)


def model_efficiency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each recommender's training time, scoring time per customer, size on disk and catalog coverage.

    One row per ``model``. Timings are wall-clock times on the current cluster and exclude shared preprocessing.
    """
    return publish_efficiency(
        RunFolder.at(spark, output_dir),
        TrialRunner(PurchaseStudy.read(spark, data_dir, settings)),
    )


def latent_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the four latent models with the popularity baseline on top-10 metrics and exposure concentration.

    One row per ``model``: SVD, ALS, the two-tower network, the factor model and the baseline.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    model_builders = {
        "popularity": study.fit_popularity,
        "svd": study.fit_svd,
        "als": lambda: study.fit_als(settings.seed),
        "two_tower": lambda: study.fit_two_tower(settings.seed),
        "factor_model": lambda: study.fit_factor_model(settings.seed),
    }

    def compute_hits(name: str) -> DataFrame:
        return _materialise_hits(
            model_builders[name]().recommend(study.customers("test"), PRIMARY_K)
        )

    hits_df = union_with_tag(
        map_concurrently(spark, model_builders, compute_hits), "model"
    )
    metrics_df = hits_df.groupBy("model").agg(
        count("*").alias("customers"), *mean_metrics_at_k(PRIMARY_K, *METRICS)
    )
    concentration_df = exposure.concentration(hits_df, study.candidates).select(
        "model", "coverage_10", "gini_10"
    )
    return metrics_df.join(concentration_df, "model").withColumnRenamed(
        "ap_10", "map_10"
    )


def _recommend_per_model(run: RunFolder, study: PurchaseStudy, k: int) -> DataFrame:
    """Return the test customers with a column of recommended ranks named after each of the ``COMPARED_MODELS``."""
    model_builders = {
        "forest": lambda: ForestRanker(
            artifacts.load_forest(run), study.scoring_features
        ),
        "popularity": study.fit_popularity,
        "item_cf": study.fit_item_cf,
        "two_tower": lambda: study.fit_two_tower(study.settings.seed),
    }
    customers_df = study.customers("test")
    for name, model in map_concurrently(
        run.spark, COMPARED_MODELS, lambda name: model_builders[name]()
    ).items():
        customers_df = model.recommend(customers_df, k).select(
            *customers_df.columns, col("ranks").alias(name)
        )
    return customers_df


def side_by_side_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each test customer's recommendations from the forest, popularity, item-item CF and two-tower models.

    One row per customer and ``rec_rank`` up to 10, with each model's item and whether it was later purchased,
    so that a dashboard can show where the models agree and which were correct.
    """
    run = RunFolder.at(spark, output_dir)
    study = trained_study(run, data_dir, settings)
    recs_df = _recommend_per_model(run, study, settings.top_k or PRIMARY_K)
    select_exprs = ["customer_id", "place + 1 AS rec_rank"]
    for name in COMPARED_MODELS:
        select_exprs += [
            f"{name}_item",
            f"array_contains(test_ranks, {name}[place]) AS {name}_hit",
        ]
    item_columns = {
        f"{name}_item": study.candidates.code_at(expr(f"{name}[place]"))
        for name in COMPARED_MODELS
    }
    return (
        explode_with_position(recs_df, "popularity", "cand_rank")
        .withColumns(item_columns)
        .selectExpr(*select_exprs)
    )


def compute_item_demand(study: PurchaseStudy) -> DataFrame:
    """Count distinct ``history_buyers`` and ``test_buyers`` per item, reusing the history pairs stored for features."""
    history_df = study.feature_tables.pairs.filter("cutoff_name = 't2'").select(
        "stock_code", lit(False).alias("is_test")
    )
    non_history_df = study.log.filter(~study.split.within("history").eqNullSafe(True))
    non_history_df = non_history_df.select(
        "stock_code", "customer_id", study.split.within("test").alias("is_test")
    ).distinct()
    buyers_by_item = history_df.unionByName(non_history_df.drop("customer_id")).groupBy(
        "stock_code"
    )
    return buyers_by_item.agg(
        count_if(~col("is_test")).alias("history_buyers"),
        count_if("is_test").alias("test_buyers"),
    )


def item_exclusion_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each item's actual demand with its exposure per recommender to find items that are never recommended.

    One row per purchased item, with its ``cand_rank`` if it has one and its distinct buyers before and during the
    test window. Per model, ``exposure`` counts the test customers with the item in their top 10, and ``hits``
    counts how many of them bought it. Long-tail and cold-start items appear as demand without exposure.
    """
    run = RunFolder.at(spark, output_dir)
    study = trained_study(run, data_dir, settings)
    models = ("popularity", "item_cf", "forest", "two_tower")
    recs_df = _recommend_per_model(run, study, PRIMARY_K).unpivot(
        "test_ranks", list(models), "model", "ranks"
    )
    count_conditions = {}
    for name in models:
        is_model = col("model") == name
        count_conditions[f"{name}_exposure"] = is_model
        count_conditions[f"{name}_hits"] = is_model & array_contains(
            "test_ranks", col("cand_rank")
        )
    recs_by_rank = explode_with_position(recs_df, "ranks", "cand_rank").groupBy(
        "cand_rank"
    )
    exposure_df = recs_by_rank.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    demand_df = compute_item_demand(study)
    audit_df = study.candidates.with_rank(demand_df, "left").join(
        broadcast(exposure_df), "cand_rank", "left"
    )
    return audit_df.fillna(0, list(count_conditions)).select(
        "stock_code", "cand_rank", *demand_df.columns[1:], *count_conditions
    )
