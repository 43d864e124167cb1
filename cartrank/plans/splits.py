"""Queries for the experiment setup: time splits, candidates, cohorts and labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    sort_array,
    stack,
    try_divide,
    when,
)

from cartrank.functions.frames import (
    array_literal,
    union_with_tag,
    explode_with_position,
)
from cartrank.functions.values import total
from cartrank.operators import sampling
from cartrank.operators.candidates import Candidates, candidate_recall
from cartrank.operators.core_filter import filter_k_core
from cartrank.operators.footprints import build_customer_interactions
from cartrank.operators.ordering import top_n_rows
from cartrank.operators.windows import WINDOWS
from cartrank.plans import artifacts
from cartrank.plans.study import PurchaseStudy, Study
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise

FUTURE_WINDOWS = ("validation", "test")

# Cohort -> (size, eligibility filter, sort keys). Each window column holds the customer's first purchase time in it.
COHORTS = {
    "train": (1500, "train IS NOT NULL", ("train", "customer_id")),
    "validation": (
        500,
        "validation IS NOT NULL AND train IS NOT NULL",
        ("validation", "customer_id"),
    ),
    "test": (500, "test IS NOT NULL", ("customer_id",)),
    "dashboard": (
        50,
        "test IS NOT NULL AND history IS NOT NULL",
        ("test", "customer_id"),
    ),
}


def split_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the two time cutoffs to a manifest and summarise the train, validation and test windows.

    One row per window with its purchases, time span, customers and items. Splitting by time rather than at random
    keeps future purchases from leaking into training, and the manifest lets other jobs reuse the same windows.
    """
    return artifacts.save_split(
        RunFolder.at(spark, output_dir), PurchaseStudy.read(spark, data_dir, settings)
    )


def candidate_universe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select and save the most frequent training items, failing if their count is outside the policy's bounds.

    One row per candidate. ``cand_rank`` orders them by training row count, then by stock code, and is the
    tie-breaker for all downstream rankings.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    artifacts.validate_candidate_count(study)
    return artifacts.save_candidates(RunFolder.at(spark, output_dir), study)


def publish_recall_audit(run: RunFolder, study: Study) -> DataFrame:
    """Write candidate recall for the validation and test windows to a summary table."""
    num_candidates = len(study.candidates)
    audit = candidate_recall(
        study.footprints, FUTURE_WINDOWS, [num_candidates], num_candidates
    ).drop("top_n")
    return run.write_summary("candidate_recall_audit", audit)


def candidate_recall_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure candidate recall on validation and test, the upper bound on any ranker's recall.

    One row per window: its distinct customer-item pairs, how many of them involve a candidate, aggregate and mean
    per-customer recall, and how many customers bought only candidates.
    """
    return publish_recall_audit(
        RunFolder.at(spark, output_dir), PurchaseStudy.read(spark, data_dir, settings)
    )


def candidate_recall_by_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare candidate recall at the policy's minimum, configured and maximum candidate set sizes.

    One row per size and window. Scoring cost grows with the size, so this shows the cost-recall trade-off.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    policy = settings.candidates
    largest_set = Candidates.most_frequent(study.rows("train"), policy.maximum)
    sizes = sorted({policy.minimum, policy.size, policy.maximum})
    audits = candidate_recall(
        build_customer_interactions(study.log, study.split, largest_set),
        FUTURE_WINDOWS,
        sizes,
        len(largest_set),
    )
    metric_columns = (
        "aggregate_recall",
        "mean_customer_recall",
        "fully_representable_pct",
    )
    return audits.select(
        "top_n", "split_name", "candidates", "positives", "retrievable", *metric_columns
    )


def customer_item_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each customer's distinct items per window, flagging customers who purchased in an earlier window.

    Customer-item pairs are deduplicated first, so array length is bounded by the catalog size, not the log size.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    pairs = study.log.groupBy("customer_id", "stock_code").agg(
        *(bool_or(study.split.within(window)).alias(window) for window in WINDOWS)
    )
    customers = pairs.groupBy("customer_id").agg(
        *(
            sort_array(collect_list(when(col(window), col("stock_code")))).alias(window)
            for window in WINDOWS
        )
    )
    stack_args, is_warm = [], lit(False)
    for window in WINDOWS:
        stack_args += [
            lit(window),
            col("customer_id"),
            col(window),
            F.size(window).cast("bigint"),
            is_warm,
        ]
        is_warm = is_warm | (F.size(window) > 0)
    columns = ("split_name", "customer_id", "stock_codes", "item_count", "is_warm")
    return customers.select(
        stack(lit(len(WINDOWS)), *stack_args).alias(*columns)
    ).filter("item_count > 0")


def evaluation_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select deterministic first-N customer cohorts for quick training, evaluation and dashboard runs.

    One row per ``cohort`` and ``cohort_rank``, as defined in ``COHORTS``. No other job is restricted to these cohorts.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    first_purchase_times = (
        F.min(when(study.split.within(window), col("invoice_date"))).alias(window)
        for window in (*WINDOWS, "history")
    )
    customers = materialise(study.log.groupBy("customer_id").agg(*first_purchase_times))
    cohorts = {
        name: top_n_rows(
            customers.filter(condition),
            [col(key) for key in sort_keys],
            size,
            "cohort_rank",
        )
        for name, (size, condition, sort_keys) in COHORTS.items()
    }
    return union_with_tag(cohorts, "cohort").select(
        "cohort", "cohort_rank", "customer_id"
    )


def active_core_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply k-core filtering to the training data, with minimum invoices per customer and buyers per item.

    One row per remaining customer-item pair, with its purchase and invoice counts. The thresholds hold within the
    result itself, so the filter is idempotent.
    """
    train = PurchaseStudy.read(spark, data_dir, settings).rows("train")
    return filter_k_core(
        train, settings.min_customer_invoices, settings.min_item_buyers
    )


def _sample_negatives(study: Study, window: str, policy: str) -> DataFrame:
    """Return one row per sampled negative, with the size and total training weight of its sampling pool."""
    weights = study.candidates.train_purchases
    pool_weight = aggregate(
        "positives",
        lit(sum(weights)).cast("bigint"),
        lambda acc, rank: acc - element_at(array_literal(weights, "bigint"), rank),
    )
    labeled = study.labeled(window, policy=policy).withColumns(
        {
            "pool_size": (len(weights) - F.size("positives")).cast("bigint"),
            "pool_weight": pool_weight,
        }
    )
    return explode_with_position(labeled, "negatives", "cand_rank").select(
        "customer_id",
        (col("place") + 1).alias("draw"),
        study.candidates.code_at(col("cand_rank")).alias("stock_code"),
        "pool_size",
        "pool_weight",
    )


def negatives_uniform(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample negatives uniformly for each test customer from the candidates they did not buy in that window.

    One row per customer and ``draw``, without replacement. The same seed gives the same rows on any cluster.
    """
    return _sample_negatives(
        PurchaseStudy.read(spark, data_dir, settings), "test", sampling.UNIFORM
    ).drop("pool_weight")


def negatives_popularity_biased(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample hard negatives for each training customer, weighted by each candidate's training purchase count.

    Popular items that a customer did not buy are more informative than long-tail items. One row per customer and
    ``draw``, with the size and weight of the sampling pool.
    """
    return _sample_negatives(
        PurchaseStudy.read(spark, data_dir, settings),
        "train",
        sampling.POPULARITY_BIASED,
    )


def labeled_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each window's labelled pairs: a customer's purchased candidates, followed by their sampled negatives.

    One row per window, customer and ``pair_no``. The number of negatives is per customer, and validation includes
    only customers seen in training.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    pairs = sampling.explode_labeled_pairs(
        union_with_tag(
            {window: study.labeled(window) for window in WINDOWS}, "split_name"
        )
    )
    stock_code = study.candidates.code_at(col("cand_rank")).alias("stock_code")
    return pairs.select("split_name", "customer_id", "pair_no", stock_code, "label")


def compute_label_balance(study: Study) -> DataFrame:
    """Count positive and negative pairs per window.

    Sampling is skipped because the counts do not depend on which negatives are selected.
    """

    def count_labels(window: str) -> DataFrame:
        positives = F.size(f"{window}_ranks")
        negatives = least(
            lit(getattr(study.settings.negatives, window)),
            len(study.candidates) - positives,
        )
        return study.footprints.filter(sampling.is_labeled(window)).agg(
            count("*").alias("customers"),
            total(positives).alias("positive_pairs"),
            total(negatives).alias("negative_pairs"),
            try_divide(F.sum(positives), F.sum(positives + negatives)).alias(
                "positive_ratio"
            ),
        )

    return union_with_tag(
        {window: count_labels(window) for window in WINDOWS}, "split_name"
    )


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the positive and negative labelled pairs in each window.

    One row per window. The positive ratio is the expected precision of a random baseline on those pairs.
    """
    return compute_label_balance(PurchaseStudy.read(spark, data_dir, settings))
