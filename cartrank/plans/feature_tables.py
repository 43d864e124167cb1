"""Queries that produce the feature tables and the interaction matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, explode, lit, when

from cartrank.functions.concurrency import run_concurrently
from cartrank.operators import affinity, features
from cartrank.operators.as_of import ITEM_KEY, Cutoffs, cutoff_case_sql
from cartrank.operators.features import FEATURES, FeatureTables
from cartrank.operators.links import CandidateAffinities
from cartrank.operators.pair_store import PairFeatureStore
from cartrank.plans import artifacts
from cartrank.plans.study import PurchaseStudy
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise


def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's recency, frequency and spend from purchases strictly before each cutoff.

    Returns one row per ``cutoff_name`` ('t1' or 't2') and customer with a prior purchase. Durations are in
    fractional days.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    return features.compute_customer_features(study.log, study.cutoffs)


def item_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's demand, price, repeat rate and popularity rank from purchases strictly before each cutoff.

    Returns one row per ``cutoff_name`` and item, including non-candidates. Items tied on invoice count share a rank.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    return FeatureTables.of(study.log, study.cutoffs, store=False).items()


def pair_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer-item pair features from purchases strictly before each cutoff.

    Returns one row per ``cutoff_name``, customer and item. ``pair_purchases`` counts invoices, not lines.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    return features.pair_features(study.log, study.cutoffs)


def _get_affinity_inputs(study: PurchaseStudy) -> tuple[DataFrame, DataFrame, Cutoffs]:
    """Return the invoice items, item row counts and cutoff needed to compute affinities without other features."""
    cutoffs = {"t2": study.split.t2}
    item_row_counts = features.item_totals(study.log, cutoffs).select(*ITEM_KEY, "rows")
    return (
        affinity.invoice_items(study.log, cutoffs),
        materialise(item_row_counts),
        cutoffs,
    )


def co_purchase_affinity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each item pair's basket co-occurrences in the history and normalise them into an affinity score.

    Returns one row per item pair, with no minimum support. Affinity is symmetric; ``item_a`` is the smaller stock code.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    return affinity.build_co_purchase_edges(*_get_affinity_inputs(study)).drop(
        "cutoff_name"
    )


def pair_affinity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the maximum co-purchase affinity between each test customer's purchased items and each candidate.

    Pairs with no affinity are omitted. This is the only pair feature that carries signal for items the customer has
    never purchased.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    candidates, affinity_inputs = run_concurrently(
        spark, lambda: study.candidates, lambda: _get_affinity_inputs(study)
    )
    history_pairs = study.rows("history").select(
        lit("t2").alias("cutoff_name"), "customer_id", "stock_code"
    )
    test_customers = study.rows("test").select("customer_id").distinct()
    return CandidateAffinities.build(*affinity_inputs, candidates).of_customers(
        test_customers, history_pairs, "t2"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join all 29 features to the pairs purchased in the validation and test splits, as of each split's start.

    Returns one row per split, customer and item, including non-candidates. Features default to zero for a customer,
    item or pair without history, except pair recency, which defaults to 999 days.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    cutoff_name = (
        when(study.split.within("test"), "t2").otherwise("t1").alias("cutoff_name")
    )
    pairs = (
        study.log.filter(~study.split.within("train"))
        .select(cutoff_name, "customer_id", "stock_code")
        .distinct()
    )
    pairs, tables = run_concurrently(
        spark,
        lambda: materialise(pairs),
        lambda: FeatureTables.of(study.log, study.cutoffs),
    )
    split_name_sql = cutoff_case_sql({"t1": "'validation'", "t2": "'test'"})
    return tables.attach(pairs).selectExpr(
        f"{split_name_sql} AS split_name", "customer_id", "stock_code", *FEATURES
    )


def scoring_grid_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full scoring input: all 29 features for every combination of test customer and candidate.

    Features are as of ``t2``. The table is intended for external models; the random forest scores the same pairs
    without materialising the grid.
    """
    study = PurchaseStudy.read(spark, data_dir, settings).with_features_at("t2")
    return study.scoring_features.grid(
        study.rows("test").select("customer_id").distinct()
    ).drop("cand_rank")


def feature_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the ordered feature list, feature groups and training cutoff, and read them back as rows.

    A saved random forest can be loaded only if its input features match this list, in the same order.
    """
    run = RunFolder.at(spark, output_dir)
    artifacts.save_feature_schema(run, PurchaseStudy.read(spark, data_dir, settings))
    document = run.document_frame(
        artifacts.FEATURE_SCHEMA,
        "feature_names array<string>, feature_groups map<string, array<string>>, cutoff_date string",
    )
    groups = document.select(
        "*", explode("feature_groups").alias("feature_group", "members")
    )
    return groups.withColumn("feature", explode("members")).select(
        "feature",
        array_position("feature_names", col("feature")).cast("int").alias("feature_no"),
        "feature_group",
        col("cutoff_date").cast("timestamp_ntz"),
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the sparse customer-by-candidate interaction matrix from the purchase history.

    Returns one row per non-zero entry; ``purchases`` counts log rows. Used to train the collaborative filtering models.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    by_pair = study.candidates.with_rank(study.rows("history")).groupBy(
        "customer_id", "stock_code", "cand_rank"
    )
    return by_pair.agg(count("*").alias("purchases"))


def refresh_pair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the pair features as of the first cutoff, then incrementally merge the purchases up to the second.

    The result equals the pair features at ``t2``, and ``change_kind`` records how the refresh changed each pair.
    The job is idempotent for a given run folder.
    """
    study = PurchaseStudy.read(spark, data_dir, settings)
    store = PairFeatureStore(RunFolder.at(spark, output_dir))
    for cutoff in study.cutoffs.values():
        store.advance(study.log, cutoff)
    return store.read()
