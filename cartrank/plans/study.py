"""Experiment setup shared by all queries: time splits, candidates, labelled pairs, features and models.

Shared results are computed lazily and cached, so a job computes each one at most once.
"""

from __future__ import annotations

from copy import copy
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartrank.functions.concurrency import locked_cached_property, run_concurrently
from cartrank.models.als import ImplicitAls
from cartrank.models.embeddings import EmbeddingScorer
from cartrank.models.forest import Forest, ForestRanker
from cartrank.models.forest_training import fit_forest
from cartrank.models.item_cf import ItemCF
from cartrank.models.lists import top_k_from_scores
from cartrank.models.networks import FactorInteraction, TwoTower
from cartrank.models.popularity import Popularity
from cartrank.models.svd import TruncatedSvd
from cartrank.operators import sampling
from cartrank.operators.candidate_features import CandidateFeatures
from cartrank.operators.candidates import Candidates
from cartrank.operators.features import FEATURES, FeatureTables
from cartrank.operators.footprints import build_customer_interactions
from cartrank.operators.labeled_pairs import LabeledPairs
from cartrank.operators.ranking_metrics import K_VALUES
from cartrank.operators.windows import TimeSplit
from cartrank.plans.datasets import INVOICES
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.checksums import make_cache_key
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import INVOICE_LINES

LIST_LENGTH = max(K_VALUES)
SPLIT_MANIFEST = "split_manifest"


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw invoice lines, or read the already cleaned table if ``data_dir`` is a run folder."""
    run = RunFolder(spark, data_dir)
    return (
        run.read_table(INVOICES.table)
        if _is_run_folder(run)
        else INVOICES.cleaned(spark, data_dir)
    )


def _is_run_folder(folder: RunFolder) -> bool:
    """Return whether the folder has the cleaned table and no raw table, since a raw table could be newer."""
    return (
        folder.has_table(INVOICES.table)
        and INVOICE_LINES.find(folder.spark, folder.root) is None
    )


def split_from_manifest(manifest: dict[str, Any]) -> TimeSplit:
    """Build a ``TimeSplit`` from the cutoffs saved in a split manifest."""
    cutoffs = (
        manifest[name] and datetime.fromisoformat(manifest[name])
        for name in ("cutoff_t1", "cutoff_t2")
    )
    return TimeSplit(INVOICES.time, *cutoffs)


def split_fingerprint(purchases: DataFrame, settings: Settings) -> str:
    """Hash the input file paths and quantiles that determine the cutoffs.

    Spark generates new file names on every write, so rewriting the table changes the fingerprint.
    """
    return make_cache_key(sorted(purchases.inputFiles()), settings.split_quantiles)


class Study:
    """Datasets and models for any interaction log with ``customer_id``, ``stock_code`` and a time column."""

    def __init__(
        self,
        log: DataFrame,
        split: TimeSplit,
        settings: Settings = DEFAULTS,
        candidates: Candidates | None = None,
    ) -> None:
        self.spark = log.sparkSession
        self.log = log
        self.split = split
        self.settings = settings
        if candidates is not None:
            self.candidates = candidates

    def rows(self, window: str) -> DataFrame:
        """Filter the log to the 'train', 'validation', 'test' or 'history' window."""
        return self.log.filter(self.split.within(window))

    @locked_cached_property
    def candidates(self) -> Candidates:
        """The most frequent items in the training window."""
        return Candidates.most_frequent(
            self.rows("train"), self.settings.candidates.size
        )

    @locked_cached_property
    def footprints(self) -> DataFrame:
        """Each customer's candidate interactions per window, materialised for reuse across models and metrics."""
        return materialise(
            build_customer_interactions(self.log, self.split, self.candidates)
        )

    def customers(self, window: str) -> DataFrame:
        """Return the aggregated interactions of customers who are active in a window."""
        return self.footprints.filter(col(f"{window}_items") > 0)

    def labeled(
        self,
        window: str,
        num_negatives: int | None = None,
        policy: str = sampling.UNIFORM,
    ) -> DataFrame:
        """Return customer interactions with the window's positives and sampled negatives."""
        sample_size = (
            getattr(self.settings.negatives, window)
            if num_negatives is None
            else num_negatives
        )
        customers = self.footprints.filter(sampling.is_labeled(window))
        return sampling.with_labels(
            customers, window, self.candidates, sample_size, self.settings.seed, policy
        )

    @locked_cached_property
    def train_labels(self) -> DataFrame:
        """Training labels without features, for models that use only IDs."""
        return materialise(
            self.labeled("train").select("customer_id", "positives", "negatives")
        )

    def fit_item_cf(self) -> ItemCF:
        """Fit item-based collaborative filtering on the history window."""
        return ItemCF.fit(self.footprints, self.candidates)

    def fit_svd(self) -> TruncatedSvd:
        """Fit a truncated SVD on the history window."""
        return TruncatedSvd.fit(
            self.footprints, self.candidates, self.settings.svd_components
        )

    def fit_als(self, seed: int) -> ImplicitAls:
        """Fit implicit-feedback ALS on the history window."""
        return ImplicitAls.fit(
            self.footprints, self.candidates, self.settings.als, seed
        )

    def fit_two_tower(self, seed: int) -> EmbeddingScorer:
        """Fit the two-tower network on the training pairs."""
        spec = self.settings.two_tower
        return EmbeddingScorer.fit(
            self.train_labels, len(self.candidates), TwoTower(spec.width), spec, seed
        )

    def fit_factor_model(self, seed: int) -> EmbeddingScorer:
        """Fit the factor interaction model on the training pairs."""
        spec = self.settings.factor_model
        return EmbeddingScorer.fit(
            self.train_labels,
            len(self.candidates),
            FactorInteraction(spec.width),
            spec,
            seed,
        )


class PurchaseStudy(Study):
    """A study of invoice data, whose baskets and amounts also support the 29 features and the random forest."""

    # Cutoffs to compute features at. They all share the same scans of the log.
    feature_cutoffs: tuple[str, ...] = ("t1", "t2")

    @classmethod
    def of_purchases(
        cls, purchases: DataFrame, settings: Settings = DEFAULTS
    ) -> PurchaseStudy:
        """Create a study by splitting cleaned purchases at the configured timestamp quantiles."""
        return cls(
            purchases,
            TimeSplit.of_timestamps(
                purchases, "invoice_date", settings.split_quantiles
            ),
            settings,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> PurchaseStudy:
        """Create a study from the invoice lines in a data folder.

        For a run folder, read its time-sorted purchases so that window filters can skip files, and reuse the
        manifest's cutoffs if its fingerprint matches the current purchases and quantiles.
        """
        purchases = read_purchases(spark, data_dir)
        run = RunFolder(spark, data_dir)
        manifest = run.find_document(SPLIT_MANIFEST) if _is_run_folder(run) else None
        if manifest and manifest.get("basis") == split_fingerprint(purchases, settings):
            return cls(purchases, split_from_manifest(manifest), settings)
        return cls.of_purchases(purchases, settings)

    @property
    def cutoffs(self) -> dict[str, datetime | None]:
        return {"t1": self.split.t1, "t2": self.split.t2}

    @locked_cached_property
    def feature_tables(self) -> FeatureTables:
        """Materialised aggregates of the log as of each of the ``feature_cutoffs``."""
        return FeatureTables.of(
            self.log, {name: self.cutoffs[name] for name in self.feature_cutoffs}
        )

    @locked_cached_property
    def _features(self) -> dict[str, CandidateFeatures]:
        tables, candidates = run_concurrently(
            self.spark, lambda: self.feature_tables, lambda: self.candidates
        )
        return CandidateFeatures.per_cutoff(tables, candidates)

    @property
    def training_features(self) -> CandidateFeatures:
        """Features as of ``t1``, for the training and validation pairs."""
        return self._features["t1"]

    @property
    def scoring_features(self) -> CandidateFeatures:
        """Features as of ``t2``, for the test pairs and for inference."""
        return self._features["t2"]

    def with_features_at(self, cutoff_name: str) -> Self:
        """Return a copy that computes features at a single cutoff, for training-only or scoring-only jobs."""
        study = copy(self)
        study.feature_cutoffs = (cutoff_name,)
        return study

    def pairs(
        self,
        window: str,
        num_negatives: int | None = None,
        policy: str = sampling.UNIFORM,
    ) -> LabeledPairs:
        """Build a window's labelled pairs with their features, materialised for reuse."""
        features, labeled = run_concurrently(
            self.spark,
            lambda: (
                self.scoring_features if window == "test" else self.training_features
            ),
            lambda: self.labeled(window, num_negatives, policy),
        )
        return features.labeled_pairs(labeled)

    def matrix(
        self,
        window: str,
        num_negatives: int | None = None,
        policy: str = sampling.UNIFORM,
    ) -> DataFrame:
        """Build a window's feature matrix, with one row per labelled pair."""
        return self.pairs(window, num_negatives, policy).matrix

    @locked_cached_property
    def train_pairs(self) -> LabeledPairs:
        """The training pairs with features as of ``t1``."""
        return self.pairs("train")

    @locked_cached_property
    def validation_pairs(self) -> LabeledPairs:
        """The validation pairs with features as of ``t1``."""
        return self.pairs("validation")

    @locked_cached_property
    def test_pairs(self) -> LabeledPairs:
        """The test pairs with features as of ``t2``."""
        return self.pairs("test")

    @locked_cached_property
    def train_matrix(self) -> DataFrame:
        """The feature matrix for ``train_pairs``, with one row per pair."""
        return self.train_pairs.matrix

    @locked_cached_property
    def validation_matrix(self) -> DataFrame:
        """The feature matrix for ``validation_pairs``, with one row per pair."""
        return self.validation_pairs.matrix

    @locked_cached_property
    def test_matrix(self) -> DataFrame:
        """The feature matrix for ``test_pairs``, with one row per pair."""
        return self.test_pairs.matrix

    @locked_cached_property
    def popularity(self) -> Popularity:
        """The popularity baseline used in every model comparison."""
        return self.fit_popularity()

    def fit_popularity(self) -> Popularity:
        """Fit the popularity baseline by counting each candidate's invoices in the history window."""
        return Popularity.by_invoices(self.rows("history"), self.candidates)

    def fit_forest(self) -> Forest:
        """Fit the default forest, whose labels and features both come from the training window."""
        return fit_forest(
            self.train_pairs, FEATURES, self.settings.forest, self.settings.seed
        )

    def fit_forward_forest(self) -> Forest:
        """Fit a forest on the validation pairs, so that all labels postdate the purchases used for features."""
        return fit_forest(
            self.validation_pairs, FEATURES, self.settings.forest, self.settings.seed
        )

    def forest_lists(self, forest: Forest, k: int = LIST_LENGTH) -> DataFrame:
        """Return each test customer's interactions with the forest's top ``k`` items from the full candidate set."""
        return ForestRanker(forest, self.scoring_features).recommend(
            self.customers("test"), k
        )

    def sampled_lists(self, scored_pairs: DataFrame, window: str) -> DataFrame:
        """Return top-k lists for all customers in a window, ranking only their scored labelled pairs."""
        return top_k_from_scores(self.customers(window), scored_pairs, LIST_LENGTH)
