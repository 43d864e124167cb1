"""Serve recommendation requests with the saved random forest model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    size,
)

from cartrank.functions.concurrency import run_concurrently
from cartrank.functions.frames import create_small_df
from cartrank.models.forest import ForestRanker
from cartrank.models.lists import explode_recommendations
from cartrank.operators.candidate_features import CandidateFeatures
from cartrank.operators.skew import salted_lookup
from cartrank.plans import artifacts
from cartrank.plans.datasets import INVOICES
from cartrank.plans.reports import display_descriptions, sample_histories
from cartrank.plans.study import PurchaseStudy
from cartrank.plans.training import trained_study
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.checksums import make_cache_key
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import RECOMMENDATION_REQUESTS

DEFAULT_LIST_LENGTH = 10
RESPONSE_COLUMNS = (
    "request_id",
    "rec_rank",
    "customer_id",
    "stock_code",
    "score",
    "is_repeat",
    "description",
)
_CUSTOMER_SUMMARY_EXPRS = {
    "history_invoices": "bigint(profile.cust_txns)",
    "history_items": "bigint(profile.cust_items)",
    "history_spend": "profile.cust_spend",
}
_COMPLETE_MARKER = "complete"


class CustomerReport(NamedTuple):
    """Purchase totals, earliest purchased items and recommendations for one customer."""

    totals: DataFrame
    sample_history: DataFrame
    recommendations: DataFrame


def _get_or_build_serving_inputs(release: RunFolder, study: PurchaseStudy) -> RunFolder:
    """Return the release's folder of precomputed serving inputs, building it once per ingestion."""
    inputs = RunFolder(
        release.spark,
        release.path("serving", make_cache_key(sorted(study.log.inputFiles()))),
    )

    def write_lookup_tables() -> None:
        descriptions = materialise(display_descriptions(study.log))
        inputs.write_table(
            "descriptions", study.candidates.with_rank(descriptions).drop("cand_rank")
        )
        inputs.write_table(
            "histories",
            sample_histories(study.rows("history"), descriptions),
            order_by="customer_id",
        )

    if inputs.find_document(_COMPLETE_MARKER) is None:
        run_concurrently(
            release.spark,
            lambda: study.scoring_features.save(inputs),
            write_lookup_tables,
        )
        inputs.write_document(_COMPLETE_MARKER, {"features_as_of": study.split.t2})
    return inputs


@dataclass(frozen=True)
class RecommendationService:
    """Serves the released forest using precomputed features, so cost scales with the requests."""

    ranker: ForestRanker
    descriptions: DataFrame
    histories: DataFrame

    @classmethod
    def load(
        cls, run: RunFolder, settings: Settings = DEFAULTS
    ) -> RecommendationService:
        """Load from a completed run. Raises ``MissingArtifactError`` if its purchases or forest are missing."""
        run.finished_path("tables", INVOICES.table)
        release = artifacts.current_release(run)
        return cls._of(
            run,
            release,
            artifacts.load_study(run, settings, release).with_features_at("t2"),
        )

    @classmethod
    def prepare(
        cls, run: RunFolder, data_dir: str, settings: Settings = DEFAULTS
    ) -> RecommendationService:
        """Like ``load``, but first ingest the purchases and release the default forest if they are missing."""
        return cls.for_study(run, trained_study(run, data_dir, settings))

    @classmethod
    def for_study(cls, run: RunFolder, study: PurchaseStudy) -> RecommendationService:
        """Create a service from the run's current forest and the study it was trained on."""
        return cls._of(run, artifacts.current_release(run), study)

    @classmethod
    def _of(
        cls, run: RunFolder, release: RunFolder, study: PurchaseStudy
    ) -> RecommendationService:
        inputs = _get_or_build_serving_inputs(release, study)
        ranker = ForestRanker(
            artifacts.load_forest(run, release),
            CandidateFeatures.load(inputs, study.candidates),
        )
        return cls(
            ranker, inputs.read_table("descriptions"), inputs.read_table("histories")
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return recommendations with one row per ``request_id`` and rank.

        Retried requests are deduplicated, and unknown customers are treated as having no history. Only the requested
        customers' profiles are read. Each customer is scored once at their largest ``top_k``, and that list is
        truncated for each request.
        """
        valid_requests = (
            requests.select(
                "request_id",
                "customer_id",
                coalesce("top_k", lit(DEFAULT_LIST_LENGTH)).alias("k"),
            )
            .filter("customer_id IS NOT NULL AND k >= 1")
            .distinct()
        )
        ranker = replace(
            self.ranker, features=self.ranker.features.narrowed_to(valid_requests)
        )

        def rank_items(customers: DataFrame) -> DataFrame:
            summary = {
                name: F.expr(expr) for name, expr in _CUSTOMER_SUMMARY_EXPRS.items()
            }
            recs = ranker.profiled_lists(customers, col("longest"))
            return recs.withColumns(
                {**summary, "bought_ranks": col("profile.bought.cand_rank")}
            ).drop("profile")

        responses = salted_lookup(
            valid_requests,
            "customer_id",
            "request_id",
            rank_items,
            F.max("k").alias("longest"),
        )
        recs = responses.withColumn(
            "ranks", F.slice("ranks", 1, least("k", size("ranks")))
        )
        rec_items = explode_recommendations(recs, ranker.features.candidates)
        is_repeat = coalesce(
            array_contains("bought_ranks", col("cand_rank")), lit(False)
        )
        enriched = rec_items.withColumn("is_repeat", is_repeat).join(
            broadcast(self.descriptions), "stock_code"
        )
        return enriched.select(*RESPONSE_COLUMNS, *_CUSTOMER_SUMMARY_EXPRS)

    def report(self, customer_id: str, k: int = DEFAULT_LIST_LENGTH) -> CustomerReport:
        """Build one customer's report with their top ``k`` items. Totals are 0 for an unknown customer."""
        spark = self.descriptions.sparkSession
        schema = "request_id bigint, customer_id string, top_k int"
        response = self.answer(
            create_small_df(spark, [(0, customer_id, max(k, 1))], schema)
        )
        response = create_small_df(spark, sorted(response.collect()), response.schema)
        history = (
            self.histories.filter(col("customer_id") == customer_id)
            .drop("customer_id")
            .orderBy("item_no")
        )
        totals = response.select("customer_id", *_CUSTOMER_SUMMARY_EXPRS).limit(1)
        return CustomerReport(
            totals, history, response.select(*RESPONSE_COLUMNS[1:]).limit(max(k, 0))
        )


def recommend_for_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ranked items for each request, with scores, repeat flags, descriptions and a customer summary.

    One row per ``request_id`` and ``rec_rank``. A null ``top_k`` defaults to 10; requests with a null customer or
    ``top_k`` below 1 are dropped. IDs are matched exactly, without normalisation. If ``output_dir`` has no forest,
    the default one is trained and saved first.
    """
    service = RecommendationService.prepare(
        RunFolder.at(spark, output_dir), data_dir, settings
    )
    return service.answer(RECOMMENDATION_REQUESTS.read(spark, data_dir))


def dashboard_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the saved forest's top-k items (default 10) per returning test customer, flagging repeats and hits."""
    run = RunFolder.at(spark, output_dir)
    study = trained_study(run, data_dir, settings)
    service = RecommendationService.for_study(run, study)
    returning_customers = study.customers("test").filter("history_items > 0")
    recs = service.ranker.recommend(
        returning_customers, settings.top_k or DEFAULT_LIST_LENGTH
    )
    rec_items = explode_recommendations(recs, study.candidates).join(
        broadcast(service.descriptions), "stock_code"
    )
    rank = col("cand_rank")
    flags = {
        "is_repeat": array_contains("history_ranks", rank),
        "is_hit": array_contains("test_ranks", rank),
    }
    return rec_items.withColumns(flags).select(
        "customer_id", "rec_rank", "stock_code", "score", *flags, "description"
    )
