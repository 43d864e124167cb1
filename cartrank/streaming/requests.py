"""Streaming job that serves recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartrank.plans.serving import RESPONSE_COLUMNS, RecommendationService
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.tables import RECOMMENDATION_REQUESTS
from cartrank.streaming.base import StreamJob, deduplicate_stream, stream_table


class RequestServing(StreamJob):
    """Appends each request's response once. Request IDs never expire from state, so even late retries are dropped."""

    name = "request_serving"

    def __init__(self, run: RunFolder, service: RecommendationService) -> None:
        super().__init__(run)
        self._service = service
        self._accepted = self.change_log("requests", RECOMMENDATION_REQUESTS.columns)
        self._answers = self.change_log(
            "answers",
            "request_id bigint, rec_rank int, customer_id string, stock_code string, score double, "
            "is_repeat boolean, description string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, ["request_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._accepted.write(batch_id, batch_df)
        requests = self._accepted.read_last_changes(before=batch_id + 1)
        self._answers.write(
            batch_id, self._service.answer(requests).select(*RESPONSE_COLUMNS)
        )

    def table(self) -> DataFrame:
        return self._answers.read()


def stream_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve a stream of requests with the saved random forest model, training it first if none exists.

    Responses match those of ``recommend_for_requests``, without the customer summary.
    """
    run = RunFolder.at(spark, output_dir)
    service = RecommendationService.prepare(run, data_dir, settings)
    return RequestServing(run, service).catch_up(
        stream_table(run, data_dir, RECOMMENDATION_REQUESTS)
    )
