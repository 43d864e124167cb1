"""Exact areas under the ROC and precision-recall curves."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    struct,
    try_divide,
)

from cartrank.functions.blocks import iter_blocks
from cartrank.functions.frames import (
    create_small_df,
    union_with_tag,
    estimate_num_partitions,
)
from cartrank.functions.values import ratio_or_zero
from cartrank.operators.ordering import with_running_totals

Key = TypeVar("Key", bound=Hashable)

MAX_SCORE_RANGES = 4096
_SCORE_COUNT_DTYPE = np.dtype([("score", "<f8"), ("count", "<i4")])


class AucMetrics(NamedTuple):
    """ROC AUC and PR AUC, with the number of ``pairs`` and ``positives`` evaluated.

    Ties get half credit in ROC AUC, which is 0.5 if only one class is present. PR AUC is the step-wise
    average precision; Spark ML's evaluator bins scores and interpolates, which overestimates it.
    """

    pairs: int
    positives: int
    roc_auc: float
    pr_auc: float


def compute_auc(predictions: Mapping[Key, DataFrame]) -> dict[Key, AucMetrics]:
    """Compute AUC metrics for each DataFrame. Every row must have a finite ``score`` and a 0/1 ``label``."""
    counts = {
        key: df.selectExpr("score", "1 AS pairs", "label AS positives")
        for key, df in predictions.items()
    }
    return compute_auc_from_counts(counts)


def compute_auc_from_counts(counts: Mapping[Key, DataFrame]) -> dict[Key, AucMetrics]:
    """Compute AUC metrics from pre-aggregated counts of ``pairs`` and ``positives`` per ``score``.

    All curves are unioned and accumulated in a single distributed pass, regardless of how many there are.
    """
    combined = union_with_tag(dict(enumerate(counts.values())), "curve")
    # Curves only rise at scores with positives. Zero-count sentinel rows capture the running totals at both ends.
    sentinels = [
        (curve, score, 0, 0) for curve in range(len(counts)) for score in (inf, -inf)
    ]
    sentinels = create_small_df(
        combined.sparkSession,
        sentinels,
        "curve int, score double, pairs bigint, positives bigint",
    )
    score_counts = (
        combined.unionByName(sentinels)
        .groupBy("curve", "score")
        .sum("pairs", "positives")
        .toDF(*sentinels.columns)
    )
    pairs, positives, cum_pairs, cum_positives = map(
        col, ("pairs", "positives", "reached", "found")
    )
    cumulative = with_running_totals(
        score_counts,
        [col("curve"), desc("score")],
        {"reached": pairs, "found": positives},
        wanted=(positives > 0) | (F.abs("score") == inf),
    )
    offsets = cumulative.filter(col("score") == inf).select(
        "curve", struct("reached", "found").alias("start")
    )
    curves = cumulative.join(broadcast(offsets), "curve").withColumns(
        {
            "reached": cum_pairs - col("start.reached"),
            "found": cum_positives - col("start.found"),
        }
    )

    negatives_above = cum_pairs - cum_positives - (pairs - positives) / 2
    num_comparisons = F.sum(positives).cast("double") * (
        F.max(cum_pairs) - F.sum(positives)
    )
    metrics = curves.groupBy("curve").agg(
        F.max(cum_pairs),
        F.sum(positives),
        coalesce(
            1 - try_divide(F.sum(positives * negatives_above), num_comparisons),
            lit(0.5),
        ),
        ratio_or_zero(
            F.sum(positives * try_divide(cum_positives, cum_pairs)), F.sum(positives)
        ),
    )
    return {
        key: AucMetrics(*row[1:])
        for key, row in zip(counts, sorted(metrics.collect()), strict=True)
    }


def count_grid_scores(
    df: DataFrame, score_block: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Build the input for ``compute_auc_from_counts`` from a score grid that is too large to materialise.

    ``score_block`` returns two arrays for a block of ``df``: all scores, and the scores of the positives. The curves
    only change direction at a positive's score, so pairs between two such thresholds can be aggregated into one row.
    Each block's counts are shuffled once, as packed arrays, into score ranges with about equal numbers of positives.
    """
    num_ranges = min(estimate_num_partitions(df), MAX_SCORE_RANGES)

    def extract_positive_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"score": score_block(*columns)[1]})
            for columns in iter_blocks(batches)
        )

    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    boundaries = np.unique(
        df.mapInArrow(extract_positive_scores, "score double").approxQuantile(
            "score", probabilities, 0.1 / num_ranges
        )
    )

    def pack_score_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in iter_blocks(batches):
            for is_positive, scores in zip((False, True), score_block(*columns)):
                score_counts = np.rec.fromarrays(
                    np.unique(scores, return_counts=True), _SCORE_COUNT_DTYPE
                )
                chunks = [
                    chunk.tobytes()
                    for chunk in np.split(
                        score_counts, np.searchsorted(score_counts["score"], boundaries)
                    )
                ]
                yield pa.record_batch(
                    {
                        "range": np.arange(len(chunks)),
                        "are_positives": [is_positive] * len(chunks),
                        "tally": chunks,
                    }
                )

    packed = df.mapInArrow(
        pack_score_counts, "range bigint, are_positives boolean, tally binary"
    )
    partitioned = packed.repartitionById(len(boundaries) + 1, col("range").cast("int"))
    positives_first = partitioned.sortWithinPartitions("range", desc("are_positives"))
    return positives_first.mapInArrow(
        _count_ranges, "score double, pairs bigint, positives bigint"
    )


def _count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range, yield counts per positive-class score and per surrounding interval, keyed by its max score."""
    records = (
        record for batch in batches for record in zip(*batch.to_pydict().values())
    )
    for _, range_records in groupby(records, itemgetter(0)):
        groups = groupby(range_records, itemgetter(1))
        positive_counts = np.concatenate(
            [
                np.frombuffer(score_counts, _SCORE_COUNT_DTYPE)
                for *_, score_counts in next(groups)[1]
            ]
        )
        thresholds, indices = np.unique(positive_counts["score"], return_inverse=True)
        # Row 2i + 1 holds the i-th threshold; even rows hold the intervals around the thresholds.
        bin_edges = np.column_stack([thresholds, np.nextafter(thresholds, inf)]).ravel()
        scores, (pairs, positives) = np.full(len(bin_edges) + 1, -inf), np.zeros(
            (2, len(bin_edges) + 1), np.int64
        )
        np.add.at(positives, 2 * indices + 1, positive_counts["count"])
        for *_, packed in next(groups)[1]:
            score_counts = np.frombuffer(packed, _SCORE_COUNT_DTYPE)
            indices = np.searchsorted(bin_edges, score_counts["score"], "right")
            np.add.at(pairs, indices, score_counts["count"].astype(np.int64))
            np.maximum.at(scores, indices, score_counts["score"].copy())
        yield pa.record_batch(
            {"score": scores, "pairs": pairs, "positives": positives}
        ).filter(pairs > 0)
