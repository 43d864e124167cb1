"""Labelled customer-item pairs, stored as one row per customer and expanded only in the tasks that process them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size

from cartrank.functions.blocks import ranks_to_cell_indices, extract_list_field, lengths
from cartrank.functions.frames import explode_with_position
from cartrank.functions.values import total
from cartrank.operators.features import (
    FEATURE_GROUPS,
    PAIR_FEATURE_EXPRS,
    FEATURE_DEFAULTS,
    feature_exprs_with_defaults,
)
from cartrank.operators.links import AFFINITY_FEATURE
from cartrank.operators.sampling import pair_label

# Feature name -> (values, each pair's index into them). Customer and item values are not repeated per pair.
IndexedFeatures = dict[str, tuple[np.ndarray, np.ndarray]]

_CUSTOMER_FEATURES = FEATURE_GROUPS["customer_rfm"]


def pack_customer_profile(*extra_cols: str) -> Column:
    """Build a struct of customer features, pair features for each candidate in ``bought``, and ``extra_cols``."""
    bought = f"transform(bought, pair -> struct(pair.cand_rank, {', '.join(feature_exprs_with_defaults(PAIR_FEATURE_EXPRS))}))"
    return expr(
        f"struct({', '.join([*feature_exprs_with_defaults(_CUSTOMER_FEATURES), f'{bought} AS bought', *extra_cols])})"
    )


def unpack_labels(packed: pa.StructArray) -> np.ndarray:
    """Return a boolean mask of the positive pairs in a block of ``LabeledPairs.packed`` rows. Runs on executors."""
    sizes = lengths(packed.field("wanted"))
    return np.arange(sizes.sum()) < np.repeat(
        sizes.cumsum() - sizes + packed.field("label").to_numpy(), sizes
    )


@dataclass(frozen=True)
class LabeledPairs:
    """Labelled pairs in two layouts: the materialised ``customers`` and the derived ``matrix`` with one row per pair.

    Each customer row lists candidate ranks in ``wanted``, of which the first ``label`` are positives. This layout sends
    far less data to tasks, since customer and item features are not repeated and most pairs have no purchase history.
    """

    customers: DataFrame
    matrix: DataFrame
    shared: Mapping[str, np.ndarray]

    @staticmethod
    def packed() -> Column:
        """Return the struct column over ``customers`` from which tasks reconstruct the pairs."""
        return pack_customer_profile("wanted", "affinities", "label")

    def unpacker(self) -> Callable[[pa.StructArray], IndexedFeatures]:
        """Return an executor-side function that unpacks a block of ``packed`` rows into float32 features."""
        item_features = self.shared

        def unpack(packed: pa.StructArray) -> IndexedFeatures:
            (customer_idx, item_idx), bought = ranks_to_cell_indices(
                packed.field("wanted")
            ), packed.field("bought")
            history = bought.flatten()
            positions = np.zeros((len(packed), item_idx.max(initial=0) + 1), np.intp)
            positions[
                ranks_to_cell_indices(extract_list_field(bought, "cand_rank"))
            ] = np.arange(1, len(history) + 1)
            pair_idx = positions[customer_idx, item_idx]
            features = {
                name: (packed.field(name), customer_idx) for name in _CUSTOMER_FEATURES
            }
            features |= {
                name: (values, item_idx) for name, values in item_features.items()
            }
            features |= {
                name: (np.append(FEATURE_DEFAULTS[name], history.field(name)), pair_idx)
                for name in PAIR_FEATURE_EXPRS
            }
            features[AFFINITY_FEATURE] = packed.field(
                "affinities"
            ).flatten(), np.arange(len(item_idx))
            return {
                name: (np.asarray(values).astype(np.float32), index)
                for name, (values, index) in features.items()
            }

        return unpack

    def label_counts(self) -> dict[int, int]:
        """Count the pairs per label, omitting labels with no pairs."""
        counts = self.customers.agg(
            total(size("wanted") - col("label")), total(col("label"))
        ).first()
        return {label: count for label, count in enumerate(counts) if count}

    def with_values(self, values: Column, output_col: str) -> DataFrame:
        """Explode each customer's ``values`` to one row per pair, with ``customer_id``, ``cand_rank`` and ``label``."""
        arrays_df = self.customers.select(
            "customer_id", "wanted", "label", values.alias("entries")
        )
        label = pair_label(col("place") + 1, col("label")).alias("label")
        rank = expr("wanted[place] AS cand_rank")
        return explode_with_position(arrays_df, "entries", output_col).select(
            "customer_id", rank, label, output_col
        )


def to_feature_matrix(pairs: DataFrame | LabeledPairs) -> DataFrame:
    """Return a DataFrame with one row per pair from either representation."""
    return pairs.matrix if isinstance(pairs, LabeledPairs) else pairs
