"""Customer-candidate features, generated on executors from one bounded-size profile row per customer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    size,
    struct,
)

from cartrank.functions.blocks import (
    ranks_to_cell_indices,
    extract_list_field,
    coalesce_batches,
    lengths,
    collect_batch_lists,
)
from cartrank.functions.concurrency import run_concurrently
from cartrank.functions.frames import (
    repartition_for_compute,
    estimate_num_partitions,
    explode_with_position,
)
from cartrank.operators.as_of import CUSTOMER_KEY
from cartrank.operators.candidates import Candidates
from cartrank.operators.features import (
    FEATURE_GROUPS,
    FEATURES,
    PAIR_FEATURE_EXPRS,
    PAIR_TOTALS,
    FEATURE_DEFAULTS,
    FeatureTables,
    aggregate_customer_activity,
    feature_exprs_with_defaults,
)
from cartrank.operators.labeled_pairs import LabeledPairs, pack_customer_profile
from cartrank.operators.links import (
    HUB_CELLS,
    AFFINITY_FEATURE,
    CandidateAffinities,
    HubCooccurrence,
)
from cartrank.operators.sampling import pair_label
from cartrank.sources import files
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise

LISTED_CUSTOMERS = 20_000

# Feature name -> values, with shapes compatible under NumPy broadcasting.
FeatureArrays = Mapping[str, np.ndarray | float]

_ARRAYS = "item_features.npz"
_JOINED = "joined_profile"
# Building profiles requires a sort, which uses roughly this multiple of a typical task's memory.
_PROFILE_GROWTH = 4
_CUSTOMER_FEATURES = FEATURE_GROUPS["customer_rfm"]
_PERSONAL_FEATURES = _CUSTOMER_FEATURES + FEATURE_GROUPS["pair_history"]
_SHARED_FEATURES = FEATURE_GROUPS["item_popularity"] + FEATURE_GROUPS["context"]


def _build_partial_profiles(
    pairs: DataFrame, affinities: CandidateAffinities
) -> DataFrame:
    """Pre-aggregate pairs by customer within each partition: ``items`` count, ``hubs`` and per-candidate totals.

    Each total gets its own array, which shuffles fewer bytes than an array of structs.
    """
    num_candidates = len(affinities.candidates)
    hub_pairs = affinities.with_hub(pairs).selectExpr(
        *CUSTOMER_KEY, "hub AS hubs", *PAIR_TOTALS
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            is_candidate = pc.less_equal(batch["hubs"], num_candidates)
            rows = batch.drop_columns(PAIR_TOTALS)
            for name in PAIR_TOTALS:
                rows = rows.append_column(
                    name, pc.if_else(is_candidate, batch[name], None)
                )
            grouped = collect_batch_lists(
                rows.append_column("all", is_candidate.is_valid()), CUSTOMER_KEY
            )
            yield grouped.drop_columns("all").append_column(
                "items", pa.array(lengths(grouped["all"]))
            )

    array_cols = (array(name).alias(name) for name in ("hubs", *PAIR_TOTALS))
    return hub_pairs.mapInArrow(
        aggregate_partition,
        hub_pairs.select(
            *CUSTOMER_KEY, *array_cols, lit(0).alias("items")
        ).schema.simpleString(),
    )


def _build_customer_profiles(
    tables: FeatureTables, affinities: CandidateAffinities
) -> DataFrame:
    """Build one row per cutoff and customer: customer features, ``bought`` candidates, ``hubs`` and ``rare_links``."""
    partials = repartition_for_compute(
        _build_partial_profiles(tables.pairs, affinities),
        *CUSTOMER_KEY,
        growth=_PROFILE_GROWTH,
    ).groupBy(CUSTOMER_KEY)
    merged = partials.agg(
        F.sum("items").alias("cust_items"),
        collect_list(struct("hubs", *PAIR_TOTALS)).alias("own"),
    )
    merged = merged.withColumns(
        {name: flatten(f"own.{name}") for name in ("hubs", *PAIR_TOTALS)}
    )
    merged = merged.withColumn(
        "cand_rank", expr(f"filter(hubs, hub -> hub <= {len(affinities.candidates)})")
    )
    activity = aggregate_customer_activity(tables.purchases, tables.cutoffs).hint(
        "shuffle_hash"
    )
    bought = arrays_zip("cand_rank", *PAIR_TOTALS).alias("bought")
    customers = activity.join(merged, CUSTOMER_KEY).select(
        *CUSTOMER_KEY, *_CUSTOMER_FEATURES, bought, "hubs"
    )
    return customers.join(affinities.rare_links(tables.pairs), CUSTOMER_KEY, "left")


def _collect_shared_features(
    tables: FeatureTables, candidates: Candidates
) -> dict[str, FeatureArrays]:
    """Collect the customer-independent features for each cutoff, as arrays with one value per candidate."""
    items = tables.with_cutoff(candidates.with_rank(tables.items()))
    collected = items.selectExpr(
        "cutoff_name", "cand_rank", *feature_exprs_with_defaults(_SHARED_FEATURES)
    ).toArrow()
    by_cutoff = {}
    for name in tables.cutoffs:
        cutoff_rows = collected.filter(pc.field("cutoff_name") == name)
        values = np.zeros((len(_SHARED_FEATURES), len(candidates)))
        values[:, cutoff_rows["cand_rank"].to_numpy() - 1] = [
            cutoff_rows[feature].to_numpy() for feature in _SHARED_FEATURES
        ]
        by_cutoff[name] = dict(zip(_SHARED_FEATURES, values))
    return by_cutoff


@dataclass(frozen=True)
class CandidateFeatures:
    """Customer-candidate features as of a single cutoff.

    All data for a customer is stored in one profile row. That row is joined before it is exploded, so
    customer-candidate pairs are generated within each partition and are never shuffled.
    """

    candidates: Candidates
    profiles: DataFrame
    shared: FeatureArrays
    links: HubCooccurrence

    @classmethod
    def per_cutoff(
        cls, tables: FeatureTables, candidates: Candidates, hub_cells: int = HUB_CELLS
    ) -> dict[str, CandidateFeatures]:
        """Build the features for every cutoff in ``tables``, sharing passes over the data between cutoffs."""
        spark = tables.purchases.sparkSession
        cutoffs = tables.cutoffs

        def build_profiles() -> tuple:
            affinities = CandidateAffinities.build(
                tables.invoice_items, tables.item_totals, cutoffs, candidates, hub_cells
            )
            return (
                materialise(_build_customer_profiles(tables, affinities)),
                affinities.hub_links,
            )

        (profiles, cooccurrence), shared = run_concurrently(
            spark, build_profiles, lambda: _collect_shared_features(tables, candidates)
        )
        return {
            name: cls(
                candidates,
                profiles.filter(col("cutoff_name") == name),
                shared[name],
                cooccurrence[name],
            )
            for name in cutoffs
        }

    def save(self, folder: RunFolder) -> None:
        """Save the features, sorting profiles by customer ID so that filtered reads can skip data."""
        folder.write_table("profiles", self.profiles, order_by="customer_id")
        (hub_counts, hub_rows), buffer = self.links.counts.value, BytesIO()
        np.savez_compressed(
            buffer, hub_counts=hub_counts, hub_rows=hub_rows, **self.shared
        )
        files.write_bytes(folder.spark, folder.path(_ARRAYS), buffer.getvalue())

    @classmethod
    def load(cls, folder: RunFolder, candidates: Candidates) -> CandidateFeatures:
        arrays = dict(
            np.load(BytesIO(files.read_bytes(folder.spark, folder.path(_ARRAYS))))
        )
        cooccurrence = HubCooccurrence(
            folder.spark.sparkContext.broadcast(
                (arrays.pop("hub_counts"), arrays.pop("hub_rows"))
            )
        )
        return cls(candidates, folder.read_table("profiles"), arrays, cooccurrence)

    def narrowed_to(self, customers: DataFrame) -> CandidateFeatures:
        """Restrict the features to the given customers.

        Up to ``LISTED_CUSTOMERS`` IDs are pushed down to the profile scan. Larger sets are filtered by the later join.
        """
        ids = (
            customers.select(F.hex("customer_id"))
            .dropna()
            .distinct()
            .limit(LISTED_CUSTOMERS + 1)
            .collect()
        )
        if len(ids) > LISTED_CUSTOMERS:
            return self
        id_literals = ", ".join(f"string(x'{hex_id}')" for (hex_id,) in ids)
        return replace(
            self,
            profiles=self.profiles.filter(f"customer_id IN ({id_literals or 'NULL'})"),
        )

    def _with_profiles(self, customers: DataFrame) -> DataFrame:
        """Left-join profiles, repartitioning for heavy compute. Profiles are shuffled once and streamed, not sorted."""
        num_partitions = max(
            estimate_num_partitions(customers), estimate_num_partitions(self.profiles)
        )
        profiles = self.profiles.drop("cutoff_name").repartition(
            num_partitions, "customer_id"
        )
        return (
            customers.repartition(num_partitions, "customer_id")
            .hint("shuffle_hash")
            .join(profiles, "customer_id", "left")
        )

    def joined_once(self, customers: DataFrame) -> DataFrame:
        """Materialise customers with their profiles so this instance can expand them repeatedly without a shuffle."""
        profile = struct(*self.profiles.drop(*CUSTOMER_KEY).columns).alias(_JOINED)
        return materialise(
            self._with_profiles(customers).select(*customers.columns, profile)
        )

    def expand(
        self, customers: DataFrame, ranks: Column, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per customer and ``ranks`` entry, numbered by ``pair_no``, with the item and all features."""
        return self._pairs(self._pair_inputs(customers, ranks, keep_cols), keep_cols)

    def _pair_inputs(
        self, customers: DataFrame, ranks: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per customer with the profile fields and affinities needed for their ``wanted`` pairs."""
        input_cols = "customer_id", *keep_cols, ranks.alias("wanted")
        if _JOINED in customers.columns:
            enriched = customers.select(*input_cols, f"{_JOINED}.*")
        else:
            enriched = self._with_profiles(customers.select(*input_cols))
        affinities = self.links.strongest_to("wanted", "hubs", "rare_links").alias(
            "affinities"
        )
        return enriched.select(
            "customer_id",
            *keep_cols,
            *_CUSTOMER_FEATURES,
            "wanted",
            "bought",
            affinities,
        )

    def _pairs(self, inputs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        with_bought_ranks = inputs.withColumn("bought_ranks", col("bought.cand_rank"))
        pairs = explode_with_position(
            with_bought_ranks, "wanted", "cand_rank"
        ).selectExpr(
            "*",
            "place + 1 AS pair_no",
            "get(bought, int(array_position(bought_ranks, cand_rank)) - 1) AS pair",
            f"get(affinities, place) AS {AFFINITY_FEATURE}",
        )
        keys = ("customer_id", *keep_cols, "pair_no", "cand_rank")
        items = broadcast(self.candidates.frame(inputs.sparkSession, self.shared))
        joined = pairs.selectExpr(
            *keys, *feature_exprs_with_defaults(_PERSONAL_FEATURES)
        ).join(items, "cand_rank")
        return joined.selectExpr(*keys, "stock_code", *FEATURES)

    def grid(self, customers: DataFrame) -> DataFrame:
        """Return features for the cross product of the given customers and all candidates."""
        return self.expand(customers, self.candidates.all_ranks()).drop("pair_no")

    def matrix(self, labeled: DataFrame) -> DataFrame:
        """Return the feature matrix of ``labeled_pairs``, with one row per pair."""
        return self.labeled_pairs(labeled).matrix

    def labeled_pairs(self, labeled: DataFrame) -> LabeledPairs:
        """Build pairs with their ``label`` and features from the output of ``sampling.with_labels``.

        The result is materialised for reuse as one row per customer, so no customer or item feature is duplicated.
        """
        inputs = self._pair_inputs(
            labeled.withColumn("label", size("positives")), col("ranks"), ["label"]
        )
        filtered_bought = expr(
            "filter(bought, pair -> array_contains(wanted, pair.cand_rank))"
        )
        materialised = materialise(inputs.withColumn("bought", filtered_bought))
        matrix = self._pairs(materialised, ["label"]).withColumn(
            "label", pair_label(col("pair_no"), col("label"))
        )
        return LabeledPairs(materialised, matrix, self.shared)

    def with_grid_input(self, customers: DataFrame, output_col: str) -> DataFrame:
        """Add the packed profile column that ``grid_scorer`` uses to rebuild a customer's row of the grid."""
        profile = pack_customer_profile("hubs", "rare_links").alias(output_col)
        return self._with_profiles(customers).select(*customers.columns, profile)

    def grid_scorer(
        self, score: Callable[[FeatureArrays], np.ndarray]
    ) -> Callable[[pa.StructArray], np.ndarray]:
        """Return an executor-side function that applies ``score`` to a block of customers and all candidates.

        This is equivalent to scoring ``grid``, without generating its rows: customer features vary by row, item
        features vary by column, and pair features use their defaults except for the few previously purchased pairs.
        """
        cooccurrence, shared = self.links, self.shared

        def score_block(customers: pa.StructArray) -> np.ndarray:
            features = {
                name: customers.field(name).to_numpy()[:, None]
                for name in _CUSTOMER_FEATURES
            } | dict(shared)
            features[AFFINITY_FEATURE] = cooccurrence.strongest(
                customers.field("hubs"), customers.field("rare_links")
            )
            scores = np.full(
                features[AFFINITY_FEATURE].shape, score(FEATURE_DEFAULTS | features)
            )

            bought = customers.field("bought")
            indices = ranks_to_cell_indices(extract_list_field(bought, "cand_rank"))
            pairs = {
                name: np.broadcast_to(values, scores.shape)[indices]
                for name, values in features.items()
            }
            scores[indices] = score(
                pairs
                | {
                    name: bought.flatten().field(name).to_numpy()
                    for name in PAIR_FEATURE_EXPRS
                }
            )
            return scores

        return score_block
