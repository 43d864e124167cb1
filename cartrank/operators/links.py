"""Customer-item affinity: the maximum co-purchase affinity between an item and any item the customer has purchased.

Joining purchase histories to affinities would fan out each purchase of a best seller into thousands of rows. Instead,
co-occurrence counts for the most purchased items (*hubs*) are broadcast as one matrix of bounded size. All other
items are *rare*, and each one's counts are joined as a single packed row. The result is the exact maximum over both.

Packed rows get denser as the log grows, so cells that do not exceed a customer's hub affinities are pruned before
the shuffle by customer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cartrank.functions.blocks import (
    block_udf,
    ranks_to_cell_indices,
    ranks_to_row_indices,
    lengths,
    collect_partial_lists,
    to_ragged_lists,
    aggregate_matrix,
    to_matrix,
)
from cartrank.functions.concurrency import (
    locked_cached_property,
    map_concurrently,
    run_concurrently,
)
from cartrank.functions.frames import (
    create_small_df,
    repartition_for_compute,
    union_with_tag,
    estimate_num_partitions,
    union_all,
    explode_with_position,
)
from cartrank.functions.sparse import (
    PACKED_ROW,
    Cells,
    reduce_cells_by_key,
    iter_reduced_blocks,
    pack_cells,
    pack_ranks,
    unpack,
    unpack_ranks,
)
from cartrank.operators.affinity import collect_baskets, aggregate_affinity_edges
from cartrank.operators.as_of import CUSTOMER_KEY, ITEM_KEY, PAIR_KEY, Cutoffs
from cartrank.operators.candidates import Candidates
from cartrank.operators.skew import HotKeys
from cartrank.settings import MAX_CANDIDATES
from cartrank.sources.scratch import materialise

# Size limits for the broadcast hub-by-candidate matrix. Each cell takes one to eight bytes.
HUB_CELLS = 6_000_000
MAX_HUBS = 20_000
# Maximum packed rows per customer. Above this limit, rare items are merged, about ITEMS_PER_MERGE per row.
MAX_LINK_ROWS = 16
ITEMS_PER_MERGE = 4096
# Number of each customer's best-selling hubs used to prune a rare item's cells.
HUBS_PER_CANDIDATE = 4
# Approximate memory use of a row with a hub bitmap, relative to a typical row.
_BIT_ROW_GROWTH = 8

AFFINITY_FEATURE = "pair_co_purchase_affinity"


def _count_hub_baskets(
    counts: np.ndarray, hubs: pa.ListArray, ranks: pa.ListArray
) -> None:
    """Increment ``counts`` in place for every hub-candidate pair in each basket."""
    basket, hub = ranks_to_cell_indices(hubs)
    entry, candidate = ranks_to_cell_indices(ranks.take(basket))
    np.add.at(counts.ravel(), hub[entry] * counts.shape[1] + candidate, 1.0)


def _basket_cells(ranks: pa.ListArray) -> Cells:
    basket, candidate = ranks_to_cell_indices(ranks)
    return basket, candidate, np.ones(len(basket))


def _compute_partial_affinities(cells: pa.StructArray, item_rows: pa.Array) -> Cells:
    """Compute partial affinities, which are not yet divided by the square root of the candidate's row count."""
    item, candidate, co_counts = unpack(cells)
    return item, candidate, co_counts / np.sqrt(item_rows.to_numpy())[item]


def _update_max_hub_affinities(
    affinities: np.ndarray, hubs: pa.ListArray, co_counts: np.ndarray, scale: np.ndarray
) -> None:
    """Update each row's maxima in place with its hubs' partial affinities, which are computed once per hub."""
    customer_idx, hub_idx = ranks_to_cell_indices(hubs)
    order = np.argsort(hub_idx)
    unique_hubs, starts = np.unique(hub_idx[order], return_index=True)
    for hub, rows in zip(
        unique_hubs.tolist(), np.split(customer_idx[order], starts[1:])
    ):
        partials = co_counts[hub] * scale[hub]
        for row in rows.tolist():
            np.maximum(current_max := affinities[row], partials, out=current_max)


@dataclass(frozen=True)
class HubCooccurrence:
    """Hub-by-candidate basket co-occurrence counts and purchase row counts per hub, as of one cutoff."""

    counts: Broadcast

    def strongest(
        self,
        hubs: pa.ListArray,
        rare_links: pa.ListArray | None = None,
        wanted: pa.ListArray | None = None,
    ) -> np.ndarray:
        """Return the maximum affinity to every candidate (0 if none) for a block of customers. Runs on executors.

        If ``wanted`` restricts the candidate ranks per customer, the other cells are only partially computed.
        """
        co_counts, row_counts = self.counts.value
        width = co_counts.shape[1]
        scale = 1 / np.sqrt(np.maximum(row_counts, 1))
        affinities = np.zeros((len(hubs), width))
        if rare_links is not None:
            customer_idx = np.repeat(np.arange(len(hubs)), lengths(rare_links))
            packed = rare_links.flatten()
            item, candidate, partials = _compute_partial_affinities(
                packed.field("cells"), packed.field("rows")
            )
            np.maximum.at(
                affinities.ravel(), customer_idx[item] * width + candidate, partials
            )
        if wanted is None:
            _update_max_hub_affinities(affinities, hubs, co_counts, scale)
        else:
            for row, hub_idx, columns in zip(
                affinities, ranks_to_row_indices(hubs), ranks_to_row_indices(wanted)
            ):
                partials = (
                    co_counts.take(hub_idx[:, None] * width + columns)
                    * scale[hub_idx, None]
                )
                row[columns] = np.maximum(
                    row[columns], partials.max(axis=0, initial=0.0)
                )
        affinities *= scale[:width]
        return np.minimum(affinities, 1.0, out=affinities)

    def strongest_to(self, ranks: Column | str, *history_cols: str) -> Column:
        """Return an array column with the maximum affinity to each candidate in ``ranks``.

        ``history_cols`` names the hubs column and, optionally, the rare links column.
        """

        def lookup_affinities(
            wanted: pa.ListArray, *history: pa.ListArray
        ) -> pa.ListArray:
            return to_ragged_lists(
                self.strongest(*history, wanted=wanted)[ranks_to_cell_indices(wanted)],
                lengths(wanted),
            )

        return block_udf(lookup_affinities, "array<double>")(ranks, *history_cols)

    def unmatched(self, cells: str, item_rows: str, pruning_hubs: str) -> Column:
        """Prune a rare item's packed ``cells`` to those with a higher partial affinity than all ``pruning_hubs``."""

        def prune(
            packed: pa.StructArray, item_row_counts: pa.Array, hubs: pa.ListArray
        ) -> pa.StructArray:
            hub_co_counts, hub_row_counts = self.counts.value
            # Hub number 0 means no hub and maps to the trailing zero scale.
            scale = np.append(1 / np.sqrt(np.maximum(hub_row_counts, 1)), 0.0)
            item, candidate, co_counts = unpack(packed)
            partials = co_counts / np.sqrt(item_row_counts.to_numpy())[item]
            for hub in to_matrix(hubs).T - 1:
                keep_idx = np.flatnonzero(
                    partials > hub_co_counts[hub[item], candidate] * scale[hub][item]
                )
                item, candidate, co_counts, partials = (
                    arr[keep_idx] for arr in (item, candidate, co_counts, partials)
                )
            return pack_cells((item, candidate, co_counts), len(packed))

        return block_udf(prune, PACKED_ROW)(cells, item_rows, pruning_hubs)


@dataclass(frozen=True)
class CandidateAffinities:
    """Customer-to-candidate affinities, efficient enough to compute for every customer and candidate.

    The candidates are the first hubs, in the same order, so a candidate's ``hub`` number is its rank.
    """

    candidates: Candidates
    hubs: DataFrame
    hub_rows: dict[str, np.ndarray]
    baskets: DataFrame
    item_rows: DataFrame

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        item_rows: DataFrame,
        cutoffs: Cutoffs,
        candidates: Candidates,
        hub_cells: int = HUB_CELLS,
    ) -> CandidateAffinities:
        """Select the hubs and materialise the baskets with hub numbers. Inputs match ``build_co_purchase_edges``."""
        width, names = len(candidates), list(cutoffs)
        rows_by_cutoff = (
            expr(f"max(if(cutoff_name = '{name}', rows, 0)) AS rows_{name}")
            for name in names
        )
        items = candidates.with_rank(
            item_rows.groupBy("stock_code").agg(*rows_by_cutoff), "left"
        )
        ordered = items.orderBy(
            isnull("cand_rank"), desc(f"rows_{names[-1]}"), "stock_code"
        ).drop("cand_rank")
        top_items = ordered.limit(
            max(width, min(hub_cells // max(width, 1), MAX_HUBS))
        ).collect()
        rows_by_code = dict.fromkeys(candidates.codes, [0] * len(names)) | {
            code: rows for code, *rows in top_items
        }
        hub_rows = dict(
            zip(names, np.reshape(list(rows_by_code.values()), (-1, len(names))).T)
        )
        hubs = broadcast(
            create_small_df(
                lines.sparkSession,
                enumerate(rows_by_code, start=1),
                "hub int, stock_code string",
            )
        )

        columns = {
            "hubs": col("hub"),
            "rare_items": expr("if(hub IS NULL, stock_code, NULL)"),
        }
        baskets = collect_baskets(
            lines.join(hubs, "stock_code", "left").withColumns(columns),
            cutoffs,
            *columns,
        )
        baskets = baskets.withColumn(
            "ranks", expr(f"filter(hubs, hub -> hub <= {width})")
        ).drop("invoice_no")
        return cls(candidates, hubs, hub_rows, materialise(baskets), item_rows)

    def with_hub(self, df: DataFrame) -> DataFrame:
        """Add the ``hub`` number of each row's item, null for a rare item."""
        return df.join(self.hubs, "stock_code", "left")

    @locked_cached_property
    def hub_links(self) -> dict[str, HubCooccurrence]:
        """Hub co-occurrence counts, keyed by cutoff name."""
        return map_concurrently(
            self.baskets.sparkSession, self.hub_rows, self._counted_hub_links
        )

    def _counted_hub_links(self, cutoff_name: str) -> HubCooccurrence:
        """Count hub co-occurrences at one cutoff and broadcast them in the smallest dtype that fits."""
        baskets = self.baskets.filter(col("cutoff_name") == cutoff_name)
        row_counts = self.hub_rows[cutoff_name]
        counts = aggregate_matrix(
            baskets.select("hubs", "ranks"),
            _count_hub_baskets,
            (len(row_counts), len(self.candidates)),
        )
        np.fill_diagonal(counts, 0)
        downcast_counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        return HubCooccurrence(
            baskets.sparkSession.sparkContext.broadcast((downcast_counts, row_counts))
        )

    def _rare_owners(self, purchased: DataFrame) -> DataFrame:
        """Return the distinct customer-item pairs for purchased rare items.

        Each pair has the item's row count (``rows``), the customer's hubs used for pruning (``rivals``) and, for
        customers with many rare items, a merge bucket (``share``).

        Hubs are numbered by descending popularity, so the lowest number per modulo bucket tends to have high affinities.
        """
        pairs = (
            self.with_hub(purchased).select(*PAIR_KEY, "hub").dropna(subset=PAIR_KEY)
        )
        min_hubs = (
            f"coalesce(min(if(hub % {HUBS_PER_CANDIDATE} = {remainder}, hub, NULL)), 0)"
            for remainder in range(HUBS_PER_CANDIDATE)
        )
        customers = pairs.groupBy(CUSTOMER_KEY).agg(
            expr(f"array({', '.join(min_hubs)}) AS rivals"),
            expr("count_if(hub IS NULL) AS items"),
        )
        buyers = repartition_for_compute(
            pairs.filter("hub IS NULL").select(PAIR_KEY), *ITEM_KEY
        ).distinct()
        buyers = buyers.join(self.item_rows.select(*ITEM_KEY, "rows"), ITEM_KEY).join(
            customers, CUSTOMER_KEY
        )
        num_buckets = f"least(ceil(items / {ITEMS_PER_MERGE}), {MAX_LINK_ROWS})"
        bucket_expr = f"if(items > {MAX_LINK_ROWS}, pmod(xxhash64(stock_code), {num_buckets}), NULL) AS share"
        return buyers.selectExpr(*PAIR_KEY, "rows", "rivals", bucket_expr)

    def rare_links(self, purchased: DataFrame) -> DataFrame:
        """Collect ``rare_links`` per cutoff and customer: up to ``MAX_LINK_ROWS`` structs of ``cells`` and ``rows``.

        Each struct holds either one rare item's packed co-occurrence counts and its purchase row count, or the maximum
        partial affinities of several rare items with ``rows`` set to 1. Cells that cannot exceed the customer's hub
        affinities may be pruned.
        """
        width = len(self.candidates)
        baskets = self.baskets.filter("size(ranks) > 0").withColumn(
            "stock_code", explode("rare_items")
        )
        baskets = repartition_for_compute(
            baskets.selectExpr(*ITEM_KEY, "cast(ranks AS array<smallint>) AS ranks"),
            *ITEM_KEY,
        )
        co_counts, buyers, hub_links = run_concurrently(
            purchased.sparkSession,
            lambda: materialise(
                reduce_cells_by_key(baskets, ITEM_KEY, _basket_cells, np.add, width)
            ),
            lambda: materialise(self._rare_owners(purchased)),
            lambda: self.hub_links,
        )
        num_partitions = max(
            estimate_num_partitions(co_counts),
            estimate_num_partitions(buyers, growth=MAX_LINK_ROWS),
        )

        def join_and_prune(cutoff_name: str) -> DataFrame:
            cutoff_buyers, cutoff_counts = (
                df.filter(col("cutoff_name") == cutoff_name)
                for df in (buyers, co_counts)
            )
            cutoff_counts = (
                cutoff_counts.drop("cutoff_name")
                .repartition(num_partitions, "stock_code")
                .hint("merge")
            )
            joined = cutoff_buyers.repartition(num_partitions, "stock_code").join(
                cutoff_counts, "stock_code"
            )
            return joined.withColumn(
                "cells", hub_links[cutoff_name].unmatched("cells", "rows", "rivals")
            )

        bucket_key = [*CUSTOMER_KEY, "share"]
        pruned = materialise(
            union_all(map(join_and_prune, hub_links)).select(
                *bucket_key, "cells", "rows"
            )
        )
        pruned = pruned.filter("length(cells.columns) > 0")
        unbucketed = pruned.filter("share IS NULL")
        bucketed = repartition_for_compute(
            pruned.filter("share IS NOT NULL"), *bucket_key
        )
        merged = reduce_cells_by_key(
            bucketed, bucket_key, _compute_partial_affinities, np.maximum, width
        ).withColumn("rows", lit(1))
        packed = union_all(
            df.select(*CUSTOMER_KEY, "cells", "rows") for df in (unbucketed, merged)
        )
        by_customer = repartition_for_compute(
            packed, *CUSTOMER_KEY, growth=MAX_LINK_ROWS
        ).groupBy(CUSTOMER_KEY)
        return by_customer.agg(
            collect_list(struct("cells", "rows")).alias("rare_links")
        )

    def of_customers(
        self, customers: DataFrame, purchased: DataFrame, cutoff_name: str
    ) -> DataFrame:
        """Return each customer's non-zero maximum candidate affinities, given the items ``purchased`` by the cutoff."""
        hubs = (
            self.with_hub(purchased)
            .groupBy("customer_id")
            .agg(collect_set("hub").alias("hubs"))
        )
        history = customers.join(hubs, "customer_id").join(
            self.rare_links(purchased), "customer_id", "left"
        )
        return self.listed(
            history.withColumn("wanted", self.candidates.all_ranks()),
            cutoff_name,
            "hubs",
            "rare_links",
        )

    def listed(
        self, customers: DataFrame, cutoff_name: str, *history_cols: str
    ) -> DataFrame:
        """Return one row per customer and candidate in their ``wanted`` ranks with a non-zero affinity."""
        max_affinities = self.hub_links[cutoff_name].strongest_to(
            "wanted", *history_cols
        )
        scored = repartition_for_compute(customers, xxhash64("customer_id")).withColumn(
            "links", max_affinities
        )
        cells = explode_with_position(scored, "links", AFFINITY_FEATURE).filter(
            col(AFFINITY_FEATURE) > 0
        )
        code = self.candidates.code_at(expr("wanted[place]"))
        return cells.select("customer_id", code.alias("stock_code"), AFFINITY_FEATURE)


def _collect_customer_hubs(wanted: DataFrame, purchased: DataFrame) -> DataFrame:
    """Collect the requested hubs (``wanted``) and purchased ``hubs`` per cutoff and customer with any requested hub."""
    requested_hubs = collect_partial_lists(
        wanted.selectExpr(*CUSTOMER_KEY, "hub AS wanted"), CUSTOMER_KEY
    )
    purchased_hubs = collect_partial_lists(
        purchased.selectExpr(*CUSTOMER_KEY, "hub AS hubs"), CUSTOMER_KEY
    )
    customers = repartition_for_compute(
        requested_hubs.unionByName(purchased_hubs, allowMissingColumns=True),
        *CUSTOMER_KEY,
    ).groupBy(CUSTOMER_KEY)
    chunks = customers.agg(
        *(collect_list(name).alias(name) for name in ("wanted", "hubs"))
    ).filter("size(wanted) > 0")
    return chunks.selectExpr(
        *CUSTOMER_KEY,
        "array_distinct(flatten(wanted)) AS wanted",
        "flatten(hubs) AS hubs",
    )


def _hub_to_hub_affinities(
    affinities: CandidateAffinities, customers: DataFrame, cutoff_name: str
) -> DataFrame:
    cutoff_customers = customers.filter(col("cutoff_name") == cutoff_name).filter(
        "size(wanted) > 0"
    )
    return affinities.listed(cutoff_customers, cutoff_name, "hubs").withColumn(
        "cutoff_name", lit(cutoff_name)
    )


def _hub_to_rare_affinities(
    affinities: CandidateAffinities,
    wanted: DataFrame,
    purchased: DataFrame,
    customers: DataFrame,
    hot_customers: HotKeys,
) -> DataFrame:
    """Compute affinities between hubs and rare items while aggregating each item's baskets, avoiding an edge list.

    Each customer emits one lookup row per requested rare item, with a bitmap of their purchased hubs, and one per
    purchased rare item, with a bitmap of their requested hubs. Lookup rows have a fixed size regardless of item degree.
    """
    width = len(affinities.candidates)
    cutoff_names = pa.array(list(affinities.hub_rows))
    hub_rows = np.array(list(affinities.hub_rows.values()), float)
    to_bitmap = block_udf(lambda ranks: pack_ranks(ranks, width), "binary")
    hub_sets = customers.selectExpr(
        *CUSTOMER_KEY, "stack(2, true, hubs, false, wanted) AS (is_wanted, ranks)"
    )
    hub_sets = hub_sets.filter("size(ranks) > 0").select(
        *CUSTOMER_KEY, "is_wanted", to_bitmap("ranks").alias("bits")
    )
    rare_pairs = (
        union_with_tag({True: wanted, False: purchased}, "is_wanted")
        .filter("hub IS NULL")
        .drop("hub")
    )
    lookups = hot_customers.join(rare_pairs, hub_sets, on=[*CUSTOMER_KEY, "is_wanted"])
    baskets = affinities.baskets.filter("size(ranks) > 0").withColumn(
        "stock_code", explode("rare_items")
    )
    baskets = baskets.selectExpr(*ITEM_KEY, "cast(ranks AS array<smallint>) AS ranks")
    combined = baskets.unionByName(
        affinities.item_rows.select(*ITEM_KEY, "rows"), allowMissingColumns=True
    )
    combined = combined.unionByName(
        lookups.select(*PAIR_KEY, "is_wanted", "bits"), allowMissingColumns=True
    )

    def build_count_cells(
        ranks: pa.ListArray, item_rows: pa.Array, *lookup_cols: pa.Array
    ) -> Cells:
        """Build cells with one co-occurrence column per hub and a final column for the item's purchase row count."""
        row_count_cells = (
            np.arange(len(ranks)),
            np.full(len(ranks), width),
            item_rows.fill_null(0).to_numpy(),
        )
        return tuple(map(np.append, _basket_cells(ranks), row_count_cells))

    def resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, _, groups, counts in iter_reduced_blocks(
            batches, ITEM_KEY, build_count_cells, np.add, width + 1
        ):
            cutoff, item, _, _, customer, is_wanted, bitmaps = columns
            if not len(lookup_rows := np.flatnonzero(bitmaps.is_valid())):
                continue
            co_occurs = (
                unpack_ranks(bitmaps.take(lookup_rows), width)
                & (counts[:, :width] > 0)[groups[lookup_rows]]
            )
            lookup_idx, hub = np.unravel_index(
                np.flatnonzero(co_occurs), co_occurs.shape
            )
            row = lookup_rows[lookup_idx]
            count_product = (
                counts[groups[row], width]
                * hub_rows[pc.index_in(cutoff, cutoff_names).to_numpy()[row], hub]
            )
            key_arrays = [
                column.take(row) for column in (cutoff, customer, item, is_wanted)
            ]
            result_arrays = [
                (hub + 1).astype(np.int32),
                counts[groups[row], hub] / np.sqrt(count_product),
            ]
            yield pa.record_batch(
                [*key_arrays, *result_arrays],
                [*PAIR_KEY, "is_wanted", "hub", AFFINITY_FEATURE],
            )

    by_item = repartition_for_compute(
        combined.dropna(subset=ITEM_KEY), *ITEM_KEY, growth=_BIT_ROW_GROWTH
    )
    lookups_last = by_item.sortWithinPartitions(
        "stock_code", "cutoff_name", isnotnull("bits")
    )
    key_fields = ", ".join(map(" ".join, wanted.select(PAIR_KEY).dtypes))
    scored = lookups_last.mapInArrow(
        resolve_lookups,
        f"{key_fields}, is_wanted boolean, hub int, {AFFINITY_FEATURE} double",
    )
    target_code = when(col("is_wanted"), col("stock_code")).otherwise(
        affinities.candidates.code_at(col("hub"))
    )
    return scored.select(
        *CUSTOMER_KEY, target_code.alias("stock_code"), AFFINITY_FEATURE
    )


def _build_rare_item_edges(affinities: CandidateAffinities) -> DataFrame:
    """Build affinity edges between rare items (``stock_code`` and ``partner``), in both directions."""
    exploded = affinities.baskets.selectExpr(
        "cutoff_name", "rare_items", "explode(rare_items) AS item_a"
    )
    pairs = exploded.selectExpr(
        "cutoff_name", "item_a", "explode(rare_items) AS item_b"
    ).filter("item_a < item_b")
    symmetric_expr = "stack(2, item_a, item_b, item_b, item_a) AS (stock_code, partner)"
    return aggregate_affinity_edges(pairs, affinities.item_rows).selectExpr(
        "cutoff_name", symmetric_expr, f"affinity AS {AFFINITY_FEATURE}"
    )


def _rare_to_rare_affinities(
    affinities: CandidateAffinities,
    wanted: DataFrame,
    purchased: DataFrame,
    hot_customers: HotKeys,
) -> DataFrame:
    """Compute affinities between rare items with a triangle join of customer, item and partner.

    Each pair joins its smaller side first, either the customer's purchased items or the item's neighbours. This limits
    fan-out from wholesale customers and high-degree items.
    """
    wanted = wanted.filter("hub IS NULL").select(PAIR_KEY)
    history = purchased.filter("hub IS NULL").selectExpr(
        *CUSTOMER_KEY, "stock_code AS partner"
    )
    edges, hot_items = run_concurrently(
        wanted.sparkSession,
        lambda: materialise(_build_rare_item_edges(affinities)),
        lambda: HotKeys.find(wanted, "stock_code"),
    )
    degrees = hot_customers.join(
        wanted,
        history.groupBy(CUSTOMER_KEY).agg(count("*").alias("owned")),
        on=CUSTOMER_KEY,
    )
    degrees = hot_items.join(
        degrees,
        edges.groupBy(ITEM_KEY).agg(count("*").alias("neighbours")),
        on=ITEM_KEY,
    )
    # With both sides materialised, adaptive query execution can split skewed keys in the joins below.
    degrees = materialise(repartition_for_compute(degrees, *PAIR_KEY))
    by_customer = (
        degrees.filter("owned <= neighbours")
        .join(history, CUSTOMER_KEY)
        .join(edges, [*ITEM_KEY, "partner"])
    )
    by_item = (
        degrees.filter("owned > neighbours")
        .join(edges, ITEM_KEY)
        .join(history, [*CUSTOMER_KEY, "partner"])
    )
    return union_all(
        triangles.select(*PAIR_KEY, AFFINITY_FEATURE)
        for triangles in (by_customer, by_item)
    )


def compute_max_affinities(
    wanted: DataFrame,
    purchased: DataFrame,
    lines: DataFrame,
    item_rows: DataFrame,
    cutoffs: Cutoffs,
    hubs: int = MAX_CANDIDATES,
) -> DataFrame:
    """Compute the maximum affinity for each cutoff, customer and item in ``wanted``, including non-candidate items.

    Pairs with no affinity are omitted. ``purchased`` must have distinct rows with the same three columns. The other
    inputs match ``build_co_purchase_edges``.
    """
    spark = wanted.sparkSession
    item_counts = item_rows.groupBy("stock_code").agg(
        F.max("rows").alias("train_purchases")
    )
    affinities = CandidateAffinities.build(
        lines,
        item_rows,
        cutoffs,
        Candidates.from_counts(item_counts, hubs),
        hub_cells=0,
    )
    pair_dfs = [affinities.with_hub(df.select(PAIR_KEY)) for df in (wanted, purchased)]
    hot_customers = HotKeys.find(
        union_all(pair_dfs).filter("hub IS NULL"), "customer_id"
    )
    customers, rare_to_rare, _ = run_concurrently(
        spark,
        lambda: materialise(_collect_customer_hubs(*pair_dfs)),
        lambda: _rare_to_rare_affinities(affinities, *pair_dfs, hot_customers),
        lambda: affinities.hub_links,
    )
    hub_to_hub = (
        _hub_to_hub_affinities(affinities, customers, name) for name in cutoffs
    )
    combined = union_all(
        [
            rare_to_rare,
            _hub_to_rare_affinities(affinities, *pair_dfs, customers, hot_customers),
            *hub_to_hub,
        ]
    )
    return combined.groupBy(PAIR_KEY).agg(
        F.max(AFFINITY_FEATURE).alias(AFFINITY_FEATURE)
    )
