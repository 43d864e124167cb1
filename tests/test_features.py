from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
)

from cartrank.functions.blocks import collect_partial_lists
from cartrank.functions.frames import create_small_df, union_with_tag
from cartrank.functions.sparse import unpack
from cartrank.operators import features
from cartrank.operators.candidate_features import CandidateFeatures
from cartrank.operators.candidates import Candidates
from cartrank.operators.core_filter import filter_k_core
from cartrank.operators.features import FeatureTables
from cartrank.operators.links import (
    AFFINITY_FEATURE,
    CandidateAffinities,
    compute_max_affinities,
)
from cartrank.operators.pair_store import PairFeatureStore
from cartrank.operators.skew import repartition_groups
from cartrank.plans.feature_tables import feature_schema
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise
from tests.builders import day, purchases
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def lines():
    """Generate random invoice lines, with a third of them on one oversized invoice from a wholesale customer."""
    rng = random.Random(3)
    retail_lines = [
        (
            f"n{invoice}",
            f"c{invoice % 25}",
            f"i{int(rng.random() ** 2 * 70)}",
            invoice % 10,
        )
        for invoice in range(60)
        for _ in range(rng.randint(1, 7))
    ]
    return retail_lines + [
        ("bulk", "wholesale", f"i{i % 60}", 2) for i in range(len(retail_lines) // 2)
    ]


@pytest.fixture(scope="module")
def expected_links(lines):
    """Compute the maximum affinity for every customer-item pair by brute force."""
    item_counts = Counter(line[2] for line in lines)
    baskets = defaultdict(set)
    customer_items = defaultdict(set)
    for invoice, customer, item, _ in lines:
        baskets[invoice].add(item)
        customer_items[customer].add(item)
    cooccurrences = Counter(
        pair
        for basket in baskets.values()
        if len(basket) <= 50
        for pair in permutations(basket, 2)
    )
    return {
        (customer, item): max(
            cooccurrences[item, purchased]
            / (item_counts[item] * item_counts[purchased]) ** 0.5
            for purchased in customer_items[customer]
        )
        for customer, item in product(customer_items, item_counts)
    }


def _with_features(pairs_df, purchases_df, cutoff):
    tables = FeatureTables.of(purchases_df, {"only": cutoff})
    return tables.attach(pairs_df.withColumn("cutoff_name", lit("only"))).drop(
        "cutoff_name"
    )


def test_pair_affinities_match_brute_force(spark, lines, expected_links):
    pairs_df = create_small_df(
        spark, expected_links, "customer_id string, stock_code string"
    )
    rows = _with_features(pairs_df, purchases(spark, lines), day(10)).collect()
    assert {
        (row.customer_id, row.stock_code): row[AFFINITY_FEATURE] for row in rows
    } == pytest.approx(expected_links)


@pytest.mark.parametrize("hubs", [1, 20])
def test_pair_affinities_are_exact_when_most_items_are_rare(
    spark, lines, expected_links, hubs
):
    tables = FeatureTables.of(
        purchases(spark, lines), {"early": day(4), "late": day(10)}
    )
    pairs_df = create_small_df(
        spark, expected_links, "customer_id string, stock_code string"
    )
    target_pairs_df = pairs_df.withColumn("cutoff_name", lit("late"))
    affinities_df = compute_max_affinities(
        target_pairs_df,
        tables.pairs,
        tables.invoice_items,
        tables.item_totals,
        tables.cutoffs,
        hubs,
    )
    actual = {
        (row.customer_id, row.stock_code): row[AFFINITY_FEATURE]
        for row in affinities_df.collect()
    }
    assert actual == pytest.approx(
        {pair: affinity for pair, affinity in expected_links.items() if affinity}
    )


def test_edges_between_hubs_and_rare_items_are_not_materialised(spark, monkeypatch):
    hubs = [f"hub{i}" for i in range(40)]
    materialised_dfs = []
    basket_lines = [
        (f"n{i}", f"c{i % 2}", item, 0)
        for i in range(90)
        for item in (*hubs, f"rare{i}")
    ]
    # Give this item enough baskets to span multiple blocks.
    basket_lines += [
        (f"m{i}", "c0", item, 0) for i in range(1100) for item in (*hubs, "rare0")
    ]
    tables = FeatureTables.of(purchases(spark, basket_lines), {"late": day(10)})
    monkeypatch.setattr(
        "cartrank.operators.links.materialise",
        lambda df: materialised_dfs.append(df) or materialise(df),
    )
    target_pairs_df = tables.pairs.where("stock_code IN ('rare0', 'rare1')")
    affinities_df = compute_max_affinities(
        target_pairs_df,
        tables.pairs,
        tables.invoice_items,
        tables.item_totals,
        tables.cutoffs,
        hubs=40,
    )
    expected = {"rare0": (1101 / 1190) ** 0.5, "rare1": 1190**-0.5}
    assert {
        row.stock_code: row[AFFINITY_FEATURE] for row in affinities_df.collect()
    } == pytest.approx(expected)
    assert max(df.count() for df in materialised_dfs) < 40 * 90


@pytest.mark.parametrize(
    "hub_cells", [0, 12 * 30, 10**6], ids=["few_hubs", "mixed", "all_hubs"]
)
def test_candidate_affinities_are_exact_for_any_hub_count(
    spark, lines, expected_links, hub_cells
):
    history_df = purchases(spark, lines)
    candidates = Candidates.most_frequent(history_df.where("invoice_no <> 'bulk'"), 12)
    tables = FeatureTables.of(
        history_df, {"early": day(4), "late": day(10)}, store=False
    )
    affinities = CandidateAffinities.build(
        tables.invoice_items, tables.item_totals, tables.cutoffs, candidates, hub_cells
    )
    purchased_pairs_df = tables.pairs.where("cutoff_name = 'late'")
    rows = affinities.of_customers(
        history_df.select("customer_id").distinct(), purchased_pairs_df, "late"
    ).collect()
    actual = {(customer, item): affinity for customer, item, affinity in rows}
    expected = {
        pair: affinity
        for pair, affinity in expected_links.items()
        if affinity and pair[1] in candidates.codes
    }
    assert actual == pytest.approx(expected)


def test_caps_packed_rows_per_customer_without_losing_affinities(
    spark, lines, expected_links, monkeypatch
):
    monkeypatch.setattr("cartrank.operators.links.MAX_LINK_ROWS", 4)
    monkeypatch.setattr("cartrank.operators.links.ITEMS_PER_MERGE", 6)
    history_df = purchases(spark, lines)
    candidates = Candidates.most_frequent(history_df.where("invoice_no <> 'bulk'"), 12)
    tables = FeatureTables.of(history_df, {"late": day(10)})
    affinities = CandidateAffinities.build(
        tables.invoice_items,
        tables.item_totals,
        tables.cutoffs,
        candidates,
        hub_cells=0,
    )
    assert (
        max(
            len(row.rare_links) for row in affinities.rare_links(tables.pairs).collect()
        )
        == 4
    )
    rows = affinities.of_customers(
        history_df.select("customer_id").distinct(), tables.pairs, "late"
    ).collect()
    expected = {
        pair: affinity
        for pair, affinity in expected_links.items()
        if affinity and pair[1] in candidates.codes
    }
    assert {
        (customer, item): affinity for customer, item, affinity in rows
    } == pytest.approx(expected)


def test_keeps_only_rare_item_affinities_above_customer_hub_affinities(spark):
    popular_lines = [(f"n{i}", "usual", item, 0) for i in range(9) for item in "abc"]
    other_lines = [("mixed", "usual", item, 0) for item in ("b", "c", "d", "rare")] + [
        ("alone", "usual", "d", 0)
    ] * 4
    customer_lines = [
        ("o1", "both", "a", 0),
        ("o2", "both", "rare", 0),
        ("o3", "niche", "rare", 0),
    ]
    history_df = purchases(spark, popular_lines + other_lines + customer_lines)
    tables = FeatureTables.of(history_df, {"late": day(10)})
    candidates = Candidates.most_frequent(history_df, 4)
    affinities = CandidateAffinities.build(
        tables.invoice_items,
        tables.item_totals,
        tables.cutoffs,
        candidates,
        hub_cells=0,
    )
    rare_affinities = (
        affinities.rare_links(tables.pairs)
        .selectExpr("customer_id", "inline(rare_links)")
        .toArrow()
    )
    rows, columns, _ = unpack(rare_affinities["cells"].combine_chunks())
    actual = {
        (rare_affinities["customer_id"][row].as_py(), candidates.codes[column])
        for row, column in zip(rows, columns)
    }
    assert actual == {
        ("usual", "d"),
        ("both", "d"),
        ("niche", "b"),
        ("niche", "c"),
        ("niche", "d"),
    }


def test_repartition_colocates_small_groups_and_splits_skewed_group(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 4 = 0, -1, id div 40) AS customer", "id % 997 AS item"
    )
    partitioned_pdf = (
        repartition_groups(df, "customer", "item")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    partition_counts = partitioned_pdf.groupby("customer").task.nunique()
    assert (
        len(partitioned_pdf) == 200_000
        and partitioned_pdf.groupby(["customer", "item"]).task.nunique().max() == 1
    )
    assert partition_counts[-1] > 4 and (partition_counts == 1).mean() > 0.95


def test_partial_lists_are_bounded_and_drop_only_nulls(spark, monkeypatch):
    monkeypatch.setattr("cartrank.functions.blocks.LISTED_BYTES", 50_000)
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "nullif(string(id % 7), '3') AS name",
        "id % 2 AS side",
        "if(id % 3 * (id % 7) > 0, struct(id), NULL) AS cell",
    )
    partial_lists_df = collect_partial_lists(df, ["name", "side"])
    merged_df = partial_lists_df.groupBy("name", "side").agg(
        sort_array(flatten(collect_list("cell.id"))).alias("ids")
    )
    expected_df = df.groupBy("name", "side").agg(
        sort_array(collect_list("cell.id")).alias("ids")
    )
    assert {row[:2]: row.ids for row in merged_df.collect()} == {
        row[:2]: row.ids for row in expected_df.collect()
    }
    assert 14 < partial_lists_df.count() < 200


def test_multi_cutoff_features_match_single_cutoff_features(spark, lines):
    # This invoice has two customers. It is within the basket size limit at the first cutoff but not at the second.
    growing_invoice = [
        ("growing", f"c{item % 2}", f"i{item % 55}", item / 8) for item in range(70)
    ]
    purchases_df = purchases(spark, lines + growing_invoice)
    cutoffs = {"early": day(5), "late": day(9)}
    pairs_df = purchases_df.select("customer_id", "stock_code").distinct()
    multi_cutoff_df = FeatureTables.of(purchases_df, cutoffs).attach(
        union_with_tag(dict.fromkeys(cutoffs, pairs_df), "cutoff_name")
    )
    single_cutoff_dfs = {
        name: _with_features(pairs_df, purchases_df, cutoff)
        for name, cutoff in cutoffs.items()
    }
    assert_same_rows(multi_cutoff_df, union_with_tag(single_cutoff_dfs, "cutoff_name"))


def test_purchases_at_or_after_cutoff_do_not_leak_into_features(spark, lines):
    pre_cutoff_lines = [line for line in lines if line[3] < 6]
    candidates = Candidates.most_frequent(purchases(spark, pre_cutoff_lines), 12)
    customers_df = create_small_df(
        spark, zip(["c1", "c7", "wholesale", "stranger"]), "customer_id string"
    )
    tables = FeatureTables.of(
        purchases(spark, lines), {"early": day(6), "late": day(10)}
    )
    early_features = CandidateFeatures.per_cutoff(
        tables, candidates, hub_cells=12 * 30
    )["early"]
    grid_df = early_features.grid(customers_df).drop("cand_rank")
    pairs_df = grid_df.select("customer_id", "stock_code")
    assert_same_rows(
        grid_df, _with_features(pairs_df, purchases(spark, pre_cutoff_lines), day(6))
    )

    cold_start_row = grid_df.where("customer_id = 'stranger'").first()
    customer_features = [
        name for name in features.FEATURES if name.startswith(("cust", "pair"))
    ]
    assert {
        name: cold_start_row[name] for name in customer_features if cold_start_row[name]
    } == {"pair_days_since_last": 999}


def test_training_matrix_matches_recomputed_features(study):
    matrix_df = study.validation_matrix
    keys_df = matrix_df.drop(*features.FEATURES)
    assert_same_rows(matrix_df, _with_features(keys_df, study.log, study.split.t1))


def test_matrix_is_stored_as_one_row_per_customer(spark, study):
    assert (
        spark.read.parquet(*study.train_matrix.inputFiles()).count()
        == study.customers("train").count()
    )


def test_expanding_prejoined_customers_does_not_rescan_profiles(study):
    training_features = study.training_features
    customers_df = study.customers("validation")
    ranks = col("validation_ranks")
    pairs_df = training_features.expand(
        training_features.joined_once(customers_df), ranks
    )
    assert not set(pairs_df.inputFiles()) & set(training_features.profiles.inputFiles())
    assert_same_rows(pairs_df, training_features.expand(customers_df, ranks))


def test_feature_schema_lists_model_inputs_in_order(spark, odd_dir, study):
    rows = feature_schema(spark, odd_dir).orderBy("feature_no").collect()
    assert [(row.feature_no, row.feature) for row in rows] == list(
        enumerate(study.train_matrix.columns[-29:], start=1)
    )
    expected_group_sizes = {
        "customer_rfm": 8,
        "item_popularity": 9,
        "pair_history": 9,
        "context": 3,
    }
    assert Counter(row.feature_group for row in rows) == expected_group_sizes
    assert {row.cutoff_date for row in rows} == {study.split.t1}


def test_feature_store_refresh_is_atomic_and_idempotent(spark, lines, run, monkeypatch):
    purchases_df = purchases(
        spark, lines + [("long", "c1", "i0", day_offset) for day_offset in (1, 4, 4, 8)]
    )
    store = PairFeatureStore(run)
    store.advance(purchases_df, day(3))
    initial_snapshot = store.read().toArrow()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RunFolder, "write_document", lambda *_: 1 / 0)
        store.advance(purchases_df, day(6))
    assert_same_rows(store.read(), initial_snapshot)

    for cutoff in (6, 6, 9, 3):
        store.advance(purchases_df, day(cutoff))
    assert store.cutoffs() == [day(3), day(6), day(9)]
    expected_df = features.pair_features(purchases_df, {"last": day(9)}).drop(
        "cutoff_name", "pair_has_prior_purchase"
    )
    assert_same_rows(store.read().drop("change_kind"), expected_df)


def test_k_core_filter_cascades_removals(spark):
    core_lines = [
        (f"{customer}{item}", customer, item, 0)
        for customer, item in product("ab", "xy")
    ]
    chain_lines = [
        (f"n{i}{offset}", f"c{i}", f"i{i + offset}", 0)
        for i, offset in product(range(5), (0, 1))
    ]
    core_df = filter_k_core(
        purchases(spark, core_lines + core_lines[:1] + chain_lines),
        min_invoices=2,
        min_buyers=2,
    )
    assert sorted(core_df.collect()) == [
        ("a", "x", 2, 1),
        ("a", "y", 1, 1),
        ("b", "x", 1, 1),
        ("b", "y", 1, 1),
    ]
