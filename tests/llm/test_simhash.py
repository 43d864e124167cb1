from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from cartrank.functions.frames import create_small_df
from cartrank.llm.components import find_connected_components
from cartrank.llm.simhash import (
    drop_near_duplicates,
    build_index_masks,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.llm.builders import (
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_index_mask_excludes_all_differing_bytes(distance):
    masks = build_index_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            not mask & sum(0xFF << 8 * byte_index for byte_index in differing_bytes)
            for mask in masks
        )


@pytest.mark.parametrize("longest_list", [40, 1024])
def test_spanning_edges_give_same_components_as_all_near_duplicate_pairs(
    spark, longest_list
):
    rng, fingerprints = Random(5), set()
    for cluster_size, num_variable_bits, max_flips in [
        (500, 18, 9),
        *[(6, 64, 4)] * 100,
    ]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        flips = (
            rng.sample(variable_bits, rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips
        }
    edges = find_spanning_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), 3, longest_list
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(6)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (5, 5),
        (1, 0),
    ]
    edges += [(999, node) for node in range(700, 999)] + [
        rng.sample(range(-300, -1), 2) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    rng = Random(7)
    base_words = generate_text(rng, 1500).split()
    edited_texts = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 1500, 60)
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "two  WORDS",
        "É é",
        generate_text(rng, 20_000),
        *edited_texts,
        *["hot text"] * 150,
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (3, "same id other text"),
        (None, "one"),
        (None, "no id at all"),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    roots = reference_connected_components(
        set(fingerprints.values()),
        find_near_duplicate_pairs(set(fingerprints.values())),
    )

    def get_component_id(text):
        ids = [
            doc_id
            for doc_id, other_text in rows
            if roots[fingerprints[other_text]] == roots[fingerprints[text]]
            and doc_id is not None
        ]
        return min(ids, default=None)

    docs_df = with_clashing_columns(documents(spark, rows))
    actual = (
        find_near_duplicates(docs_df)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows
    )
    assert len(set(roots.values())) < len(roots)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(roots[fingerprints[row.text]] for row in deduped_rows) == sorted(
        set(roots.values())
    )
    assert all(row.doc_id == get_component_id(row.text) for row in deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
