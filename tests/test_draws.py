from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cartrank.operators.sampling import _sample_weighted_indices, generate_uniforms


@pytest.mark.parametrize("weights", [np.ones(1000), np.arange(1.0, 1001.0)])
def test_weighted_sampling_matches_reference_with_bounded_memory(weights):
    seeds = np.arange(1000)
    exponential_keys = -np.log(generate_uniforms(seeds, len(weights))) / weights
    exponential_keys[seeds, seeds] = np.inf
    excluded_ranks = pa.array((seeds[:, None] + 1).tolist())
    tracemalloc.start()
    sampled_indices = _sample_weighted_indices(seeds, excluded_ranks, weights, 30)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_array_equal(
        sampled_indices, np.argsort(exponential_keys, axis=1)[:, :30]
    )
    assert peak_bytes < exponential_keys.nbytes / 2
