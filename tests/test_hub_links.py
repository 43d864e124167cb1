from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from cartrank.operators.links import HubCooccurrence


def test_computes_max_affinity_without_allocating_a_matrix_per_customer():
    rng = np.random.default_rng(0)
    cooccurrence = rng.integers(50, size=(2000, 300), dtype=np.uint8)
    item_counts = rng.integers(20, 900, size=2000)
    customer_hubs = [list(range(1, 2001)), [], [7, 1500], [7]]
    hubs = pa.array(customer_hubs)
    affinity = np.minimum(
        cooccurrence / np.sqrt(np.outer(item_counts, item_counts[:300])), 1
    )
    tracemalloc.start()
    actual = HubCooccurrence(
        SimpleNamespace(value=(cooccurrence, item_counts))
    ).strongest(hubs)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(
        actual,
        [
            affinity[np.array(ids, int) - 1].max(axis=0, initial=0)
            for ids in customer_hubs
        ],
    )
    assert peak_bytes < affinity.nbytes / 4
