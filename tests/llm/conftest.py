from __future__ import annotations

from collections.abc import Iterator

import pytest

from cartrank.llm import texts


@pytest.fixture(scope="package", autouse=True)
def small_slices() -> Iterator[None]:
    """Reduce ``SLICE_BYTES`` so the kernels split small test batches into multiple slices, as in production."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "SLICE_BYTES", 1 << 14)
        yield
