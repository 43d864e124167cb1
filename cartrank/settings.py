"""User-configurable settings. The documented results use the defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from itertools import product
from typing import Any

# Hard limit on the candidate count, because candidate lists and matrices of that width are broadcast.
MAX_CANDIDATES = 4096
DATASET_IDS = ("D1", "D2", "D3", "D4")


@dataclass(frozen=True)
class CandidatePolicy:
    """Size and bounds of the candidate set, which consists of the most frequent training items."""

    version: str = "1.0.0"
    size: int = 1000
    minimum: int = 500
    maximum: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.minimum <= self.size <= self.maximum <= MAX_CANDIDATES:
            raise ValueError(
                f"expected minimum <= size <= maximum <= {MAX_CANDIDATES}, got {self}"
            )

    def allows(self, size: int) -> bool:
        return self.minimum <= size <= self.maximum


@dataclass(frozen=True)
class NegativeCounts:
    """Number of negatives sampled per customer (not per positive) in each time window."""

    train: int = 30
    validation: int = 30
    test: int = 50


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters. ``max_features`` is 'sqrt' or a fraction; a ``max_depth`` of None is unlimited.

    Training uses all labelled pairs unless they exceed ``max_pairs``, in which case whole customers are sampled by a
    hash of their ID and the seed. Sampling does not apply to scoring. The forest is passed to Spark ML as sub-models
    of ``grove_trees`` trees each.
    """

    trees: int = 300
    max_depth: int | None = 20
    min_leaf: int = 2
    max_features: str = "sqrt"
    balanced: bool = True
    grove_trees: int = 50
    max_pairs: int | None = None


@dataclass(frozen=True)
class ForestGrid:
    """Hyperparameter grid for tuning the forest. A depth of 0 means unlimited, because TOML has no null."""

    max_depth: tuple[int, ...] = (0, 12, 20)
    max_features: tuple[str, ...] = ("sqrt", "0.5")
    min_leaf: tuple[int, ...] = (1, 2, 5)
    trees: tuple[int, ...] = (200, 400)

    def specs(self, base: ForestSpec = ForestSpec()) -> dict[int, ForestSpec]:
        """Return every grid combination applied to ``base``, numbered from 1 with the tree count varying fastest."""
        combinations = product(
            self.max_depth, self.max_features, self.min_leaf, self.trees
        )
        return {
            spec_id: replace(
                base,
                trees=trees,
                max_depth=depth or None,
                min_leaf=min_leaf,
                max_features=str(features),
            )
            for spec_id, (depth, features, min_leaf, trees) in enumerate(
                combinations, start=1
            )
        }


@dataclass(frozen=True)
class AlsSpec:
    """Implicit ALS hyperparameters. Purchased pairs have confidence ``1 + alpha``; all other pairs have 1."""

    factors: int = 32
    sweeps: int = 12
    regularisation: float = 0.05
    alpha: float = 40.0


@dataclass(frozen=True)
class EmbeddingSpec:
    """Hyperparameters for mini-batch training of an embedding scorer.

    Pairs are always split into at least ``min_shards`` shards of up to roughly ``shard_pairs`` pairs each. Every
    shard runs ``steps`` gradient steps per pass, regardless of its size.
    """

    width: int = 24
    passes: int = 8
    steps: int = 75
    learning_rate: float = 0.003
    shard_pairs: int = 40_000
    min_shards: int = 4


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    ``depths`` are the ranking cutoffs for tables with one row per ``k``, and ``replication_depths`` are the cutoffs
    for comparisons across ``datasets``. ``top_k`` sets the length of recommendation lists and dashboards; if unset,
    each query uses its own default of 10 or 20.
    """

    seed: int = 42
    benchmark_seeds: tuple[int, ...] = (42, 101, 2024)
    split_quantiles: tuple[float, float] = (0.70, 0.85)
    depths: tuple[int, ...] = (5, 10, 20)
    top_k: int | None = None
    min_customer_invoices: int = 2
    min_item_buyers: int = 5
    bootstrap_resamples: int = 1000
    bootstrap_confidence: float = 0.95
    svd_components: int = 24
    candidates: CandidatePolicy = CandidatePolicy()
    negatives: NegativeCounts = NegativeCounts()
    forest: ForestSpec = ForestSpec()
    forest_grid: ForestGrid = ForestGrid()
    datasets: tuple[str, ...] = DATASET_IDS
    replication_depths: tuple[int, ...] = (5, 10)
    replication_forest: ForestSpec = ForestSpec(trees=100, max_depth=12, balanced=False)
    replication_negatives: int = 25
    als: AlsSpec = AlsSpec()
    two_tower: EmbeddingSpec = EmbeddingSpec()
    factor_model: EmbeddingSpec = EmbeddingSpec(learning_rate=0.02)

    def __post_init__(self) -> None:
        t1_quantile, t2_quantile = self.split_quantiles
        if not 0 <= t1_quantile <= t2_quantile <= 1:
            raise ValueError(
                f"split quantiles must ascend within [0, 1], got {self.split_quantiles}"
            )
        for k_values in (
            self.depths,
            self.replication_depths,
            [1 if self.top_k is None else self.top_k],
        ):
            if min(k_values, default=0) < 1:
                raise ValueError(f"list lengths must be positive, got {k_values}")
        if not self.datasets or not set(self.datasets) <= set(DATASET_IDS):
            raise ValueError(
                f"datasets must be some of {DATASET_IDS}, got {self.datasets}"
            )

    @classmethod
    def from_toml(cls, toml_text: str) -> Settings:
        """Parse settings from a TOML document, using the defaults for omitted keys."""
        return cls().overridden(toml_text)

    def overridden(self, toml_text: str) -> Settings:
        """Return a copy with overrides from a TOML document whose tables and keys match the field names."""
        return _apply_overrides(self, tomllib.loads(toml_text))


def _apply_overrides(section: Any, overrides: dict[str, Any]) -> Any:
    changes = {}
    for name, value in overrides.items():
        if name not in section.__dataclass_fields__:
            raise ValueError(f"unknown setting {name!r} in {type(section).__name__}")
        current = getattr(section, name)
        if is_dataclass(current):
            changes[name] = _apply_overrides(current, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)


DEFAULTS = Settings()
