from __future__ import annotations

import pytest
from cartrank.cli import main
from cartrank.settings import DEFAULTS, Settings


def test_set_option_overrides_config_file(spark, odd_dir, run, tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("[candidates]\nsize = 600\nversion = '2.0'\n")
    options = [
        "--data",
        odd_dir,
        "--output",
        run.root,
        "--config",
        str(config_path),
        "--set",
        "candidates.size=550",
    ]
    assert main(["run", "candidate_universe", *options]) == 0
    policy = run.read_document("candidate_policy")
    assert (policy["size"], policy["version"]) == (550, "2.0")


def test_config_overrides_only_specified_settings():
    settings = Settings.from_toml(
        "seed = 7\n[replication_forest]\ntrees = 5\n[forest_grid]\ntrees = [10]\n"
    )
    assert (
        settings.seed,
        settings.replication_forest.trees,
        settings.forest_grid.trees,
    ) == (7, 5, (10,))
    assert (settings.replication_forest.max_depth, settings.als) == (12, DEFAULTS.als)


@pytest.mark.parametrize(
    "text",
    [
        "sead = 1",
        "split_quantiles = [0.9, 0.1]",
        "[candidates]\nmaximum = 100000",
        "top_k = 0",
        "datasets = ['D9']",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
