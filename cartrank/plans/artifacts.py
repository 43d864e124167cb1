"""Release and load a trained forest along with its dependencies: cutoffs, candidates and feature order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.functions.clock import timestamp_literal
from cartrank.functions.concurrency import run_concurrently
from cartrank.models.forest import RELOAD_TOLERANCE, Forest
from cartrank.operators.candidates import Candidates
from cartrank.operators.features import FEATURE_GROUPS, FEATURES
from cartrank.operators.labeled_pairs import LabeledPairs
from cartrank.operators.windows import TimeSplit, summarize_windows
from cartrank.plans.datasets import INVOICES
from cartrank.plans.study import (
    SPLIT_MANIFEST,
    PurchaseStudy,
    split_fingerprint,
    split_from_manifest,
)
from cartrank.settings import MAX_CANDIDATES, Settings
from cartrank.sources import files
from cartrank.sources.run_folder import MissingArtifactError, RunFolder

CANDIDATE_POLICY = "candidate_policy"
CANDIDATE_TABLE = "candidates"
FEATURE_SCHEMA = "feature_schema"

_FOREST_PATH = ("models", "forest")
_VERIFIED_MARKER = "verified"


class OutputValidationError(RuntimeError):
    """Raised when a job's output fails validation and must not be published."""


def save_split(run: RunFolder, study: PurchaseStudy) -> DataFrame:
    """Save the cutoffs with a summary of the three windows, and return that summary."""
    cutoffs = {f"cutoff_{name}": cutoff for name, cutoff in study.cutoffs.items()}
    summary_df = summarize_windows(study.log, study.split)
    cutoff_columns = (
        timestamp_literal(cutoff).alias(name) for name, cutoff in cutoffs.items()
    )
    summary_df = run.write_summary(
        SPLIT_MANIFEST,
        summary_df.select("split_name", *cutoff_columns, *summary_df.columns[1:]),
    )
    windows = {
        row.split_name: {name: row[name] for name in summary_df.columns[3:]}
        for row in summary_df.collect()
    }
    quantiles = dict(
        zip(("quantile_t1", "quantile_t2"), study.settings.split_quantiles)
    )
    fingerprint = split_fingerprint(study.log, study.settings)
    run.write_document(
        SPLIT_MANIFEST,
        {**quantiles, **cutoffs, "windows": windows, "basis": fingerprint},
    )
    if load_split(run) != study.split:
        raise OutputValidationError(
            "the stored cutoffs would not give the same windows"
        )
    return summary_df


def load_split(run: RunFolder) -> TimeSplit:
    """Load the cutoffs recorded in the run's split manifest."""
    return split_from_manifest(run.read_document(SPLIT_MANIFEST))


def validate_candidate_count(study: PurchaseStudy) -> None:
    """Raise if the candidate count is outside the policy's bounds, which indicates bad input data."""
    policy = study.settings.candidates
    num_candidates = len(study.candidates)
    if not policy.allows(num_candidates):
        raise OutputValidationError(
            f"found {num_candidates} candidates; the policy needs {policy.minimum} to {policy.maximum}"
        )


def save_candidates(run: RunFolder, study: PurchaseStudy) -> DataFrame:
    """Save the candidates and their selection policy, and return the saved table."""
    policy = study.settings.candidates
    codes = study.candidates.codes
    document = {
        "version": policy.version,
        "size": len(codes),
        "minimum": policy.minimum,
        "maximum": policy.maximum,
        "first_item": codes[0] if codes else None,
        "last_item": codes[-1] if codes else None,
    }
    run.write_document(CANDIDATE_POLICY, document)
    return run.write_table(CANDIDATE_TABLE, study.candidates.frame(run.spark))


def save_feature_schema(run: RunFolder, study: PurchaseStudy) -> None:
    """Save the feature order, feature groups and training cutoff."""
    document = {
        "feature_count": len(FEATURES),
        "feature_names": FEATURES,
        "feature_groups": FEATURE_GROUPS,
        "cutoff_date": study.split.t1,
    }
    run.write_document(FEATURE_SCHEMA, document)


def save_study(run: RunFolder, study: PurchaseStudy) -> None:
    """Save the split, candidates and feature schema needed to rebuild the forest's inputs at serving time."""
    run_concurrently(
        run.spark, lambda: save_split(run, study), lambda: save_candidates(run, study)
    )
    save_feature_schema(run, study)


def save_forest(folder: RunFolder, forest: Forest) -> Forest:
    """Save the forest alongside an already saved study and return the reloaded model."""
    forest.save(folder.path(*_FOREST_PATH))
    return _load_validated_forest(folder)


def release_forest(
    run: RunFolder,
    study: PurchaseStudy,
    forest: Forest,
    feature_matrix: DataFrame | LabeledPairs,
) -> float:
    """Release a forest if its scores on ``feature_matrix`` match after a reload, and return the maximum difference.

    The forest and its study are written to a new, numbered folder under ``releases/``. The verified marker is
    written there last; until then, the previous release keeps serving unchanged.
    """
    release = _get_release_folder(run, max(_list_release_numbers(run), default=0) + 1)
    save_study(release, study)
    max_diff = (
        forest.differences(save_forest(release, forest), feature_matrix)
        .agg(F.max("difference"))
        .first()[0]
        or 0.0
    )
    if not max_diff < RELOAD_TOLERANCE:
        raise OutputValidationError(
            f"the reloaded forest's scores differ by up to {max_diff}"
        )
    release.write_document(_VERIFIED_MARKER, {"reload_max_diff": max_diff})
    for name in (SPLIT_MANIFEST, CANDIDATE_POLICY, FEATURE_SCHEMA):
        run.write_document(name, release.read_document(name))
    return max_diff


def has_forest(run: RunFolder) -> bool:
    return _find_release(run) is not None


def current_release(run: RunFolder) -> RunFolder:
    """Return the folder of the latest verified release."""
    release = _find_release(run)
    if release is None:
        raise MissingArtifactError(
            f"{run.root} holds no saved forest with its feature schema; run retrain_forest first"
        )
    return release


def load_forest(run: RunFolder, release: RunFolder | None = None) -> Forest:
    """Load the forest from a release, by default the current one."""
    return _load_validated_forest(release or current_release(run))


def load_study(
    run: RunFolder, settings: Settings, release: RunFolder | None = None
) -> PurchaseStudy:
    """Load the saved purchases with the cutoffs and candidates of a release, by default the current one."""
    purchases_df = run.read_table(INVOICES.table)
    release = release or current_release(run)
    candidates = Candidates.from_counts(
        release.read_table(CANDIDATE_TABLE), MAX_CANDIDATES
    )
    return PurchaseStudy(purchases_df, load_split(release), settings, candidates)


def _get_release_folder(run: RunFolder, number: int) -> RunFolder:
    return RunFolder(run.spark, run.path("releases", f"{number:06d}"))


def _list_release_numbers(run: RunFolder) -> list[int]:
    return [
        int(name)
        for name in files.list_child_names(run.spark, run.path("releases"))
        if name.isdigit()
    ]


def _find_release(run: RunFolder) -> RunFolder | None:
    releases = (
        _get_release_folder(run, number)
        for number in sorted(_list_release_numbers(run), reverse=True)
    )
    latest = next(
        (release for release in releases if release.find_document(_VERIFIED_MARKER)),
        None,
    )
    return (
        latest
        if latest and Forest.is_saved(run.spark, latest.path(*_FOREST_PATH))
        else None
    )


def _load_validated_forest(folder: RunFolder) -> Forest:
    """Load the saved forest and check that its feature names and order match the saved schema."""
    forest = Forest.load(folder.spark, folder.path(*_FOREST_PATH))
    if list(forest.features) != folder.read_document(FEATURE_SCHEMA)["feature_names"]:
        raise OutputValidationError(
            "the saved forest was not trained on the features of the stored schema"
        )
    return forest
