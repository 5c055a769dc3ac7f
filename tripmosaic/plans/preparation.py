"""Steps 2 to 4: build the ``cleaned``, ``features`` and ``scaled`` tables from a raw file.

Each step reads its inputs only from storage and returns its persisted output table.
"""

import logging

from pyspark.sql import DataFrame

from tripmosaic.columns import (
    CANDIDATE_FEATURES,
    EXTRA_SOURCES,
    FEATURE_SOURCES,
    FEATURES,
    require_columns,
)
from tripmosaic.operators import audits, cleaning, features, scaling
from tripmosaic.operators.sampling import SEED, materialise_sample
from tripmosaic.sources.raw import read_raw
from tripmosaic.sources.scratch import temporary_copy
from tripmosaic.sources.small import collect_bounded_rows, create_small_df
from tripmosaic.sources.workspace import Workspace

log = logging.getLogger(__name__)

MODELLING_SAMPLE_SIZE = 300_000


def build_caps_table(workspace: Workspace, caps: cleaning.Caps) -> DataFrame:
    return create_small_df(workspace.spark, caps.items(), "measure string, cap double")


def clean_strictly(workspace: Workspace, raw_path: str) -> DataFrame:
    """Write the valid, deduplicated and capped trips as ``cleaned``, along with their ``caps``."""
    raw_df = read_raw(workspace.spark, raw_path)
    with temporary_copy(cleaning.strict_survivors(raw_df)) as deduplicated_df:
        caps = cleaning.fit_caps(deduplicated_df)
        cleaned_df = cleaning.apply_caps(deduplicated_df, caps)
        return workspace.write_all(
            {"cleaned": cleaned_df, "caps": build_caps_table(workspace, caps)}
        )["cleaned"]


def clean_leniently(workspace: Workspace, raw_path: str) -> DataFrame:
    """Write ``cleaned`` using the lenient policy, along with its caps and an audit of every change."""
    raw_df = read_raw(workspace.spark, raw_path)
    with temporary_copy(cleaning.lenient_survivors(raw_df)) as deduplicated_df:
        counts = audits.count_deduplicated_values(deduplicated_df)
        caps = cleaning.fit_caps(deduplicated_df, counts=counts)
        cleaned_df = workspace.write_all(
            {
                "cleaned": cleaning.apply_caps(deduplicated_df, caps).dropna(),
                "caps": build_caps_table(workspace, caps),
                "rule_audit": audits.rule_audit(raw_df, deduplicated_df, counts),
                "cap_audit": audits.cap_audit(deduplicated_df, caps, counts),
                "nonzero_audit": audits.nonzero_audit(deduplicated_df, counts),
                "remaining_nulls": audits.remaining_nulls(deduplicated_df),
            }
        )["cleaned"]
    profile = audits.CleanedProfile(cleaned_df)
    reports = {
        "cleaned_statistics": profile.describe(),
        "cleaned_histograms": profile.histograms(),
    }
    workspace.write_all(reports, workspace.origin("cleaned"))
    return cleaned_df


def build_features(workspace: Workspace, reports: bool = False) -> DataFrame:
    """Write the seven model features as ``features``.

    If ``reports`` is set, also write skewness, histograms and statistics for all candidate features.
    """
    cleaned_df = workspace.read("cleaned", needed_by="Feature encoding")
    require_columns(
        cleaned_df, ("trip_key", *FEATURE_SOURCES, *EXTRA_SOURCES), "Feature encoding"
    )
    tables = {"features": features.encode(cleaned_df)}
    if reports:
        counts = features.count_values_before_log(cleaned_df)
        tables["log_skew"] = features.compare_log_skewness(cleaned_df, counts)
        tables["feature_statistics"] = features.describe(
            features.encode(cleaned_df, CANDIDATE_FEATURES), counts
        )
        tables["log_histograms"] = scaling.log_histograms(cleaned_df, counts)
    return workspace.write_all(tables, workspace.origin("cleaned"))["features"]


def scale_features(
    workspace: Workspace,
    sample_size: int | None = None,
    seed: int = SEED,
    reports: bool = False,
) -> DataFrame:
    """Write ``scaled`` and its ``scaler`` for all trips or a sample, plus optional validation reports.

    The scaler includes the caps from the cleaning step, so it can preprocess new trips on its own. The
    step fails if any feature value is missing.
    """
    features_df = workspace.read("features", needed_by="Scaling")
    require_columns(features_df, ("trip_key", *FEATURES), "Scaling")
    origin = workspace.common_origin("caps", "features")
    if sample_size is not None:
        num_rows = features_df.count()
        if num_rows < sample_size:
            log.warning(
                "Only %d rows for a sample of %d; all of them are used",
                num_rows,
                sample_size,
            )
        features_df = materialise_sample(features_df, sample_size, num_rows, seed)

    scaler = scaling.Scaler.fit(features_df)
    if workspace.has("caps"):
        scaler = scaler.with_caps(
            dict(collect_bounded_rows(workspace.read("caps"), "A table of caps"))
        )
    scaled_df = scaler.transform(features_df)
    tables = {
        "scaled": scaling.assert_no_missing_features(scaled_df),
        "scaler": scaler.to_table(workspace.spark),
    }
    if reports:
        counts = scaling.count_feature_values(features_df)
        tables["scaling_check"] = scaling.verify_scaling(scaled_df, scaler, counts)
        tables["feature_distributions"] = scaling.feature_distributions(
            features_df, scaler, counts
        )
        tables["scaling_histograms"] = scaling.scaling_histograms(
            features_df, scaler, counts
        )
    return workspace.write_all(tables, origin)["scaled"]
