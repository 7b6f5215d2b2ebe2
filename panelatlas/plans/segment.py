"""Stage two: profile every region, cluster complete profiles into ranked
tiers and label the rest as no-data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.operators.cluster import (
    ClusteringError,
    assemble_features,
    attach_clusters,
    kmeans_fit,
    assign,
    label_tiers,
    rank_clusters,
    standardize,
)
from panelatlas.operators.profile import complete_cases, entity_profile, profile_columns
from panelatlas.session import materialize
from panelatlas.settings import IMPUTE, Settings

TIER_COLUMNS_EXTRA = ("cluster", "cluster_color")


class IncompleteProfilesError(ClusteringError):
    """Strict clustering met a profile without a mean."""


@dataclass(frozen=True)
class Segmentation:
    """Profiles, their cluster numbers, the k-row rank table and the tiers."""

    profiles: DataFrame
    assigned: DataFrame
    ranks: DataFrame
    tiers: DataFrame
    inertia: float


def tier_columns(s: Settings) -> list[str]:
    return [*profile_columns(s.cols), *TIER_COLUMNS_EXTRA]


def segment_regions(prepared: DataFrame, s: Settings = IMPUTE) -> Segmentation:
    """Tier the regions of a processed panel."""
    return segment_profiles(entity_profile(prepared, s.cols), s)


def segment_profiles(profiles: DataFrame, s: Settings = IMPUTE) -> Segmentation:
    """Tier regions by their profiles.

    Profiles are computed once and materialised; complete ones (every mean
    present) are standardised over complete profiles and clustered with the
    best of ``s.n_init`` k-means++ starts. With ``s.incomplete == "error"``
    any incomplete profile fails the run before clustering.
    """
    c = s.cols
    profiles = materialize(profiles)
    complete = complete_cases(profiles, c)
    if s.incomplete == "error":
        n_bad = profiles.count() - complete.count()
        if n_bad:
            raise IncompleteProfilesError(
                f"{n_bad} profiles lack a mean; strict clustering needs every profile complete"
            )
    z = materialize(standardize(assemble_features(complete, c), c))
    centres, inertia = kmeans_fit(z, c.key, s.k, s.seed, s.n_init, s.max_iter)
    assigned = materialize(assign(z, c.key, centres))
    attached = attach_clusters(profiles, assigned, c)
    ranks = materialize(rank_clusters(attached, c))
    tiers = label_tiers(attached, ranks, s)
    return Segmentation(profiles, assigned, ranks, tiers, inertia)


def tier_output(seg: Segmentation, s: Settings = IMPUTE) -> DataFrame:
    """The tier table as exported: profile measures, label and colour."""
    return seg.tiers.select(*tier_columns(s))


def tier_changes(before: DataFrame, after: DataFrame, s: Settings = IMPUTE) -> DataFrame:
    """Compare two tier tables region by region.

    ``steps_up`` is the rank before minus the rank after; it is null for regions
    that are new or without a tier on either side.
    """
    key, means = s.cols.key, [f"{m}_mean" for m in s.cols.metrics]

    def rank(side: str) -> str:
        return f"try_cast(replace(cluster_{side}, '{s.label_prefix}', '') AS int)"

    old, new = (df.select(key, *[F.col(c).alias(f"{c}_{side}") for c in ("cluster", *means)]) for df, side in ((before, "before"), (after, "after")))
    return new.join(old, key, "left").selectExpr(
        key, "cluster_before", "cluster_after", f"{rank('before')} - {rank('after')} AS steps_up", *[f"{m}_{side}" for m in means for side in ("before", "after")])
