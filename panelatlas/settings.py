"""Column names and run settings shared by every job.

The defaults describe the regional indicator panel: one row per region and
year with the Human Development Index (``ipm``) and the poverty rate
(``kemiskinan``), matched to boundary features by a cleaned name.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Tier colours for ranks 1 to 4, best first: green, blue, amber, red.
TIER_PALETTE = ("#22c55e", "#3b82f6", "#f59e0b", "#ef4444")
# Colour of regions without a tier in the impute variant (grey) and in the
# keep variant (black).
NO_DATA_COLOR_IMPUTE = "#9ca3af"
NO_DATA_COLOR_KEEP = "#000000"
# Label of the tier with rank r is TIER_LABEL_PREFIX + r; unclustered regions
# carry NO_DATA_LABEL.
TIER_LABEL_PREFIX = "Klaster "
NO_DATA_LABEL = "No Data"
# Token that the keep variant writes for a missing indicator.
MISSING_TOKEN = "-"


@dataclass(frozen=True)
class Columns:
    """Names of the panel columns the jobs read and write."""

    row_id: str = "row_id"
    upload_id: str = "upload_id"
    label: str = "wilayah"
    name: str = "geo_name"
    key: str = "geo_name_clean"
    label_clean: str = "wilayah_clean"
    time: str = "tahun"
    metrics: tuple[str, ...] = ("ipm", "kemiskinan")
    # The metric that ranks tiers upward (higher is better) and the one that
    # ranks them downward (lower is better).
    good_metric: str = "ipm"
    bad_metric: str = "kemiskinan"


@dataclass(frozen=True)
class Settings:
    """How a run treats gaps, incomplete profiles and missing output values.

    missing:     "impute" fills gaps by interpolation then the global median;
                 "keep" leaves them missing.
    incomplete:  "exclude" labels profiles lacking a mean as no-data;
                 "error" makes clustering fail on them.
    placeholder: what exports write for a missing measure (None is JSON null).
    median:      "exact" or "approx" global median for the last fill step.
    """

    missing: str = "impute"
    incomplete: str = "exclude"
    placeholder: str | None = MISSING_TOKEN
    no_data_color: str = NO_DATA_COLOR_IMPUTE
    k: int = 4
    seed: int = 42
    n_init: int = 10
    max_iter: int = 300
    palette: tuple[str, ...] = TIER_PALETTE
    label_prefix: str = TIER_LABEL_PREFIX
    no_data_label: str = NO_DATA_LABEL
    median: str = "exact"
    # Rows of one key are scanned in blocks of at most this many rows, so a
    # key holding a large share of the panel never lands in one task.
    block_rows: int = 1 << 20
    cols: Columns = Columns()

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


# Default run: interpolate and median-fill, exclude incomplete profiles.
IMPUTE = Settings()
# Keep variant, strict: gaps stay missing and an incomplete profile is an error.
KEEP_STRICT = Settings(
    missing="keep", incomplete="error", placeholder=None, no_data_color=NO_DATA_COLOR_KEEP
)
# Keep variant with incomplete profiles labelled no-data.
KEEP = Settings(
    missing="keep", incomplete="exclude", placeholder=None, no_data_color=NO_DATA_COLOR_KEEP
)
