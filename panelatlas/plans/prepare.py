"""Stage one: clean names, keep rows that match a boundary, order them and
handle missing indicators, as the keep or the impute variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.functions.names import clean_name
from panelatlas.functions.numbers import decimal_text
from panelatlas.operators.keys import normalize_names
from panelatlas.operators.median import fill_with, global_medians
from panelatlas.operators.reconcile import keep_matched
from panelatlas.operators.series import crowded_keys, order_and_fill
from panelatlas.session import hold
from panelatlas.settings import IMPUTE, Settings
from panelatlas.sources.panel import ingest_panel

# Extra panel columns carried into the processed panel.
PASSTHROUGH = ("kode_wilayah", "provinsi", "catatan")


def processed_columns(s: Settings, passthrough=PASSTHROUGH) -> list[str]:
    c = s.cols
    return [c.row_id, c.key, "pos", c.label, c.name, c.label_clean, c.time, *c.metrics, *passthrough]


def measured_columns(s: Settings) -> list[str]:
    """The columns that profiles, series and statistics are computed from."""
    c = s.cols
    return [c.key, "pos", c.label, c.time, *c.metrics]


def matched_rows(raw_panel: DataFrame, loaded: DataFrame, s: Settings = IMPUTE) -> DataFrame:
    """Parsed, name-cleaned panel rows that match a usable feature."""
    return keep_matched(normalize_names(ingest_panel(raw_panel, s.cols), s.cols), loaded, s.cols)


def _ordered(raw_panel: DataFrame, loaded: DataFrame, s: Settings, fill: tuple[str, ...]) -> DataFrame:
    # Rows are counted by the names as delivered, so that each name is cleaned once.
    names = raw_panel.groupBy(s.cols.name).agg(F.count("*").alias("n")).select(clean_name(s.cols.name).alias("key"), "n")
    crowded = crowded_keys(names, s.block_rows)
    # Crowded regions are matched apart from the others; the features are parsed once for both.
    loaded = hold(loaded.select("name")) if crowded else loaded
    return order_and_fill(matched_rows(raw_panel, loaded, s), s.cols, fill, s.block_rows, crowded)


def interpolated_panel(raw_panel: DataFrame, loaded: DataFrame, s: Settings = IMPUTE) -> DataFrame:
    """Matched rows with positions and gaps interpolated along each region."""
    return _ordered(raw_panel, loaded, s, tuple(s.cols.metrics))


def prepare_panel(raw_panel: DataFrame, loaded: DataFrame, s: Settings = IMPUTE,
                  passthrough=PASSTHROUGH, medians: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """The processed panel with numeric indicators.

    Keep variant (``s.missing == "keep"``): matched rows with ``pos`` and
    missing values left null. Impute variant: gaps interpolated within each
    region, then the remaining nulls filled with the global median of the
    interpolated rows (exact unless ``s.median == "approx"``). The impute
    variant runs the median jobs eagerly on a persisted copy. ``columns``
    limits the result, and with it what is shuffled and persisted, to those a
    caller reads; see :func:`measured_columns`.
    """
    cols = columns or processed_columns(s, passthrough)
    if s.missing == "keep":
        return _ordered(raw_panel, loaded, s, ()).select(*cols)
    interp = interpolated_panel(raw_panel, loaded, s).select(*cols)
    if medians is None:
        # Persisted lazily: the first median job computes and caches it.
        interp = hold(interp)
        medians = global_medians(interp, s.cols, s.median)
    return fill_with(interp, medians)


def fill_sentinel(df: DataFrame, metrics=("ipm", "kemiskinan"), token: str = "-") -> DataFrame:
    """Indicators as text: the shortest decimal that reads back as the same
    double (always with a fractional digit), or ``token`` when missing."""
    return df.withColumns({m: F.coalesce(decimal_text(F.col(m)), F.lit(token)) for m in metrics})
