"""Runnable jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding ``indicator_panel``,
``boundary_features`` and ``boundary_collections`` (one Parquet table each),
and returns the job's result as a DataFrame. Jobs that write datasets put
them under ``spark.checkpoint.dir`` (or, when that is not set, under the
session's warehouse folder) and make them the current version there, which a
rerun replaces; see :mod:`panelatlas.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelatlas.operators import cluster, hotspots, keys, outlook, profile, quality, reconcile, report, revisions, series
from panelatlas.operators.enrich import enrich_boundaries
from panelatlas.operators.median import fill_median_report, global_medians
from panelatlas.operators.tiles import map_tiles
from panelatlas.plans import prepare as prep
from panelatlas.plans.dashboard import count_written, refresh_dashboard
from panelatlas.plans import segment
from panelatlas.plans.segment import segment_profiles, segment_regions, tier_output
from panelatlas.session import materialize, output_root
from panelatlas.settings import IMPUTE, KEEP, KEEP_STRICT, Columns
from panelatlas.sources import boundaries as bnd
from panelatlas.sources import sinks
from panelatlas.sources.panel import RAW_PANEL_SCHEMA, ingest_panel as _ingest
from panelatlas.sources.tables import load_inputs
from panelatlas.sources.versions import current_versions, new_version, publish

C = Columns()

#: Deliveries from this moment on count as recent.
RECENT = "2025-01-01T00:00:00Z"


def _inputs(spark, tables_dir):
    return load_inputs(spark, tables_dir)


def _loaded(spark, tables_dir):
    return bnd.load_boundaries(_inputs(spark, tables_dir).features)


def _prepared(spark, tables_dir, s):
    inp = _inputs(spark, tables_dir)
    return prep.prepare_panel(inp.panel, bnd.load_boundaries(inp.features), s)


def _measured(spark, tables_dir, s):
    """The processed panel with only the columns that measures need."""
    inp = _inputs(spark, tables_dir)
    return prep.prepare_panel(inp.panel, bnd.load_boundaries(inp.features), s, columns=prep.measured_columns(s))


def _matched(spark, tables_dir):
    inp = _inputs(spark, tables_dir)
    return prep.matched_rows(inp.panel, bnd.load_boundaries(inp.features), IMPUTE)


def _written(spark, df: DataFrame, name: str, write) -> DataFrame:
    """Compute ``df`` once, write it with ``write(df, folder)`` as the current
    version of the dataset ``name``, and return the computed rows."""
    df = materialize(df)
    path = new_version(output_root(spark), name)
    write(df, path)
    publish(spark, output_root(spark), {name: path})
    return df


def _parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


# Sources and validation


def ingest_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with declared types and both indicators as numbers."""
    return _ingest(_inputs(spark, tables_dir).panel).select(*RAW_PANEL_SCHEMA.fieldNames())


def validate_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no key, no year, unparseable indicator text or repeated
    lines, written as a Parquet table."""
    return _written(spark, quality.validate_panel(_inputs(spark, tables_dir).panel),
                    "panel-problems", _parquet)


def load_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable boundary features with their naming properties."""
    return _loaded(spark, tables_dir)


def validate_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features that cannot be keyed, with the reason, written as a
    Parquet table."""
    return _written(spark, bnd.validate_boundaries(_inputs(spark, tables_dir).features),
                    "quarantined-features", _parquet)


# Keys and reconciliation


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching key and cleaned display name of every panel row."""
    return keys.normalize_names(_inputs(spark, tables_dir).panel).select(
        C.row_id, C.key, C.label_clean)


def derive_feature_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-one key and alternate key of every usable feature."""
    return keys.derive_feature_keys(_loaded(spark, tables_dir))


def ensure_feature_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-two key of every usable feature."""
    return keys.ensure_feature_key(_loaded(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both indicators of every panel row as numbers."""
    return _ingest(_inputs(spark, tables_dir).panel).select(C.row_id, *C.metrics)


def fill_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both indicators of every panel row as the keep variant's text."""
    num = _ingest(_inputs(spark, tables_dir).panel)
    return prep.fill_sentinel(num, C.metrics).select(C.row_id, *C.metrics)


def keep_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows whose cleaned name matches a boundary feature."""
    return _matched(spark, tables_dir).select(C.row_id, C.key)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, regions and features before and after matching."""
    inp = _inputs(spark, tables_dir)
    return reconcile.table_counts(inp.panel, bnd.load_boundaries(inp.features))


def approx_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table counts with HyperLogLog distinct counts for very large panels."""
    inp = _inputs(spark, tables_dir)
    return reconcile.table_counts(inp.panel, bnd.load_boundaries(inp.features), approx_rsd=0.01)


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned keys of the panel and the boundaries."""
    inp = _inputs(spark, tables_dir)
    return reconcile.distinct_keys(inp.panel, bnd.load_boundaries(inp.features))


def matched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on both sides with row and feature counts."""
    inp = _inputs(spark, tables_dir)
    return reconcile.matched_keys(inp.panel, bnd.load_boundaries(inp.features))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel keys with no boundary, with row counts."""
    inp = _inputs(spark, tables_dir)
    return reconcile.unmatched_keys(inp.panel, bnd.load_boundaries(inp.features))


def unmatched_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten unmatched panel keys in code point order."""
    inp = _inputs(spark, tables_dir)
    return reconcile.unmatched_sample(inp.panel, bnd.load_boundaries(inp.features))


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row reconciliation summary with a sample of unmatched keys."""
    inp = _inputs(spark, tables_dir)
    return reconcile.reconciliation_report(inp.panel, bnd.load_boundaries(inp.features))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned keys pooling several region codes."""
    inp = _inputs(spark, tables_dir)
    return reconcile.key_collisions(inp.panel, bnd.load_boundaries(inp.features))


def repeated_key_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-years delivered more than once."""
    inp = _inputs(spark, tables_dir)
    matched = reconcile.keep_matched(keys.normalize_names(inp.panel), bnd.load_boundaries(inp.features))
    return quality.repeated_key_years(matched)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing indicator cells among matched rows before and after filling."""
    inp = _inputs(spark, tables_dir)
    loaded = bnd.load_boundaries(inp.features)
    matched = prep.matched_rows(inp.panel, loaded)
    kept = prep.fill_sentinel(prep.prepare_panel(inp.panel, loaded, KEEP), C.metrics)
    imputed = prep.prepare_panel(inp.panel, loaded, IMPUTE)
    return quality.missing_counts(matched, kept, imputed)


# Stage one


def order_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each matched row within its region."""
    return series.order_panel(_matched(spark, tables_dir)).select(C.row_id, C.key, C.time, "pos")


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows with gaps interpolated along each region."""
    return series.interpolate_linear(_matched(spark, tables_dir)).select(
        C.row_id, C.key, "pos", *C.metrics)


def fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global medians after interpolation and the rows they fill."""
    interp = materialize(series.interpolate_linear(_matched(spark, tables_dir)).select(*C.metrics))
    return fill_median_report(interp, global_medians(interp))


def prepare_panel_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one, keep variant: matched, ordered, missing written as '-';
    written as headed CSV ordered by key and position."""
    return _written(spark, prep.fill_sentinel(_prepared(spark, tables_dir, KEEP), C.metrics),
                    "processed-keep", sinks.write_panel_csv)


def prepare_panel_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one, impute variant: gaps interpolated, then median-filled;
    written as headed CSV ordered by key and position."""
    return _written(spark, _prepared(spark, tables_dir, IMPUTE), "processed-impute",
                    sinks.write_panel_csv)


def approx_fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one, impute variant with an approximate global median."""
    return _prepared(spark, tables_dir, IMPUTE.with_(median="approx"))


# Profiles


def _kept_panel(spark, tables_dir):
    return _prepared(spark, tables_dir, KEEP)


def _kept_rows(spark, tables_dir):
    """The kept panel without positions: measures that only need the series
    order take it from (year, row_id) directly, skipping the ordering
    shuffle."""
    return _matched(spark, tables_dir)


def _kept_profiles(spark, tables_dir, measure=profile.entity_profile, panel="indicator_panel"):
    """Measures of the matched regions. The panel is aggregated first and the
    regions are matched afterwards, so a region with very many rows is combined
    in every task before any shuffle."""
    inp = load_inputs(spark, tables_dir, panel)
    regions = measure(keys.normalize_names(_ingest(inp.panel)))
    return reconcile.keep_matched(regions, bnd.load_boundaries(inp.features))


def entity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-null display name of each region."""
    return _kept_profiles(spark, tables_dir, profile.entity_label)


def entity_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each indicator per region."""
    return _kept_profiles(spark, tables_dir, profile.entity_mean)


def entity_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observed value of each indicator per region."""
    return _kept_profiles(spark, tables_dir, profile.entity_latest)


def entity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total change of each indicator per region."""
    return _kept_profiles(spark, tables_dir, profile.entity_trend)


def entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region profiles over the kept panel."""
    return _kept_profiles(spark, tables_dir, profile.entity_profile)


def entity_profile_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region profiles over the imputed panel."""
    return profile.entity_profile(_measured(spark, tables_dir, IMPUTE))


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept-panel profiles that can be clustered."""
    prof = profile.complete_cases(_kept_profiles(spark, tables_dir))
    return prof.select(C.key, "ipm_mean", "kemiskinan_mean", "ipm_trend", "kemiskinan_trend")


def imputation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile measures that imputation changes."""
    inp = _inputs(spark, tables_dir)
    loaded = bnd.load_boundaries(inp.features)
    kept = _kept_profiles(spark, tables_dir)
    imputed = profile.entity_profile(prep.prepare_panel(inp.panel, loaded, IMPUTE, columns=prep.measured_columns(IMPUTE)))
    return profile.imputation_effect(kept, imputed)


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile measures rounded for export."""
    return report.format_metrics(_kept_profiles(spark, tables_dir))


def latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept-panel rows of the most recent year."""
    return report.latest_period(_kept_rows(spark, tables_dir)).select(
        C.row_id, C.key, C.time, *C.metrics)


def latest_period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National means over the latest year's rows."""
    return report.latest_period_means(_kept_rows(spark, tables_dir))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct years of the matched panel."""
    return report.distinct_periods(_kept_rows(spark, tables_dir))


def nest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, aligned year and indicator arrays."""
    return report.nest_series(_kept_panel(spark, tables_dir))


def extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest HDI and highest poverty by latest value."""
    return report.extremes(profile.entity_profile(_measured(spark, tables_dir, IMPUTE)))


def features_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features that will show no data on the map."""
    inp = _inputs(spark, tables_dir)
    loaded = bnd.load_boundaries(inp.features)
    # Imputation changes no key, so the matched regions are those with a profile.
    matched = reconcile.matched_keys(inp.panel, loaded).withColumnRenamed("key", C.key)
    return reconcile.features_without_data(keys.feature_key(loaded), matched)


# Clustering


def _z(spark, tables_dir):
    prof = profile.complete_cases(profile.entity_profile(_measured(spark, tables_dir, IMPUTE)))
    return cluster.standardize(cluster.assemble_features(prof))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four clustering features of each complete profile."""
    prof = profile.complete_cases(profile.entity_profile(_measured(spark, tables_dir, IMPUTE)))
    return cluster.assemble_features(prof)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored clustering features."""
    return _z(spark, tables_dir)


def kmeans_best_of_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster numbers from the best of ten k-means++ starts."""
    return cluster.kmeans_best_of_starts(_z(spark, tables_dir))


def kmeans_quantile_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic clustering from quantile-band starts."""
    return cluster.kmeans_quantile_init(_z(spark, tables_dir))


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every imputed profile with its cluster number."""
    seg = segment_regions(_measured(spark, tables_dir, IMPUTE), IMPUTE)
    return cluster.attach_clusters(seg.profiles, seg.assigned)


def _segment(spark, tables_dir, s):
    # Kept-panel profiles need no positions, so the ordering shuffle is skipped.
    if s.missing == "keep":
        return segment_profiles(_kept_profiles(spark, tables_dir), s)
    return segment_regions(_measured(spark, tables_dir, s), s)


def segment_regions_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two on the imputed panel; incomplete profiles are no-data."""
    return tier_output(_segment(spark, tables_dir, IMPUTE), IMPUTE)


def segment_regions_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two on the consolidated release, ``complete_panel``, in which every
    region has been observed; fails if any profile lacks a mean."""
    return tier_output(segment_profiles(_kept_profiles(spark, tables_dir, panel="complete_panel"), KEEP_STRICT), KEEP_STRICT)


def segment_regions_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two on the kept panel; incomplete profiles are no-data."""
    return tier_output(_segment(spark, tables_dir, KEEP), KEEP)


def tier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, label, colour, size and means of the four tiers."""
    seg = _segment(spark, tables_dir, IMPUTE)
    return cluster.tier_table(seg.ranks)


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per tier label."""
    return cluster.tier_counts(_segment(spark, tables_dir, IMPUTE).tiers)


# Exports


def _run(spark, tables_dir, s, shapes=False):
    """Features, processed panel and tiers; with ``shapes`` the features are kept
    whole for the map, otherwise only their names are read."""
    inp = _inputs(spark, tables_dir)
    loaded = bnd.load_boundaries(inp.features)
    loaded = materialize(loaded if shapes else loaded.select("name"))
    processed = materialize(prep.prepare_panel(inp.panel, loaded, s, columns=prep.measured_columns(s)))
    tiers = materialize(tier_output(segment_regions(processed, s), s))
    return loaded, processed, tiers


def export_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier table of the imputed run, written as headed CSV by key."""
    return _written(spark, _run(spark, tables_dir, IMPUTE)[2], "cluster-summary",
                    sinks.write_cluster_summary)


def export_cluster_summary_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier table of the kept panel, written as headed CSV by key."""
    return _written(spark, _run(spark, tables_dir, KEEP)[2], "cluster-summary-keep",
                    sinks.write_cluster_summary)


def export_enriched_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features with tiers and rounded measures in their properties."""
    loaded, _, tiers = _run(spark, tables_dir, IMPUTE, shapes=True)
    collections = _inputs(spark, tables_dir).collections
    return _written(spark, enrich_boundaries(loaded, tiers, IMPUTE), "clustered-geojson",
                    lambda df, path: sinks.write_feature_collections(df, collections, path))


def export_enriched_boundaries_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features enriched from the kept panel's tiers."""
    loaded, _, tiers = _run(spark, tables_dir, KEEP, shapes=True)
    collections = _inputs(spark, tables_dir).collections
    return _written(spark, enrich_boundaries(loaded, tiers, KEEP), "clustered-geojson-keep",
                    lambda df, path: sinks.write_feature_collections(df, collections, path))


def export_region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's rounded series with its tier."""
    _, processed, tiers = _run(spark, tables_dir, IMPUTE)
    return _written(spark, report.region_series(processed, tiers, IMPUTE), "timeseries",
                    lambda df, path: sinks.write_series_json(df, path, placeholder=IMPUTE.placeholder))


def export_region_series_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's kept-panel series with its tier."""
    _, processed, tiers = _run(spark, tables_dir, KEEP)
    return _written(spark, report.region_series(processed, tiers, KEEP), "timeseries-keep",
                    lambda df, path: sinks.write_series_json(df, path, placeholder=KEEP.placeholder))


def export_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline statistics card of the imputed run."""
    _, processed, tiers = _run(spark, tables_dir, IMPUTE)
    return _written(spark, report.summary_stats(processed, tiers, IMPUTE), "stats",
                    sinks.write_summary_json)


def export_summary_stats_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline statistics card of the kept panel."""
    _, processed, tiers = _run(spark, tables_dir, KEEP)
    return _written(spark, report.summary_stats(processed, tiers, KEEP), "stats-keep",
                    sinks.write_summary_json)


def _refreshed(spark, tables_dir, s, name, panel="indicator_panel", shards=1):
    """Run the whole refresh and return the folders of its datasets."""
    root = f"{output_root(spark).rstrip('/')}/{name}"
    refresh_dashboard(spark, load_inputs(spark, tables_dir, panel), root, s, shards)
    return current_versions(spark, root)


def dashboard_refresh_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full default refresh; counts entries and missing values of each dataset."""
    return count_written(spark, _refreshed(spark, tables_dir, IMPUTE, "dashboard-impute"), IMPUTE)


def dashboard_refresh_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full keep-variant refresh of the consolidated release with strict
    clustering; counts entries and missing values of each dataset. The first
    stage that fails ends the run."""
    return count_written(spark, _refreshed(spark, tables_dir, KEEP_STRICT, "dashboard-keep", "complete_panel"), KEEP_STRICT)


def dashboard_refresh_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full default refresh with the series in 16 JSON objects, read back from them."""
    return sinks.read_series_json(spark, _refreshed(spark, tables_dir, IMPUTE, "dashboard-sharded", shards=16)["timeseries"])


def compare_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusterings into two to eight groups, to judge how many tiers suit the data."""
    return cluster.compare_cluster_counts(_z(spark, tables_dir))


def export_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tiered map cut into web map tiles, one FeatureCollection per tile."""
    loaded, _, tiers = _run(spark, tables_dir, IMPUTE, shapes=True)
    tiled = _written(spark, map_tiles(enrich_boundaries(loaded, tiers, IMPUTE)), "map-tiles", sinks.write_map_tiles)
    properties = F.from_json("feature_json", "properties struct<cluster: string, cluster_color: string>").getField("properties")
    return tiled.select("x", "y", "feature_id", properties.getField("cluster").alias("cluster"), properties.getField("cluster_color").alias("cluster_color"))


def find_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions of high or low poverty among neighbours of high or low poverty."""
    inp = _inputs(spark, tables_dir)
    loaded = bnd.load_boundaries(inp.features)
    profiles = profile.entity_profile(prep.prepare_panel(inp.panel, loaded, IMPUTE, columns=prep.measured_columns(IMPUTE)))
    return hotspots.find_hotspots(keys.feature_key(loaded), profiles)


# Deliveries, releases and years


def _current(spark, tables_dir, panel="indicator_panel"):
    return revisions.current_region_years(_ingest(load_inputs(spark, tables_dir, panel).panel))


def current_region_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per region code and year; rows without either are written
    to a table of their own."""
    _written(spark, revisions.without_code_or_year(_ingest(_inputs(spark, tables_dir).panel)), "rows-without-code-or-year", _parquet)
    return _current(spark, tables_dir)


def compare_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the consolidated release changes against the deliveries."""
    return revisions.compare_releases(_current(spark, tables_dir), _current(spark, tables_dir, "complete_panel"))


def propose_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features that the panel's unmatched names may mean."""
    inp = _inputs(spark, tables_dir)
    return reconcile.propose_name_matches(inp.panel, bnd.load_boundaries(inp.features))


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recent deliveries moved regions between tiers."""
    inp = _inputs(spark, tables_dir)
    loaded = materialize(bnd.load_boundaries(inp.features))
    earlier = inp.panel.where(F.col("received_at") < F.lit(RECENT).cast("timestamp"))
    before, after = (tier_output(segment_regions(prep.prepare_panel(panel, loaded, IMPUTE, columns=prep.measured_columns(IMPUTE)), IMPUTE), IMPUTE) for panel in (earlier, inp.panel))
    return segment.tier_changes(before, after, IMPUTE)


def tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's tier year by year on the scale of the current tiering."""
    tiers = tier_output(_segment(spark, tables_dir, KEEP), KEEP)
    return outlook.tier_history(_kept_rows(spark, tables_dir), tiers, KEEP)


def project_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both indicators of every region continued by five years."""
    inp = _inputs(spark, tables_dir)
    names = materialize(bnd.load_boundaries(inp.features).select("name"))
    return outlook.project_indicators(keys.normalize_names(_ingest(inp.panel)), features=names)


def province_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both indicators by year for every province and the nation."""
    return outlook.province_report(_kept_rows(spark, tables_dir))
