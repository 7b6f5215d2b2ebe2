"""DuckDB statements that state what the jobs return.

Each constant is one SQL query over the tables registered as views under
their own names (``indicator_panel``, ``boundary_features``,
``boundary_collections``). They are written independently of the Spark
jobs, row by row in plain SQL with whole-key windows, and the test suite
compares the jobs with them. Shared pieces (name cleaning, number parsing,
the matched panel) are spelled out once below and composed.
"""

from __future__ import annotations

# Unicode white space for RE2, plus the information separators U+001C-U+001F.
_WS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _clean(x: str) -> str:
    return (f"regexp_replace(upper(trim(regexp_replace({x}, '{_WS}+', ' ', 'g'))), "
            r"'^(KABUPATEN|KAB\.?|KOTA) ', '')")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip(x)}, '{_DECIMAL}') THEN CAST({_strip(x)} AS DOUBLE) END"


def _round2(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def _missing_token(x: str) -> str:
    return f"(lower({_strip(x)}) IN ('', '-', 'na', 'n/a', 'nan', 'null', 'none'))"


_FEATURES = f"""
feat AS (
  SELECT feature_id, collection_id, feature_json,
    CASE WHEN NOT coalesce(json_valid(feature_json), false)
              OR json_type(feature_json) <> 'OBJECT' THEN 'invalid_json'
         WHEN coalesce(json_type(feature_json, '$.properties'), 'NULL') <> 'OBJECT' THEN 'no_properties'
         WHEN json_extract(feature_json, '$.properties.name') IS NULL THEN 'no_name' END AS problem
  FROM boundary_features),
fv AS (
  SELECT feature_id, collection_id, feature_json,
    json_extract_string(feature_json, '$.properties.name') AS name,
    json_extract_string(feature_json, '$.properties.alt_name') AS alt_name,
    json_extract(feature_json, '$.properties.alt_name') IS NOT NULL AS has_alt_name,
    json_extract_string(feature_json, '$.properties.name_clean') AS preset_name_clean,
    json_extract(feature_json, '$.properties.name_clean') IS NOT NULL AS has_name_clean,
    json_extract_string(feature_json, '$.geometry.type') AS geometry_type
  FROM feat WHERE problem IS NULL),
fk AS (SELECT DISTINCT {_clean('name')} AS k FROM fv WHERE {_clean('name')} IS NOT NULL)"""

_PANEL = f"""
p AS (
  SELECT *, {_clean('geo_name')} AS geo_name_clean, {_clean('wilayah')} AS wilayah_clean,
    {_num('ipm')} AS ipm_n, {_num('kemiskinan')} AS kem_n
  FROM indicator_panel),
m AS (SELECT * FROM p WHERE geo_name_clean IN (SELECT k FROM fk)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY geo_name_clean ORDER BY tahun ASC NULLS LAST, row_id) AS pos
  FROM m)"""

_INTERP = """
iw AS (
  SELECT *,
    last_value(CASE WHEN ipm_n IS NOT NULL THEN pos END IGNORE NULLS) OVER wu AS ip0,
    last_value(ipm_n IGNORE NULLS) OVER wu AS iv0,
    first_value(CASE WHEN ipm_n IS NOT NULL THEN pos END IGNORE NULLS) OVER wd AS ip1,
    first_value(ipm_n IGNORE NULLS) OVER wd AS iv1,
    last_value(CASE WHEN kem_n IS NOT NULL THEN pos END IGNORE NULLS) OVER wu AS kp0,
    last_value(kem_n IGNORE NULLS) OVER wu AS kv0,
    first_value(CASE WHEN kem_n IS NOT NULL THEN pos END IGNORE NULLS) OVER wd AS kp1,
    first_value(kem_n IGNORE NULLS) OVER wd AS kv1
  FROM o
  WINDOW wu AS (PARTITION BY geo_name_clean ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY geo_name_clean ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
ii AS (
  SELECT *,
    CASE WHEN ipm_n IS NOT NULL THEN ipm_n
         WHEN ip0 IS NOT NULL AND ip1 IS NOT NULL
           THEN iv0 + (iv1 - iv0) / CAST(ip1 - ip0 AS DOUBLE) * CAST(pos - ip0 AS DOUBLE)
         ELSE coalesce(iv0, iv1) END AS ipm_i,
    CASE WHEN kem_n IS NOT NULL THEN kem_n
         WHEN kp0 IS NOT NULL AND kp1 IS NOT NULL
           THEN kv0 + (kv1 - kv0) / CAST(kp1 - kp0 AS DOUBLE) * CAST(pos - kp0 AS DOUBLE)
         ELSE coalesce(kv0, kv1) END AS kem_i
  FROM iw),
imp AS (
  SELECT *,
    coalesce(ipm_i, (SELECT CAST(median(ipm_i) AS DOUBLE) FROM ii)) AS ipm_f,
    coalesce(kem_i, (SELECT CAST(median(kem_i) AS DOUBLE) FROM ii)) AS kem_f
  FROM ii)"""


def _profile(src: str, ipm: str, kem: str) -> str:
    def measures(v: str, name: str) -> str:
        last = f"arg_max({v}, pos) FILTER (WHERE {v} IS NOT NULL)"
        first = f"arg_min({v}, pos) FILTER (WHERE {v} IS NOT NULL)"
        return (f"avg({v}) AS {name}_mean, {last} AS {name}_latest, "
                f"CASE WHEN count({v}) > 1 THEN round_even(({last} - {first}) * 100, 0) / 100 "
                f"ELSE 0.0 END AS {name}_trend")

    return f"""
  SELECT geo_name_clean,
    arg_min(wilayah, pos) FILTER (WHERE wilayah IS NOT NULL) AS wilayah,
    {measures(ipm, 'ipm')}, {measures(kem, 'kemiskinan')}
  FROM {src} WHERE geo_name_clean IS NOT NULL GROUP BY geo_name_clean"""


_PROFILE_COLUMNS = ("geo_name_clean, wilayah, ipm_mean, ipm_latest, kemiskinan_mean, "
                    "kemiskinan_latest, ipm_trend, kemiskinan_trend")
_KEPT_PROFILE = f"kp AS ({_profile('o', 'ipm_n', 'kem_n')})"
_IMPUTED_PROFILE = f"ip AS ({_profile('imp', 'ipm_f', 'kem_f')})"

NORMALIZED_NAMES_SQL = f"""
SELECT row_id, {_clean('geo_name')} AS geo_name_clean, {_clean('wilayah')} AS wilayah_clean
FROM indicator_panel"""

PARSED_INDICATORS_SQL = f"""
SELECT row_id, {_num('ipm')} AS ipm, {_num('kemiskinan')} AS kemiskinan FROM indicator_panel"""

INGESTED_PANEL_SQL = f"""
SELECT row_id, upload_id, line_no, source_file, received_at, kode_wilayah, wilayah, geo_name,
  provinsi, tahun, {_num('ipm')} AS ipm, {_num('kemiskinan')} AS kemiskinan, catatan
FROM indicator_panel"""

SENTINEL_TEXT_SQL = f"""
SELECT row_id, coalesce(CAST({_num('ipm')} AS VARCHAR), '-') AS ipm,
  coalesce(CAST({_num('kemiskinan')} AS VARCHAR), '-') AS kemiskinan
FROM indicator_panel"""

PANEL_PROBLEMS_SQL = f"""
WITH k AS (SELECT *, {_clean('geo_name')} AS key FROM indicator_panel),
r AS (
  SELECT row_id, row_number() OVER (
    PARTITION BY upload_id, source_file, received_at, kode_wilayah, wilayah, geo_name, provinsi,
                 tahun, ipm, kemiskinan, catatan ORDER BY row_id) AS rn
  FROM indicator_panel)
SELECT row_id, 'no_key' AS problem FROM k WHERE key IS NULL OR key = ''
UNION ALL SELECT row_id, 'no_year' FROM k WHERE tahun IS NULL
UNION ALL SELECT row_id, 'bad_ipm' FROM k
  WHERE ipm IS NOT NULL AND NOT {_missing_token('ipm')} AND ({_num('ipm')}) IS NULL
UNION ALL SELECT row_id, 'bad_kemiskinan' FROM k
  WHERE kemiskinan IS NOT NULL AND NOT {_missing_token('kemiskinan')} AND ({_num('kemiskinan')}) IS NULL
UNION ALL SELECT row_id, 'repeated_line' FROM r WHERE rn > 1"""

LOADED_FEATURES_SQL = f"""
WITH {_FEATURES}
SELECT feature_id, collection_id, name, alt_name, has_alt_name, preset_name_clean, has_name_clean,
  geometry_type, feature_json
FROM fv"""

QUARANTINED_FEATURES_SQL = f"""
WITH {_FEATURES}
SELECT feature_id, collection_id, problem FROM feat WHERE problem IS NOT NULL"""

STAGE_ONE_FEATURE_KEYS_SQL = f"""
WITH {_FEATURES}
SELECT feature_id, {_clean('name')} AS name_clean,
  CASE WHEN has_alt_name THEN {_clean('alt_name')} ELSE {_clean('name')} END AS alt_name_clean
FROM fv"""

STAGE_TWO_FEATURE_KEYS_SQL = f"""
WITH {_FEATURES}
SELECT feature_id, CASE WHEN has_name_clean THEN preset_name_clean ELSE {_clean('name')} END AS name_clean
FROM fv"""

MATCHED_ROWS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT row_id, geo_name_clean FROM m"""

TABLE_COUNTS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT (SELECT count(*) FROM indicator_panel) AS panel_rows,
  (SELECT count(DISTINCT wilayah) FROM indicator_panel) AS panel_regions,
  (SELECT count(*) FROM fv) AS features,
  (SELECT count(*) FROM m) AS matched_rows,
  (SELECT count(DISTINCT geo_name_clean) FROM m) AS matched_keys"""

DISTINCT_KEYS_SQL = f"""
WITH {_FEATURES}
SELECT DISTINCT 'panel' AS side, {_clean('geo_name')} AS key FROM indicator_panel
UNION ALL
SELECT DISTINCT 'boundary' AS side, {_clean('name')} AS key FROM fv"""

_KEY_COUNTS = f"""
pk AS (SELECT {_clean('geo_name')} AS key, count(*) AS n_rows FROM indicator_panel GROUP BY 1),
bk AS (SELECT {_clean('name')} AS key, count(*) AS n_features FROM fv GROUP BY 1),
um AS (SELECT key, n_rows FROM pk WHERE key IS NULL OR key NOT IN (SELECT k FROM fk))"""

MATCHED_KEYS_SQL = f"""
WITH {_FEATURES}, {_KEY_COUNTS}
SELECT pk.key, n_rows, n_features FROM pk JOIN bk ON pk.key = bk.key"""

UNMATCHED_KEYS_SQL = f"""
WITH {_FEATURES}, {_KEY_COUNTS}
SELECT key, n_rows FROM um"""

UNMATCHED_SAMPLE_SQL = f"""
WITH {_FEATURES}, {_KEY_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY key NULLS LAST) AS INTEGER) AS rn, key AS geo_name_clean
FROM (SELECT key FROM um ORDER BY key NULLS LAST LIMIT 10)"""

RECONCILIATION_REPORT_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_KEY_COUNTS},
s AS (SELECT key FROM um ORDER BY key NULLS LAST LIMIT 10)
SELECT (SELECT count(*) FROM indicator_panel) AS panel_rows,
  (SELECT count(DISTINCT wilayah) FROM indicator_panel) AS panel_regions,
  (SELECT count(*) FROM fv) AS features,
  (SELECT count(*) FROM m) AS matched_rows,
  (SELECT count(DISTINCT geo_name_clean) FROM m) AS matched_keys,
  (SELECT count(*) FROM um) AS unmatched_keys,
  (SELECT list(key ORDER BY key NULLS LAST) FROM s) AS unmatched_sample"""

KEY_COLLISIONS_SQL = f"""
WITH {_FEATURES}, {_KEY_COUNTS},
c AS (
  SELECT {_clean('geo_name')} AS key,
    list_sort(list(DISTINCT kode_wilayah) FILTER (WHERE kode_wilayah IS NOT NULL)) AS codes,
    count(*) AS n_rows
  FROM indicator_panel WHERE {_clean('geo_name')} IS NOT NULL GROUP BY 1)
SELECT c.key, CAST(len(codes) AS BIGINT) AS n_codes, codes, n_rows, coalesce(n_features, 0) AS n_features
FROM c LEFT JOIN bk ON c.key = bk.key WHERE len(codes) > 1"""

REPEATED_KEY_YEARS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT geo_name_clean, tahun, count(*) AS n_rows, count(DISTINCT upload_id) AS n_files,
  min(received_at) AS first_received, max(received_at) AS last_received,
  count(DISTINCT ipm_n) AS n_ipm_values
FROM m WHERE tahun IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

ORDERED_ROWS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT row_id, geo_name_clean, tahun, CAST(pos AS INTEGER) AS pos FROM o"""

INTERPOLATED_ROWS_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}
SELECT row_id, geo_name_clean, CAST(pos AS INTEGER) AS pos, ipm_i AS ipm, kem_i AS kemiskinan FROM ii"""

FILL_MEDIANS_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}
SELECT 'ipm' AS metric, CAST(median(ipm_i) AS DOUBLE) AS median, count(*) - count(ipm_i) AS filled FROM ii
UNION ALL
SELECT 'kemiskinan', CAST(median(kem_i) AS DOUBLE), count(*) - count(kem_i) FROM ii"""

_PROCESSED_TAIL = "kode_wilayah, provinsi, catatan"

PROCESSED_PANEL_KEEP_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT row_id, geo_name_clean, CAST(pos AS INTEGER) AS pos, wilayah, geo_name, wilayah_clean, tahun,
  coalesce(CAST(ipm_n AS VARCHAR), '-') AS ipm, coalesce(CAST(kem_n AS VARCHAR), '-') AS kemiskinan,
  {_PROCESSED_TAIL}
FROM o"""

PROCESSED_PANEL_IMPUTE_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}
SELECT row_id, geo_name_clean, CAST(pos AS INTEGER) AS pos, wilayah, geo_name, wilayah_clean, tahun,
  ipm_f AS ipm, kem_f AS kemiskinan, {_PROCESSED_TAIL}
FROM imp"""

MISSING_COUNTS_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}
SELECT 'ipm' AS metric, (SELECT count(*) FROM m WHERE ipm_n IS NULL) AS missing,
  (SELECT count(*) FROM m WHERE ipm_n IS NULL) AS sentinel,
  (SELECT count(*) FROM imp WHERE ipm_f IS NULL) AS after_impute
UNION ALL
SELECT 'kemiskinan', (SELECT count(*) FROM m WHERE kem_n IS NULL),
  (SELECT count(*) FROM m WHERE kem_n IS NULL), (SELECT count(*) FROM imp WHERE kem_f IS NULL)"""

KEPT_PROFILES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE}
SELECT {_PROFILE_COLUMNS} FROM kp"""

IMPUTED_PROFILES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_IMPUTED_PROFILE}
SELECT {_PROFILE_COLUMNS} FROM ip"""

KEPT_LABELS_SQL = f"WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE} SELECT geo_name_clean, wilayah FROM kp"
KEPT_MEANS_SQL = (f"WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE} "
                  f"SELECT geo_name_clean, ipm_mean, kemiskinan_mean FROM kp")
KEPT_LATEST_SQL = (f"WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE} "
                   f"SELECT geo_name_clean, ipm_latest, kemiskinan_latest FROM kp")
KEPT_TRENDS_SQL = (f"WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE} "
                   f"SELECT geo_name_clean, ipm_trend, kemiskinan_trend FROM kp")

COMPLETE_PROFILES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE}
SELECT geo_name_clean, ipm_mean, kemiskinan_mean, ipm_trend, kemiskinan_trend FROM kp
WHERE ipm_mean IS NOT NULL AND kemiskinan_mean IS NOT NULL"""

ROUNDED_MEASURES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_KEPT_PROFILE}
SELECT geo_name_clean, {_round2('ipm_mean')} AS ipm_mean, {_round2('ipm_latest')} AS ipm_latest,
  {_round2('kemiskinan_mean')} AS kemiskinan_mean, {_round2('kemiskinan_latest')} AS kemiskinan_latest,
  {_round2('ipm_trend')} AS ipm_trend, {_round2('kemiskinan_trend')} AS kemiskinan_trend
FROM kp"""

LATEST_YEAR_ROWS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT row_id, geo_name_clean, tahun, ipm_n AS ipm, kem_n AS kemiskinan FROM o
WHERE tahun = (SELECT max(tahun) FROM o)"""

LATEST_YEAR_MEANS_SQL = f"""
WITH {_FEATURES}, {_PANEL},
l AS (SELECT * FROM o WHERE tahun = (SELECT max(tahun) FROM o))
SELECT (SELECT max(tahun) FROM o) AS latest_year,
  (SELECT {_round2('avg(ipm_n)')} FROM l) AS ipm_nasional,
  (SELECT {_round2('avg(kem_n)')} FROM l) AS kemiskinan_nasional"""

DISTINCT_YEARS_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT list(DISTINCT tahun ORDER BY tahun) FILTER (WHERE tahun IS NOT NULL) AS years FROM o"""

NESTED_SERIES_SQL = f"""
WITH {_FEATURES}, {_PANEL}
SELECT geo_name_clean, (list(wilayah ORDER BY pos))[1] AS wilayah, list(tahun ORDER BY pos) AS years,
  list(ipm_n ORDER BY pos) AS ipm, list(kem_n ORDER BY pos) AS kemiskinan
FROM o GROUP BY geo_name_clean"""


def _extreme(name: str, col: str, desc: bool) -> str:
    order = f"{col} DESC" if desc else col
    return f"""
  SELECT '{name}' AS measure, x.geo_name_clean, x.nama, x.nilai
  FROM (SELECT 1) d LEFT JOIN (
    SELECT geo_name_clean, wilayah AS nama, {_round2(col)} AS nilai FROM ip
    WHERE {col} IS NOT NULL ORDER BY {order}, geo_name_clean LIMIT 1) x ON true"""


EXTREMES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_IMPUTED_PROFILE}
{_extreme('ipm_tertinggi', 'ipm_latest', True)}
UNION ALL {_extreme('ipm_terendah', 'ipm_latest', False)}
UNION ALL {_extreme('kemiskinan_tertinggi', 'kemiskinan_latest', True)}"""

FEATURES_WITHOUT_DATA_SQL = f"""
WITH {_FEATURES}, {_PANEL},
k AS (SELECT feature_id, collection_id,
        CASE WHEN has_name_clean THEN preset_name_clean ELSE {_clean('name')} END AS name_clean FROM fv)
SELECT feature_id, collection_id, name_clean FROM k
WHERE name_clean IS NULL OR name_clean NOT IN (SELECT geo_name_clean FROM m)"""

CLUSTERING_FEATURES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_IMPUTED_PROFILE}
SELECT geo_name_clean, [ipm_mean, kemiskinan_mean, ipm_trend, kemiskinan_trend] AS features FROM ip
WHERE ipm_mean IS NOT NULL AND kemiskinan_mean IS NOT NULL"""

_Z = f"""
cp AS (SELECT * FROM ip WHERE ipm_mean IS NOT NULL AND kemiskinan_mean IS NOT NULL),
st AS (SELECT avg(ipm_mean) m0, stddev_pop(ipm_mean) s0, avg(kemiskinan_mean) m1,
         stddev_pop(kemiskinan_mean) s1, avg(ipm_trend) m2, stddev_pop(ipm_trend) s2,
         avg(kemiskinan_trend) m3, stddev_pop(kemiskinan_trend) s3 FROM cp),
zz AS (
  SELECT geo_name_clean,
    CASE WHEN s0 = 0 THEN 0.0 ELSE (ipm_mean - m0) / s0 END AS z0,
    CASE WHEN s1 = 0 THEN 0.0 ELSE (kemiskinan_mean - m1) / s1 END AS z1,
    CASE WHEN s2 = 0 THEN 0.0 ELSE (ipm_trend - m2) / s2 END AS z2,
    CASE WHEN s3 = 0 THEN 0.0 ELSE (kemiskinan_trend - m3) / s3 END AS z3
  FROM cp, st)"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_IMPUTED_PROFILE}, {_Z}
SELECT geo_name_clean, [z0, z1, z2, z3] AS z FROM zz"""


def _quantile_steps(steps: int = 10, k: int = 4) -> str:
    """Unrolled Lloyd steps from quantile-band starts, as CTEs."""
    parts = [f"""
rk AS (SELECT *, row_number() OVER (ORDER BY round(z0 - z1, 9), geo_name_clean) - 1 AS r,
         count(*) OVER () AS n FROM zz),
bd AS (SELECT *, CASE WHEN r < (n % {k}) * (n // {k} + 1) THEN r // (n // {k} + 1)
                      ELSE (n % {k}) + (r - (n % {k}) * (n // {k} + 1)) // (n // {k}) END AS b FROM rk),
c0 AS MATERIALIZED (SELECT b AS j, round(avg(z0), 9) AS c0, round(avg(z1), 9) AS c1,
                     round(avg(z2), 9) AS c2, round(avg(z3), 9) AS c3 FROM bd GROUP BY b)"""]
    for i in range(1, steps + 1):
        parts.append(f"""
a{i} AS MATERIALIZED (
  SELECT geo_name_clean, z0, z1, z2, z3,
    arg_min(j, struct_pack(d := d, j := j)) AS j, min(d) AS d
  FROM (SELECT zz.*, c.j,
          (z0 - c.c0) * (z0 - c.c0) + (z1 - c.c1) * (z1 - c.c1)
          + (z2 - c.c2) * (z2 - c.c2) + (z3 - c.c3) * (z3 - c.c3) AS d
        FROM zz, c{i - 1} c)
  GROUP BY ALL),
c{i} AS MATERIALIZED (
  SELECT c.j, coalesce(u.c0, c.c0) AS c0, coalesce(u.c1, c.c1) AS c1,
    coalesce(u.c2, c.c2) AS c2, coalesce(u.c3, c.c3) AS c3
  FROM c{i - 1} c LEFT JOIN (
    SELECT j, round(avg(z0), 9) AS c0, round(avg(z1), 9) AS c1, round(avg(z2), 9) AS c2,
      round(avg(z3), 9) AS c3 FROM a{i} GROUP BY j) u ON c.j = u.j)""")
    return ",".join(parts)


QUANTILE_START_CLUSTERS_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_IMPUTED_PROFILE}, {_Z}, {_quantile_steps()}
SELECT geo_name_clean, CAST(j AS INTEGER) AS cluster_raw, d AS d2 FROM a10"""

IMPUTATION_EFFECT_SQL = f"""
WITH {_FEATURES}, {_PANEL}, {_INTERP}, {_KEPT_PROFILE}, {_IMPUTED_PROFILE},
u AS (
  SELECT kp.geo_name_clean, x.measure, x.kept, x.imputed
  FROM kp JOIN ip ON kp.geo_name_clean = ip.geo_name_clean,
  LATERAL (VALUES ('ipm_mean', kp.ipm_mean, ip.ipm_mean), ('ipm_latest', kp.ipm_latest, ip.ipm_latest),
    ('kemiskinan_mean', kp.kemiskinan_mean, ip.kemiskinan_mean),
    ('kemiskinan_latest', kp.kemiskinan_latest, ip.kemiskinan_latest),
    ('ipm_trend', kp.ipm_trend, ip.ipm_trend),
    ('kemiskinan_trend', kp.kemiskinan_trend, ip.kemiskinan_trend)) x(measure, kept, imputed))
SELECT * FROM u
WHERE (kept IS NULL) <> (imputed IS NULL)
   OR (kept IS NOT NULL AND imputed IS NOT NULL
       AND abs(kept - imputed) > 1e-9 * greatest(abs(kept), abs(imputed)))"""

UPLOAD_AUDIT_SQL = f"""
WITH {_FEATURES}, {_PANEL},
r AS (
  SELECT upload_id, row_number() OVER (
    PARTITION BY upload_id, source_file, received_at, kode_wilayah, wilayah, geo_name, provinsi,
                 tahun, ipm, kemiskinan, catatan ORDER BY row_id) AS rn
  FROM indicator_panel)
SELECT b.upload_id, b.source_file, b.received_at, b.n_rows,
  coalesce(mm.n_matched, 0) AS n_matched, coalesce(mm.ipm_missing, 0) AS ipm_missing,
  coalesce(mm.kemiskinan_missing, 0) AS kemiskinan_missing, coalesce(rr.n_repeated, 0) AS n_repeated
FROM (SELECT upload_id, min(source_file) AS source_file, min(received_at) AS received_at,
        count(*) AS n_rows FROM indicator_panel GROUP BY 1) b
LEFT JOIN (SELECT upload_id, count(*) AS n_matched, count(*) - count(ipm_n) AS ipm_missing,
             count(*) - count(kem_n) AS kemiskinan_missing FROM m GROUP BY 1) mm ON b.upload_id = mm.upload_id
LEFT JOIN (SELECT upload_id, count(*) AS n_repeated FROM r WHERE rn > 1 GROUP BY 1) rr
  ON b.upload_id = rr.upload_id"""


def _current(table: str) -> str:
    def at(v: str, way: str) -> str:
        return f"arg_{way}({v}, o) FILTER (WHERE {v} IS NOT NULL)"

    return f"""
  SELECT kode_wilayah, tahun, {at('wilayah', 'max')} AS wilayah, {at('geo_name', 'max')} AS geo_name, {at('provinsi', 'max')} AS provinsi,
    {at('i', 'max')} AS ipm, {at('k', 'max')} AS kemiskinan, {at('i', 'min')} AS ipm_first, {at('k', 'min')} AS kemiskinan_first,
    count(*) AS n_rows, count(DISTINCT upload_id) AS n_deliveries, max(received_at) AS revised_at
  FROM (SELECT *, {_num('ipm')} AS i, {_num('kemiskinan')} AS k, row_number() OVER (ORDER BY received_at, row_id) AS o FROM {table})
  WHERE kode_wilayah IS NOT NULL AND tahun IS NOT NULL GROUP BY ALL"""


CURRENT_REGION_YEARS_SQL = _current("indicator_panel")

RELEASE_CHANGES_SQL = f"""
WITH a AS ({_current('indicator_panel')}), b AS ({_current('complete_panel')})
SELECT kode_wilayah, tahun,
  CASE WHEN a.n_rows IS NULL THEN 'added' WHEN b.n_rows IS NULL THEN 'removed'
       WHEN a.ipm IS DISTINCT FROM b.ipm OR a.kemiskinan IS DISTINCT FROM b.kemiskinan THEN 'changed' ELSE 'same' END AS status,
  a.ipm AS ipm_old, b.ipm AS ipm_new, b.ipm - a.ipm AS ipm_change,
  a.kemiskinan AS kemiskinan_old, b.kemiskinan AS kemiskinan_new, b.kemiskinan - a.kemiskinan AS kemiskinan_change
FROM a FULL JOIN b USING (kode_wilayah, tahun)"""

NAME_PROPOSALS_SQL = f"""
WITH {_FEATURES}, {_KEY_COUNTS},
u AS (SELECT key, n_rows FROM um WHERE key IS NOT NULL),
f AS (
  SELECT feature_id, {_clean('name')} AS name_clean, CASE WHEN has_alt_name THEN {_clean('alt_name')} ELSE {_clean('name')} END AS alt,
    CASE WHEN json_type(feature_json, '$.properties.kode') = 'VARCHAR' THEN json_extract_string(feature_json, '$.properties.kode') END AS kode
  FROM fv),
r AS (SELECT {_clean('geo_name')} AS key, kode_wilayah, count(*) AS n FROM indicator_panel GROUP BY ALL),
c AS (
  SELECT u.key, f.feature_id, f.name_clean, coalesce(f.alt = u.key, false) AS by_alt_name, r.n IS NOT NULL AS by_code, coalesce(r.n, 0) AS n_code_rows
  FROM u CROSS JOIN f LEFT JOIN r ON r.key = u.key AND r.kode_wilayah = f.kode WHERE f.alt = u.key OR r.n IS NOT NULL)
SELECT u.key, feature_id, name_clean, coalesce(by_alt_name, false) AS by_alt_name, coalesce(by_code, false) AS by_code, n_rows,
  coalesce(n_code_rows, 0) AS n_code_rows
FROM u LEFT JOIN c ON c.key = u.key"""

PROVINCE_YEARS_SQL = f"""
WITH {_FEATURES}, {_PANEL},
y AS (
  SELECT 'province' AS level, provinsi, tahun, count(DISTINCT geo_name_clean) AS n, avg(ipm_n) AS i, avg(kem_n) AS k FROM m WHERE tahun IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'nation', NULL, tahun, count(DISTINCT geo_name_clean), avg(ipm_n), avg(kem_n) FROM m WHERE tahun IS NOT NULL GROUP BY ALL)
SELECT y.level, y.provinsi, y.tahun, y.n AS n_regions, round(y.i, 6) AS ipm_mean, round(y.k, 6) AS kemiskinan_mean,
  round(y.i - b.i, 6) AS ipm_change, round(y.k - b.k, 6) AS kemiskinan_change
FROM y LEFT JOIN y b ON b.level = y.level AND b.provinsi IS NOT DISTINCT FROM y.provinsi AND b.tahun = y.tahun - 1"""

PROJECTIONS_SQL = f"""
WITH {_FEATURES}, {_PANEL},
r AS (
  SELECT geo_name_clean AS g, 'ipm' AS metric, tahun AS y, ipm_n AS v FROM m WHERE tahun IS NOT NULL
  UNION ALL SELECT geo_name_clean, 'kemiskinan', tahun, kem_n FROM m WHERE tahun IS NOT NULL),
l AS (SELECT max(y) AS l FROM r),
e AS (
  SELECT g, metric, count(v) AS n, avg(v) AS mv, avg(CASE WHEN v IS NOT NULL THEN y END) AS my,
    CASE WHEN count(DISTINCT CASE WHEN v IS NOT NULL THEN y END) > 1 THEN regr_slope(v, y) ELSE 0 END AS b, early
  FROM (SELECT *, false AS early FROM r UNION ALL SELECT *, true FROM r WHERE y <= (SELECT l FROM l) - 5) GROUP BY g, metric, early),
q AS (
  SELECT r.g, r.metric, sqrt(avg((v - greatest(0, least(100, mv + b * (y - my)))) ** 2)) AS past_error
  FROM r JOIN e ON e.g = r.g AND e.metric = r.metric AND early AND e.n > 0 WHERE y > (SELECT l FROM l) - 5 AND v IS NOT NULL GROUP BY ALL)
SELECT e.g AS geo_name_clean, e.metric, CAST(l + h AS INTEGER) AS tahun,
  CASE WHEN n > 0 THEN round(greatest(0, least(100, mv + b * (l + h - my))), 6) END AS value, round(past_error, 6) AS past_error, n AS n_values
FROM e CROSS JOIN l CROSS JOIN range(1, 6) t(h) LEFT JOIN q ON q.g = e.g AND q.metric = e.metric WHERE NOT early"""
