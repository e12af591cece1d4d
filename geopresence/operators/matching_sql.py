"""Expected-result SQL (DuckDB dialect) stating what the code-list and zone jobs
return.  Tests run it over the same Parquet tables, registered as views under
their table names, and compare the rows with the Spark jobs' output.
"""

from __future__ import annotations


def pad_postal_sql(c: str) -> str:
    """Postal padding: five characters, sign kept in front, never truncated."""
    return (f"(CASE WHEN length({c}) >= 5 THEN {c} "
            f"WHEN left({c}, 1) IN ('+', '-') THEN left({c}, 1) || lpad(substr({c}, 2), 4, '0') "
            f"ELSE lpad({c}, 5, '0') END)")


MISSING_SQL = "('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"

CATALOG_CTE = f"""catalog AS (
  SELECT DISTINCT upload_id, 'postal' AS mode, {pad_postal_sql('ID')} AS code
  FROM zone_features WHERE ID IS NOT NULL
  UNION
  SELECT DISTINCT upload_id, 'dept' AS mode, DEP AS code FROM zone_features WHERE DEP IS NOT NULL)"""

USABLE_CTE = """usable AS (
  SELECT * FROM code_lists
  WHERE source = 'inline' OR coalesce(code_column, 'CP') IN ('Ville', 'CP', 'DEP', 'Region'))"""

RAW_CTE = """raw AS (
  SELECT l.list_id, l.zone_upload, l.mode,
         CASE coalesce(l.code_column, 'CP') WHEN 'Ville' THEN r.Ville WHEN 'CP' THEN r.CP
              WHEN 'DEP' THEN r.DEP ELSE r.Region END AS raw
  FROM usable l JOIN code_requests r ON r.list_id = l.list_id
  WHERE l.source = 'csv'
  UNION ALL
  SELECT list_id, zone_upload, mode, unnest(string_split(zones, ',')) AS raw
  FROM usable WHERE source = 'inline')"""

REQUESTED_CTE = f"""requested AS (
  SELECT DISTINCT list_id, zone_upload, mode,
         CASE WHEN mode = 'postal' THEN {pad_postal_sql('raw')} ELSE raw END AS code
  FROM raw WHERE raw IS NOT NULL AND raw <> '' AND raw NOT IN {MISSING_SQL})"""

MATCHED_CTE = """matched AS (
  SELECT r.* FROM requested r
  WHERE EXISTS (SELECT 1 FROM catalog c
                WHERE c.upload_id = r.zone_upload AND c.mode = r.mode AND c.code = r.code))"""

FLAGGED_CTE = f"""flagged AS (
  SELECT l.list_id, f.feature_id,
         CASE WHEN l.mode = 'postal' THEN {pad_postal_sql('f.ID')} ELSE f.DEP END AS key,
         EXISTS (SELECT 1 FROM requested q WHERE q.list_id = l.list_id
                 AND q.code = CASE WHEN l.mode = 'postal' THEN {pad_postal_sql('f.ID')} ELSE f.DEP END)
           AS present
  FROM usable l JOIN zone_features f ON f.upload_id = l.zone_upload)"""

RESOLVED_CTE = """firsts AS (
  SELECT upload_id, mode, code FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, mode ORDER BY code) AS rk FROM catalog)
  WHERE rk <= 5),
resolved AS (
  SELECT list_id, code, 'csv' AS source FROM matched
  UNION ALL
  SELECT l.list_id, f.code, 'default' AS source
  FROM usable l JOIN firsts f ON f.upload_id = l.zone_upload AND f.mode = l.mode
  WHERE l.list_id NOT IN (SELECT list_id FROM matched))"""

_BASE = ",\n".join([CATALOG_CTE, USABLE_CTE, RAW_CTE, REQUESTED_CTE, MATCHED_CTE])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([_BASE, *ctes]) + "\n"


ZONE_KEY_BINDING_SQL = f"""
SELECT feature_id, upload_id, {pad_postal_sql('ID')} AS postal_code, DEP AS dept_code
FROM zone_features"""

ZONE_CATALOG_SQL = f"WITH {CATALOG_CTE}\nSELECT upload_id, mode, code FROM catalog"

MAP_EXTENT_SQL = """
SELECT upload_id,
       min(list_min(list_transform(flatten(geometry), lambda p: p.x))) AS xmin,
       min(list_min(list_transform(flatten(geometry), lambda p: p.y))) AS ymin,
       max(list_max(list_transform(flatten(geometry), lambda p: p.x))) AS xmax,
       max(list_max(list_transform(flatten(geometry), lambda p: p.y))) AS ymax
FROM zone_features GROUP BY upload_id"""

POSTAL_ZONE_MULTIPLICITY_SQL = f"""
SELECT upload_id, {pad_postal_sql('ID')} AS postal_code, count(*) AS n_features,
       list_sort(list_distinct(list(DEP))) AS departments
FROM zone_features WHERE ID IS NOT NULL GROUP BY 1, 2"""

_AREA2 = ("coalesce(list_sum(list_transform(range(len(r)), lambda i: "
          "r[i + 1].x * r[(i + 1) % len(r) + 1].y - r[(i + 1) % len(r) + 1].x * r[i + 1].y)), 0)")

GEOMETRY_QUALITY_AUDIT_SQL = f"""
SELECT feature_id, upload_id, geometry IS NULL AS is_null,
       CAST(coalesce(len(geometry), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(list_sum(list_transform(geometry, lambda r: len(r))), 0) AS BIGINT) AS n_points,
       CAST(coalesce(len(list_filter(geometry, lambda r: len(r) >= 3 AND {_AREA2} > 0)), 0) AS INTEGER) AS n_holes,
       CAST(coalesce(len(list_filter(geometry, lambda r: NOT (r[1].x = r[-1].x AND r[1].y = r[-1].y))), 0)
            AS INTEGER) AS n_open,
       CAST(coalesce(len(list_filter(geometry, lambda r: len(r) < 4)), 0) AS INTEGER) AS n_short
FROM zone_features"""

CATALOG_GAPS_SQL = f"""
WITH ref AS (SELECT zone_upload FROM code_lists GROUP BY zone_upload
             ORDER BY count(*) DESC, zone_upload LIMIT 1),
pc AS (SELECT DISTINCT upload_id, {pad_postal_sql('ID')} AS postal_code
       FROM zone_features WHERE ID IS NOT NULL)
SELECT upload_id, postal_code FROM pc
WHERE upload_id <> (SELECT zone_upload FROM ref)
  AND postal_code NOT IN (SELECT postal_code FROM pc WHERE upload_id = (SELECT zone_upload FROM ref))"""

POSTAL_CODE_NORMALIZATION_SQL = f"""
SELECT DISTINCT raw, {pad_postal_sql('raw')} AS code FROM (
  SELECT CP AS raw FROM code_requests UNION ALL SELECT ID FROM zone_features)
WHERE raw IS NOT NULL"""

INLINE_CODE_LISTS_SQL = f"""
SELECT DISTINCT list_id, CASE WHEN mode = 'postal' THEN {pad_postal_sql('raw')} ELSE raw END AS code
FROM (SELECT list_id, mode, unnest(string_split(zones, ',')) AS raw
      FROM code_lists WHERE source = 'inline')
WHERE raw <> '' AND raw NOT IN {MISSING_SQL}"""

REQUESTED_CODES_SQL = _with() + "SELECT list_id, code FROM requested"

CODE_QUALITY_PROFILE_SQL = _with(f"""counts AS (
  SELECT list_id, count(*) AS n_values,
    count(*) FILTER (WHERE raw IS NULL OR raw = '' OR raw IN {MISSING_SQL}) AS n_missing,
    count(*) FILTER (WHERE NOT (raw IS NULL OR raw = '' OR raw IN {MISSING_SQL})
                     AND regexp_full_match(raw, '[0-9]{{5}}')) AS n_digits5,
    count(*) FILTER (WHERE NOT (raw IS NULL OR raw = '' OR raw IN {MISSING_SQL})
                     AND regexp_full_match(raw, '[0-9]{{1,4}}')) AS n_digits_short
  FROM raw GROUP BY list_id)""") + """
SELECT u.list_id, coalesce(n_values, 0) AS n_values, coalesce(n_missing, 0) AS n_missing,
       coalesce(n_digits5, 0) AS n_digits5, coalesce(n_digits_short, 0) AS n_digits_short,
       coalesce(n_values - n_missing - n_digits5 - n_digits_short, 0) AS n_other
FROM usable u LEFT JOIN counts c ON c.list_id = u.list_id"""

DUPLICATE_REQUEST_ROWS_SQL = """
SELECT list_id, line_no, count(*) AS copies FROM code_requests
GROUP BY list_id, line_no HAVING count(*) > 1"""

CODE_COLUMN_ERRORS_SQL = """
SELECT list_id, code_column, ['Ville', 'CP', 'DEP', 'Region'] AS available FROM code_lists
WHERE source = 'csv' AND code_column IS NOT NULL
  AND code_column NOT IN ('Ville', 'CP', 'DEP', 'Region')"""

MATCHED_CODES_SQL = _with() + "SELECT list_id, code FROM matched"

UNMATCHED_CODES_SQL = _with() + """
SELECT list_id, code FROM requested EXCEPT SELECT list_id, code FROM matched"""

MATCH_SUMMARY_SQL = _with() + """
SELECT u.list_id,
  (SELECT count(*) FROM requested r WHERE r.list_id = u.list_id) AS n_requested,
  (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) AS n_matched,
  (SELECT count(*) FROM requested r WHERE r.list_id = u.list_id)
    - (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) AS n_unmatched
FROM usable u"""

FLAG_PRESENCE_SQL = _with(FLAGGED_CTE) + "SELECT list_id, feature_id, present FROM flagged"

STYLE_FEATURES_SQL = _with(FLAGGED_CTE) + """
SELECT list_id, feature_id, present,
       CASE WHEN present THEN '#2ca25f' ELSE '#e0e0e0' END AS fill,
       '#ffffff' AS stroke, 0.3::DOUBLE AS stroke_width
FROM flagged"""

PRESENT_ZONES_SQL = _with(FLAGGED_CTE) + "SELECT DISTINCT list_id, key AS code FROM flagged WHERE present"

PRESENCE_SUMMARY_SQL = _with(FLAGGED_CTE) + """
SELECT u.list_id,
  (SELECT count(*) FROM flagged f WHERE f.list_id = u.list_id AND f.present) AS n_present_features,
  (SELECT count(DISTINCT key) FROM flagged f WHERE f.list_id = u.list_id AND f.present) AS n_present_zones,
  (SELECT count(*) FROM requested r WHERE r.list_id = u.list_id) AS n_selected
FROM usable u"""

COVERAGE_SQL = _with("""cov AS (
  SELECT u.list_id,
    (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) AS n_selected,
    (SELECT count(*) FROM catalog c WHERE c.upload_id = u.zone_upload AND c.mode = u.mode) AS n_zones
  FROM usable u)""") + """
SELECT list_id, n_selected, n_zones,
       CASE WHEN n_selected > 0 THEN n_selected / n_zones * 100 END AS coverage_pct,
       CASE WHEN n_selected > 0 THEN printf('%.1f', n_selected / n_zones * 100) || '%' END
         AS coverage_label
FROM cov"""

COVERAGE_BY_DEPARTMENT_SQL = _with(f"""dz AS (
  SELECT DISTINCT upload_id, DEP AS department, {pad_postal_sql('ID')} AS code
  FROM zone_features WHERE ID IS NOT NULL AND DEP IS NOT NULL)""") + """
SELECT u.list_id, d.department, count(*) AS n_zones,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM requested r
                                      WHERE r.list_id = u.list_id AND r.code = d.code)) AS n_selected,
       n_selected / n_zones * 100 AS coverage_pct
FROM usable u JOIN dz d ON d.upload_id = u.zone_upload
WHERE u.mode = 'postal'
GROUP BY u.list_id, d.department"""

TOP_UNMATCHED_CODES_SQL = _with("""um AS (SELECT list_id, mode, code FROM requested
                                  EXCEPT SELECT list_id, mode, code FROM matched)""") + """
SELECT mode, CAST(rk AS INTEGER) AS rank, code, n_lists FROM (
  SELECT mode, code, count(*) AS n_lists,
         row_number() OVER (PARTITION BY mode ORDER BY count(*) DESC, code) AS rk
  FROM um GROUP BY mode, code)
WHERE rk <= 20"""

TOP_REQUESTED_ZONES_SQL = _with() + """
SELECT zone_upload, mode, CAST(rk AS INTEGER) AS rank, code, n_lists FROM (
  SELECT zone_upload, mode, code, count(*) AS n_lists,
         row_number() OVER (PARTITION BY zone_upload, mode ORDER BY count(*) DESC, code) AS rk
  FROM matched GROUP BY zone_upload, mode, code)
WHERE rk <= 10"""

LOAD_SUMMARY_SQL = _with() + """
SELECT l.list_id,
  (SELECT count(*) FROM zone_features f WHERE f.upload_id = l.zone_upload) AS n_features,
  (SELECT count(*) FROM catalog c WHERE c.upload_id = l.zone_upload AND c.mode = l.mode) AS n_zones,
  CASE WHEN l.source = 'inline' THEN coalesce(len(string_split(l.zones, ',')), 0)
       ELSE (SELECT count(*) FROM code_requests r WHERE r.list_id = l.list_id) END AS n_request_rows
FROM code_lists l"""

RESOLVE_SELECTION_SQL = _with(RESOLVED_CTE) + "SELECT list_id, code, source FROM resolved"

INVERT_SELECTION_SQL = _with(RESOLVED_CTE) + """
SELECT u.list_id, c.code FROM usable u JOIN catalog c ON c.upload_id = u.zone_upload AND c.mode = u.mode
EXCEPT SELECT list_id, code FROM resolved"""

PRESENCE_MAPS_FROM_CODE_LISTS_SQL = _with(RESOLVED_CTE, f"""kfc AS (
  SELECT upload_id, mode, code, count(*) AS n FROM (
    SELECT upload_id, 'postal' AS mode, {pad_postal_sql('ID')} AS code FROM zone_features WHERE ID IS NOT NULL
    UNION ALL SELECT upload_id, 'dept', DEP FROM zone_features WHERE DEP IS NOT NULL) GROUP BY ALL),
per_list AS (
  SELECT u.list_id, u.zone_upload, u.mode,
    (SELECT count(*) FROM zone_features f WHERE f.upload_id = u.zone_upload) AS n_features,
    (SELECT count(*) FROM catalog c WHERE c.upload_id = u.zone_upload AND c.mode = u.mode) AS n_zones,
    (SELECT count(*) FROM requested r WHERE r.list_id = u.list_id) AS n_requested,
    (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) AS n_matched,
    (SELECT count(*) FROM resolved s WHERE s.list_id = u.list_id) AS n_selected,
    (SELECT coalesce(sum(k.n), 0) FROM resolved s JOIN kfc k
       ON k.upload_id = u.zone_upload AND k.mode = u.mode AND k.code = s.code
     WHERE s.list_id = u.list_id) AS n_present_features
  FROM usable u)""") + """
SELECT list_id, CASE WHEN n_matched > 0 THEN 'csv' ELSE 'default' END AS source,
       n_features, n_zones, n_requested, n_matched, n_requested - n_matched AS n_unmatched, n_selected,
       CASE WHEN n_selected > 0 THEN n_selected / n_zones * 100 END AS coverage_pct,
       CASE WHEN n_selected > 0 THEN printf('%.1f', n_selected / n_zones * 100) || '%' END AS coverage_label,
       CAST(n_present_features AS BIGINT) AS n_present_features
FROM per_list"""

PRESENCE_MAPS_CLI_SQL = _with() + """
SELECT u.list_id,
  (SELECT count(*) FROM requested r WHERE r.list_id = u.list_id) AS n_requested,
  (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) AS n_found,
  coalesce((SELECT list_sort(list(r.code)) FROM requested r WHERE r.list_id = u.list_id
            AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.list_id = r.list_id AND m.code = r.code)),
           []) AS not_found,
  (SELECT count(*) FROM matched m WHERE m.list_id = u.list_id) > 0 AS map_written
FROM usable u"""

CODE_REPAIR_SUGGESTIONS_SQL = _with("""unmatched AS (
  SELECT list_id, zone_upload, mode, code FROM requested EXCEPT SELECT list_id, zone_upload, mode, code FROM matched)""") + r"""
SELECT u.list_id, u.code, c.code AS suggestion
FROM unmatched u JOIN catalog c ON c.upload_id = u.zone_upload AND c.mode = u.mode
  AND ltrim(upper(regexp_replace(trim(u.code, ' '), '\.0$', '')), '0') = ltrim(upper(regexp_replace(trim(c.code, ' '), '\.0$', '')), '0')
WHERE ltrim(upper(regexp_replace(trim(u.code, ' '), '\.0$', '')), '0') <> ''"""
