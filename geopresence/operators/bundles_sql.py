"""Expected-result SQL (DuckDB dialect) for the bundle jobs over ``bundle_files``."""

from __future__ import annotations

_EXT = "lower(regexp_extract(path, '\\.([^./]*)$', 1))"
_STEM = "regexp_replace(path, '\\.[^./]*$', '')"
_MAC = "regexp_matches(path, '(^|/)__MACOSX/')"

ZIP_BUNDLE_MEMBERS_SQL = f"""
WITH archives AS (SELECT upload_id, archive, count(*) AS n_members FROM bundle_files
                  WHERE archive IS NOT NULL GROUP BY ALL),
layers AS (SELECT DISTINCT upload_id, archive, left(path, length(path) - 4) AS layer FROM bundle_files
           WHERE archive IS NOT NULL AND NOT {_MAC} AND lower(path) LIKE '%.shp')
SELECT a.upload_id, a.archive, l.layer, a.n_members
FROM archives a LEFT JOIN layers l ON l.upload_id = a.upload_id AND l.archive = a.archive"""

LOOSE_FILE_BUNDLES_SQL = f"""
SELECT upload_id, {_STEM} AS stem, list_sort(list_distinct(list({_EXT}))) AS extensions, count(*) AS n_files
FROM bundle_files
WHERE archive IS NULL AND {_EXT} IN ('shp', 'shx', 'dbf', 'prj', 'cpg')
GROUP BY ALL"""

BUNDLE_VALIDATION_AUDIT_SQL = f"""
WITH counted AS (SELECT upload_id, {_STEM} AS stem, {_EXT} AS ext FROM bundle_files
                 WHERE NOT {_MAC} AND {_EXT} IN ('shp', 'shx', 'dbf', 'prj', 'cpg')),
bundles AS (SELECT upload_id, stem,
                   list_sort(list_filter(['dbf', 'shp', 'shx'], lambda e: NOT list_contains(list(ext), e)))
                     AS missing
            FROM counted GROUP BY ALL)
SELECT upload_id, stem, missing, len(missing) = 0 AS valid FROM bundles
UNION ALL
SELECT DISTINCT upload_id, NULL, ['dbf', 'shp', 'shx'], false FROM bundle_files
WHERE upload_id NOT IN (SELECT upload_id FROM counted)"""
