"""Expected-result SQL (DuckDB dialect) for the session search and bulk-action
jobs.  Tests compare it with the Spark jobs."""

from __future__ import annotations

from .matching_sql import CATALOG_CTE, RAW_CTE, REQUESTED_CTE, USABLE_CTE

_SEARCHES = """searches AS (SELECT * FROM selection_actions WHERE action = 'search'),
hits AS (
  SELECT s.action_id, s.session_id, c.code
  FROM searches s JOIN catalog c ON c.upload_id = s.zone_upload AND c.mode = s.mode
  WHERE s.value IS NULL OR s.value = '' OR contains(lower(c.code), lower(s.value)))"""

SEARCH_ZONES_SQL = f"WITH {CATALOG_CTE},\n{_SEARCHES}\n" + """
SELECT s.action_id, s.session_id, count(h.code) AS n_hits
FROM searches s LEFT JOIN hits h ON h.action_id = s.action_id
GROUP BY s.action_id, s.session_id"""

DEFAULT_SELECTION_SQL = f"WITH {CATALOG_CTE},\n{_SEARCHES}\n" + """
SELECT action_id, CAST(rk AS INTEGER) AS rank, code FROM (
  SELECT action_id, code, row_number() OVER (PARTITION BY action_id ORDER BY code) AS rk FROM hits)
WHERE rk <= 5"""

SELECT_ALL_OR_NONE_SQL = f"WITH {CATALOG_CTE}\n" + """
SELECT a.action_id,
       CASE WHEN a.action = 'select_all'
            THEN (SELECT count(*) FROM catalog c WHERE c.upload_id = a.zone_upload AND c.mode = a.mode)
            ELSE 0 END AS n_selected
FROM selection_actions a WHERE a.action IN ('select_all', 'clear')"""

RESOLVE_SESSION_SELECTION_SQL = f"WITH {CATALOG_CTE}, {USABLE_CTE}, {RAW_CTE}, {REQUESTED_CTE}" + """,
sessions AS (
  SELECT session_id, arg_max(zone_upload, (ts, action_id)) AS zone_upload, arg_max(mode, (ts, action_id)) AS mode
  FROM selection_actions GROUP BY session_id),
latest AS (
  SELECT session_id, action, value, row_number() OVER (PARTITION BY session_id, action ORDER BY ts DESC, action_id DESC) AS rk
  FROM selection_actions WHERE action IN ('search', 'apply_csv')),
candidates AS (
  SELECT s.session_id, c.code
  FROM sessions s JOIN catalog c ON c.upload_id = s.zone_upload AND c.mode = s.mode
  LEFT JOIN latest l ON l.session_id = s.session_id AND l.action = 'search' AND l.rk = 1
  WHERE coalesce(l.value, '') = '' OR contains(lower(c.code), lower(l.value))),
touched AS (
  SELECT session_id, value AS code, arg_max(action, (ts, action_id)) AS how
  FROM selection_actions WHERE action IN ('pick', 'unpick') AND value IS NOT NULL GROUP BY ALL),
manual AS (
  SELECT c.session_id, c.code FROM candidates c JOIN touched t ON t.session_id = c.session_id AND t.code = c.code WHERE t.how = 'pick'),
imported AS (
  SELECT DISTINCT s.session_id, r.code
  FROM sessions s JOIN latest l ON l.session_id = s.session_id AND l.action = 'apply_csv' AND l.rk = 1
  JOIN requested r ON r.list_id = l.value
  JOIN catalog c ON c.upload_id = s.zone_upload AND c.mode = s.mode AND c.code = r.code)
SELECT session_id, code, 'manual' AS source FROM manual
UNION ALL
SELECT session_id, code, 'csv' FROM imported WHERE session_id NOT IN (SELECT session_id FROM manual)
UNION ALL
SELECT session_id, code, 'default' FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY code) AS rk FROM candidates)
WHERE rk <= 5 AND session_id NOT IN (SELECT session_id FROM manual UNION SELECT session_id FROM imported)"""
