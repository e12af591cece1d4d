"""Expected-result SQL (DuckDB dialect) stating what the telemetry jobs return.
Tests run it over the same Parquet tables and compare with the Spark jobs."""

from __future__ import annotations

ISO_TS_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"

PARSED_CTE = f"""checked_json AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM telemetry_raw),
typed AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_object FROM checked_json),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(jv, '$.vin') END AS vin_t,
    CASE WHEN is_object THEN json_extract_string(jv, '$.vin') END AS vin_s,
    CASE WHEN is_object THEN json_type(jv, '$.message_id') END AS mid_t,
    CASE WHEN is_object THEN json_type(jv, '$.ts') END AS ts_t,
    CASE WHEN is_object THEN json_extract_string(jv, '$.ts') END AS ts_s
  FROM typed),
parsed AS (
  SELECT *,
    CASE WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s, '{ISO_TS_SQL}') THEN TRY_CAST(ts_s AS TIMESTAMPTZ)
         WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(ts_s AS BIGINT))::TIMESTAMPTZ END AS ts_v
  FROM fields),
checked AS (
  SELECT *,
    coalesce(is_object AND vin_t = 'VARCHAR' AND vin_s <> '' AND mid_t IN ('BIGINT', 'UBIGINT')
             AND ts_v IS NOT NULL, false) AS ok
  FROM parsed),
records AS (
  SELECT kafka_partition, kafka_offset, vin_key, value, kafka_ts,
    CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_object THEN 'unparseable'
         WHEN NOT ok THEN 'missing_field' END AS reason,
    CASE WHEN ok THEN vin_s END AS vin,
    CASE WHEN ok THEN CAST(json_extract_string(jv, '$.message_id') AS BIGINT) END AS message_id,
    CASE WHEN ok THEN ts_v END AS ts,
    CASE WHEN ok THEN json_extract_string(jv, '$.kind') END AS kind,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.odometer_km') AS DOUBLE) END AS odometer_km,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.soc') AS DOUBLE) END AS soc,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.speed_kmh') AS DOUBLE) END AS speed_kmh,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.lat') AS DOUBLE) END AS lat,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.lon') AS DOUBLE) END AS lon,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.data.battery_temp_c') AS DOUBLE) END
      AS battery_temp_c,
    CASE WHEN ok THEN json_extract_string(jv, '$.data.charging_state') END AS charging_state,
    CAST(CASE WHEN ok THEN ts_v END AS DATE) AS day
  FROM checked),
valid AS (SELECT * FROM records WHERE reason IS NULL),
messages AS (
  SELECT * EXCLUDE (rn), kafka_ts AS arrival FROM (
    SELECT *, row_number() OVER (PARTITION BY vin, message_id
                                 ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM valid)
  WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([PARSED_CTE, *ctes]) + "\n"


INGEST_TELEMETRY_SQL = _with() + """
SELECT kafka_partition, kafka_offset, vin, message_id, ts, kind, odometer_km, soc, speed_kmh,
       lat, lon, battery_temp_c, charging_state, value AS payload
FROM valid"""

TELEMETRY_REJECTS_SQL = _with() + """
SELECT kafka_partition, kafka_offset, vin_key, reason, value AS raw FROM records WHERE reason IS NOT NULL"""

UNREGISTERED_VEHICLE_MESSAGES_SQL = _with() + """
SELECT vin, count(*) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM messages WHERE vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
GROUP BY vin"""

VEHICLE_LATEST_STATE_SQL = _with() + """
SELECT vin, ts, message_id, odometer_km, soc, lat, lon, charging_state FROM (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY ts DESC, message_id DESC) AS rn FROM messages)
WHERE rn = 1"""

VEHICLE_DAILY_STATS_SQL = _with() + """
SELECT day, vin, count(*) AS n_messages, max(odometer_km) - min(odometer_km) AS distance_km,
       min(soc) AS min_soc, max(soc) AS max_soc
FROM messages GROUP BY day, vin"""

FLEET_DAILY_SUMMARY_SQL = _with() + """
SELECT v.fleet_id, m.day, count(DISTINCT m.vin) AS n_vehicles, count(*) AS n_messages
FROM messages m JOIN vehicles v ON v.vin = m.vin
WHERE v.fleet_id IS NOT NULL
GROUP BY v.fleet_id, m.day"""

VEHICLE_HISTORY_LOOKUP_SQL = _with("""busiest AS (
  SELECT vin FROM valid GROUP BY vin ORDER BY count(*) DESC, vin LIMIT 1)""") + """
SELECT message_id, ts, kind, value AS payload FROM messages
WHERE vin = (SELECT vin FROM busiest) AND day BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'"""

TELEMETRY_DAILY_AUDIT_SQL = _with() + """
SELECT CAST(kafka_ts AS DATE) AS arrival_day, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(DISTINCT (vin, message_id)) FILTER (WHERE reason IS NULL) AS n_distinct,
       n_valid - n_distinct AS n_copies
FROM records GROUP BY 1"""

LATE_ARRIVALS_REPORT_SQL = _with() + """
SELECT day, count(*) AS n_messages,
       count(*) FILTER (WHERE CAST(arrival AS DATE) > day) AS n_late,
       count(DISTINCT vin) FILTER (WHERE CAST(arrival AS DATE) > day) AS n_vehicles_late,
       max((epoch_us(arrival) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM messages GROUP BY day"""

TOP_VEHICLES_PER_DAY_SQL = _with() + """
SELECT day, CAST(rk AS INTEGER) AS rank, vin, n_messages FROM (
  SELECT day, vin, count(*) AS n_messages,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, vin) AS rk
  FROM messages GROUP BY day, vin)
WHERE rk <= 10"""

EXACT_ACTIVE_VEHICLES_SQL = _with() + """
SELECT day, count(DISTINCT vin) AS n_vehicles FROM valid GROUP BY day"""

DELAYS_SQL = _with() + """
SELECT day, (epoch_us(arrival) - epoch_us(ts)) / 1000000.0 AS delay FROM messages"""

TELEMETRY_ARCHIVE_BACKFILL_SQL = _with() + """
SELECT day, vin, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM messages GROUP BY day, vin"""

TELEMETRY_DAILY_COMPACTION_SQL = _with() + """
SELECT day, vin, count(*) AS n_rows FROM messages WHERE day = DATE '2024-03-15' GROUP BY day, vin"""

TELEMETRY_STREAM_BUFFER_SQL = _with() + """
SELECT vin, message_id, ts, day AS event_date, value AS payload, kafka_ts FROM messages"""

STREAMING_VEHICLE_LATEST_STATE_SQL = _with() + """
SELECT vin, ts, message_id, soc, charging_state FROM (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY ts DESC, message_id DESC) AS rn FROM messages)
WHERE rn = 1"""

STREAMING_HOURLY_MESSAGE_COUNTS_SQL = _with() + """
SELECT date_trunc('hour', ts) AS hour, kind, count(*) AS n_messages FROM messages GROUP BY ALL"""

TELEMETRY_LOST_MESSAGES_SQL = _with("""ordered AS (
  SELECT vin, message_id, ts, lead(message_id) OVER w AS next_id, lead(ts) OVER w AS next_ts
  FROM messages WINDOW w AS (PARTITION BY vin ORDER BY message_id))""") + """
SELECT vin, message_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - message_id - 1 AS n_missing,
       ts AS before_ts, next_ts AS after_ts
FROM ordered WHERE next_id > message_id + 1"""
