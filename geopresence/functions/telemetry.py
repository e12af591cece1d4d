"""Column expressions for raw vehicle telemetry records.

A broker record's ``value`` is a JSON message.  It is parsed once into Spark's
variant type, which keeps each field's JSON type, so validity can be decided
exactly (an integer ``message_id``, a ``ts`` given as ISO-8601 text with a
zone or as integer epoch milliseconds) without a Python parser.  Typed fields
are then read with a declared schema (``MESSAGE_FIELDS``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The message schema: output column -> (JSON path, Spark type).
MESSAGE_FIELDS = {
    "kind": ("$.kind", "string"),
    "odometer_km": ("$.data.odometer_km", "double"),
    "soc": ("$.data.soc", "double"),
    "speed_kmh": ("$.data.speed_kmh", "double"),
    "lat": ("$.data.lat", "double"),
    "lon": ("$.data.lon", "double"),
    "battery_temp_c": ("$.data.battery_temp_c", "double"),
    "charging_state": ("$.data.charging_state", "string"),
}
READINGS = [k for k in MESSAGE_FIELDS if k != "kind"]

# ISO-8601 date-time, seconds optional, with an explicit zone: "Z" or a +hh:mm / -hh:mm offset.
ISO_TS_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Epoch milliseconds from year 1 to year 9999; others name no date.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

REASON_NULL = "null_value"
REASON_UNPARSEABLE = "unparseable"
REASON_MISSING = "missing_field"

END_MARK = "end of value"
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

RAW_KEYS = ["kafka_partition", "kafka_offset"]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _vtype(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def _parse_json(raw: DataFrame) -> DataFrame:
    """Add the parsed ``value`` as ``_v``, null if it isn't one whole JSON value; of a key given twice, the last value counts.

    The parser stops after the first value it reads, whatever follows.  So ``value`` is parsed as the first element
    of an array, and counts only if the mark behind it is the second."""
    conf = raw.sparkSession.conf
    before = conf.get(DUPLICATE_KEYS, "false")
    conf.set(DUPLICATE_KEYS, "true")
    try:
        parsed = raw.withColumn("_array", F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(f',"{END_MARK}"]'))))
    finally:
        conf.set(DUPLICATE_KEYS, before)
    whole = F.expr("try_variant_get(_array, '$[1]', 'string')") == END_MARK
    return parsed.withColumn("_v", F.when(whole, F.expr("variant_get(_array, '$[0]', 'variant')"))).drop("_array")


def _checked(raw: DataFrame) -> DataFrame:
    """Raw records with the variant parse ``_v`` and the checks ``_is_object``,
    ``_ok`` and the event time ``_ts``."""
    # Each step is its own projection, so the parse and the validity test
    # are computed once per record and reused by every output column.
    parsed = _parse_json(raw)
    begins = F.ltrim(F.col("value"), F.lit(" \t\n\r")).startswith("{")
    parsed = parsed.withColumns({
        "_is_object": F.coalesce(F.col("_v").isNotNull() & begins, F.lit(False)),
        "_vin_t": _vtype("$.vin"),
        "_vin": F.expr("variant_get(_v, '$.vin', 'string')"),
        "_mid_t": _vtype("$.message_id"),
        "_ts_t": _vtype("$.ts"),
    })
    ts_from_text = F.when((F.col("_ts_t") == "STRING")
                          & F.expr("variant_get(_v, '$.ts', 'string')").rlike(ISO_TS_WITH_ZONE),
                          # Spark reads a time with a zone only if it has seconds.
                          F.regexp_replace(F.expr("variant_get(_v, '$.ts', 'string')"),
                                           "(T[0-9]{2}:[0-9]{2})(Z|[+-])", "$1:00$2").try_cast("timestamp"))
    millis = F.expr("try_variant_get(_v, '$.ts', 'bigint')")
    ts_from_millis = F.when((F.col("_ts_t") == "BIGINT") & millis.between(FIRST_MILLIS, LAST_MILLIS),
                            F.timestamp_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis)))
    parsed = parsed.withColumn("_ts", F.coalesce(ts_from_text, ts_from_millis))
    parsed = parsed.withColumn("_ok", F.coalesce(
        F.col("_is_object") & (F.col("_vin_t") == "STRING") & (F.col("_vin") != "")
        & (F.col("_mid_t") == "BIGINT") & F.col("_ts").isNotNull(), F.lit(False)))
    return parsed


def _reason() -> Column:
    return (F.when(F.col("value").isNull(), F.lit(REASON_NULL))
             .when(~F.col("_is_object"), F.lit(REASON_UNPARSEABLE))
             .when(~F.col("_ok"), F.lit(REASON_MISSING)))


def _message_struct() -> Column:
    typed = [F.expr(f"try_variant_get(_v, '{path}', '{typ}')").alias(name)
             for name, (path, typ) in MESSAGE_FIELDS.items()]
    return F.struct(F.col("_vin").alias("vin"),
                    F.expr("variant_get(_v, '$.message_id', 'bigint')").alias("message_id"),
                    F.col("_ts").alias("ts"), utc_day(F.col("_ts")).alias("day"), *typed)


def parse_records(raw: DataFrame) -> DataFrame:
    """Raw records with the parsed message and a rejection ``reason``.

    Adds ``vin, message_id, ts, day`` and the declared fields (null for an
    invalid record); ``reason`` is null for a valid record, else
    ``null_value``, ``unparseable`` (not a JSON object, truncated text
    included) or ``missing_field`` (vin, message_id or ts absent, null or of
    the wrong type).
    """
    m = _message_struct()
    return _checked(raw).select(*raw.columns, _reason().alias("reason"),
                                F.when(F.col("_ok"), m).alias("_m")).select(
        *raw.columns, "reason", *[f"_m.{c}" for c in ["vin", "message_id", "ts", "day", *MESSAGE_FIELDS]])


def valid_messages(raw: DataFrame) -> DataFrame:
    """Only the valid records, with their parsed fields.

    The records are split by a generator rather than a filter: a filter on
    validity would be pushed below the parse and evaluate it twice, while a
    generator keeps one parse per record."""
    return _checked(raw).select(*raw.columns, F.inline(F.when(F.col("_ok"), F.array(_message_struct()))))


def invalid_records(raw: DataFrame) -> DataFrame:
    """Only the invalid records, with their ``reason`` (split like ``valid_messages``)."""
    return _checked(raw).select(*raw.columns, F.inline(F.when(~F.col("_ok"), F.array(
        F.struct(_reason().alias("reason"))))))
