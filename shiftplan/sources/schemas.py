"""Fixed schemas of the raw roster tables."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


WARDS = _schema(
    ("ward_code", StringType()), ("ward_name", StringType()), ("site", StringType()),
    ("beds", IntegerType()), ("opened_on", DateType()),
)
TIMEFRAMES = _schema(
    ("timeframe_id", LongType()), ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("label", StringType()),
)
WORKERS = _schema(
    ("worker_id", LongType()), ("name", StringType()), ("role", StringType()),
    ("home_ward", StringType()), ("fte", DoubleType()), ("hired_on", DateType()),
    ("updated_at", TimestampNTZType()),
)
SHIFTS = _schema(
    ("shift_id", LongType()), ("ward_code", StringType()), ("role", StringType()),
    ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("required_staff", IntegerType()), ("created_at", TimestampNTZType()), ("note", StringType()),
)
ASSIGNMENTS = _schema(
    ("shift_id", LongType()), ("worker_id", LongType()), ("assigned_at", TimestampNTZType()),
)
AVAILABILITY = _schema(
    ("worker_id", LongType()), ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("submitted_at", TimestampNTZType()),
)
SHIFT_CHANGES = _schema(
    ("seq", LongType()), ("op", StringType()), ("shift_id", LongType()),
    ("ward_code", StringType()), ("role", StringType()), ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()), ("required_staff", IntegerType()),
    ("changed_at", TimestampNTZType()),
)
ASSIGNMENT_CHANGES = _schema(
    ("seq", LongType()), ("op", StringType()), ("shift_id", LongType()),
    ("worker_id", LongType()), ("changed_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)
RELEASE_REASONS = _schema(
    ("seq", LongType()), ("reason", StringType()), ("recorded_at", TimestampNTZType()),
)

RAW_TABLES = {
    "wards": WARDS,
    "timeframes": TIMEFRAMES,
    "workers": WORKERS,
    "shifts": SHIFTS,
    "assignments": ASSIGNMENTS,
    "availability": AVAILABILITY,
    "shift_changes": SHIFT_CHANGES,
    "assignment_changes": ASSIGNMENT_CHANGES,
    "release_reasons": RELEASE_REASONS,
}

# Stored period tables (the period store adds the period_id partition column).
STORED_SHIFTS = _schema(
    ("shift_id", LongType()), ("ward_code", StringType()), ("role", StringType()),
    ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("required_staff", IntegerType()),
)
STORED_ASSIGNMENTS = _schema(
    ("shift_id", LongType()), ("worker_id", LongType()), ("assigned_at", TimestampNTZType()),
)

__all__ = ["RAW_TABLES", "STORED_SHIFTS", "STORED_ASSIGNMENTS", "BooleanType"]
