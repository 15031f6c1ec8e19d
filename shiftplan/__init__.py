"""Staff-roster analytics on Spark.

Workers, shifts and bookings are kept as DataFrames in fixed two-week periods.
The library validates raw roster tables, merges edit logs in bulk, answers the
three roster views (planned shifts, open shifts, available people) and a set of
staffing reports, and keeps a period-partitioned Parquet store up to date.
"""

__all__ = ["settings"]
