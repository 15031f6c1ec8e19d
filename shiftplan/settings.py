"""Default parameters shared by the roster jobs.

Periods are fixed fourteen-day blocks counted from a Monday anchor; timestamps
are local wall-clock values (``timestamp_ntz``) and intervals are half-open.
"""

import datetime as dt

# Monday that starts period 0.
ANCHOR = dt.date(2024, 1, 1)
PERIOD_DAYS = 14
# Moment that "current" refers to in the roster views.
AS_OF = "2024-01-17 12:00:00"
SCOPES = ("period", "remaining", "now")
# Default period for period-scoped jobs.
PERIOD = 1
# Offset added to shift ids when a period is drafted forward.
ID_OFFSET = 20_000_000_000
# Default moment for the point-in-time rebuilds.
HISTORY_AT = "2024-03-01 00:00:00"
# Largest number of rows hinted for broadcast after counting a table.
BROADCAST_ROWS = 200_000
# Width, in days, of the time buckets that split one person's timeline
# across tasks in sequence operators.
SEQUENCE_BUCKET_DAYS = 7
