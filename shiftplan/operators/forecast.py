"""Staffing demand forecast per ward and day for a coming two-week period.

Daily demand is the staff required by the shifts that start on a day (0 on
a day without shifts). The forecast for a day is the weighted median demand of the
same ward on the same weekday over all periods before the target. A period's weight
halves every few periods, so recent ones decide, and a median shrugs off one-off surges
and quiet days that a mean would follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from .. import settings
from ..functions.timecols import period_bounds
from ..session import new_run_dir
from ..sources.tables import read_table_at, write_table

#: Periods after which a day counts half, and the weight of a day in the last period.
HALF_LIFE_PERIODS = 6
FULL_WEIGHT = 1_000_000


def demand_forecast(kept_shifts: DataFrame, target: int = 25, anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """``ward_code, work_date, predicted`` for every ward with kept shifts and each day of ``target``.

    Shifts are counted once into a ward-by-day table, from which the list of wards and the history
    both come. Only days before the target decide.
    """
    first, end = (moment.date() for moment in period_bounds(target, anchor))
    daily = (kept_shifts.groupBy("ward_code", F.to_date("start_ts").alias("work_date"))
             .agg(F.sum("required_staff").cast("double").alias("demand")))
    spark = kept_shifts.sparkSession
    path = new_run_dir(spark, "daily-demand")
    write_table(daily, path)
    daily = read_table_at(spark, path)
    wards = daily.select("ward_code").distinct()
    start = daily.agg(F.least(F.min("work_date"), F.lit(first))).first()[0]

    def days(since: dt.date, until: dt.date) -> Column:
        return F.explode(F.sequence(F.lit(since), F.lit(until - dt.timedelta(days=1))))

    future = wards.select("ward_code", days(first, end).alias("work_date"))
    if start is None or start >= first:
        return future.select("ward_code", "work_date", F.lit(0.0).alias("predicted"))
    past = wards.select("ward_code",
                        days(start, first).alias("work_date")).join(daily, ["ward_code", "work_date"], "left")
    age = F.floor(F.datediff(F.lit(first), "work_date") / settings.PERIOD_DAYS)
    weight = F.ceil(FULL_WEIGHT * F.pow(F.lit(0.5), age / HALF_LIFE_PERIODS))
    fitted = past.groupBy("ward_code", F.dayofweek("work_date").alias("weekday")).agg(
        F.percentile(F.coalesce("demand", F.lit(0.0)), F.lit(0.5), weight).alias("predicted"))
    return future.withColumn("weekday",
                             F.dayofweek("work_date")).join(fitted, ["ward_code", "weekday"], "left").select(
        "ward_code", "work_date", F.coalesce("predicted", F.lit(0.0)).alias("predicted"))


# Reference SQL for the quality check (DuckDB, wrapped by validate.with_kept): actual demand of
# the target period and the baseline forecast, the mean of the same ward and weekday over the
# four previous periods.
DEMAND_ACTUAL_AND_BASELINE_SQL_BODY = """
daily AS (SELECT ward_code, CAST(start_ts AS DATE) AS d, sum(required_staff) AS req FROM kept_shifts GROUP BY 1, 2),
wards_k AS (SELECT DISTINCT ward_code FROM kept_shifts),
days AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2024-01-01' + INTERVAL (14 * 21) DAY,
                                                DATE '2024-01-01' + INTERVAL (14 * 26) DAY, INTERVAL 1 DAY) t(x)),
grid AS (SELECT w.ward_code, days.d, coalesce(daily.req, 0) AS req,
                CAST(floor(date_diff('day', DATE '2024-01-01', days.d) / 14) AS INT) AS p, isodow(days.d) AS wd
         FROM wards_k w CROSS JOIN days LEFT JOIN daily ON daily.ward_code = w.ward_code AND daily.d = days.d)
SELECT t.ward_code, t.d AS work_date, CAST(t.req AS DOUBLE) AS actual,
       (SELECT avg(h.req) FROM grid h WHERE h.ward_code = t.ward_code AND h.wd = t.wd AND h.p BETWEEN 21 AND 24)
         AS baseline
FROM grid t WHERE t.p = 25"""
