"""Risk that an open shift is still short of staff when it starts, learned from past shifts.

Each past shift is looked at several times before its start (12 hours to a
week ahead). At each look it has the bookings that stood then, and it has the
answer: whether the bookings at its start fall short of ``required_staff``. A logistic regression (Spark ML, trained
across the cluster) learns the answer from the lead time, the fill level at
the look, the shift's size, length, clock hour and weekday, and how often
shifts of its ward and role ended short. Open shifts are then scored with
their present fill level and lead time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.timecols import MICROS_PER_HOUR, micros_between, ntz
from ..session import broadcast_if_small

# Looks before a past shift's start, in hours.
LOOKS_HOURS = (12, 24, 72, 168)
# Pseudo-count pulling each ward's and role's short rate toward the overall rate.
PRIOR_WEIGHT = 20.0
FEATURES = ["lead_log", "fill_ratio", "open_slots", "required_staff", "length_hours", "hour_sin", "hour_cos",
            "weekend", "ward_rate", "role_rate"]


def _hours(start, end) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def _shape(df: DataFrame, lead_hours: Column, booked: Column) -> DataFrame:
    hour = F.hour("start_ts") + F.minute("start_ts") / 60.0
    return df.select(
        "*",
        F.log1p(F.greatest(lead_hours, F.lit(0.0))).alias("lead_log"),
        (booked / F.col("required_staff")).cast("double").alias("fill_ratio"),
        F.greatest(F.col("required_staff") - booked, F.lit(0)).cast("double").alias("open_slots_at"),
        _hours("start_ts", "end_ts").alias("length_hours"),
        F.sin(hour * F.lit(3.141592653589793 / 12)).alias("hour_sin"),
        F.cos(hour * F.lit(3.141592653589793 / 12)).alias("hour_cos"),
        F.dayofweek("start_ts").isin(1, 7).cast("double").alias("weekend"),
    )


def short_rates(outcomes: DataFrame, key: str) -> DataFrame:
    """Smoothed share of past shifts per ``key`` that ended short."""
    overall = outcomes.agg(F.avg("label").alias("_p"))
    per = outcomes.groupBy(key).agg(F.sum("label").alias("_s"), F.count("*").alias("_n"))
    return per.crossJoin(F.broadcast(overall)).select(
        key, ((F.col("_s") + F.lit(PRIOR_WEIGHT) * F.col("_p")) / (F.col("_n") + F.lit(PRIOR_WEIGHT)))
        .alias(f"{key.split('_')[0]}_rate"))


def booking_spells(pairs: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """``shift_id, worker_id, since, until``: when each booking stood, as far as known at ``as_of``.

    Only edits that had arrived by then are known, however early they were made. A pair of the table stands from ``assigned_at``. From then on each edit of the pair, in the order of
    ``seq``, decides until the next one. ``until`` is null for bookings that stand at ``as_of``.
    """
    events = pairs.select("shift_id", "worker_id", F.lit(None).cast("bigint").alias("seq"),
                          F.col("assigned_at").alias("since"), F.lit("upsert").alias("op"))
    events = events.unionByName(edits.filter(F.col("received_at") <= ntz(as_of)).select("shift_id", "worker_id", "seq", F.col("changed_at").alias("since"), "op"))
    next_edit = F.lead("since").over(Window.partitionBy("shift_id", "worker_id").orderBy(F.col("seq").asc_nulls_first()))
    known = events.filter(F.col("since") <= ntz(as_of)).withColumn("until", next_edit)
    return known.filter(F.col("op") == "upsert").select("shift_id", "worker_id", "since", "until")


def _standing(moment: Column) -> Column:
    return (F.col("since") <= moment) & (F.col("until").isNull() | (F.col("until") > moment))


def past_outcomes(kept_shifts: DataFrame, spells: DataFrame, before) -> DataFrame:
    """Shifts that started before ``before`` with ``label`` 1 when their bookings at the start fell short."""
    past = kept_shifts.filter(F.col("start_ts") < ntz(before))
    final = (past.select("shift_id", "start_ts").join(spells, "shift_id").filter(_standing(F.col("start_ts")))
             .groupBy("shift_id").agg(F.countDistinct("worker_id").alias("_final")))
    return past.join(final, "shift_id", "left").withColumn(
        "label", (F.coalesce("_final", F.lit(0)) < F.col("required_staff")).cast("double")).drop("_final")


def training_looks(outcomes: DataFrame, spells: DataFrame) -> DataFrame:
    """One row per past shift and look, with the bookings that stood at the look."""
    looks = outcomes.select("*", F.explode(F.array(*[F.lit(h) for h in LOOKS_HOURS])).alias("lead_hours"))
    looks = looks.withColumn("look_at", F.col("start_ts") - F.make_dt_interval(hours=F.col("lead_hours")))
    made = (looks.select("shift_id", "lead_hours", "look_at")
            .join(spells, "shift_id").filter(_standing(F.col("look_at")))
            .groupBy("shift_id", "lead_hours").agg(F.countDistinct("worker_id").alias("_booked")))
    looks = looks.join(made, ["shift_id", "lead_hours"], "left").withColumn("_booked", F.coalesce("_booked", F.lit(0)))
    return _shape(looks, F.col("lead_hours").cast("double"), F.col("_booked"))


def _with_rates(df: DataFrame, ward: DataFrame, role: DataFrame, overall: float) -> DataFrame:
    return (df.join(broadcast_if_small(ward), "ward_code", "left").join(broadcast_if_small(role), "role", "left")
            .fillna({"ward_rate": overall, "role_rate": overall})
            .withColumn("open_slots", F.col("open_slots_at")))


def fit(outcomes: DataFrame, spells: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame, float]:
    """Train on past shifts; returns the model and the ward and role rates it uses."""
    return fit_looks(outcomes, training_looks(outcomes, spells))


def fit_looks(outcomes: DataFrame, looks: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame, float]:
    """Train on ``looks``, the :func:`training_looks` of past shifts, as :func:`fit` does. They are read several times."""
    ward = short_rates(outcomes, "ward_code")
    role = short_rates(outcomes, "role")
    overall = float(outcomes.agg(F.avg("label")).first()[0] or 0.0)
    rows = _with_rates(looks, ward, role, overall)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(rows), ward, role, overall


def score(model: PipelineModel, ward: DataFrame, role: DataFrame, overall: float, shifts: DataFrame,
          booked: Column, as_of: dt.datetime) -> DataFrame:
    """Shifts with ``risk``, the modelled chance of still being short at start, seen from ``as_of``."""
    shaped = _shape(shifts, _hours(ntz(as_of), "start_ts"), booked)
    scored = model.transform(_with_rates(shaped, ward, role, overall))
    return scored.withColumn("risk", vector_to_array("probability")[1])
