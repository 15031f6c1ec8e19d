"""Period-store jobs agree with their reference SQL and keep other periods intact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shiftplan.operators import validate
from shiftplan.plans import store
from shiftplan.roster import Roster
from shiftplan.session import new_run_dir
from shiftplan.sources import store as period_store

from .compare import assert_same, duck

W = validate.with_kept

CASES = {
    "save_period": (store.save_period, store.SAVE_PERIOD_SQL_BODY),
    "read_period_range": (store.read_period_range, store.READ_PERIOD_RANGE_SQL_BODY),
    "backfill_period_store": (store.backfill_period_store, store.BACKFILL_PERIOD_STORE_SQL_BODY),
    "incremental_period_refresh": (store.incremental_period_refresh, store.INCREMENTAL_PERIOD_REFRESH_SQL_BODY),
    "biweekly_schedule_refresh": (store.biweekly_schedule_refresh, store.BIWEEKLY_SCHEDULE_REFRESH_SQL_BODY),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, mid_dir, name):
    job, body = CASES[name]
    assert_same(job(spark, mid_dir), duck(mid_dir), W(body))


def _files(root):
    out = {}
    for base, _, names in os.walk(root):
        for n in names:
            p = os.path.join(base, n)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, root)] = fh.read()
    return out


def test_save_period_leaves_other_periods_and_is_idempotent(spark, small_dir):
    r = Roster(spark, small_dir)
    path = new_run_dir(spark, "store-test")
    period_store.write_store(r.kept_shifts(), r.kept_pairs(), path, r.anchor)
    others = {k: v for k, v in _files(path).items() if "period_id=1/" not in k and not k.startswith(".")}
    first = sorted(store.save_period(spark, small_dir, 1, store=path).collect())
    after = {k: v for k, v in _files(path).items() if "period_id=1/" not in k and not k.startswith(".")}
    assert {k: v for k, v in after.items() if k in others} == others
    second = sorted(store.save_period(spark, small_dir, 1, store=path).collect())
    assert first == second


def test_emptied_period_reads_back_empty(spark, small_dir):
    r = Roster(spark, small_dir)
    path = new_run_dir(spark, "store-test")
    period_store.write_store(r.kept_shifts(), r.kept_pairs(), path, r.anchor)
    remaining = r.kept_shifts().filter(F.col("start_ts") < F.lit("2024-01-15").cast("timestamp_ntz"))
    period_store.replace_periods(spark, remaining, r.kept_pairs(), path, [1], r.anchor)
    shifts, pairs = period_store.read_periods(spark, path, 1, 1, r.anchor)
    assert shifts.count() == 0 and pairs.count() == 0
    assert period_store.read_periods(spark, path, 0, 0, r.anchor)[0].count() > 0


def test_misplaced_shift_fails_the_read(spark, small_dir):
    r = Roster(spark, small_dir)
    path = new_run_dir(spark, "store-test")
    period_store.write_store(r.kept_shifts(), r.kept_pairs(), path, r.anchor)
    one = period_store.read_store(spark, path, "shifts").filter("period_id = 0").limit(1)
    bad = one.withColumn("period_id", F.lit(3))
    bad.write.mode("append").partitionBy("period_id").parquet(period_store.table_root(path, "shifts"))
    with pytest.raises(Exception, match="stored in period"):
        period_store.read_periods(spark, path, 3, 3, r.anchor)[0].collect()
