"""Ordered operations over one key's timeline that stay parallel when a key is hot.

A plain window partitioned by worker puts all of one person's rows into one
task. These helpers split each key's timeline into fixed time buckets: the
row-level pass runs per (key, bucket), and only one summary row per bucket
crosses bucket borders, so the per-key pass sees at most the number of
buckets in the data's time span rather than the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .. import settings
from ..functions.timecols import covered_days, overlaps, time_bucket

_B = "_bucket"


def interval_union(df: DataFrame, keys, start: str = "start_ts", end: str = "end_ts",
                   bucket_days: int = settings.SEQUENCE_BUCKET_DAYS) -> DataFrame:
    """Union of each key's half-open intervals as maximal spans.

    Intervals that overlap, nest or touch (one ends where the next starts)
    join into one span. Returns ``keys, start, end``, one row per span.

    A row starts a new span when its start lies after the largest end of all
    earlier rows of its key (ordered by start, end). That running maximum and
    the running count of span starts are computed as a two-level prefix scan:
    within (key, bucket) by window, and across buckets from per-bucket
    summaries.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e")).withColumn(
        _B, time_bucket("_s", bucket_days)
    )
    local = Window.partitionBy(*keys, _B).orderBy("_s", "_e")
    earlier_buckets = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)

    rows = rows.withColumn("_lmax", F.max("_e").over(local.rowsBetween(Window.unboundedPreceding, -1)))
    bucket_max = rows.groupBy(*keys, _B).agg(F.max("_e").alias("_bmax"))
    bucket_max = bucket_max.select(*keys, _B, F.max("_bmax").over(earlier_buckets).alias("_pmax"))
    rows = rows.join(bucket_max, [*keys, _B])
    before = F.greatest("_lmax", "_pmax")
    rows = rows.withColumn("_new", F.when(before.isNull() | (F.col("_s") > before), 1).otherwise(0))
    # RANGE frame: identical intervals share one running count whatever their order.
    rows = rows.withColumn("_lcnt", F.sum("_new").over(local))
    bucket_cnt = rows.groupBy(*keys, _B).agg(F.sum("_new").alias("_bcnt"))
    bucket_cnt = bucket_cnt.select(
        *keys, _B, F.coalesce(F.sum("_bcnt").over(earlier_buckets), F.lit(0)).alias("_pcnt")
    )
    rows = rows.join(bucket_cnt, [*keys, _B])
    span = (F.col("_pcnt") + F.col("_lcnt")).alias("_span")
    return rows.groupBy(*keys, span).agg(F.min("_s").alias(start), F.max("_e").alias(end)).drop("_span")


def sequence_number(df: DataFrame, keys, order, bucket_col: str, name: str) -> DataFrame:
    """Number each key's rows from 1 in ``order``; ``bucket_col`` must rise with the order.

    Rows are numbered within (key, bucket); each bucket adds the row count of
    the key's earlier buckets.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, bucket_col).count()
    counts = counts.select(*keys, bucket_col, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (
        df.withColumn("_local", F.row_number().over(local))
        .join(counts, [*keys, bucket_col])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_local", "_before")
    )


def next_in_sequence(df: DataFrame, keys, order: list[str], payload: list[str], bucket_col: str,
                     prefix: str = "next_") -> DataFrame:
    """Attach to each row the ``payload`` columns of the key's next row in ``order``.

    ``bucket_col`` must rise with the order. The last row of a bucket takes the
    first row of the key's next non-empty bucket.
    """
    keys = list(keys)
    fields = list(dict.fromkeys(order + payload))
    local = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    over_buckets = Window.partitionBy(*keys).orderBy(bucket_col)
    rec = F.struct(*[F.col(c) for c in fields])
    heads = df.groupBy(*keys, bucket_col).agg(F.min(rec).alias("_head"))
    heads = heads.select(*keys, bucket_col, F.lead("_head").over(over_buckets).alias("_next_head"))
    out = (
        df.withColumn("_lead", F.lead(rec).over(local))
        .join(heads, [*keys, bucket_col])
        .withColumn("_nxt", F.coalesce("_lead", "_next_head"))
    )
    for c in fields:
        out = out.withColumn(prefix + c, F.col("_nxt")[c])
    return out.drop("_lead", "_next_head", "_nxt")


def overlap_join(left: DataFrame, right: DataFrame, on: list[str], left_span: tuple[str, str],
                 right_span: tuple[str, str], right_hint=None) -> DataFrame:
    """Inner join of rows whose half-open intervals overlap, with equal ``on`` keys.

    Both sides are exploded into the calendar days they touch and joined on
    (keys, day), so no key's rows are paired beyond those sharing a day. A
    pair is emitted once: on the day where the later of the two starts falls,
    which both intervals cover. Column names other than ``on`` must differ.
    ``right_hint`` may wrap the exploded right side (for a size-checked broadcast).
    """
    ls, le = left_span
    rs, re_ = right_span
    lx = left.withColumn("_day", F.explode(covered_days(ls, le)))
    rx = right.withColumn("_day", F.explode(covered_days(rs, re_)))
    if right_hint is not None:
        rx = right_hint(rx)
    joined = lx.join(rx, [*on, "_day"])
    first_common = F.to_date(F.greatest(F.col(ls), F.col(rs)))
    return joined.filter(overlaps(ls, le, rs, re_) & (F.col("_day") == first_common)).drop("_day")


def containing_join(inner: DataFrame, spans: DataFrame, on: list[str], inner_span: tuple[str, str],
                    outer_span: tuple[str, str], inner_hint=None, spans_hint=None) -> DataFrame:
    """Pairs where a ``spans`` interval contains the ``inner`` interval, with equal ``on`` keys.

    ``spans`` is exploded into its days and probed with the day the inner
    interval starts on; a containing span always covers that day.
    """
    i_s, i_e = inner_span
    o_s, o_e = outer_span
    probe = inner.withColumn("_day", F.to_date(F.col(i_s)))
    if inner_hint is not None:
        probe = inner_hint(probe)
    sx = spans.withColumn("_day", F.explode(covered_days(o_s, o_e)))
    if spans_hint is not None:
        sx = spans_hint(sx)
    joined = probe.join(sx, [*on, "_day"])
    return joined.filter((F.col(o_s) <= F.col(i_s)) & (F.col(i_e) <= F.col(o_e))).drop("_day")


def top_k_per_group(df: DataFrame, group_keys, order, k, salt_cols, salts: int = 32,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), exactly.

    Rows are first ranked within (group, salt), where the salt hashes
    ``salt_cols``, and only each salt's best k survive; the survivors are then
    ranked per group. A group's top k is always among its salts' top k, so
    the answer is exact while no task holds more than one salt of a hot group
    plus ``salts * k`` survivors. ``k`` may be an int or a column.
    """
    group_keys = list(group_keys)
    k_col = F.lit(k) if isinstance(k, int) else k
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
    first = Window.partitionBy(*group_keys, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k_col)
    final = Window.partitionBy(*group_keys).orderBy(*order)
    ranked = kept.withColumn(rank_name, F.row_number().over(final).cast("bigint"))
    return ranked.filter(F.col(rank_name) <= k_col).drop("_salt", "_r")
