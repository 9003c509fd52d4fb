"""Ordered per-group window work that stays parallel when one group is huge.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one task. When
one key holds a large share of the input (a third of all rows is a realistic worst
case), that task holds a third of the data. The operators here split such *hot*
groups into consecutive ranges of about equal row counts and carry what a range needs
from the ranges before it:

- for a predecessor (``lag``), the last record of the previous range;
- for a running maximum, the maximum of all earlier ranges.

Each carried value is one row per (group, range), built with a partial (map-side)
aggregate, and is placed in front of its range with a union, so the big side is
shuffled once, on (group, range). Only the list of hot groups is joined to the rows;
it has one entry per ``rowsPerTask`` rows of the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.session import conf_int, deal_unions_anew

ROWS_PER_TASK_CONF = "keyflux.ordered.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
SAMPLES_PER_RANGE = 100

_ALL = "_kf_all"
_AT = "_kf_at"
_BOUNDS = "_kf_bounds"
_BUCKET = "_kf_bucket"
_HOT = "_kf_hot"
_CARRIER = "_kf_carrier"
_SELF = "_kf_self"


def range_bounds(df: DataFrame, group_cols: list[str], order_cols: list[Column], rows_per_task: int) -> DataFrame:
    """Per group of more than about ``rows_per_task`` rows: the sorted positions at which to cut it.

    A position is the struct of all ``order_cols``, so rows that tie in the first column are cut
    by the next. The cuts come from a sample of about 100 positions per range, taken by hash:
    a recomputed task finds the same cuts.
    """
    step = max(1, rows_per_task // SAMPLES_PER_RANGE)
    sample = df.select(*group_cols, F.struct(*order_cols).alias(_AT)).where(F.pmod(F.xxhash64(_AT), F.lit(step)) == 0)
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(_AT))
    return (sample.withColumn("_place", place).where(F.col("_place") % (rows_per_task // step) == 0)
            .groupBy(*group_cols).agg(F.sort_array(F.collect_list(_AT)).alias(_BOUNDS)))


def split_hot_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                     rows_per_task: int | None = None, max_group_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Add ``_kf_bucket``, a row's range within its group (0 in ordinary groups), and ``_kf_hot``.

    ``max_group_rows``, a bound on any group's rows known to the caller, skips the look for
    hot groups when there can be none. Returns the frame and whether any group is hot.
    """
    rpt = rows_per_task or conf_int(df.sparkSession, ROWS_PER_TASK_CONF, DEFAULT_ROWS_PER_TASK)
    cuts = None
    if max_group_rows is None or max_group_rows > rpt:
        found = range_bounds(df, group_cols, order_cols, rpt)
        cuts = found.toArrow()
    if not cuts:
        return df.withColumn(_BUCKET, F.lit(0)).withColumn(_HOT, F.lit(False)), False
    deal_unions_anew(df.sparkSession)  # the callers add rows to the ranges
    names = [f"_h{i}" for i in range(len(group_cols))]
    # A local table of known size: Spark broadcasts it if it is small and shuffles it otherwise.
    hot = df.sparkSession.createDataFrame(cuts, found.schema).toDF(*names, _BOUNDS)
    same_group = reduce(lambda a, b: a & b, [df[g].eqNullSafe(hot[n]) for g, n in zip(group_cols, names)])
    # Binary search for the number of cuts at or before the row.
    longest = max(len(c) for c in cuts.column(_BOUNDS))
    halves = F.array(*[F.lit(1 << k) for k in reversed(range(longest.bit_length()))])
    bucket = F.aggregate(halves, F.lit(0), lambda n, half: F.when(
        F.get(_BOUNDS, n + half - 1) <= F.struct(*order_cols), n + half).otherwise(n))
    out = (df.join(hot, same_group, "left")
           .withColumn(_HOT, F.col(_BOUNDS).isNotNull())
           .withColumn(_BUCKET, F.when(F.col(_HOT), bucket).otherwise(0)))
    return out.drop(*names, _BOUNDS), True


def _group_cols(df: DataFrame, key_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if key_cols:
        return df, list(key_cols)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def pair_with_previous(df: DataFrame, key_cols: list[str], order_cols: list[Column],
                       carry_cols: list[str], record_id: str,
                       rows_per_task: int | None = None, max_group_rows: int | None = None) -> DataFrame:
    """Each distinct record with ``_prev``: a struct of ``carry_cols`` of its group's previous record.

    ``order_cols`` must order a group's records uniquely up to exact copies; rows that
    share ``record_id`` are copies of one record and come out once. ``_prev`` is null
    for a group's first record.

    Each carried column is read with its own ``lag``, so the shuffle moves every
    column once.
    """
    carry = list(dict.fromkeys([record_id, *carry_cols]))
    d, keys = _group_cols(df, key_cols)
    d, has_hot = split_hot_groups(d, keys, order_cols, rows_per_task, max_group_rows=max_group_rows)
    rows = d.withColumn(_CARRIER, F.lit(False))
    if has_hot:
        last = (rows.where(F.col(_HOT))
                .groupBy(*keys, _BUCKET)
                .agg(F.max_by(F.struct(*carry), F.struct(*order_cols)).alias(_SELF)))
        nxt = F.lead(_BUCKET).over(Window.partitionBy(*keys).orderBy(_BUCKET))
        carriers = (last.withColumn(_BUCKET, nxt).where(F.col(_BUCKET).isNotNull())
                    .select(*keys, _BUCKET, *[F.col(f"{_SELF}.{c}").alias(c) for c in carry],
                            F.lit(True).alias(_CARRIER)))
        rows = rows.unionByName(carriers, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRIER).desc(), *order_cols)
    prev_id = F.lag(record_id).over(w)
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in carry])
    out = rows.withColumn("_prev", F.when(prev_id.isNotNull(), prev))
    is_copy = F.col("_prev").isNotNull() & (F.col(f"_prev.{record_id}") == F.col(record_id))
    out = out.where(~F.col(_CARRIER) & ~is_copy)
    drop = [_CARRIER, _BUCKET, _HOT] + ([_ALL] if not key_cols else [])
    return out.drop(*drop)


def running_max_before(df: DataFrame, key_cols: list[str], order_cols: list[Column],
                       value: str | Column, record_id: str,
                       rows_per_task: int | None = None) -> DataFrame:
    """Each distinct record with ``_max_before``: the largest ``value`` of earlier records of its group.

    Null for a group's first record. Copies (same ``record_id``) come out once. A
    column name for ``value`` is read in place (carrier rows fill that column), so
    the shuffle moves no extra copy of it.
    """
    d, keys = _group_cols(df, key_cols)
    d, has_hot = split_hot_groups(d, keys, order_cols, rows_per_task)
    if isinstance(value, str):
        vcol, extra = value, []
        rows = d
    else:
        vcol, extra = "_kf_v", ["_kf_v"]
        rows = d.withColumn(vcol, value)
    rows = rows.withColumn(_CARRIER, F.lit(False))
    if has_hot:
        bmax = rows.where(F.col(_HOT)).groupBy(*keys, _BUCKET).agg(F.max(vcol).alias("_bm"))
        earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        carriers = (bmax.withColumn(vcol, F.max("_bm").over(earlier)).drop("_bm")
                    .where(F.col(vcol).isNotNull()).withColumn(_CARRIER, F.lit(True)))
        rows = rows.unionByName(carriers, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRIER).desc(), *order_cols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = (rows.withColumn("_max_before", F.max(vcol).over(before))
           .withColumn("_kf_prev_id", F.lag(record_id).over(w)))
    is_copy = F.col("_kf_prev_id").isNotNull() & (F.col("_kf_prev_id") == F.col(record_id))
    out = out.where(~F.col(_CARRIER) & ~is_copy)
    drop = extra + ["_kf_prev_id", _CARRIER, _BUCKET, _HOT] + ([_ALL] if not key_cols else [])
    return out.drop(*drop)
