"""Keyed change computation on record tables: differences, predecessors, latest records.

A record's key is ``rec_key``, compared exactly as stored; null keys form one group.
Arrival order is ``(arrived_at, seq)``; rows that share ``seq`` are copies (replays) of
one record and count once. All operators here are declarative DataFrame plans; the
ordered ones go through :mod:`keyflux.operators.ordered` so a hot key is split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions.text import DECIMAL, DECIMAL_DIFF, int_diff, parse_decimal_text
from keyflux.operators.ordered import pair_with_previous, running_max_before
from keyflux.functions.timeutil import utc_date

KEY = "rec_key"
RECORD_ID = "seq"
CONTENT = ["int_value", "decimal_text", "nested", "option_text", "list_items", "map_entries"]
STORED_FIELDS = ["int_value", "decimal_text", "instant_ms", "nested", "option_text",
                 "list_items", "map_entries"]

DIFF_COLUMNS = ["seq", "rec_key", "arrived_at", "instant_ms", "int_diff", "dec_diff", "nested",
                "option_text", "list_items", "map_entries"]


def arrival_order() -> list[Column]:
    return [F.col("arrived_at"), F.col("seq")]


def event_order() -> list[Column]:
    return [F.col("instant_ms"), F.col("seq")]


def with_previous_record(records: DataFrame, carry: list[str], order: list[Column] | None = None,
                         key: str = KEY, rows_per_task: int | None = None) -> DataFrame:
    """Each distinct record with ``_prev``, the struct of ``carry`` fields of its key's previous record."""
    return pair_with_previous(records, [key], order or arrival_order(), carry, RECORD_ID, rows_per_task)


def keyed_changes(df: DataFrame, key: str, order: list[str], keep: list[str],
                  changes: Mapping[str, tuple[str, Callable[[Column, Column], Column]]],
                  rows_per_task: int | None = None) -> DataFrame:
    """The keyed difference on a table of any shape: one row for each record after its key's first.

    ``order`` names the columns that order a key's records, nulls first; rows equal in all of them
    are copies and count once. ``changes`` maps an output column to a field and a function of the
    record's value and the previous record's; the columns in ``keep`` come out as stored.
    """
    fields = list(dict.fromkeys(field for field, _ in changes.values()))
    rows = df.select(*dict.fromkeys([key, *order, *keep, *fields]), F.struct(*order).alias("_record"))
    pairs = pair_with_previous(rows, [key], [F.col(c) for c in order], fields, "_record", rows_per_task)
    return pairs.where(F.col("_prev").isNotNull()).select(
        *keep, *[change(F.col(field), F.col(f"_prev.{field}")).alias(name) for name, (field, change) in changes.items()])


def diff_from_pairs(pairs: DataFrame, keep_prev_seq: bool = False, overflow: str = "wrap",
                    decimal_type: T.DecimalType = DECIMAL) -> DataFrame:
    """Turn record/predecessor pairs into difference rows; records without a predecessor give none.

    ``overflow="wrap"`` keeps int_diff a 32-bit int that wraps like Java int
    arithmetic; ``"widen"`` returns the exact difference as a long. Decimal text is
    read as ``decimal_type``; the difference gets one more digit of precision (at most 38).
    """
    if overflow == "wrap":
        idiff = int_diff(F.col("int_value"), F.col("_prev.int_value"))
    elif overflow == "widen":
        idiff = (F.coalesce(F.col("int_value").cast(T.LongType()), F.lit(0).cast(T.LongType()))
                 - F.coalesce(F.col("_prev.int_value").cast(T.LongType()), F.lit(0).cast(T.LongType())))
    else:
        raise ValueError(f"overflow must be wrap or widen, not {overflow!r}")
    diff_type = T.DecimalType(min(38, decimal_type.precision + 1), decimal_type.scale)
    out = (pairs.where(F.col("_prev").isNotNull())
           .withColumn("int_diff", idiff)
           .withColumn("dec_diff", (parse_decimal_text(F.col("decimal_text"), decimal_type)
                                    - parse_decimal_text(F.col("_prev.decimal_text"), decimal_type)).cast(diff_type)))
    cols = DIFF_COLUMNS + (["prev_seq"] if keep_prev_seq else [])
    if keep_prev_seq:
        out = out.withColumn("prev_seq", F.col("_prev.seq"))
    return out.select(*cols)


def keyed_diff(records: DataFrame, order: list[Column] | None = None, keep_prev_seq: bool = False,
               rows_per_task: int | None = None, overflow: str = "wrap", decimal_type: T.DecimalType = DECIMAL) -> DataFrame:
    """Each record after its key's first, with int and decimal fields replaced by their change.

    int_diff wraps to 32 bits (or widens to a long with ``overflow="widen"``) and reads
    a null int as 0; dec_diff is null when either decimal text is null or invalid. The
    other fields are the record's own.
    """
    pairs = with_previous_record(records, ["seq", "int_value", "decimal_text"], order,
                                 rows_per_task=rows_per_task)
    return diff_from_pairs(pairs, keep_prev_seq, overflow, decimal_type)


def diff_corrections(right: DataFrame, published: DataFrame) -> DataFrame:
    """The differences that are missing in a published table (op 'insert') or wrong there ('update'), with the published values."""
    old = published.select("seq", F.struct("int_diff", "dec_diff").alias("_old"))
    same = F.col("int_diff").eqNullSafe(F.col("_old.int_diff")) & F.col("dec_diff").eqNullSafe(F.col("_old.dec_diff"))
    rows = right.join(old, "seq", "left").withColumn("op", F.when(F.col("_old").isNull(), "insert").when(~same, "update"))
    return rows.where(F.col("op").isNotNull()).select(
        "seq", "op", "rec_key", "arrived_at", "int_diff", "dec_diff", F.col("_old.int_diff").alias("old_int_diff"),
        F.col("_old.dec_diff").alias("old_dec_diff"), "instant_ms", "nested", "option_text", "list_items", "map_entries")


def apply_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The published differences with corrections merged in."""
    return published.join(corrections.select("seq"), "seq", "left_anti").select(DIFF_COLUMNS).unionByName(corrections.select(DIFF_COLUMNS))


def with_previous(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each distinct record beside its key's previous record, stored values unchanged."""
    pairs = with_previous_record(records, ["seq", "instant_ms", "int_value", "decimal_text"],
                                 rows_per_task=rows_per_task)
    return previous_columns(pairs)


def previous_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "seq", "rec_key", "instant_ms", "int_value", "decimal_text",
        F.col("_prev.seq").alias("prev_seq"), F.col("_prev.instant_ms").alias("prev_instant_ms"),
        F.col("_prev.int_value").alias("prev_int_value"),
        F.col("_prev.decimal_text").alias("prev_decimal_text"))


def _same(field: str) -> Column:
    cur, prev = F.col(field), F.col(f"_prev.{field}")
    if field == "map_entries":
        # Entries are a set: compare them in a canonical order.
        cur, prev = F.array_sort(cur), F.array_sort(prev)
    return cur.eqNullSafe(prev)


def changed_fields(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """For each record with a predecessor, the sorted names of stored fields that changed."""
    pairs = with_previous_record(records, ["seq", *STORED_FIELDS], rows_per_task=rows_per_task)
    return pairs.where(F.col("_prev").isNotNull()).select("seq", "rec_key", _changed(STORED_FIELDS).alias("changed"))


def _changed(fields: list[str]) -> Column:
    """The sorted names of the fields that differ from the previous record's."""
    return F.filter(F.array(*[F.when(~_same(n), F.lit(n)) for n in sorted(fields)]), lambda x: x.isNotNull())


def change_feed_rows(pairs: DataFrame) -> DataFrame:
    """Inserts (a key's first record) and updates (other content than before), with the content before and after."""
    first = F.col("_prev").isNull()
    rows = pairs.select("seq", "rec_key", "arrived_at", F.when(first, "insert").otherwise("update").alias("op"),
                        F.when(first, F.array().cast("array<string>")).otherwise(_changed(CONTENT)).alias("changed"),
                        F.when(~first, F.struct(*(F.col(f"_prev.{c}").alias(c) for c in CONTENT))).alias("before"),
                        F.struct(*CONTENT).alias("after"))
    return rows.where((F.col("op") == "insert") | (F.size("changed") > 0))


def change_feed(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """The inserts and updates of every key; a record with the content of its predecessor gives none."""
    return change_feed_rows(with_previous_record(records, CONTENT, rows_per_task=rows_per_task))


def latest_by_key(records: DataFrame, columns: list[str] | None = None,
                  count_records: bool = True) -> DataFrame:
    """The last record per key in arrival order, stored columns unchanged, with its record count.

    Whole records meet in one partial aggregate, so a hot key sends one row per task; the
    count of distinct records reads the two narrow columns alone.
    """
    cols = columns or [c for c in records.columns if c != KEY]
    out = records.groupBy(KEY).agg(F.max_by(F.struct(*cols), F.struct(*arrival_order())).alias("_last")).alias("l")
    sel = [F.col(f"l.{KEY}").alias(KEY)] + [F.col(f"l._last.{c}").alias(c) for c in cols]
    if not count_records:
        return out.select(*sel)
    counts = records.groupBy(KEY).agg(F.count_distinct("seq").alias("records")).alias("n")
    return out.join(counts, F.col(f"l.{KEY}").eqNullSafe(F.col(f"n.{KEY}"))).select(*sel, "n.records")


def key_change_totals(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Per key with differences: count, first and last record, and summed differences."""
    d = keyed_diff(records, keep_prev_seq=True, rows_per_task=rows_per_task)
    pos = F.struct("arrived_at", "seq")
    return (d.groupBy("rec_key")
            .agg(F.count(F.lit(1)).alias("diffs"),
                 F.min_by("prev_seq", pos).alias("first_seq"),
                 F.max_by("seq", pos).alias("last_seq"),
                 F.sum(F.col("int_diff").cast(T.LongType())).alias("int_total"),
                 F.sum("dec_diff").cast(DECIMAL_DIFF).alias("dec_total")))


def diff_daily_totals(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Per key and UTC arrival day: number and sums of the keyed differences."""
    d = keyed_diff(records, rows_per_task=rows_per_task)
    return (d.groupBy("rec_key", utc_date("arrived_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("diffs"),
                 F.sum(F.col("int_diff").cast(T.LongType())).alias("int_total"),
                 F.sum("dec_diff").cast(DECIMAL_DIFF).alias("dec_total")))


def top_movers(records: DataFrame, n: int = 20, rows_per_task: int | None = None) -> DataFrame:
    """The ``n`` keys whose decimal field moved most in total (absolute), ranked."""
    totals = key_change_totals(records, rows_per_task).where(F.col("dec_total").isNotNull())
    rank = [F.abs("dec_total").desc(), F.col("rec_key").asc_nulls_last()]
    top = totals.orderBy(*rank).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*rank)).alias("place"),
                      "rec_key", "dec_total", "diffs")


def diff_quantiles_approx(records: DataFrame, accuracy: int = 10_000,
                          rows_per_task: int | None = None) -> DataFrame:
    """Per key, approximate p50/p90/p99 of its decimal differences (rank error about 1/accuracy)."""
    d = keyed_diff(records, rows_per_task=rows_per_task).where(F.col("dec_diff").isNotNull())
    q = F.percentile_approx(F.col("dec_diff").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("rec_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("rec_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def late_rows_per_key(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Per key: records, how many arrived after a record with a later event time, and the worst lag."""
    r = running_max_before(records.select("rec_key", "seq", "arrived_at", "instant_ms"), [KEY],
                           arrival_order(), "instant_ms", RECORD_ID, rows_per_task)
    late = F.col("instant_ms") < F.col("_max_before")
    return (r.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("late"),
                 F.max(F.when(late, F.col("_max_before") - F.col("instant_ms"))).alias("max_lag_ms")))


def order_violations(records: DataFrame, partition_col: str = "source_part",
                     rows_per_task: int | None = None) -> DataFrame:
    """Records whose event time is below an earlier record's within the same source partition."""
    r = running_max_before(records.select(partition_col, "seq", "arrived_at", "instant_ms"),
                           [partition_col], arrival_order(), "instant_ms", RECORD_ID, rows_per_task)
    return (r.where(F.col("instant_ms") < F.col("_max_before"))
            .select("seq", partition_col, "instant_ms", F.col("_max_before").alias("max_before"),
                    (F.col("_max_before") - F.col("instant_ms")).alias("lag_ms")))


def millis_to_timestamp(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(c)


def event_time(records: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Millisecond event time with an ascending, zero-delay watermark over the whole arrival order."""
    r = running_max_before(records.select("seq", "arrived_at", "instant_ms"), [], arrival_order(),
                           "instant_ms", RECORD_ID, rows_per_task)
    wm = F.greatest(F.col("instant_ms"), F.coalesce(F.col("_max_before"), F.col("instant_ms")))
    return r.select("seq", millis_to_timestamp("instant_ms").alias("event_time"),
                    millis_to_timestamp(wm).alias("watermark"),
                    F.coalesce(F.col("instant_ms") < F.col("_max_before"), F.lit(False)).alias("late"))
