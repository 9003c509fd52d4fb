"""Named keyed-change jobs over the record log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import keyed
from keyflux.operators.state import HELD_COLUMNS, keyed_diff_from_snapshot, snapshot_upsert
from keyflux.sources.tables import read_table
from keyflux.plans.common import DEC_SQL, RECORDS_SQL, WRAP_DIFF_SQL, records, utc, write_and_read
from keyflux.session import new_run_dir
from keyflux.functions.text import int_diff
from keyflux.functions.timeutil import utc_date, utc_instant


def keyed_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key consecutive difference of the record log, in arrival order."""
    return keyed.keyed_diff(records(spark, base_dir))


def keyed_diff_hot_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed difference on a log in which one key holds a third of the rows."""
    return keyed.keyed_diff(read_table(spark, base_dir, "record_log_hot"))


def keyed_diff_event_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key consecutive difference with records ordered by event time."""
    return keyed.keyed_diff(records(spark, base_dir), order=keyed.event_order())


EVENT_ORDER = ["ts", "event_id", "event_type", "value", "props"]


def event_counter() -> Column:
    """The 32-bit integer under "k" in an event's properties; null where there is none or they are no JSON object."""
    # In brackets, so that text after the object spoils it.
    objects = F.from_json(F.concat(F.lit("["), "props", F.lit("]")), "array<struct<k: int>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, 0)["k"])


def user_event_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each event's counter and value differ from those of the user's previous event."""
    return keyed.keyed_changes(
        read_table(spark, base_dir, "events").withColumn("k", event_counter()), "user_id", EVENT_ORDER, ["event_id", "user_id", "ts"],
        {"k_diff": ("k", int_diff), "value_diff": ("value", lambda now, before: now - before)})


USER_EVENT_DIFF_SQL = f"""
WITH rows AS (SELECT DISTINCT event_id, user_id, ts, event_type, value, props FROM events),
counted AS (
    SELECT *, CASE WHEN TRY(json_type(props, '$.k')) IN ('UBIGINT', 'BIGINT')
                   THEN TRY_CAST(TRY(json_extract_string(props, '$.k')) AS INTEGER) END AS k FROM rows),
pairs AS (
    SELECT *, lag(k) OVER w AS prev_k, lag(value) OVER w AS prev_value, row_number() OVER w AS place FROM counted
    WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST, value NULLS FIRST,
                 props NULLS FIRST))
SELECT event_id, user_id, ts, {WRAP_DIFF_SQL.format(a="k", b="prev_k")} AS k_diff, value - prev_value AS value_diff
FROM pairs WHERE place > 1
"""


def with_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record beside its key's previous record."""
    return keyed.with_previous(records(spark, base_dir))


def changed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change capture: which stored fields changed since the key's previous record."""
    return keyed.changed_fields(records(spark, base_dir))


def latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last whole record per key, with the key's record count."""
    return keyed.latest_by_key(records(spark, base_dir))


def key_change_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key totals of the consecutive differences."""
    return keyed.key_change_totals(records(spark, base_dir))


def diff_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and arrival day, totals of the consecutive differences."""
    return keyed.diff_daily_totals(records(spark, base_dir))


def top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 keys whose decimal field moved most in total."""
    return keyed.top_movers(records(spark, base_dir), 20)


def diff_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of each key's decimal differences."""
    return keyed.diff_quantiles_approx(records(spark, base_dir))


def late_rows_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, records that arrived after a record with a later event time."""
    return keyed.late_rows_per_key(records(spark, base_dir))


def order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose event time is below an earlier record's in the same source partition."""
    return keyed.order_violations(records(spark, base_dir))


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Millisecond event time and an ascending watermark over the arrival order."""
    return keyed.event_time(records(spark, base_dir))


def keyed_diff_chained(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed difference computed one arrival day at a time from the previous day's snapshot.

    Each step reads only its day's rows (a pushed-down filter) and the snapshot the
    step before wrote; it appends that day's differences and writes a new snapshot in
    which keys untouched that day carry forward.
    """
    log = records(spark, base_dir)
    day = utc_date("arrived_at")
    # One pass over the log: its days, and the most rows any key has on one day,
    # which bounds every step's largest key (so steps skip the hot-key count).
    per_day = (log.groupBy(day.alias("d"), "rec_key").count()
               .groupBy("d").agg(F.max("count").alias("m")).orderBy("d").collect())
    days = [r["d"] for r in per_day]
    most = max((r["m"] for r in per_day), default=0)
    run = new_run_dir(spark, "keyed_diff_chained")
    empty = spark.createDataFrame([], log.select(*HELD_COLUMNS).schema)
    snapshot = empty
    for i, d in enumerate(days):
        lo = utc_instant(d)
        hi = utc_instant(d + dt.timedelta(days=1))
        todays = log.where((F.col("arrived_at") >= lo) & (F.col("arrived_at") < hi))
        diffs = keyed_diff_from_snapshot(todays, snapshot, max_key_rows=most)
        diffs.write.mode("append").parquet(f"{run}/diffs")
        nxt = snapshot_upsert(snapshot, todays).select(*HELD_COLUMNS)
        snapshot = write_and_read(nxt, "snapshot", path=f"{run}/snapshot-{i:04d}")
    if not days:
        return keyed.keyed_diff(log)
    return spark.read.schema(keyed.keyed_diff(log).schema).parquet(f"{run}/diffs")


LATE_PART = 7  # the source partition whose records turn up after the differences were published


def keyed_diff_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What must be corrected in published differences once one source partition's records turn up.

    Writes the published table, the corrections and the table with them merged in.
    """
    run, log = out_dir or new_run_dir(spark, "keyed_diff_backfill"), records(spark, base_dir)
    published = write_and_read(keyed.keyed_diff(log.where(F.col("source_part") != LATE_PART)), "published", path=f"{run}/published")
    corrections = write_and_read(keyed.diff_corrections(keyed.keyed_diff(log), published), "corrections", path=f"{run}/corrections")
    keyed.apply_corrections(published, corrections).write.mode("overwrite").parquet(f"{run}/corrected")
    return corrections


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the jobs above return.

_PAIRS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
p AS (
  SELECT *, lag(seq) OVER w AS p_seq, lag(int_value) OVER w AS p_int, lag(decimal_text) OVER w AS p_dec,
         lag(instant_ms) OVER w AS p_instant
  FROM r WINDOW w AS (PARTITION BY rec_key ORDER BY {{order}}))
"""

_DIFF_SELECT_SQL = f"""
SELECT seq, rec_key, {utc("arrived_at")} AS arrived_at, instant_ms,
       {WRAP_DIFF_SQL.format(a="int_value", b="p_int")} AS int_diff,
       CAST({DEC_SQL.format(x="decimal_text")} - {DEC_SQL.format(x="p_dec")} AS DECIMAL(38,18)) AS dec_diff,
       nested, option_text, list_items, map_entries
FROM p WHERE p_seq IS NOT NULL
"""

KEYED_DIFF_SQL = _PAIRS_SQL.format(order="arrived_at, seq") + _DIFF_SELECT_SQL

KEYED_DIFF_HOT_KEY_SQL = KEYED_DIFF_SQL.replace("record_log", "record_log_hot")

KEYED_DIFF_EVENT_ORDER_SQL = _PAIRS_SQL.format(order="instant_ms, seq") + _DIFF_SELECT_SQL

WITH_PREVIOUS_SQL = _PAIRS_SQL.format(order="arrived_at, seq") + """
SELECT seq, rec_key, instant_ms, int_value, decimal_text, p_seq AS prev_seq, p_instant AS prev_instant_ms,
       p_int AS prev_int_value, p_dec AS prev_decimal_text
FROM p
"""

LATEST_BY_KEY_SQL = f"""
WITH r AS ({RECORDS_SQL}),
n AS (SELECT rec_key, count(*) AS records FROM r GROUP BY rec_key),
l AS (SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY arrived_at DESC, seq DESC) AS rn FROM r)
SELECT l.rec_key, seq, {utc("arrived_at")} AS arrived_at, source_part, int_value, decimal_text, instant_ms,
       nested, option_text, list_items, map_entries, n.records
FROM l JOIN n ON l.rec_key IS NOT DISTINCT FROM n.rec_key WHERE rn = 1
"""

_DIFF_ROWS_SQL = KEYED_DIFF_SQL.replace("SELECT seq, rec_key,", "SELECT p_seq AS prev_seq, seq, rec_key,", 1)

KEY_CHANGE_TOTALS_SQL = f"""
WITH d AS ({_DIFF_ROWS_SQL})
SELECT rec_key, count(*) AS diffs, arg_min(prev_seq, (arrived_at, seq)) AS first_seq,
       arg_max(seq, (arrived_at, seq)) AS last_seq, sum(int_diff)::BIGINT AS int_total,
       CAST(sum(dec_diff) AS DECIMAL(38,18)) AS dec_total
FROM d GROUP BY rec_key
"""

DIFF_DAILY_TOTALS_SQL = f"""
WITH d AS ({KEYED_DIFF_SQL})
SELECT rec_key, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS diffs,
       sum(int_diff)::BIGINT AS int_total, CAST(sum(dec_diff) AS DECIMAL(38,18)) AS dec_total
FROM d GROUP BY rec_key, CAST(arrived_at AS DATE)
"""

TOP_MOVERS_SQL = f"""
WITH t AS ({KEY_CHANGE_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(dec_total) DESC, rec_key ASC NULLS LAST) AS INTEGER) AS place,
       rec_key, dec_total, diffs
FROM t WHERE dec_total IS NOT NULL
ORDER BY place LIMIT 20
"""

LATE_ROWS_PER_KEY_SQL = f"""
WITH r AS ({RECORDS_SQL}),
m AS (SELECT rec_key, instant_ms, max(instant_ms) OVER (PARTITION BY rec_key ORDER BY arrived_at, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r)
SELECT rec_key, count(*) AS records, count(*) FILTER (WHERE instant_ms < mb) AS late,
       max(mb - instant_ms) FILTER (WHERE instant_ms < mb) AS max_lag_ms
FROM m GROUP BY rec_key
"""

ORDER_VIOLATIONS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
m AS (SELECT seq, source_part, instant_ms, max(instant_ms) OVER (PARTITION BY source_part
        ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r)
SELECT seq, source_part, instant_ms, mb AS max_before, mb - instant_ms AS lag_ms
FROM m WHERE instant_ms < mb
"""

EVENT_TIME_SQL = f"""
WITH r AS ({RECORDS_SQL}),
m AS (SELECT seq, instant_ms,
        max(instant_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm,
        max(instant_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM r)
SELECT seq, {utc("make_timestamp(instant_ms * 1000)")} AS event_time, {utc("make_timestamp(wm * 1000)")} AS watermark,
       COALESCE(instant_ms < mb, false) AS late
FROM m
"""

CHANGED_FIELDS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
p AS (SELECT seq, rec_key, int_value, decimal_text, instant_ms, nested, option_text, list_items, map_entries,
        lag(seq) OVER w AS p_seq, lag(int_value) OVER w AS p_int_value, lag(decimal_text) OVER w AS p_decimal_text,
        lag(instant_ms) OVER w AS p_instant_ms, lag(nested) OVER w AS p_nested,
        lag(option_text) OVER w AS p_option_text, lag(list_items) OVER w AS p_list_items,
        lag(map_entries) OVER w AS p_map_entries
      FROM r WINDOW w AS (PARTITION BY rec_key ORDER BY arrived_at, seq))
SELECT seq, rec_key, list_filter([
    CASE WHEN decimal_text IS DISTINCT FROM p_decimal_text THEN 'decimal_text' END,
    CASE WHEN instant_ms IS DISTINCT FROM p_instant_ms THEN 'instant_ms' END,
    CASE WHEN int_value IS DISTINCT FROM p_int_value THEN 'int_value' END,
    CASE WHEN list_items IS DISTINCT FROM p_list_items THEN 'list_items' END,
    CASE WHEN list_sort(map_entries) IS DISTINCT FROM list_sort(p_map_entries) THEN 'map_entries' END,
    CASE WHEN nested IS DISTINCT FROM p_nested THEN 'nested' END,
    CASE WHEN option_text IS DISTINCT FROM p_option_text THEN 'option_text' END], lambda x: x IS NOT NULL) AS changed
FROM p WHERE p_seq IS NOT NULL
"""

_CONTENT_SQL = "{" + ", ".join(f"'{c}': {c}" for c in keyed.CONTENT) + "}"

CHANGE_FEED_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT seq, rec_key, arrived_at, {_CONTENT_SQL} AS after FROM r),
p AS (SELECT *, lag(after) OVER w AS before, row_number() OVER w AS place
      FROM c WINDOW w AS (PARTITION BY rec_key ORDER BY arrived_at, seq)),
d AS (SELECT *, CASE WHEN place = 1 THEN [] ELSE list_filter([
    CASE WHEN after.decimal_text IS DISTINCT FROM before.decimal_text THEN 'decimal_text' END,
    CASE WHEN after.int_value IS DISTINCT FROM before.int_value THEN 'int_value' END,
    CASE WHEN after.list_items IS DISTINCT FROM before.list_items THEN 'list_items' END,
    CASE WHEN list_sort(after.map_entries) IS DISTINCT FROM list_sort(before.map_entries) THEN 'map_entries' END,
    CASE WHEN after.nested IS DISTINCT FROM before.nested THEN 'nested' END,
    CASE WHEN after.option_text IS DISTINCT FROM before.option_text THEN 'option_text' END], lambda x: x IS NOT NULL) END AS changed FROM p)
SELECT seq, rec_key, {utc("arrived_at")} AS arrived_at, CASE WHEN place = 1 THEN 'insert' ELSE 'update' END AS op, changed, before, after
FROM d WHERE place = 1 OR len(changed) > 0
"""

KEYED_DIFF_BACKFILL_SQL = f"""
WITH now AS ({KEYED_DIFF_SQL}), published AS ({KEYED_DIFF_SQL.replace("FROM record_log", f"FROM record_log WHERE source_part <> {LATE_PART}")})
SELECT n.seq, CASE WHEN p.seq IS NULL THEN 'insert' ELSE 'update' END AS op, n.rec_key, n.arrived_at, n.int_diff, n.dec_diff,
       p.int_diff AS old_int_diff, p.dec_diff AS old_dec_diff, n.instant_ms, n.nested, n.option_text, n.list_items, n.map_entries
FROM now n LEFT JOIN published p ON n.seq = p.seq
WHERE p.seq IS NULL OR n.int_diff IS DISTINCT FROM p.int_diff OR n.dec_diff IS DISTINCT FROM p.dec_diff
"""
