"""Named streaming jobs.

Each job replays a stored table into a file-stream source folder in arrival order,
one chunk at a time, and runs the streaming query on it with an available-now
trigger after each chunk, on one checkpoint. This is how a backfill or a recovery
drill feeds a streaming job from history; the chunk boundaries are arrival times, so
batches always follow arrival order. The query's sink is then read back as a table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions.text import parse_int_text
from keyflux.operators.blobs import decode_blobs
from keyflux.operators.evolution import unify_versions
from keyflux.operators.keyed import change_feed, keyed_diff, with_previous
from keyflux.plans.blob_jobs import DECODED_COLUMNS
from keyflux.plans.common import record_format, records
from keyflux.plans.keyed_jobs import CHANGE_FEED_SQL, EVENT_ORDER, KEYED_DIFF_SQL, LATEST_BY_KEY_SQL, ORDER_VIOLATIONS_SQL, WITH_PREVIOUS_SQL
from keyflux.plans.record_jobs import RECORD_LOG_INGEST_SQL
from keyflux.plans.version_jobs import UNIFY_VERSIONS_SQL
from keyflux.session import ensure_stateful_settings, new_run_dir
from keyflux.sources.tables import BLOB_STORE, EVENTS, RECORD_LOG, VERSIONED_ROWS, read_records, read_table
from keyflux.streaming import jobs, keyed
from keyflux.streaming.last_records import LastRecords, StoredForm
from keyflux.functions.timeutil import ntz_micros, utc_date, utc_instant

# The restart point used by the recovery drills: rows that arrived before it are the
# first run's input, the rest the second run's.
RESTART_CUT = "2026-03-16 00:00:00"



def arrival_chunks(log: DataFrame, cuts: list[str]) -> list[DataFrame]:
    """Split a record table at arrival times: rows before each cut, between cuts, after the last."""
    bounds = [None, *[utc_instant(c) for c in cuts], None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrived_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("arrived_at") < hi)
        out.append(log.where(cond))
    return out


def even_cuts(log: DataFrame, n: int) -> list[str]:
    """n-1 arrival-day boundaries that split the log's days into n runs of days."""
    days = [r["d"] for r in log.select(utc_date("arrived_at").alias("d")).distinct().orderBy("d").collect()]
    if len(days) < 2 or n < 2:
        return []
    step = max(1, len(days) // n)
    return [f"{days[i]} 00:00:00" for i in range(step, len(days), step)][: n - 1]


def replay_in_steps(spark: SparkSession, chunks: list[DataFrame], schema: T.StructType,
                    run: Callable[[DataFrame, int], None], source: str) -> None:
    """Stage each chunk into ``source`` and run the query on everything staged so far.

    ``run(stream, step)`` starts the query on the file stream and waits for it; the
    query's checkpoint decides which files are new.
    """
    for i, chunk in enumerate(chunks):
        chunk.write.mode("overwrite").parquet(f"{source}/chunk-{i:04d}")
        stream = read_records(spark, f"{source}/*", schema=schema, streaming=True)
        run(stream, i)


def _run_keyed(spark: SparkSession, chunks: list[DataFrame], name: str, writer: Callable[..., Callable[[DataFrame, int], None]],
               states: list[LastRecords], run_dir: str, schema: T.StructType = RECORD_LOG) -> str:
    """Run a keyed job over chunks on one checkpoint, each start with its own form of the state; returns the sink."""
    sink = f"{run_dir}/sink"

    def run(stream: DataFrame, i: int) -> None:
        jobs.run_once(spark, lambda: jobs.start_batches(stream, writer(states[i], sink), states[i].checkpoint, name))

    replay_in_steps(spark, chunks, schema, run, f"{run_dir}/source")
    return sink


def _run_keyed_diff(spark: SparkSession, chunks: list[DataFrame], run_dir: str, *forms: list[StoredForm] | None) -> tuple[str, LastRecords]:
    """The difference job, restarted with each list of state forms in turn; returns its sink and final state."""
    forms = forms or (None,) * len(chunks)
    states = [keyed.record_state(f"{run_dir}/checkpoint", f) for f in forms]
    sink = _run_keyed(spark, chunks, "keyed_diff", keyed.keyed_diff_writer, states, run_dir)
    return sink, states[-1]


def _sink(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    """What a keyed job wrote; ``like`` has the same columns."""
    return jobs.read_batch_folders(spark, sink, like.schema).select(*like.columns)


def _diff_sink(spark: SparkSession, sink: str) -> DataFrame:
    return _sink(spark, sink, keyed_diff(spark.createDataFrame([], RECORD_LOG)))


def keyed_diff_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job as a stream: the log replayed in three arrival-ordered chunks."""
    log = records(spark, base_dir)
    sink, _ = _run_keyed_diff(spark, arrival_chunks(log, even_cuts(log, 3)), new_run_dir(spark, "keyed_diff_stream"))
    return _diff_sink(spark, sink)


def keyed_diff_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop the streaming difference midway and restart on the same checkpoint."""
    sink, _ = _run_keyed_diff(spark, arrival_chunks(records(spark, base_dir), [RESTART_CUT]), new_run_dir(spark, "keyed_diff_resume"))
    return _diff_sink(spark, sink)


def checkpoint_state_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming difference over the whole log, then read its state from the checkpoint."""
    chunks = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    _, state = _run_keyed_diff(spark, chunks, new_run_dir(spark, "checkpoint_state_read"))
    return state.read(spark).select(*LATEST_COLUMNS)


def _int_as_text() -> StoredForm:
    """An older form of the state, which held the int field as text."""
    return StoredForm(1, keyed.RECORD_FIELDS, store={"int_value": F.col("int_value").cast("string")},
                      load={"int_value": parse_int_text("int_value")})


def state_upgrade_retype(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart with the state's int field changed from text to int; old entries convert on read."""
    chunks = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    sink, _ = _run_keyed_diff(spark, chunks, new_run_dir(spark, "state_upgrade_retype"), [_int_as_text()],
                              [_int_as_text(), StoredForm(2, keyed.RECORD_FIELDS)])
    return _diff_sink(spark, sink)


def state_upgrade_add_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart with a state record that adds source_part (default -1); read the final state."""
    chunks = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    before = StoredForm(1, [f for f in keyed.RECORD_FIELDS if f != "source_part"], load={"source_part": F.lit(-1)})
    _, state = _run_keyed_diff(spark, chunks, new_run_dir(spark, "state_upgrade_add_field"), [before],
                               [before, StoredForm(2, keyed.RECORD_FIELDS)])
    return state.read(spark).select("rec_key", "seq", "source_part", "int_value", "decimal_text", "instant_ms")


def state_upgrade_drop_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart with a state record without option_text; read the final state."""
    chunks = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    before, after = StoredForm(1, keyed.RECORD_FIELDS), StoredForm(2, [f for f in keyed.RECORD_FIELDS if f != "option_text"])
    _, state = _run_keyed_diff(spark, chunks, new_run_dir(spark, "state_upgrade_drop_field"), [before], [before, after])
    return state.read(spark).select("rec_key", "seq", "arrived_at", "int_value", "decimal_text", "instant_ms", "nested", "list_items",
                                    "map_entries")


def state_migrate_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the job, migrate its state to a changed type on a new checkpoint, continue on unread input.

    The old checkpoint is only read, so it remains for rollback. The new query has its
    own source folder holding only rows after the cut, and its own sink.
    """
    before, after = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    _, old = _run_keyed_diff(spark, [before], new_run_dir(spark, "state_migrate_resume-old"), [_int_as_text()])
    new = new_run_dir(spark, "state_migrate_resume-new")
    keyed.record_state(f"{new}/checkpoint").seed(old.read(spark))
    sink, _ = _run_keyed_diff(spark, [after], new)
    return _diff_sink(spark, sink)


def with_previous_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arriving record beside its key's previous record, from a stream."""
    run_dir, log = new_run_dir(spark, "with_previous_stream"), records(spark, base_dir)
    chunks = arrival_chunks(log, even_cuts(log, 2))
    sink = _run_keyed(spark, chunks, "with_previous", keyed.with_previous_writer,
                      [keyed.record_state(f"{run_dir}/checkpoint")] * len(chunks), run_dir)
    return _sink(spark, sink, with_previous(spark.createDataFrame([], RECORD_LOG)))


def change_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts and updates of every key with the record before and after, published by a stream that restarts midway."""
    run_dir = new_run_dir(spark, "change_feed_stream")
    chunks = arrival_chunks(records(spark, base_dir), [RESTART_CUT])
    sink = _run_keyed(spark, chunks, "change_feed", keyed.change_feed_writer, [keyed.record_state(f"{run_dir}/checkpoint")] * 2, run_dir)
    return _sink(spark, sink, change_feed(spark.createDataFrame([], RECORD_LOG)))


def user_step_rows(pairs: DataFrame) -> DataFrame:
    """Each event with the type of the user's previous event and the time since."""
    return pairs.select("event_id", "user_id", "ts", "event_type", F.col("_prev").isNotNull().alias("has_previous"),
                        F.col("_prev.event_type").alias("previous_type"),
                        (ntz_micros("ts") - ntz_micros("_prev.ts")).alias("gap_us"))


def user_steps_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which step follows which, and after how long: events read as a stream, each beside the user's previous one."""
    run_dir, events = new_run_dir(spark, "user_steps_stream"), read_table(spark, base_dir, "events")
    state = LastRecords(f"{run_dir}/checkpoint", "user_id", EVENT_ORDER, [StoredForm(1, [])])
    first, last = events.agg(F.min("ts"), F.max("ts")).first()
    middle = first + (last - first) / 2 if first else None
    early = F.col("ts").isNull() | (F.col("ts") < F.lit(middle).cast("timestamp_ntz")) if middle else F.lit(True)

    def writer(state: LastRecords, sink: str) -> Callable[[DataFrame, int], None]:
        return keyed.pairs_writer(state, ["ts", "event_type"], user_step_rows, sink)

    sink = _run_keyed(spark, [events.where(early), events.where(~early)], "user_steps", writer, [state] * 2, run_dir, EVENTS)
    previous = events.limit(0).withColumn("_prev", F.struct("ts", "event_type"))
    return _sink(spark, sink, user_step_rows(previous))


LATEST_COLUMNS = ["rec_key", "seq", "arrived_at", *keyed.RECORD_FIELDS]


def latest_by_key_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest record per key maintained by a stream in update mode; updates applied in order."""
    ensure_stateful_settings(spark)
    run_dir = new_run_dir(spark, "latest_by_key_stream")
    updates, ck = f"{run_dir}/updates", f"{run_dir}/checkpoint"
    writer = jobs.batch_folder_writer({"u": (updates, lambda b: b)})

    def run(stream: DataFrame, i: int) -> None:
        jobs.run_once(spark, lambda: jobs.start_batches(keyed.latest_by_key_stream(stream), writer, ck,
                                                        "latest_by_key", "update"))

    log = records(spark, base_dir)
    replay_in_steps(spark, arrival_chunks(log, even_cuts(log, 2)), RECORD_LOG, run, f"{run_dir}/source")
    u = jobs.read_batch_folders(spark, updates, T.StructType([RECORD_LOG[c] for c in LATEST_COLUMNS]))
    cols = [c for c in LATEST_COLUMNS if c != "rec_key"]
    last = u.groupBy("rec_key").agg(F.max_by(F.struct(*cols), F.struct("batch_id", "arrived_at", "seq")).alias("_l"))
    return last.select("rec_key", *[F.col(f"_l.{c}").alias(c) for c in cols])


def order_violations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-order records per source partition, appended to a side sink by a stream."""
    ensure_stateful_settings(spark)
    run_dir = new_run_dir(spark, "order_violations_stream")
    sink, ck = f"{run_dir}/violations", f"{run_dir}/checkpoint"
    write = jobs.order_violations_writer(sink, f"{run_dir}/memory")

    def run(stream: DataFrame, i: int) -> None:
        jobs.run_once(spark, lambda: jobs.start_batches(stream, write, ck, "order_violations"))

    log = records(spark, base_dir)
    replay_in_steps(spark, arrival_chunks(log, even_cuts(log, 2)), RECORD_LOG, run, f"{run_dir}/source")
    return jobs.read_batch_folders(spark, sink, jobs.VIOLATION_OUTPUT).drop("batch_id")


INGEST_COLUMNS = ["seq", "arrived_at", "arrival_date", "source_part", "rec_key", "int_value", "dec",
                  "event_time", "nested", "option_text", "list_items", "entry_map"]


def record_log_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingest job as a stream: replays dropped across batches, quarantine as a second sink."""
    ensure_stateful_settings(spark)
    run_dir = new_run_dir(spark, "record_log_ingest_stream")
    table, quarantine = f"{run_dir}/table", f"{run_dir}/quarantine"

    def run(stream: DataFrame, i: int) -> None:
        jobs.run_once(spark, lambda: jobs.start_batches(stream, jobs.ingest_writer(table, quarantine, f"{run_dir}/seen"),
                                                        f"{run_dir}/checkpoint", "ingest"))

    log = records(spark, base_dir)
    replay_in_steps(spark, arrival_chunks(log, even_cuts(log, 2)), RECORD_LOG, run, f"{run_dir}/source")
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


def blob_decode_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the blob store while reading it as a stream; rows not ok also go to a quarantine."""
    ensure_stateful_settings(spark)
    fmt = record_format(spark, base_dir)
    run_dir = new_run_dir(spark, "blob_decode_stream")
    sink, quarantine = f"{run_dir}/decoded", f"{run_dir}/quarantine"
    blobs = read_table(spark, base_dir, "blob_store")
    source = f"{run_dir}/source"
    blobs.write.parquet(f"{source}/chunk-0000")
    stream = read_records(spark, f"{source}/*", schema=BLOB_STORE, streaming=True)
    d = decode_blobs(stream, fmt, keep=["blob_id", "owner_key", "state_name", "stored_at"])
    d = d.withColumn("level_int", F.col("level.member0")).withColumn("level_text", F.col("level.member1"))
    writer = jobs.batch_folder_writer({
        "ok": (sink, lambda b: b.select(*DECODED_COLUMNS)),
        "bad": (quarantine, lambda b: b.where(F.col("status") != "ok")
                .select("blob_id", "owner_key", "state_name", "status", "body")),
    })
    jobs.run_once(spark, lambda: jobs.start_batches(d, writer, f"{run_dir}/checkpoint", "blob_decode"))
    out = jobs.read_batch_folders(spark, sink, d.select(*DECODED_COLUMNS).schema)
    return out.select(*DECODED_COLUMNS)


def record_generate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo records as a rate-limited stream over the log's key space: one record per key per batch.

    The key table is numbered and written once; the stream then runs one available-now
    micro-batch of as many rows as there are keys, into a durable sink.
    """
    from keyflux.sources.generate import generate_stream, indexed_keys
    from keyflux.plans.common import write_and_read

    ensure_stateful_settings(spark)
    run_dir = new_run_dir(spark, "record_generate_stream")
    keys = write_and_read(indexed_keys(records(spark, base_dir)), "keys", path=f"{run_dir}/keys")
    n_keys = keys.count()
    stream = generate_stream(spark, keys, n_keys, rows_per_batch=max(n_keys, 1))
    sink = f"{run_dir}/sink"
    jobs.run_once(spark, lambda: jobs.start_stream(stream, sink, f"{run_dir}/checkpoint", "record_generate"))
    return spark.read.schema(RECORD_LOG).parquet(sink)


def unify_versions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unify versioned rows to the target while reading them as a stream; rows not ok quarantined too."""
    ensure_stateful_settings(spark)
    fmt = record_format(spark, base_dir)
    run_dir = new_run_dir(spark, "unify_versions_stream")
    sink, quarantine = f"{run_dir}/unified", f"{run_dir}/quarantine"
    rows = read_table(spark, base_dir, "versioned_rows")
    source = f"{run_dir}/source"
    rows.write.parquet(f"{source}/chunk-0000")
    stream = read_records(spark, f"{source}/*", schema=VERSIONED_ROWS, streaming=True)
    u = unify_versions(stream, "version_id", fmt.versions, fmt.target, keep=["row_id", "version_id"])
    writer = jobs.batch_folder_writer({
        "ok": (sink, lambda b: b),
        "bad": (quarantine, lambda b: b.where(F.col("status") != "ok")),
    })
    jobs.run_once(spark, lambda: jobs.start_batches(u, writer, f"{run_dir}/checkpoint", "unify_versions"))
    return jobs.read_batch_folders(spark, sink, u.schema).select(*u.columns)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): what the streams' sinks and saved state hold at the end.

_CUT_SQL = f"TIMESTAMPTZ '{RESTART_CUT}+00'"

KEYED_DIFF_STREAM_SQL = KEYED_DIFF_SQL

CHANGE_FEED_STREAM_SQL = CHANGE_FEED_SQL

USER_STEPS_STREAM_SQL = """
WITH rows AS (SELECT DISTINCT event_id, user_id, ts, event_type, value, props FROM events),
pairs AS (
    SELECT *, row_number() OVER w > 1 AS has_previous, lag(event_type) OVER w AS previous_type, lag(ts) OVER w AS previous_ts FROM rows
    WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST, value NULLS FIRST,
                 props NULLS FIRST))
SELECT event_id, user_id, ts, event_type, has_previous, previous_type, epoch_us(ts) - epoch_us(previous_ts) AS gap_us FROM pairs
"""

LATEST_RECORD_PER_KEY_SQL = f"""
SELECT rec_key, seq, arrived_at, source_part, int_value, decimal_text, instant_ms, nested, option_text,
       list_items, map_entries FROM ({LATEST_BY_KEY_SQL})
"""

WITH_PREVIOUS_STREAM_SQL = f"SELECT * FROM ({WITH_PREVIOUS_SQL}) WHERE prev_seq IS NOT NULL"

ORDER_VIOLATIONS_STREAM_SQL = ORDER_VIOLATIONS_SQL

RECORD_LOG_INGEST_STREAM_SQL = RECORD_LOG_INGEST_SQL

UNIFY_VERSIONS_STREAM_SQL = UNIFY_VERSIONS_SQL

KEYED_DIFF_AFTER_CUT_SQL = f"SELECT * FROM ({KEYED_DIFF_SQL}) WHERE arrived_at >= timezone('UTC', {_CUT_SQL})"

STATE_AFTER_ADD_FIELD_SQL = f"""
SELECT rec_key, seq, CASE WHEN arrived_at >= timezone('UTC', {_CUT_SQL}) THEN source_part ELSE -1 END AS source_part,
       int_value, decimal_text, instant_ms
FROM ({LATEST_BY_KEY_SQL})
"""

STATE_AFTER_DROP_FIELD_SQL = f"""
SELECT rec_key, seq, arrived_at, int_value, decimal_text, instant_ms, nested, list_items, map_entries
FROM ({LATEST_BY_KEY_SQL})
"""
