"""Named jobs that archive events as records of a type of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.timeutil import ntz_micros, ntz_of_millis
from keyflux.operators.archive import RecordType, archive, read_archive
from keyflux.plans.common import write_and_read
from keyflux.plans.keyed_jobs import event_counter
from keyflux.session import new_run_dir
from keyflux.sources.tables import read_table

UPGRADE = "2024-01-16 00:00:00"  # events from then on are archived under the newer type


def _record(*fields: tuple) -> dict:
    return {"type": "record", "name": "UserEvent", "namespace": "demo.tagging",
            "fields": [{"name": name, "type": kind, **more} for name, kind, more in fields]}


def _at_ms() -> Column:
    micros = ntz_micros("ts")
    return F.coalesce(((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long"), F.lit(0))


def _amount() -> Column:
    return F.col("value").try_cast("decimal(38,2)")


def user_event() -> RecordType:
    """Times in milliseconds, 0 for none, and amounts as text with two decimals."""
    return RecordType(_record(("event_id", "long", {}), ("user_id", ["null", "long"], {}), ("at_ms", "long", {}), ("event_type", ["null", "string"], {}),
                              ("amount", ["null", "string"], {}), ("props", ["null", "string"], {})),
                      {"at_ms": _at_ms(), "amount": _amount().cast("string")})


def newer_user_event() -> RecordType:
    """``event_type`` is called kind, amounts are whole cents, and the counter stands in for the properties."""
    cents = F.struct((_amount() * 100).cast("long").alias("member0"), F.lit(None).cast("string").alias("member1"))
    return RecordType(_record(("event_id", "long", {}), ("user_id", ["null", "long"], {}), ("at_ms", "long", {}),
                              ("kind", ["null", "string"], {"aliases": ["event_type"]}), ("amount", ["null", "long", "string"], {}),
                              ("k", "int", {"default": 53})),
                      {"at_ms": _at_ms(), "kind": F.col("event_type"), "amount": F.when(_amount().isNotNull(), cents),
                       "k": F.coalesce(event_counter(), F.lit(0))})


def events_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all events as framed, fingerprinted records; the archive is read back into a table beside it."""
    run = new_run_dir(spark, "events_archive")
    archived = write_and_read(archive(read_table(spark, base_dir, "events"), user_event(), ["event_id"]), "archive", path=f"{run}/archive")
    restored_events(archived).write.parquet(f"{run}/restored")
    return archived


def restored_events(archived: DataFrame) -> DataFrame:
    """The events of an archive; a missing time comes back as 1970, and times and amounts as precise as they were stored."""
    load = {"event_id": F.col("event_id"), "ts": ntz_of_millis("at_ms"), "user_id": F.col("user_id"), "event_type": F.col("event_type"),
            "value": F.col("amount").cast("double"), "props": F.col("props")}
    return read_archive(archived.select("body"), [user_event()], load).drop("writer", "status")


def events_archive_upgrade(spark: SparkSession, base_dir: str) -> DataFrame:
    """One table from an archive whose record type changed midway, each event read as the newer type."""
    events, run = read_table(spark, base_dir, "events"), new_run_dir(spark, "events_archive_upgrade")
    new = F.coalesce(F.col("ts") >= F.lit(UPGRADE).cast("timestamp_ntz"), F.lit(False))
    for i, (rows, kind) in enumerate(((events.where(~new), user_event()), (events.where(new), newer_user_event()))):
        archive(rows, kind).write.parquet(f"{run}/archive/part={i}")
    archived = spark.read.parquet(f"{run}/archive").select("body")
    cents = F.coalesce(F.col("amount.member0"), (F.col("amount.member1").try_cast("decimal(38,2)") * 100).cast("long"))
    load = {name: F.col(name) for name in ("event_id", "user_id", "at_ms", "kind")} | {"amount_cents": cents, "k": F.col("k")}
    rows = read_archive(archived, [user_event(), newer_user_event()], load)
    return rows.select("event_id", F.when(F.col("writer") == 1, "new").otherwise("old").alias("writer"), "user_id", "at_ms", "kind", "amount_cents", "k")


EVENTS_ARCHIVE_UPGRADE_SQL = f"""
WITH e AS (SELECT *, COALESCE(ts >= TIMESTAMP '{UPGRADE}', false) AS new,
                  CASE WHEN json_valid(props) AND TRY(json_type(props, '$.k')) IN ('UBIGINT', 'BIGINT')
                       THEN TRY_CAST(TRY(json_extract_string(props, '$.k')) AS INTEGER) END AS own FROM events)
SELECT event_id, CASE WHEN new THEN 'new' ELSE 'old' END AS writer, user_id, COALESCE(epoch_us(ts) // 1000, 0) AS at_ms, event_type AS kind,
       CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(30, 2)) * 100 AS BIGINT) AS amount_cents, CASE WHEN new THEN COALESCE(own, 0) ELSE 53 END AS k
FROM e
"""
