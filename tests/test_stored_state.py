"""Archives, upgrade preflight, recovery and rollback against a plain decode of every blob."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import plain_avro as avro
from compare import norm
from keyflux.plans import archive_jobs, blob_jobs
from keyflux.sources.tables import read_table


def plain_records(spark, base: str, table: str, registry: str) -> list[tuple]:
    """(row, writer version or None, record or None) of every blob with a whole frame."""
    known = {bytes(r.fingerprint): (r.version_id, avro.parse_schema(r.schema_json)) for r in read_table(spark, base, registry).collect()}
    out = []
    for r in read_table(spark, base, table).collect():
        if r.body is None or len(r.body) < 36 or int.from_bytes(r.body[:4], "big") != len(r.body) - 4:
            continue
        version, schema = known.get(bytes(r.body[4:36]), (None, None))
        try:
            out.append((r, version, schema and avro.decode(schema, bytes(r.body), 36)))
        except avro.DecodeError:
            out.append((r, version, None))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd_dir):
    return {"sf0.01": sf001, "odd": odd_dir}[request.param]


def test_preflight_counts_equal_a_plain_decode(spark, base):
    def fits(writer: int, record: dict | None, target: int) -> bool:
        if record is None:
            return False
        label = record.get("label")
        number = isinstance(label, dict) and label["member1"] is not None  # only version 3 holds numbers there
        return writer == target or not number

    blobs = plain_records(spark, base, "blob_store", "schema_registry")
    total = Counter(v for _, v, _ in blobs)
    readable = Counter((t, v) for _, v, record in blobs for t in (1, 2, 3, 4) if fits(v, record, t))
    expected = {(t, v, n, readable[t, v], n - readable[t, v]) for t in (1, 2, 3, 4) for v, n in total.items()}
    assert {tuple(r) for r in blob_jobs.upgrade_preflight(spark, base).collect()} == expected


def test_archived_events_come_back(spark, base):
    archived = archive_jobs.events_archive(spark, base)
    events = read_table(spark, base, "events")
    schema = archive_jobs.user_event().parsed
    expected = Counter()
    for e in events.collect():
        ms = 0 if e.ts is None else (e.ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        record = {"event_id": e.event_id, "user_id": e.user_id, "at_ms": ms, "event_type": e.event_type, "props": e.props}
        expected[tuple(record.values())] += 1
    got = Counter()
    for r in archived.collect():
        assert bytes(r.body[:36]) == (len(r.body) - 4).to_bytes(4, "big") + avro.fingerprint(schema)
        record = avro.decode(schema, bytes(r.body), 36, require_end=True)
        assert record["event_id"] == r.event_id and (record["amount"] is None or record["amount"][-3] == ".")
        got[tuple(v for k, v in record.items() if k != "amount")] += 1
    assert got == expected
    back = archive_jobs.restored_events(archived).select("event_id", "user_id", "event_type", "props", F.round("value", 2))
    stored = events.select("event_id", "user_id", "event_type", "props", F.round("value", 2))
    assert back.count() == stored.count() and back.exceptAll(stored).isEmpty()
