"""Single rows at the edges of the rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T

from keyflux.functions.text import parse_decimal_text, parse_int_text
from keyflux.plans import keyed_jobs, version_jobs
from keyflux.plans.stream_jobs import arrival_chunks
from keyflux.session import new_run_dir
from keyflux.sources.tables import EVENTS, RECORD_LOG, read_records, read_table
from keyflux.streaming import jobs


def test_line_break_after_a_number_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), ("1.5\r\n",), ("7",)], "x string")
    assert [tuple(r) for r in rows.select(parse_int_text("x"), parse_decimal_text("x").cast("double")).collect()] == [
        (None, None), (None, None), (7, 7.0)]


def test_null_label_becomes_a_union_of_nulls(spark, odd_dir):
    labels = read_table(spark, odd_dir, "versioned_rows").where("version_id = 1 and label is null").select("row_id")
    found = version_jobs.evolve_union(spark, odd_dir).join(labels, "row_id")
    assert found.count() > 0 and found.where("label_u is null or label_u.member0 is not null").count() == 0


def test_ingest_keeps_records_that_come_days_late(spark, sf0001):
    log = read_table(spark, sf0001, "record_log")
    run = new_run_dir(spark, "late_ingest")
    cuts = ["2026-03-08 00:00:00", "2026-03-16 00:00:00", "2026-03-24 00:00:00"]
    for i, chunk in enumerate(reversed(arrival_chunks(log, cuts))):  # the oldest days last
        chunk.write.parquet(f"{run}/source/chunk-{i}")
        stream = read_records(spark, f"{run}/source/*", schema=RECORD_LOG, streaming=True)
        writer = jobs.ingest_writer(f"{run}/table", f"{run}/quarantine", f"{run}/seen")
        jobs.run_once(spark, lambda: jobs.start_batches(stream, writer, f"{run}/checkpoint", "late_ingest"))
    stored = [spark.read.parquet(f"{run}/{t}").select("seq") for t in ("table", "quarantine")]
    assert all(s.count() == s.distinct().count() for s in stored) and stored[1].count() > 0
    assert stored[0].union(stored[1]).exceptAll(log.select("seq").distinct()).count() == 0
    assert stored[0].count() + stored[1].count() == log.select("seq").distinct().count()


def test_text_after_an_object_spoils_it(spark, tmp_path):
    props = ['{"k": 5}', '{"k": 5} x', '{"k": 5},{"k": 6}', '{"k": 7}', None]
    rows = [(i, dt.datetime(2024, 1, 1 + i), 1, "view", 1.0, p) for i, p in enumerate(props)]
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{tmp_path}/events.parquet")
    assert [r.k_diff for r in keyed_jobs.user_event_diff(spark, str(tmp_path)).orderBy("event_id").collect()] == [-5, 0, 7, -7]
