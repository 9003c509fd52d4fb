"""Keyed differences: the hand-worked table, odd rows, hot-key splitting and equivalences."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from keyed_rows import T0, WORKED, WORKED_DIFFS, frame_of, record
from keyflux.operators import keyed
from keyflux.operators.ordered import split_hot_groups
from keyflux.plans.common import records
from keyflux.session import new_run_dir
from keyflux.streaming import jobs, keyed as skeyed, last_records
from keyflux.plans.stream_jobs import replay_in_steps
from keyflux.sources.tables import RECORD_LOG


def _diffs(df):
    return {r["seq"]: (r["int_diff"], r["dec_diff"]) for r in df.collect()}


def test_worked_table(spark):
    got = _diffs(keyed.keyed_diff(frame_of(spark, WORKED)))
    assert set(got) == set(WORKED_DIFFS)
    for seq, (i, d) in WORKED_DIFFS.items():
        assert got[seq][0] == i
        assert got[seq][1] == decimal.Decimal(d)


def test_final_state_is_last_rows(spark):
    last = keyed.latest_by_key(frame_of(spark, WORKED)).collect()
    assert {r["rec_key"]: r["seq"] for r in last} == {"a": 6, "b": 2, "c": 8}


def test_replays_nulls_and_keys_that_differ_by_case(spark):
    rows = WORKED + [WORKED[2], WORKED[2],                       # copies of seq 3
                     record(9, None, 20, None, None), record(10, None, 21, 3, "bad"),
                     record(11, "A", 22, 1, "1"), record(12, "a ", 23, 1, "1")]
    got = _diffs(keyed.keyed_diff(frame_of(spark, rows)))
    assert set(got) == set(WORKED_DIFFS) | {10}
    assert got[10] == (3, None)   # null int reads 0; invalid decimal text gives null


@pytest.mark.parametrize("rows_per_task", [1, 2, 3])
def test_hot_key_split_gives_the_same_rows(spark, rows_per_task):
    rows = [record(i, "hot" if i % 5 else f"k{i % 3}", i, (i * 7919) % 1000, f"{i}.5", instant_s=(i * 37) % 50)
            for i in range(1, 120)]
    rows += [rows[10], rows[40]]
    df = frame_of(spark, rows)
    whole = sorted(map(tuple, keyed.keyed_diff(df).collect()))
    split = sorted(map(tuple, keyed.keyed_diff(df, rows_per_task=rows_per_task).collect()))
    assert whole == split
    lw = sorted(map(tuple, keyed.late_rows_per_key(df).collect()))
    ls = sorted(map(tuple, keyed.late_rows_per_key(df, rows_per_task=rows_per_task).collect()))
    assert lw == ls
    ew = sorted(map(tuple, keyed.event_time(df).collect()))
    es = sorted(map(tuple, keyed.event_time(df, rows_per_task=rows_per_task).collect()))
    assert ew == es


def test_differences_add_up(spark):
    rows = [record(i, f"k{i % 4}", i, (i * 1103515245) % (2 ** 31), "1") for i in range(1, 200)]
    df = frame_of(spark, rows)
    totals = {r["rec_key"]: r["int_total"] for r in keyed.key_change_totals(df).collect()}
    first = {}
    last = {}
    for r in rows:
        first.setdefault(r[3], r[4])
        last[r[3]] = r[4]
    for k, t in totals.items():
        assert (t - (last[k] - first[k])) % (2 ** 32) == 0


@pytest.mark.parametrize("cuts", [[], [30], [10, 11, 50]])
def test_stream_equals_batch_for_any_arrival_split(spark, cuts):
    rows = [record(i, "hot" if i % 2 else f"k{i % 5}", i, i * 3, f"{i}", instant_s=(i * 13) % 40)
            for i in range(1, 70)] + [record(7, "hot", 7, 21, "7", instant_s=(7 * 13) % 40)]
    df = frame_of(spark, rows)
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrived_at") >= T0 + dt.timedelta(seconds=lo))
        if hi is not None:
            cond = cond & (F.col("arrived_at") < T0 + dt.timedelta(seconds=hi))
        chunks.append(df.where(cond))
    run = new_run_dir(spark, "test-stream-split")
    sink, ck = f"{run}/sink", f"{run}/ck"

    state = skeyed.record_state(ck)

    def go(stream, i):
        writer = skeyed.keyed_diff_writer(state, sink)
        jobs.await_done(jobs.start_batches(skeyed.with_event_time(stream), writer, ck, "keyed_diff"))

    replay_in_steps(spark, chunks, RECORD_LOG, go, f"{run}/source")
    expected = keyed.keyed_diff(df)
    assert sorted(map(tuple, jobs.read_batch_folders(spark, sink, expected.schema).drop("batch_id").collect())) == sorted(map(tuple, expected.collect()))
    assert {r["rec_key"]: r["seq"] for r in state.read(spark).collect()} == \
        {r["rec_key"]: r["seq"] for r in keyed.latest_by_key(df).collect()}


def test_a_large_batch_is_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(jobs, "DEFAULT_ROWS_PER_PART", 50)
    run, batch = new_run_dir(spark, "test-stream-parts"), frame_of(spark, [record(i, f"k{i % 200}", i, i, f"{i}") for i in range(2400)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        skeyed.keyed_diff_writer(skeyed.record_state(f"{run}/ck"), f"{run}/sink")(batch, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = [r["count"] for r in spark.read.parquet(f"{run}/sink").groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 2200 and max(rows) < 200


def test_stream_keeps_records_that_come_late_apart(spark):
    rows = [record(i, key, i, i * i, f"{i}") for key in ("a", None) for i in range(1, 9)]
    run = new_run_dir(spark, "test-stream-late")
    state = skeyed.record_state(f"{run}/ck")
    write = skeyed.keyed_diff_writer(state, f"{run}/sink")
    # Records 3 and 4 come after 5 and 6; record 6 comes twice. Batch 1 runs again after a failure.
    for batch_id, seqs in ((0, (1, 2, 5, 6)), (1, (3, 4, 6, 7, 8)), (1, (3, 4, 6, 7, 8)), (2, (3,))):
        write(frame_of(spark, [r for r in rows if r[0] in seqs]), batch_id)
    schema = keyed.keyed_diff(frame_of(spark, [])).schema
    got = sorted((r["rec_key"] or "", r["seq"], r["int_diff"]) for r in jobs.read_batch_folders(spark, f"{run}/sink", schema).collect())
    assert got == [(k, *x) for k in ("", "a") for x in ((2, 3), (5, 21), (6, 11), (7, 13), (8, 15))]
    late = jobs.read_batch_folders(spark, f"{run}/sink-behind", RECORD_LOG).select("batch_id", "seq", "rec_key").collect()
    assert sorted((b, s) for b, s, _ in late) == [(1, 3), (1, 3), (1, 4), (1, 4), (2, 3), (2, 3)]
    assert {r["seq"] for r in state.read(spark).collect()} == {8}


def test_last_records_survive_many_batches_and_changes_of_form(spark, monkeypatch):
    monkeypatch.setattr(last_records, "FULL_EVERY", 3)
    old = last_records.StoredForm(1, ["value"], store={"value": F.col("value").cast("string")},
                                  load={"value": F.col("value").cast("long"), "kind": F.lit("none")})
    new = last_records.StoredForm(2, ["value", "kind"])
    path, expected = new_run_dir(spark, "test-forms"), {}
    for batch in range(8):
        state = last_records.LastRecords(path, "k", ["at"], [old] if batch < 4 else [old, new])
        rows = [(f"k{batch % 5}", batch, 10 * batch, "new"), (None, batch, batch, "new")]
        state.write(spark.createDataFrame(rows, "k string, at long, value long, kind string"), batch)
        expected |= {k: (at, value, kind if batch >= 4 else "none") for k, at, value, kind in rows}
        if batch == 5:
            assert {r.at for r in state.read(spark, 5).collect()} == {0, 1, 2, 3, 4}  # as if the batch ran again
    assert {r.k: (r.at, r.value, r.kind) for r in state.read(spark).collect()} == expected


def test_order_violations_carry_the_maximum_from_batch_to_batch(spark):
    instants = {1: 10, 2: 30, 3: 20, 4: 25, 5: 31, 6: 5}
    rows = [record(seq, "a", seq, 0, "0", instant_s=s) for seq, s in instants.items()] + [record(7, "a", 0, 0, "0", part=1)]
    run = new_run_dir(spark, "test-violations")
    found = f"{run}/found"
    write = jobs.order_violations_writer(found, f"{run}/memory")
    # Batch 1 runs again after a failure; the last batch brings copies of earlier records.
    for batch_id, batch in ((0, rows[:3]), (1, rows[3:5]), (1, rows[3:5]), (2, [*rows[5:], rows[0], rows[2]])):
        write(frame_of(spark, batch), batch_id)
    got = {(r["seq"], r["lag_ms"]) for r in jobs.read_batch_folders(spark, found, jobs.VIOLATION_OUTPUT).collect()}
    assert got == {(3, 10_000), (4, 5_000), (6, 26_000)}


@pytest.mark.parametrize("seconds", [lambda i: i, lambda i: 7, lambda i: 0 if i else 10 ** 6])
def test_hot_key_is_cut_into_ranges_of_like_size(spark, seconds):
    rows = frame_of(spark, [record(i, "hot" if i % 4 else f"k{i}", seconds(i), i, "0") for i in range(8000)])
    split, hot = split_hot_groups(rows, ["rec_key"], keyed.arrival_order(), rows_per_task=500)
    sizes = [r["count"] for r in split.where("rec_key = 'hot'").groupBy("_kf_bucket").count().collect()]
    assert hot and sum(sizes) == 6000 and max(sizes) <= 1000
    assert split.where("rec_key != 'hot'").agg(F.max("_kf_bucket")).first()[0] == 0


def test_plan_has_one_exchange_without_hot_keys(spark, sf0001):
    plan = keyed.keyed_diff(records(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_widened_difference_does_not_wrap(spark):
    got = {r["seq"]: r["int_diff"] for r in keyed.keyed_diff(frame_of(spark, WORKED), overflow="widen").collect()}
    assert got[8] == -2147483648 - 1
    assert got[3] == 15


def test_corrected_differences_need_no_more_corrections(spark, sf0001):
    from keyflux.plans.keyed_jobs import keyed_diff_backfill

    run = new_run_dir(spark, "test-backfill")
    assert {r.op for r in keyed_diff_backfill(spark, sf0001, run).collect()} == {"insert", "update"}
    right, corrected = keyed.keyed_diff(records(spark, sf0001)), spark.read.parquet(f"{run}/corrected")
    assert keyed.diff_corrections(right, corrected).count() == 0 and corrected.count() == right.count()
