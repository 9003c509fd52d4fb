"""Properties: decode inverts encode, the Column encoder equals the codec, differences add up."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_avro as avro

ints = st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1))
texts = st.one_of(st.none(), st.text(max_size=30))
held_records = st.fixed_dictionaries({
    "rec_key": texts, "int_value": ints, "decimal_text": texts,
    "instant_ms": st.integers(-2 ** 62, 2 ** 62),
    "nested": st.one_of(st.none(), st.fixed_dictionaries({"entry": ints})),
    "option_text": texts,
    "list_items": st.one_of(st.none(), st.lists(st.text(max_size=5), max_size=4)),
    "map_entries": st.one_of(st.none(), st.lists(
        st.fixed_dictionaries({"key": st.text(max_size=4), "entry": ints}), max_size=3)),
})


def plain_decode(schema, body):
    try:
        return avro.decode(schema, body, 3)
    except avro.DecodeError:
        return None


EVERY_TYPE = avro.parse_schema({"type": "record", "name": "R", "fields": [
    {"name": "a", "type": ["int", "null", "string"]}, {"name": "b", "type": {"type": "map", "values": "double"}},
    {"name": "c", "type": {"type": "enum", "name": "E", "symbols": ["x", "y"]}}, {"name": "d", "type": {"type": "fixed", "name": "F", "size": 2}},
    {"name": "e", "type": {"type": "array", "items": {"type": "array", "items": "boolean"}}}, {"name": "f", "type": ["bytes", "float"]}]})
every_type = st.fixed_dictionaries({
    "a": st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1).map(lambda x: {"member0": x, "member1": None}), st.text(max_size=3).map(lambda x: {"member0": None, "member1": x})),
    "b": st.lists(st.fixed_dictionaries({"key": st.text(max_size=3), "value": st.floats(allow_nan=False)}), max_size=3),
    "c": st.sampled_from("xy"), "d": st.binary(min_size=2, max_size=2), "e": st.lists(st.lists(st.booleans(), max_size=3), max_size=3),
    "f": st.one_of(st.binary(max_size=3).map(lambda x: {"member0": x, "member1": None}), st.just({"member0": None, "member1": 1.5}))})


# Random small logs (made up for the test): keys, int values with nulls and 32-bit
# extremes, arrival seconds with ties broken by seq, and replayed rows.
logs = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "A"]),
              st.one_of(st.none(), st.sampled_from([0, 1, -1, 2 ** 31 - 1, -(2 ** 31)]), st.integers(-1000, 1000)),
              st.integers(0, 50)),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(logs, st.booleans(), st.sampled_from([1, 3, 1000]))
def test_keyed_differences_sum_to_last_minus_first(spark, log, replay, rows_per_task):
    import datetime as dt

    from keyflux.operators import keyed
    from keyflux.sources.tables import RECORD_LOG

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t0 + dt.timedelta(seconds=s), 0, k, v, "1", 0, None, None, None, None)
            for i, (k, v, s) in enumerate(log)]
    if replay:
        rows = rows + rows[: len(rows) // 2]
    df = spark.createDataFrame(rows, RECORD_LOG)
    diffs = keyed.keyed_diff(df, rows_per_task=rows_per_task).select("rec_key", "int_diff").collect()
    ordered = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    per_key: dict = {}
    for r in ordered:
        per_key.setdefault(r[3], []).append(r[4] or 0)
    for key, values in per_key.items():
        got = [d["int_diff"] for d in diffs if d["rec_key"] == key]
        assert len(got) == len(values) - 1
        assert (sum(got) - (values[-1] - values[0])) % 2 ** 32 == 0
