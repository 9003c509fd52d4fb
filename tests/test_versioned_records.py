"""The record-version cases: encode, decode, evolve and frame, with fixed byte vectors.

Schemas V1 to V4 are small records in namespace ``testit``; V2 adds an int-or-string
field with default 53, V3 turns the string into a string-or-int union, V4 renames
the record and puts a one-branch union in front.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import plain_avro as avro
from keyflux.functions.binary import bytes_lit, encode_record, frame
from keyflux.operators import blobs as bl
from keyflux.operators import evolution as ev
from keyflux.sources.registry import RecordFormat

V1 = {"type": "record", "name": "Version1", "namespace": "testit",
      "fields": [{"name": "foo", "type": "string", "default": ""}]}
V2 = {"type": "record", "name": "Version1", "namespace": "testit",
      "fields": [{"name": "foo", "type": "string", "default": "pop"},
                 {"name": "bar", "type": ["int", "string"], "default": 53}]}
V3 = {"type": "record", "name": "Version1", "namespace": "testit",
      "fields": [{"name": "foo", "type": ["string", "int"], "default": ""}]}
V4 = {"type": "record", "name": "Version4", "namespace": "testit",
      "fields": [{"name": "baz", "type": ["string"], "default": ""},
                 {"name": "foo", "type": "string", "default": ""}]}

FINGERPRINTS = {
    1: "ee3aece279f4cff2f4fe83da805b39eba179282b0e36c9592f4ffadfa42bd237",
    2: "66ce2300ab390c37051173ee412f5f3739498d7ae4f578e5bd87bb4476848de1",
    3: "5d6adf4e731a10ee2509b8264f516855e2a41d8ba8dc3f8132d20efb4404e8ad",
    4: "8e6876bcff151ff98295e20713cd01a32b18443899ac7a764d418e4029618d80",
}


def parsed(s):
    return avro.parse_schema(json.dumps(s))


def test_canonical_form_and_fingerprints():
    assert avro.canonical_form(parsed(V1)) == \
        '{"name":"testit.Version1","type":"record","fields":[{"name":"foo","type":"string"}]}'
    for v, s in {1: V1, 2: V2, 3: V3, 4: V4}.items():
        assert avro.fingerprint(parsed(s)).hex() == FINGERPRINTS[v]


@pytest.mark.parametrize("schema,value,payload", [
    (V1, {"foo": "foo"}, "06666f6f"),
    (V1, {"foo": "10"}, "043130"),
    (V2, {"foo": "foo", "bar": {"member0": 53, "member1": None}}, "06666f6f006a"),
    (V3, {"foo": {"member0": None, "member1": 10}}, "0214"),
    (V4, {"baz": "baz", "foo": "foo"}, "000662617a06666f6f"),
])
def test_payload_bytes_and_round_trip(schema, value, payload):
    s = parsed(schema)
    assert avro.encode(s, value).hex() == payload
    assert avro.decode(s, bytes.fromhex(payload)) == value


def test_frame_lengths():
    fp = avro.fingerprint(parsed(V1))
    assert avro.frame(fp, bytes.fromhex("06666f6f"))[:4].hex() == "00000024"
    assert avro.frame(fp, bytes.fromhex("043130"))[:4].hex() == "00000023"


def test_unknown_writer_read_as_target():
    v1 = parsed(V1)
    assert avro.decode(v1, bytes.fromhex("06666f6f006a")) == {"foo": "foo"}
    assert avro.decode(v1, bytes.fromhex("000662617a06666f6f")) == {"foo": ""}
    with pytest.raises(avro.DecodeError):
        avro.decode(parsed(V2), bytes.fromhex("06666f6f"))


def test_column_encoder_matches_codec(spark):
    df = spark.createDataFrame([("foo",), ("10",), ("",), ("é" * 70,)], "foo string")
    s = parsed(V1)
    got = df.select(encode_record({"foo": F.col("foo")}, s).alias("b")).collect()
    assert [bytes(r["b"]) for r in got] == [avro.encode(s, {"foo": x}) for x in ["foo", "10", "", "é" * 70]]


def _frames(spark, rows):
    """Framed blobs written under their own versions, as a blob_store-shaped frame."""
    out = []
    for i, (schema, value) in enumerate(rows):
        s = parsed(schema)
        out.append((i, bytearray(avro.frame(avro.fingerprint(s), avro.encode(s, value)))))
    return spark.createDataFrame(out, "blob_id long, body binary")


def _fmt(history, target):
    """A lineage with the history's versions and the target registered last (duplicates collapse)."""
    order = []
    for x in history + [target]:
        if x not in order:
            order.append(x)
    versions = {i + 1: parsed(x) for i, x in enumerate(order)}
    return RecordFormat(versions, order.index(target) + 1, {v: avro.fingerprint(x) for v, x in versions.items()})


@pytest.mark.parametrize("written,history,target,expected", [
    ((V1, {"foo": "foo"}), [V1], V1, {"foo": "foo"}),
    ((V1, {"foo": "foo"}), [V1, V2], V2, {"foo": "foo", "bar": (53, None)}),
    ((V2, {"foo": "foo", "bar": {"member0": 53, "member1": None}}), [V2], V1, {"foo": "foo"}),
    ((V4, {"baz": "baz", "foo": "foo"}), [V4], V1, {"foo": "foo"}),
])
def test_framed_decode_resolves_to_target(spark, written, history, target, expected):
    fmt = _fmt(history, target)
    got = bl.decode_blobs(_frames(spark, [written]), fmt).collect()[0]
    assert got["status"] == "ok"
    for k, v in expected.items():
        val = got[k]
        assert (tuple(val) if isinstance(v, tuple) else val) == v


def test_change_type_through_union_then_convert(spark):
    fmt = _fmt([V1], V3)
    row = bl.decode_blobs(_frames(spark, [(V1, {"foo": "10"})]), fmt).collect()[0]
    assert row["status"] == "ok" and tuple(row["foo"]) == ("10", None)
    df = spark.createDataFrame([((row["foo"][0], row["foo"][1]),)], "foo struct<member0:string,member1:int>")
    value, ok = ev.convert_union_to_int(F.col("foo"), "member1", "member0")
    assert df.select(value.alias("v"), ok.alias("ok")).first() == (10, True)


def test_unknown_fingerprint_is_quarantined_not_guessed(spark):
    fmt = _fmt([V1], V1)
    row = bl.decode_blobs(_frames(spark, [(V4, {"baz": "baz", "foo": "foo"})]), fmt).collect()[0]
    assert row["status"] == "unknown_writer" and row["foo"] is None
    as_target = bl.decode_blobs(_frames(spark, [(V4, {"baz": "baz", "foo": "foo"})]), fmt,
                                on_unknown="target").collect()[0]
    assert as_target["status"] == "ok" and as_target["foo"] == ""


def test_malformed_frames(spark):
    fmt = _fmt([V1], V1)
    good = avro.frame(avro.fingerprint(parsed(V1)), bytes.fromhex("06666f6f"))
    # Made-up corrupt bodies for the test: cut short, wrong length prefix, null.
    df = spark.createDataFrame([(1, bytearray(good[:20])), (2, bytearray(b"\x00\x00\x00\x99" + good[4:])),
                                (3, None), (4, bytearray(good))], "blob_id long, body binary")
    got = {r["blob_id"]: r["status"] for r in bl.decode_blobs(df, fmt).collect()}
    assert got == {1: "short", 2: "length_mismatch", 3: "null", 4: "ok"}


def test_rewrite_is_idempotent(spark):
    fmt = _fmt([V1, V3], V2)
    df = _frames(spark, [(V1, {"foo": "a"}), (V3, {"foo": {"member0": "b", "member1": None}})])
    once = bl.rewrite_blobs(bl.decode_blobs(df, fmt), fmt).select("blob_id", "body")
    twice = bl.rewrite_blobs(bl.decode_blobs(once, fmt), fmt).select("blob_id", "body")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    v2 = parsed(V2)
    bodies = {r["blob_id"]: bytes(r["body"]) for r in once.collect()}
    assert avro.decode(v2, bodies[0], 36) == {"foo": "a", "bar": {"member0": 53, "member1": None}}


def test_evolution_fails_while_planning_when_no_default(spark):
    no_default = {"type": "record", "name": "X", "fields": [{"name": "foo", "type": "string"},
                                                             {"name": "new", "type": "int"}]}
    df = spark.createDataFrame([("a",)], "foo string")
    with pytest.raises(ev.EvolutionError, match="new"):
        ev.evolve(df, parsed(V1), parsed(no_default))


def test_frame_column_matches_codec(spark):
    s = parsed(V1)
    df = spark.createDataFrame([("foo",)], "foo string")
    b = df.select(frame(F.concat(bytes_lit(avro.fingerprint(s)), encode_record({"foo": F.col("foo")}, s)))).first()[0]
    assert bytes(b) == avro.frame(avro.fingerprint(s), bytes.fromhex("06666f6f"))
