"""Column-level evolution agrees with Avro's own resolution (the Java library shipped with Spark).

Each case encodes one record under the writer schema with the payload codec, lets
Avro's GenericDatumReader resolve the bytes to the target schema on the Spark
driver, and compares that with ``evolve_column`` applied to the same record as a row.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import plain_avro as avro
from keyflux.operators.evolution import evolve_column

NESTED = {"type": "record", "name": "Nested", "fields": [{"name": "entry", "type": ["null", "int"], "default": None}]}
NESTED_WIDE = {"type": "record", "name": "Nested", "fields": [
    {"name": "entry", "type": ["null", "long"], "default": None},
    {"name": "unit", "type": "string", "default": "count"}]}

CASES = [
    # (writer, target, value in writer storage form)
    ({"type": "record", "name": "R", "fields": [{"name": "foo", "type": "string"}]},
     {"type": "record", "name": "R", "fields": [{"name": "foo", "type": "string"},
                                               {"name": "bar", "type": ["int", "string"], "default": 53}]},
     {"foo": "foo"}),
    ({"type": "record", "name": "R", "fields": [{"name": "foo", "type": "string"},
                                               {"name": "bar", "type": ["int", "string"]}]},
     {"type": "record", "name": "R", "fields": [{"name": "foo", "type": "string"}]},
     {"foo": "x", "bar": {"member0": None, "member1": "s"}}),
    ({"type": "record", "name": "V4", "fields": [{"name": "baz", "type": ["string"]}, {"name": "foo", "type": "string"}]},
     {"type": "record", "name": "V1", "fields": [{"name": "foo", "type": "string"}]},
     {"baz": "b", "foo": "f"}),
    ({"type": "record", "name": "R", "fields": [{"name": "foo", "type": "string"}]},
     {"type": "record", "name": "R", "fields": [{"name": "foo", "type": ["string", "int"]}]},
     {"foo": "10"}),
    ({"type": "record", "name": "R", "fields": [
        {"name": "n", "type": ["null", NESTED]},
        {"name": "xs", "type": {"type": "array", "items": "int"}},
        {"name": "m", "type": {"type": "map", "values": "Nested"}},
        {"name": "f", "type": "float"}]},
     {"type": "record", "name": "R", "fields": [
         {"name": "n", "type": ["null", NESTED_WIDE]},
         {"name": "xs", "type": {"type": "array", "items": "long"}},
         {"name": "m", "type": {"type": "map", "values": "Nested"}},
         {"name": "f", "type": "double"}]},
     {"n": {"entry": 5}, "xs": [1, -2, 2 ** 31 - 1], "m": [{"key": "a", "entry": None}, {"key": "b", "entry": 3}],
      "f": 1.5}),
    ({"type": "record", "name": "R", "fields": [{"name": "label", "type": "string"}]},
     {"type": "record", "name": "R", "fields": [{"name": "title", "type": "string", "default": "", "aliases": ["label"]}]},
     {"label": "renamed"}),
    ({"type": "record", "name": "R", "fields": [{"name": "level", "type": ["int", "string"]}]},
     {"type": "record", "name": "R", "fields": [{"name": "level", "type": ["string", "long", "null"]}]},
     {"level": {"member0": 7, "member1": None}}),
]


def _fix_names(target):
    """The target's map values refer to the widened Nested by name; inline it for parsing."""
    text = json.dumps(target)
    return text.replace('"values": "Nested"', '"values": ' + json.dumps(NESTED_WIDE)) \
        if "unit" in text else text


def _plain(v, s):
    """Storage form to Avro's JSON view: unions as their value, maps as objects."""
    t = avro.type_name(s)
    if v is None:
        return None
    if t == "union":
        nn = [b for b in s if b != "null"]
        if len(nn) == 1:
            return _plain(v, nn[0])
        for k, b in enumerate(nn):
            if v[f"member{k}"] is not None:
                return _plain(v[f"member{k}"], b)
        return None
    if t == "record":
        return {f["name"]: _plain(v[f["name"]], f["type"]) for f in s["fields"]}
    if t == "array":
        return [_plain(x, s["items"]) for x in v]
    if t == "map":
        vs = s["values"]
        if avro.type_name(vs) == "record":
            return {e["key"]: _plain({k: x for k, x in e.items() if k != "key"}, vs) for e in v}
        return {e["key"]: _plain(e["value"], vs) for e in v}
    return v


def _as_dict(row):
    if hasattr(row, "asDict"):
        return {k: _as_dict(x) for k, x in row.asDict().items()}
    if isinstance(row, list):
        return [_as_dict(x) for x in row]
    return row


@pytest.mark.parametrize("writer,target,value", CASES)
def test_matches_avro_resolution(spark, writer, target, value):
    jvm = spark._jvm
    w = avro.parse_schema(json.dumps(writer))
    t_text = _fix_names(target)
    t = avro.parse_schema(t_text)
    payload = avro.encode(w, value)
    jw = jvm.org.apache.avro.Schema.Parser().parse(json.dumps(writer))
    jt = jvm.org.apache.avro.Schema.Parser().parse(t_text)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(jw, jt)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(payload), None)
    expected = json.loads(reader.read(None, decoder).toString())

    df = spark.createDataFrame([(value,)], f"v {avro.spark_type(w).simpleString()}")
    col, err = evolve_column(F.col("v"), w, t)
    row = df.select(col.alias("v"), (err if err is not None else F.lit(False)).alias("bad")).first()
    assert row["bad"] is False
    got = _plain(_as_dict(row["v"]), t)
    assert got == expected


def test_unresolvable_branch_is_flagged_where_avro_fails(spark):
    writer = {"type": "record", "name": "R", "fields": [{"name": "label", "type": ["string", "int"]}]}
    target = {"type": "record", "name": "R", "fields": [{"name": "label", "type": "string"}]}
    w, t = avro.parse_schema(json.dumps(writer)), avro.parse_schema(json.dumps(target))
    jvm = spark._jvm
    reader = jvm.org.apache.avro.generic.GenericDatumReader(
        jvm.org.apache.avro.Schema.Parser().parse(json.dumps(writer)),
        jvm.org.apache.avro.Schema.Parser().parse(json.dumps(target)))
    bad = avro.encode(w, {"label": {"member0": None, "member1": 10}})
    with pytest.raises(Exception):
        reader.read(None, jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(bad), None))
    df = spark.createDataFrame([({"member0": "a", "member1": None},), ({"member0": None, "member1": 10},)],
                               "v struct<member0:string,member1:int>")
    col, err = evolve_column(F.col("v"), w["fields"][0]["type"], t["fields"][0]["type"])
    got = [(r[0], r[1]) for r in df.select(col, err).collect()]
    assert got == [("a", False), (None, True)]
