"""Avro schemas as the record-version system: parsing, identity and storage form.

A record version is identified by the SHA-256 of its Parsing Canonical Form. Rows of a
version live in Spark in *storage form*:

- a record is a struct; an array an array;
- a map is an array of entries ``struct<key, ...>`` whose other fields are the value
  record's fields (or one ``value`` field when the value is not a record);
- a union of null and one type is that type, nullable; a union with one branch is
  that branch;
- any other union is ``struct<member0, member1, ...>`` over its non-null branches in
  branch order, with at most one member set.

Payloads are written by :mod:`keyflux.functions.binary` and read by :mod:`keyflux.functions.payloads`; evolution
between versions is done on columns (:mod:`keyflux.operators.evolution`).
"""

from __future__ import annotations

import hashlib
import json
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}

# Order of attributes in the Parsing Canonical Form.
CANONICAL_ORDER = ["name", "type", "fields", "symbols", "items", "values", "size"]


class SchemaError(ValueError):
    pass


# ---------------------------------------------------------------------------
# Parsing


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def parse_schema(text_or_obj: Any) -> Any:
    """Parse an Avro schema (JSON text or object) into a tree with named types resolved.

    Records are dicts with ``type``, ``name`` (full name), ``fields`` (each with
    ``name``, ``type``, optional ``default`` and ``aliases``) and ``aliases``.
    """
    obj = json.loads(text_or_obj) if isinstance(text_or_obj, str) else text_or_obj
    names: dict[str, Any] = {}
    return _parse(obj, None, names)


def _parse(s: Any, ns: str | None, names: dict) -> Any:
    if isinstance(s, str):
        if s in PRIMITIVES:
            return s
        full = _fullname(s, ns)
        if full in names:
            return names[full]
        if s in names:
            return names[s]
        raise SchemaError(f"unknown type {s!r}")
    if isinstance(s, list):
        return [_parse(b, ns, names) for b in s]
    if not isinstance(s, dict):
        raise SchemaError(f"bad schema {s!r}")
    t = s.get("type")
    if t in PRIMITIVES and set(s) - {"type", "logicalType"} == set():
        return t
    if t in PRIMITIVES:
        return t
    if t == "record" or t == "error":
        full = _fullname(s["name"], s.get("namespace", ns))
        rns = full.rsplit(".", 1)[0] if "." in full else None
        rec = {"type": "record", "name": full, "fields": [],
               "aliases": [_fullname(a, rns) for a in s.get("aliases", [])]}
        names[full] = rec
        for f in s.get("fields", []):
            fd = {"name": f["name"], "type": _parse(f["type"], rns, names),
                  "aliases": list(f.get("aliases", []))}
            if "default" in f:
                fd["default"] = f["default"]
            rec["fields"].append(fd)
        return rec
    if t == "enum":
        full = _fullname(s["name"], s.get("namespace", ns))
        e = {"type": "enum", "name": full, "symbols": list(s["symbols"]), "default": s.get("default")}
        names[full] = e
        return e
    if t == "fixed":
        full = _fullname(s["name"], s.get("namespace", ns))
        fx = {"type": "fixed", "name": full, "size": int(s["size"])}
        names[full] = fx
        return fx
    if t == "array":
        return {"type": "array", "items": _parse(s["items"], ns, names)}
    if t == "map":
        return {"type": "map", "values": _parse(s["values"], ns, names)}
    if isinstance(t, (dict, list)) or (isinstance(t, str) and t not in PRIMITIVES):
        return _parse(t, ns, names)
    raise SchemaError(f"bad schema {s!r}")


def type_name(s: Any) -> str:
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return "union"
    return s["type"]


# ---------------------------------------------------------------------------
# Identity


def canonical_form(schema: Any) -> str:
    """The Parsing Canonical Form of a parsed schema."""
    seen: set[str] = set()

    def canon(s: Any) -> Any:
        if isinstance(s, str):
            return s
        if isinstance(s, list):
            return [canon(b) for b in s]
        t = s["type"]
        if t in ("record", "enum", "fixed"):
            if s["name"] in seen:
                return s["name"]
            seen.add(s["name"])
        out: dict[str, Any] = {}
        if t in ("record", "enum", "fixed"):
            out["name"] = s["name"]
        out["type"] = t
        if t == "record":
            out["fields"] = [{"name": f["name"], "type": canon(f["type"])} for f in s["fields"]]
        if t == "enum":
            out["symbols"] = s["symbols"]
        if t == "array":
            out["items"] = canon(s["items"])
        if t == "map":
            out["values"] = canon(s["values"])
        if t == "fixed":
            out["size"] = s["size"]
        return {k: out[k] for k in CANONICAL_ORDER if k in out}

    return json.dumps(canon(schema), separators=(",", ":"), ensure_ascii=False)


def fingerprint(schema: Any) -> bytes:
    """SHA-256 of the Parsing Canonical Form, 32 bytes."""
    return hashlib.sha256(canonical_form(schema).encode("utf-8")).digest()


# ---------------------------------------------------------------------------
# Spark storage types


def _non_null(branches: list) -> list:
    return [b for b in branches if b != "null"]


def spark_type(s: Any) -> T.DataType:
    """Spark storage type of an Avro schema (see the module docstring)."""
    if isinstance(s, str):
        return {
            "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
            "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
            "bytes": T.BinaryType(), "string": T.StringType(),
        }[s]
    if isinstance(s, list):
        nn = _non_null(s)
        if len(nn) == 1:
            return spark_type(nn[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b)) for i, b in enumerate(nn)])
    t = s["type"]
    if t == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in s["fields"]])
    if t == "array":
        return T.ArrayType(spark_type(s["items"]))
    if t == "map":
        return T.ArrayType(map_entry_type(s["values"]))
    if t == "enum":
        return T.StringType()
    if t == "fixed":
        return T.BinaryType()
    raise SchemaError(f"no storage type for {s!r}")


def map_entry_type(values: Any) -> T.StructType:
    key = T.StructField("key", T.StringType())
    if not isinstance(values, list) and not isinstance(values, str) and values["type"] == "record":
        return T.StructType([key, *spark_type(values).fields])
    return T.StructType([key, T.StructField("value", spark_type(values))])


def _is_record(s: Any) -> bool:
    return isinstance(s, dict) and s["type"] == "record"
