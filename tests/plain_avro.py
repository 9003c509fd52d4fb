"""A plain Avro codec, one value at a time, that tests compare the library's encoding and decoding with."""

from __future__ import annotations

import struct as _struct
from typing import Any

from keyflux.functions.avro import *
from keyflux.functions.avro import SchemaError, _is_record, _non_null


class DecodeError(ValueError):
    """A payload that breaks off or holds an impossible value."""


# ---------------------------------------------------------------------------
# Binary decoding into storage-form values


class _Reader:
    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes, pos: int = 0, end: int | None = None):
        self.buf, self.pos = buf, pos
        self.end = len(buf) if end is None else end

    def byte(self) -> int:
        if self.pos >= self.end:
            raise DecodeError("end of input")
        b = self.buf[self.pos]
        self.pos += 1
        return b

    def long(self) -> int:
        shift, acc = 0, 0
        while True:
            b = self.byte()
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise DecodeError("varint too long")
        return (acc >> 1) ^ -(acc & 1)

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > self.end:
            raise DecodeError("end of input")
        v = self.buf[self.pos:self.pos + n]
        self.pos += n
        return bytes(v)


def _read(s: Any, r: _Reader) -> Any:
    if isinstance(s, str):
        if s == "null":
            return None
        if s == "boolean":
            return r.byte() != 0
        if s == "int":
            v = r.long()
            if not -(2 ** 31) <= v < 2 ** 31:
                raise DecodeError("int out of range")
            return v
        if s == "long":
            return r.long()
        if s == "float":
            return _struct.unpack("<f", r.take(4))[0]
        if s == "double":
            return _struct.unpack("<d", r.take(8))[0]
        if s == "bytes":
            return r.take(r.long())
        if s == "string":
            try:
                return r.take(r.long()).decode("utf-8")
            except UnicodeDecodeError as e:
                raise DecodeError("bad utf-8") from e
    if isinstance(s, list):
        i = r.long()
        if not 0 <= i < len(s):
            raise DecodeError(f"union index {i} out of range")
        return _union_value(s, i, _read(s[i], r))
    t = s["type"]
    if t == "record":
        return {f["name"]: _read(f["type"], r) for f in s["fields"]}
    if t == "array":
        out = []
        for _ in _blocks(r):
            out.append(_read(s["items"], r))
        return out
    if t == "map":
        out = []
        for _ in _blocks(r):
            k = _read("string", r)
            out.append(_entry(k, _read(s["values"], r), s["values"]))
        return out
    if t == "enum":
        i = r.long()
        if not 0 <= i < len(s["symbols"]):
            raise DecodeError("enum index out of range")
        return s["symbols"][i]
    if t == "fixed":
        return r.take(s["size"])
    raise SchemaError(f"cannot read {s!r}")


def _blocks(r: _Reader):
    while True:
        n = r.long()
        if n == 0:
            return
        if n < 0:
            n = -n
            r.long()
        for _ in range(n):
            yield None


def _union_value(branches: list, i: int, v: Any) -> Any:
    nn = _non_null(branches)
    if branches[i] == "null":
        return None
    if len(nn) == 1:
        return v
    j = nn.index(branches[i])
    return {f"member{k}": (v if k == j else None) for k in range(len(nn))}


def _entry(k: str, v: Any, values: Any) -> dict:
    if _is_record(values):
        return {"key": k, **(v or {})} if v is not None else {"key": k}
    return {"key": k, "value": v}


def decode(schema: Any, payload: bytes, start: int = 0, require_end: bool = False) -> dict:
    """Decode one Avro binary record from ``payload[start:]`` into a storage-form dict.

    Trailing bytes are ignored unless ``require_end``; running out of bytes raises
    :class:`DecodeError`.
    """
    r = _Reader(payload, start)
    v = _read(schema, r)
    if require_end and r.pos != r.end:
        raise DecodeError("trailing bytes")
    return v


# ---------------------------------------------------------------------------
# Binary encoding from storage-form values


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _branch_of(branches: list, v: Any) -> tuple[int, Any]:
    nn = _non_null(branches)
    if v is None:
        if "null" not in branches:
            raise SchemaError("null for a union without null")
        return branches.index("null"), None
    if len(nn) == 1:
        return branches.index(nn[0]), v
    vals = v if isinstance(v, dict) else v.asDict()
    for j, b in enumerate(nn):
        if vals.get(f"member{j}") is not None:
            return branches.index(b), vals[f"member{j}"]
    if "null" in branches:
        return branches.index("null"), None
    raise SchemaError("no union member set")


def _write(s: Any, v: Any, out: bytearray) -> None:
    if isinstance(s, str):
        if s == "null":
            return
        if v is None:
            raise SchemaError(f"null for non-null {s}")
        if s == "boolean":
            out.append(1 if v else 0)
        elif s in ("int", "long"):
            out += _zigzag(int(v))
        elif s == "float":
            out += _struct.pack("<f", v)
        elif s == "double":
            out += _struct.pack("<d", v)
        elif s == "bytes":
            out += _zigzag(len(v)) + bytes(v)
        elif s == "string":
            b = v.encode("utf-8")
            out += _zigzag(len(b)) + b
        return
    if isinstance(s, list):
        i, bv = _branch_of(s, v)
        out += _zigzag(i)
        _write(s[i], bv, out)
        return
    if v is None:
        raise SchemaError(f"null for non-null {s['type']}")
    t = s["type"]
    if t == "record":
        vals = v if isinstance(v, dict) else v.asDict()
        for f in s["fields"]:
            _write(f["type"], vals.get(f["name"]), out)
    elif t == "array":
        if len(v):
            out += _zigzag(len(v))
            for x in v:
                _write(s["items"], x, out)
        out.append(0)
    elif t == "map":
        if len(v):
            out += _zigzag(len(v))
            for e in v:
                ed = e if isinstance(e, dict) else e.asDict()
                _write("string", ed["key"], out)
                if _is_record(s["values"]):
                    _write(s["values"], {k: x for k, x in ed.items() if k != "key"}, out)
                else:
                    _write(s["values"], ed["value"], out)
        out.append(0)
    elif t == "enum":
        out += _zigzag(s["symbols"].index(v))
    elif t == "fixed":
        out += bytes(v)


def encode(schema: Any, value: Any) -> bytes:
    """Avro binary encoding of a storage-form value (dict or Row)."""
    out = bytearray()
    _write(schema, value, out)
    return bytes(out)


def frame(fp: bytes, payload: bytes) -> bytes:
    """4-byte big-endian length, then fingerprint and payload."""
    body = fp + payload
    return len(body).to_bytes(4, "big") + body
