"""Binary layouts as Column expressions: length frames, fingerprints and Avro encoding.

Encoding is done entirely in Catalyst: an Avro binary payload is a concatenation of
zigzag varints and UTF-8 bytes, which Spark builds with ``concat`` over binary values.
Decoding needs a byte cursor and runs in :mod:`keyflux.functions.payloads` instead.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions import avro

FINGERPRINT_BYTES = 32
FRAME_HEADER_BYTES = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_lit(b: bytes) -> Column:
    return F.lit(bytearray(b))


def uint32_be(n) -> Column:
    """A non-negative number below 2^32 as 4 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_col(n).cast(T.LongType())), 8, "0"))


def read_uint32_be(c) -> Column:
    """The first 4 bytes as an unsigned big-endian integer (null when shorter)."""
    c = _col(c)
    return F.when(F.length(c) >= 4, F.conv(F.hex(F.substring(c, 1, 4)), 16, 10).cast(T.LongType()))


def frame(payload) -> Column:
    """Prefix a body with its 4-byte big-endian length."""
    p = _col(payload)
    return F.concat(uint32_be(F.length(p)), p)


def varint(n, max_bytes: int = 10) -> Column:
    """Avro zigzag varint of a long as binary."""
    n = _col(n).cast(T.LongType())
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    parts = []
    for k in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * k)
        more = F.shiftrightunsigned(z, 7 * (k + 1)) != 0
        byte = group.bitwiseAND(0x7F).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        piece = F.lpad(F.hex(byte), 2, "0")
        parts.append(piece if k == 0 else F.when(group != 0, piece).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def int_varint(n) -> Column:
    return varint(n, max_bytes=5)


def encode_string(s) -> Column:
    s = _col(s)
    return F.concat(int_varint(F.octet_length(s)), F.encode(s, "UTF-8"))


_EMPTY = bytearray()
_ZERO = bytearray(b"\x00")


def _concat_all(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(_EMPTY), lambda acc, x: F.concat(acc, x))


def encode_value(c: Column, s: Any) -> Column:
    """Avro binary of a storage-form column under schema ``s`` (null where a value is missing)."""
    t = avro.type_name(s)
    if t == "union":
        nn = [b for b in s if b != "null"]
        if len(nn) == 1:
            idx = s.index(nn[0])
            body = F.concat(int_varint(F.lit(idx)), encode_value(c, nn[0]))
            if "null" in s:
                return F.when(c.isNull(), int_varint(F.lit(s.index("null")))).otherwise(body)
            return body
        out = None
        for j, b in enumerate(nn):
            member = c[f"member{j}"]
            enc = F.concat(int_varint(F.lit(s.index(b))), encode_value(member, b))
            out = F.when(member.isNotNull(), enc) if out is None else out.when(member.isNotNull(), enc)
        if "null" in s:
            out = out.otherwise(int_varint(F.lit(s.index("null"))))
        return out
    if t == "null":
        return F.lit(_EMPTY)
    if t == "string":
        return encode_string(c)
    if t in ("int", "long"):
        return varint(c, 5 if t == "int" else 10)
    if t == "boolean":
        return F.when(c, F.lit(bytearray(b"\x01"))).when(~c, F.lit(_ZERO))
    if t == "bytes":
        return F.concat(int_varint(F.length(c)), c)
    if t == "enum":
        sym = F.array(*[F.lit(x) for x in s["symbols"]])
        return int_varint(F.array_position(sym, c) - 1)
    if t == "fixed":
        return c
    if t == "record":
        return F.concat(*[encode_value(c[f["name"]], f["type"]) for f in s["fields"]]) if s["fields"] else F.lit(_EMPTY)
    if t == "array":
        items = F.transform(c, lambda x: encode_value(x, s["items"]))
        return F.when(F.size(c) == 0, F.lit(_ZERO)).otherwise(
            F.concat(varint(F.size(c)), _concat_all(items), F.lit(_ZERO)))
    if t == "map":
        vs = s["values"]

        def entry(x: Column) -> Column:
            if avro.type_name(vs) == "record":
                val = encode_value(F.struct(*[x[f["name"]].alias(f["name"]) for f in vs["fields"]]), vs)
            else:
                val = encode_value(x["value"], vs)
            return F.concat(encode_string(x["key"]), val)

        return F.when(F.size(c) == 0, F.lit(_ZERO)).otherwise(
            F.concat(varint(F.size(c)), _concat_all(F.transform(c, entry)), F.lit(_ZERO)))
    raise avro.SchemaError(f"cannot encode {s!r}")


def encode_record(columns: dict[str, Column], schema: Any) -> Column:
    """Avro binary of a top-level record whose fields are given as Columns."""
    return F.concat(*[encode_value(columns[f["name"]], f["type"]) for f in schema["fields"]])
