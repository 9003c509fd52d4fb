"""Jobs on columns of framed, fingerprint-tagged binary records of several versions.

A stored blob is ``[4-byte big-endian length][32-byte fingerprint][Avro payload]``;
the length counts fingerprint and payload. Headers, routing and evolution are Column
expressions. Only the payload step (bytes to writer-shaped columns) runs in Python,
inside an Arrow-batched ``mapInArrow`` on the executors, after every filter, for a
whole batch at once (:mod:`keyflux.functions.payloads`).
"""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions import avro, payloads
from keyflux.functions.binary import (FINGERPRINT_BYTES, FRAME_HEADER_BYTES, bytes_lit, encode_record,
                                      frame, read_uint32_be)
from keyflux.operators.evolution import convert_fields, resolves, unify_versions
from keyflux.session import ship_package
from keyflux.sources.registry import RecordFormat

HEADER = FRAME_HEADER_BYTES + FINGERPRINT_BYTES


def frame_check(df: DataFrame, body: str = "body") -> DataFrame:
    """Add actual_length, declared_length and status ('null', 'short', 'length_mismatch', 'ok')."""
    b = F.col(body)
    actual = (F.length(b) - FRAME_HEADER_BYTES).cast(T.LongType())
    declared = read_uint32_be(b)
    status = (F.when(b.isNull(), F.lit("null"))
              .when(F.length(b) < HEADER, F.lit("short"))
              .when(declared != actual, F.lit("length_mismatch"))
              .otherwise(F.lit("ok")))
    return df.withColumn("actual_length", actual).withColumn("declared_length", declared) \
             .withColumn("frame_status", status)


def fingerprint_bytes(body: str = "body", framed: bool = True) -> Column:
    start = FRAME_HEADER_BYTES + 1 if framed else 1
    b = F.col(body)
    return F.when(F.length(b) >= start - 1 + FINGERPRINT_BYTES, F.substring(b, start, FINGERPRINT_BYTES))


def version_of(fp: Column, fmt: RecordFormat) -> Column:
    """Version id whose fingerprint equals ``fp`` (null when none): a map lookup, no join."""
    if not fmt.fingerprints:
        return F.lit(None).cast(T.IntegerType())
    pairs = []
    for v, f in sorted(fmt.fingerprints.items()):
        pairs += [F.lit(f.hex().upper()), F.lit(v)]
    return F.element_at(F.create_map(*pairs), F.hex(fp)).cast(T.IntegerType())


def tag_versions(df: DataFrame, fmt: RecordFormat, body: str = "body", framed: bool = True) -> DataFrame:
    """Add version_id from the fingerprint, without decoding the payload."""
    return df.withColumn("version_id", version_of(fingerprint_bytes(body, framed), fmt))


# ---------------------------------------------------------------------------
# Payload step


def storage_layout(fmt: RecordFormat) -> tuple[list[tuple[str, T.DataType]], dict[int, dict[str, str]]]:
    """Columns that hold every version's fields, and per version the column of each field.

    A field keeps its name; when an earlier version uses the name with another
    storage type, it goes to ``<name>_u``.
    """
    cols: dict[str, T.DataType] = {}
    per_version: dict[int, dict[str, str]] = {}
    for vid in sorted(fmt.versions):
        s = fmt.versions[vid]
        m = {}
        for f in s["fields"]:
            dt = avro.spark_type(f["type"])
            for cand in (f["name"], f"{f['name']}_u"):
                if cand not in cols:
                    cols[cand] = dt
                if cols[cand].simpleString() == dt.simpleString():
                    m[f["name"]] = cand
                    break
            else:
                raise avro.SchemaError(f"no column for field {f['name']!r} of version {vid}")
        per_version[vid] = m
    return list(cols.items()), per_version


def _payload_decoder(fmt: RecordFormat, layout, per_version, body_col: str, as_col: str, start: int):
    schemas, columns = dict(fmt.versions), dict(layout)

    def decode_batches(batches):
        for batch in batches:
            found, whole = payloads.decode(batch.column(body_col), batch.column(as_col), schemas, start, columns, per_version)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.values(), whole], names=[*batch.schema.names, *found, "_decoded"])

    return decode_batches


def decode_payloads(df: DataFrame, fmt: RecordFormat, body: str, decode_as: str,
                    framed: bool = True) -> DataFrame:
    """Decode each row's payload under the version in ``decode_as`` into storage-form columns.

    Adds one column per field of any version (see :func:`storage_layout`) and
    ``_decoded`` (false when the payload is malformed or ``decode_as`` is null).
    """
    ship_package(df.sparkSession)
    layout, per_version = storage_layout(fmt)
    start = HEADER if framed else FINGERPRINT_BYTES
    out_schema = T.StructType(list(df.schema.fields)
                              + [T.StructField(n, dt) for n, dt in layout]
                              + [T.StructField("_decoded", T.BooleanType())])
    return df.mapInArrow(_payload_decoder(fmt, layout, per_version, body, decode_as, start), out_schema)


def decode_blobs(blobs: DataFrame, fmt: RecordFormat, on_unknown: str = "quarantine",
                 body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Decode a framed mixed-version blob column into the target version's fields.

    Adds version_id, status and the target's fields. status is the frame status when
    not 'ok'; else 'unknown_writer' for a fingerprint missing from ``fmt`` (with
    ``on_unknown="target"`` such a payload is read as the target instead, and gives
    'undecodable' when it cannot be); 'undecodable' for a malformed payload;
    'unresolvable' when a value has no match in the target; else 'ok'. Rows not ok
    have null fields.
    """
    keep = keep if keep is not None else [c for c in blobs.columns if c != body]
    d = frame_check(tag_versions(blobs, fmt, body), body)
    frame_ok = F.col("frame_status") == "ok"
    decode_as = F.when(frame_ok & F.col("version_id").isNotNull(), F.col("version_id"))
    if on_unknown == "target":
        decode_as = decode_as.when(frame_ok, F.lit(fmt.target_id))
    elif on_unknown not in ("quarantine", "fail"):
        raise ValueError(f"on_unknown must be quarantine, target or fail, not {on_unknown!r}")
    d = d.withColumn("_decode_as", decode_as.cast(T.IntegerType()))
    d = decode_payloads(d, fmt, body, "_decode_as")
    d, versions = convert_fields(d, "_decode_as", fmt.versions, fmt.target, fmt.converters)
    unified = unify_versions(d, "_decode_as", versions, fmt.target,
                             keep=[*keep, body, "version_id", "frame_status", "_decode_as", "_decoded"])
    status = (F.when(F.col("frame_status") != "ok", F.col("frame_status"))
              .when(F.col("_decode_as").isNull(), F.lit("unknown_writer"))
              .when(~F.col("_decoded"), F.lit("undecodable"))
              .when(F.col("status") != "ok", F.col("status"))
              .otherwise(F.lit("ok")))
    if on_unknown == "fail":
        status = F.when(status == "unknown_writer", F.raise_error(F.lit("blob from an unknown writer"))) \
                  .otherwise(status)
    fields = [f["name"] for f in fmt.target["fields"]]
    out = unified.withColumn("_status", status)
    return out.select(*keep, body, "version_id", F.col("_status").alias("status"),
                      *[F.when(F.col("_status") == "ok", F.col(n)).alias(n) for n in fields])


def upgrade_preflight(blobs: DataFrame, fmt: RecordFormat, body: str = "body") -> DataFrame:
    """Per candidate target and writer version: the blobs with a whole frame, and how many the target could read.

    Every version of ``fmt`` is a candidate. A blob is readable if its payload holds a whole record of its writer
    whose values fit the target. Writers that ``fmt`` does not know share a null version and are never readable.
    """
    d = frame_check(tag_versions(blobs, fmt, body), body).where(F.col("frame_status") == "ok").select(body, "version_id")
    d = decode_payloads(d, fmt, body, "version_id")
    fits = {v: F.col("_decoded") & resolves(d, "version_id", fmt.versions, target) for v, target in sorted(fmt.versions.items())}
    counts = d.groupBy("version_id").agg(F.count("*").alias("blobs"), *(F.count_if(fit).alias(f"_{v}") for v, fit in fits.items()))
    targets = F.array(*(F.struct(F.lit(v).alias("target"), F.col(f"_{v}").alias("readable")) for v in fits))
    return counts.select("version_id", "blobs", F.explode(targets).alias("t")).select(
        F.col("t.target").alias("target_version"), F.col("version_id").alias("writer_version"), "blobs", "t.readable",
        (F.col("blobs") - F.col("t.readable")).alias("lost"))


def rewrite_blobs(decoded: DataFrame, fmt: RecordFormat, body: str = "body") -> DataFrame:
    """New target-version frames for decodable rows; other rows keep their bytes.

    ``decoded`` is the output of :func:`decode_blobs`. Adds ``rewritten``.
    """
    target = fmt.target
    fields = {f["name"]: F.col(f["name"]) for f in target["fields"]}
    payload = F.concat(bytes_lit(fmt.fingerprints[fmt.target_id]), encode_record(fields, target))
    ok = F.col("status") == "ok"
    # The new body is built once as a column, then framed (the frame reads it twice).
    staged = decoded.withColumn("rewritten", ok).withColumn("_new_body", F.when(ok, payload))
    return (staged.withColumn(body, F.when(ok, frame(F.col("_new_body"))).otherwise(F.col(body)))
            .drop("_new_body"))


def encode_rows(rows: DataFrame, fmt: RecordFormat, version_col: str, framed: bool = False,
                out_col: str = "blob") -> DataFrame:
    """Encode typed rows under each row's own version: fingerprint then Avro payload.

    Rows whose version is unknown, or that miss a non-null field of their version,
    are skipped. With ``framed`` the 4-byte length goes in front.
    """
    from keyflux.operators.evolution import field_column

    enc = None
    complete = None
    for vid, s in sorted(fmt.versions.items()):
        cols = {f["name"]: F.col(field_column(rows, f["name"], f["type"])) for f in s["fields"]}
        need = [cols[f["name"]].isNotNull() for f in s["fields"] if not _nullable(f["type"])]
        full = F.lit(True)
        for n in need:
            full = full & n
        body = F.concat(bytes_lit(fmt.fingerprints[vid]), encode_record(cols, s))
        cond = F.col(version_col) == F.lit(vid)
        enc = F.when(cond, body) if enc is None else enc.when(cond, body)
        complete = F.when(cond, full) if complete is None else complete.when(cond, full)
    out = rows.where(F.coalesce(complete, F.lit(False))).withColumn(out_col, enc)
    if framed:
        # Frame the finished column: the frame reads the blob twice (length and bytes).
        out = out.withColumn(out_col, frame(F.col(out_col)))
    return out


def _nullable(s: Any) -> bool:
    return isinstance(s, list) and "null" in s
