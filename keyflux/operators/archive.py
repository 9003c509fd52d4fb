"""Archives of a caller's own tables as framed, fingerprinted binary records, and back.

A record type is an Avro record schema with, for fields that are not stored as the table holds them, an expression
over the table's columns. To read an archive, the caller gives all types that wrote it and the expressions that give the
table's columns back from the fields of the newest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.functions import avro
from keyflux.functions.binary import bytes_lit, encode_record, frame
from keyflux.operators.blobs import decode_blobs
from keyflux.sources.registry import RecordFormat


@dataclass(frozen=True)
class RecordType:
    """A record schema and how its fields come from a table's columns (by name where not given)."""

    schema: str | dict
    store: Mapping[str, Column] = field(default_factory=dict)

    @property
    def parsed(self) -> Any:
        return avro.parse_schema(self.schema)


def archive(rows: DataFrame, record_type: RecordType, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and ``body``: length, fingerprint of the type and the record of each row."""
    schema = record_type.parsed
    fields = {f["name"]: record_type.store.get(f["name"], F.col(f["name"])) for f in schema["fields"]}
    stored = rows.select(*keep, F.struct(*(c.cast(avro.spark_type(f["type"])).alias(f["name"]) for f, c in zip(schema["fields"], fields.values()))).alias("_r"))
    record = encode_record({name: F.col(f"_r.{name}") for name in fields}, schema)
    # The record is encoded once as a column and framed in a second step, which reads it twice.
    return stored.select(*keep, F.concat(bytes_lit(avro.fingerprint(schema)), record).alias("_body")).select(*keep, frame(F.col("_body")).alias("body"))


def read_archive(archived: DataFrame, types: Sequence[RecordType], load: Mapping[str, Column] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The archived rows as records of the last type, with ``writer`` (the place of the type that wrote a row) and ``status``.

    ``load`` gives columns as expressions over that type's fields; without it the fields come as stored.
    """
    fmt = RecordFormat.from_schemas({i: t.schema for i, t in enumerate(types)}, len(types) - 1)
    rows = decode_blobs(archived, fmt, keep=list(keep))
    columns = load if load is not None else {f["name"]: F.col(f["name"]) for f in fmt.target["fields"]}
    return rows.select(*keep, F.col("version_id").alias("writer"), "status", *(c.alias(name) for name, c in columns.items()))
