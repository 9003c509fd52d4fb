"""The schema registry: known record versions, their fingerprints and the target version.

The registry is metadata: a handful of versions, not data that grows with the tables.
It is read to the driver once per job to build per-version projections, and the read
refuses a registry larger than ``MAX_VERSIONS`` rows so a wrong table cannot flood the
driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame

from keyflux.functions import avro

MAX_VERSIONS = 10_000


@dataclass
class RecordFormat:
    """A schema lineage: writer versions by id, and the one target version.

    ``converters`` maps fields of the target to functions of a Column, for versions that wrote the field under
    a type that does not resolve to the target's by itself, such as text for a number.
    """

    versions: dict[int, Any]
    target_id: int
    fingerprints: dict[int, bytes] = field(default_factory=dict)
    converters: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def target(self) -> Any:
        return self.versions[self.target_id]

    def history(self) -> dict[int, Any]:
        return dict(self.versions)

    @classmethod
    def from_schemas(cls, schemas: dict[int, str | dict], target_id: int,
                     converters: dict[str, Callable[[Column], Column]] | None = None) -> "RecordFormat":
        versions = {v: avro.parse_schema(s) for v, s in schemas.items()}
        return cls(versions, target_id, {v: avro.fingerprint(s) for v, s in versions.items()}, converters or {})


def load_format(registry: DataFrame) -> RecordFormat:
    """Read a registry table (version_id, schema_json, fingerprint, is_target) to a RecordFormat."""
    rows = registry.select("version_id", "schema_json", "fingerprint", "is_target").limit(MAX_VERSIONS + 1).collect()
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"schema registry has more than {MAX_VERSIONS} versions")
    versions, fps, target = {}, {}, None
    for r in rows:
        s = avro.parse_schema(r["schema_json"])
        versions[int(r["version_id"])] = s
        fps[int(r["version_id"])] = bytes(r["fingerprint"]) if r["fingerprint"] is not None else avro.fingerprint(s)
        if r["is_target"]:
            target = int(r["version_id"])
    if target is None:
        raise ValueError("schema registry names no target version")
    return RecordFormat(versions, target, fps)
