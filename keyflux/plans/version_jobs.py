"""Named jobs that evolve, unify and encode rows written under several record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions import avro
from keyflux.operators import evolution as ev
from keyflux.operators.blobs import encode_rows
from keyflux.plans.common import INT_TEXT_SQL, record_format
from keyflux.sources.tables import read_table


def versioned(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "versioned_rows")


def _evolve_between(spark: SparkSession, base_dir: str, writer: int, target: int) -> DataFrame:
    fmt = record_format(spark, base_dir)
    rows = versioned(spark, base_dir).where(F.col("version_id") == writer)
    return ev.evolve(rows, fmt.versions[writer], fmt.versions[target], keep=["row_id"])


def evolve_add(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1 rows to version 2: the added field takes the target's default."""
    return _evolve_between(spark, base_dir, 1, 2)


def evolve_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 2 rows to version 1: the field the target lacks is dropped."""
    return _evolve_between(spark, base_dir, 2, 1)


def evolve_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 4 rows to version 1: fields match by name, whatever their position or record name."""
    return _evolve_between(spark, base_dir, 4, 1)


def evolve_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1 rows to version 3: a plain string goes to the string branch of the union."""
    out = _evolve_between(spark, base_dir, 1, 3)
    return out.withColumnRenamed("label", "label_u")


def convert_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 3's string-or-int label collapsed to an int through its text, flagged when not an integer."""
    rows = versioned(spark, base_dir).where(F.col("version_id") == 3)
    value, ok = ev.convert_union_to_int(F.col("label_u"), "member1", "member0")
    return rows.select("row_id", value.alias("label_int"), ok.alias("ok"))


# Target of the alias example: version 2 with ``label`` renamed ``title`` and the old
# name kept as an alias.
ALIAS_TARGET = {
    "type": "record", "name": "Tagline", "namespace": "demo.tagging",
    "fields": [
        {"name": "title", "type": "string", "default": "", "aliases": ["label"]},
        {"name": "level", "type": ["int", "string"], "default": 7},
    ],
}


def evolve_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of versions 1, 2 and 4 to a target that renames ``label`` and keeps the old name as alias."""
    fmt = record_format(spark, base_dir)
    target = avro.parse_schema(ALIAS_TARGET)
    rows = versioned(spark, base_dir).where(F.col("version_id").isin(1, 2, 4))
    versions = {v: fmt.versions[v] for v in (1, 2, 4)}
    out = ev.unify_versions(rows, "version_id", versions, target, keep=["row_id"])
    return out.select("row_id", "title", "level")


def unify_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every versioned row to the target version, each in one hop from its own version."""
    fmt = record_format(spark, base_dir)
    return ev.unify_versions(versioned(spark, base_dir), "version_id", fmt.versions, fmt.target,
                             keep=["row_id", "version_id"])


def unify_versions_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unified rows with the int-or-string level collapsed to an int; rows not ok left out."""
    u = unify_versions(spark, base_dir).where(F.col("status") == "ok")
    value, _ = ev.convert_union_to_int(F.col("level"), "member0", "member1")
    return u.select("row_id", "label", value.alias("level_int"))


def encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows exported as fingerprint plus Avro payload under each row's own version."""
    fmt = record_format(spark, base_dir)
    return encode_rows(versioned(spark, base_dir), fmt, "version_id").select("row_id", "blob")


def encode_records_framed(spark: SparkSession, base_dir: str) -> DataFrame:
    """As encode_records, with the 4-byte big-endian length in front."""
    fmt = record_format(spark, base_dir)
    return encode_rows(versioned(spark, base_dir), fmt, "version_id", framed=True,
                       out_col="body").select("row_id", "body")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the jobs above return.

_DEFAULT_LEVEL_SQL = "{'member0': 7, 'member1': NULL::VARCHAR}"

EVOLVE_ADD_SQL = f"SELECT row_id, label, {_DEFAULT_LEVEL_SQL} AS level FROM versioned_rows WHERE version_id = 1"

EVOLVE_DROP_SQL = "SELECT row_id, label FROM versioned_rows WHERE version_id = 2"

EVOLVE_BY_NAME_SQL = "SELECT row_id, label FROM versioned_rows WHERE version_id = 4"

EVOLVE_UNION_SQL = """
SELECT row_id, {'member0': label, 'member1': NULL::INTEGER} AS label_u
FROM versioned_rows WHERE version_id = 1
"""

CONVERT_FIELD_SQL = f"""
WITH v AS (SELECT row_id, CASE WHEN label_u IS NULL THEN NULL
             WHEN label_u.member1 IS NOT NULL THEN label_u.member1
             ELSE {INT_TEXT_SQL.format(x="label_u.member0")} END AS label_int FROM versioned_rows WHERE version_id = 3)
SELECT row_id, label_int, label_int IS NOT NULL AS ok FROM v
"""

EVOLVE_ALIAS_SQL = f"""
SELECT row_id, label AS title, CASE WHEN version_id = 2 THEN level ELSE {_DEFAULT_LEVEL_SQL} END AS level
FROM versioned_rows WHERE version_id IN (1, 2, 4)
"""

UNIFY_VERSIONS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN version_id NOT IN (1, 2, 3, 4) THEN 'unknown_version'
                          WHEN version_id = 3 AND label_u.member1 IS NOT NULL THEN 'unresolvable'
                          ELSE 'ok' END AS status FROM versioned_rows)
SELECT row_id, version_id, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN version_id = 3 THEN label_u.member0 ELSE label END AS label,
       CASE WHEN status <> 'ok' THEN NULL WHEN version_id = 2 THEN level ELSE {_DEFAULT_LEVEL_SQL} END AS level
FROM s
"""

UNIFY_VERSIONS_DOMAIN_SQL = f"""
SELECT row_id, label, CASE WHEN level.member0 IS NOT NULL THEN level.member0
                           ELSE {INT_TEXT_SQL.format(x="level.member1")} END AS level_int
FROM ({UNIFY_VERSIONS_SQL}) WHERE status = 'ok'
"""
