"""Named jobs on the blob store: tag, check, decode, quarantine, rewrite and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.text import int_diff, parse_int_text
from keyflux.operators import blobs as bl
from keyflux.operators.ordered import pair_with_previous
from keyflux.plans.common import record_format, write_and_read
from keyflux.session import new_run_dir
from keyflux.sources.tables import read_table

DECODED_COLUMNS = ["blob_id", "owner_key", "state_name", "stored_at", "version_id", "status", "label",
                   "level_int", "level_text"]


def blob_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "blob_store")


def tag_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each blob's writer version from its fingerprint, payload untouched."""
    fmt = record_format(spark, base_dir)
    return bl.tag_versions(blob_store(spark, base_dir), fmt).select("blob_id", "version_id")


def frame_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the length frame of each blob and classify malformed ones."""
    return (bl.frame_check(blob_store(spark, base_dir))
            .select("blob_id", "actual_length", "declared_length", F.col("frame_status").alias("status")))


def _decoded_blobs(spark: SparkSession, base_dir: str, on_unknown: str = "quarantine") -> DataFrame:
    """Blob store rows decoded to the target version (with body, for quarantine and rewrite)."""
    fmt = record_format(spark, base_dir)
    d = bl.decode_blobs(blob_store(spark, base_dir), fmt, on_unknown=on_unknown,
                        keep=["blob_id", "owner_key", "state_name", "stored_at"])
    return d.withColumn("level_int", F.col("level.member0")).withColumn("level_text", F.col("level.member1"))


def blob_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state ingest job: decode to the target version; rows not ok go to a quarantine with their body."""
    d = _decoded_blobs(spark, base_dir)
    run = out_dir or new_run_dir(spark, "blob_decode")
    stored = write_and_read(d.select(*DECODED_COLUMNS, "body"), "decoded", path=f"{run}/all")
    stored.where(F.col("status") != "ok").select("blob_id", "owner_key", "state_name", "status", "body") \
          .write.mode("overwrite").parquet(f"{run}/quarantine")
    return stored.select(*DECODED_COLUMNS)


def blob_decode_as_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode blobs, reading a payload from an unknown writer as if the target wrote it."""
    return _decoded_blobs(spark, base_dir, on_unknown="target").select(*DECODED_COLUMNS)


def blob_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blobs that cannot be decoded to the target, with the reason and their bytes."""
    return (_decoded_blobs(spark, base_dir).where(F.col("status") != "ok")
            .select("blob_id", "owner_key", "state_name", "status", "body"))


def blob_rewrite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: every decodable blob re-encoded under the target version, written as a new table.

    The stored blobs are only read; the rewritten table goes to ``out_dir``.
    """
    fmt = record_format(spark, base_dir)
    d = _decoded_blobs(spark, base_dir)
    out = bl.rewrite_blobs(d, fmt).select("blob_id", "rewritten", "body")
    return write_and_read(out, "blob_rewrite", path=out_dir)


def blob_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blobs per state name and writer version, to follow a backfill."""
    fmt = record_format(spark, base_dir)
    t = bl.tag_versions(blob_store(spark, base_dir), fmt)
    return (t.groupBy("state_name", "version_id")
            .agg(F.count(F.lit(1)).alias("blobs"), F.count_distinct("owner_key").alias("owners"),
                 F.min("stored_at").alias("first_stored"), F.max("stored_at").alias("last_stored")))


def blob_latest_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest decodable entry per owner and state name."""
    d = _decoded_blobs(spark, base_dir).where(F.col("status") == "ok")
    cols = ["blob_id", "stored_at", "version_id", "label", "level_int", "level_text"]
    last = d.groupBy("owner_key", "state_name").agg(
        F.max_by(F.struct(*cols), F.struct("stored_at", "blob_id")).alias("_l"))
    return last.select("owner_key", "state_name", *[F.col(f"_l.{c}").alias(c) for c in cols])


def upgrade_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored blobs each version could read as the next release's record type, by writer version."""
    return bl.upgrade_preflight(blob_store(spark, base_dir), record_format(spark, base_dir))


def blob_level_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner and state name, the change in decoded level between consecutive entries."""
    d = _decoded_blobs(spark, base_dir).where(F.col("status") == "ok")
    level = F.coalesce(F.col("level_int"), parse_int_text("level_text"))
    d = d.select("blob_id", "owner_key", "state_name", "stored_at", level.alias("level"))
    pairs = pair_with_previous(d, ["owner_key", "state_name"], [F.col("stored_at"), F.col("blob_id")],
                               ["level"], "blob_id")
    diff = F.when(F.col("level").isNotNull() & F.col("_prev.level").isNotNull(),
                  int_diff(F.col("level"), F.col("_prev.level")))
    return pairs.where(F.col("_prev").isNotNull()).select("blob_id", "owner_key", "state_name",
                                                          diff.alias("level_diff"))



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the header-only jobs above return.

FRAME_CHECK_SQL = """
SELECT blob_id, octet_length(body) - 4 AS actual_length,
       CASE WHEN body IS NULL THEN NULL WHEN octet_length(body) < 4 THEN NULL
            ELSE CAST(('0x' || substr(hex(body), 1, 8)) AS BIGINT) END AS declared_length,
       CASE WHEN body IS NULL THEN 'null' WHEN octet_length(body) < 36 THEN 'short'
            WHEN CAST(('0x' || substr(hex(body), 1, 8)) AS BIGINT) <> octet_length(body) - 4 THEN 'length_mismatch'
            ELSE 'ok' END AS status
FROM blob_store
"""

TAG_VERSIONS_SQL = """
SELECT b.blob_id, r.version_id
FROM blob_store b LEFT JOIN schema_registry r
  ON octet_length(b.body) >= 36 AND substr(hex(b.body), 9, 64) = hex(r.fingerprint)
"""

BLOB_VERSION_COUNTS_SQL = f"""
WITH t AS ({TAG_VERSIONS_SQL})
SELECT b.state_name, t.version_id, count(*) AS blobs, count(DISTINCT b.owner_key) AS owners,
       timezone('UTC', min(b.stored_at)) AS first_stored, timezone('UTC', max(b.stored_at)) AS last_stored
FROM blob_store b JOIN t USING (blob_id) GROUP BY b.state_name, t.version_id
"""
