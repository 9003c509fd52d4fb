"""Declared schemas of the stored tables and readers that apply them.

Every job reads with a declared schema, never an inferred one, so a changed or
corrupt file fails at read time instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NESTED = T.StructType([T.StructField("entry", T.IntegerType())])
MAP_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("entry", T.IntegerType())])
MAP_ENTRIES = T.ArrayType(MAP_ENTRY)
LIST_ITEMS = T.ArrayType(T.StringType())
ENTRY_MAP = T.MapType(T.StringType(), NESTED)

# The stream record in storage form: one row per arrival.
RECORD_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source_part", T.IntegerType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("int_value", T.IntegerType()),
    T.StructField("decimal_text", T.StringType()),
    T.StructField("instant_ms", T.LongType()),
    T.StructField("nested", NESTED),
    T.StructField("option_text", T.StringType()),
    T.StructField("list_items", LIST_ITEMS),
    T.StructField("map_entries", MAP_ENTRIES),
])

# Saved keyed state: one held record per key, written by record version 1 or 2.
KEY_STATE = T.StructType([
    T.StructField("rec_key", T.StringType()),
    T.StructField("writer_version", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("int_value", T.IntegerType()),
    T.StructField("int_text", T.StringType()),
    T.StructField("decimal_text", T.StringType()),
    T.StructField("instant_ms", T.LongType()),
    T.StructField("nested", NESTED),
    T.StructField("option_text", T.StringType()),
    T.StructField("list_items", LIST_ITEMS),
    T.StructField("map_entries", MAP_ENTRIES),
    T.StructField("saved_at", T.TimestampType()),
])

# Dumped state entries as framed, fingerprint-tagged binary records.
BLOB_STORE = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("owner_key", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

# Typed rows written under several schema versions, tagged with their version.
VERSIONED_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("version_id", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("label_u", T.StructType([
        T.StructField("member0", T.StringType()), T.StructField("member1", T.IntegerType())])),
    T.StructField("level", T.StructType([
        T.StructField("member0", T.IntegerType()), T.StructField("member1", T.StringType())])),
    T.StructField("zone", T.StringType()),
])

# Known record versions with their fingerprints and full schemas.
SCHEMA_REGISTRY = T.StructType([
    T.StructField("version_id", T.IntegerType()),
    T.StructField("record_name", T.StringType()),
    T.StructField("fingerprint", T.BinaryType()),
    T.StructField("canonical_form", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("is_target", T.BooleanType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "record_log": RECORD_LOG,
    "record_log_hot": RECORD_LOG,
    "key_state": KEY_STATE,
    "blob_store": BLOB_STORE,
    "versioned_rows": VERSIONED_ROWS,
    "schema_registry": SCHEMA_REGISTRY,
    "state_blobs": BLOB_STORE,
    "held_registry": SCHEMA_REGISTRY,
    "events": EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_records(spark: SparkSession, path: str, schema: T.StructType = RECORD_LOG,
                 streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attach a typed record source: a parquet table, or a parquet file stream."""
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
