"""Demo record generation: one record per key per batch, values in range, constants in place."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from keyflux.plans.stream_jobs import record_generate_stream
from keyflux.sources.generate import generate_table, indexed_keys
from keyflux.sources.tables import RECORD_LOG


def test_indexed_keys_are_dense(spark):
    keys = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)] + [(None,)], "rec_key string").repartition(5)
    idx = [r["key_index"] for r in indexed_keys(keys).collect()]
    assert sorted(idx) == list(range(38))


def test_generated_table_shape(spark):
    keys = indexed_keys(spark.createDataFrame([("a",), ("b",), ("c",)], "rec_key string"))
    keys = spark.createDataFrame(keys.collect(), keys.schema)
    t = generate_table(spark, keys, 3, 30, "2026-03-01 00:00:00")
    assert t.schema.simpleString() == RECORD_LOG.simpleString()
    rows = t.collect()
    assert len(rows) == 30
    assert {r["rec_key"] for r in rows} == {"a", "b", "c"}
    assert all(0 <= r["int_value"] < 1000 for r in rows)
    assert all(decimal.Decimal(0) <= decimal.Decimal(r["decimal_text"]) < 1 for r in rows)
    assert all(r["nested"]["entry"] == 1234 and r["list_items"] == ["list"] for r in rows)


def test_generate_stream_covers_the_key_space(spark, sf0001):
    out = record_generate_stream(spark, sf0001)
    keys = spark.read.parquet(f"{sf0001}/record_log.parquet").select("rec_key").distinct()
    assert out.count() == keys.count()
    assert out.select("rec_key").distinct().count() == keys.count()
    assert out.where(F.col("option_text") != "option").count() == 0
