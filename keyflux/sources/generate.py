"""Full-shape demo records, as a rate-limited stream or a table, over a given key space.

Each generated record takes its key from a table of keys (cycling through it in
order, so every key gets one record per pass), an int in [0, 1000) and a decimal
text in [0, 1) from a seeded hash of its sequence number, its arrival time as event
time, and the constant nested values of the demo record: ``nested.entry = 1234``,
``option_text = "option"``, ``list_items = ["list"]`` and map entries a -> 0, b -> 1.
Everything is computed by Spark from the sequence number; nothing passes through the
driver but the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.sources.tables import RECORD_LOG
from keyflux.functions.timeutil import utc_instant

# Broadcast the indexed key table only below this many keys (checked by count).
MAX_BROADCAST_KEYS = 1_000_000

# Constant parts of the demo record.
DEMO_NESTED_ENTRY = 1234
DEMO_OPTION = "option"
DEMO_LIST = ["list"]
DEMO_MAP = [("a", 0), ("b", 1)]


def indexed_keys(keys: DataFrame, key_col: str = "rec_key") -> DataFrame:
    """Distinct keys numbered 0..n-1 without a single-task window.

    Rows are numbered within each partition, and each partition's offset is the
    count of rows in the partitions before it (one small row per partition). Write
    the result as a table before reusing it, so every use sees the same numbering.
    """
    d = (keys.select(key_col).distinct()
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["n"]) for r in d.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for pid, n in counts:
        offsets.append((pid, run))
        run += n
    off = keys.sparkSession.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast(T.LongType()), 33)
    return (d.join(F.broadcast(off), "_pid")
            .select((F.col("_off") + local).alias("key_index"), F.col(key_col).alias("rec_key")))


def demo_records(ticks: DataFrame, keys: DataFrame, n_keys: int, seed: int = 42) -> DataFrame:
    """Records for a frame of ticks (``value`` long, ``timestamp``) over indexed keys."""
    idx = F.pmod(F.col("value"), F.lit(n_keys))
    k = F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys
    t = ticks.withColumn("key_index", idx).join(k, "key_index")
    h_int = F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(1000)).cast(T.IntegerType())
    h_dec = F.pmod(F.xxhash64(F.col("value"), F.lit(seed + 1)), F.lit(10 ** 9))
    dec_text = (h_dec.cast(T.DecimalType(19, 0)) / F.lit(10 ** 9)).cast(T.DecimalType(10, 9)).cast(T.StringType())
    entries = F.array(*[F.struct(F.lit(k_).alias("key"), F.lit(v).alias("entry")) for k_, v in DEMO_MAP])
    return t.select(
        F.col("value").alias("seq"), F.col("timestamp").alias("arrived_at"),
        F.lit(0).alias("source_part"), F.col("rec_key"), h_int.alias("int_value"),
        dec_text.alias("decimal_text"), F.unix_millis("timestamp").alias("instant_ms"),
        F.struct(F.lit(DEMO_NESTED_ENTRY).alias("entry")).alias("nested"),
        F.lit(DEMO_OPTION).alias("option_text"),
        F.array(*[F.lit(x) for x in DEMO_LIST]).alias("list_items"),
        entries.alias("map_entries"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RECORD_LOG.fields])


def generate_stream(spark: SparkSession, keys: DataFrame, n_keys: int, rows_per_second: int | None = None,
                    rows_per_batch: int | None = None, seed: int = 42) -> DataFrame:
    """An unbounded, rate-limited stream of demo records over ``keys`` (from :func:`indexed_keys`).

    ``rows_per_second`` uses the wall-clock rate source; ``rows_per_batch`` a fixed
    number of rows per micro-batch, which also works with an available-now trigger.
    """
    if rows_per_batch:
        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    else:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second or 1)).load()
    return demo_records(ticks, keys, n_keys, seed)


def generate_table(spark: SparkSession, keys: DataFrame, n_keys: int, rows: int, start: str,
                   step_ms: int = 1000, seed: int = 42) -> DataFrame:
    """A table of ``rows`` demo records, one every ``step_ms`` from ``start``."""
    ticks = spark.range(rows).select(
        F.col("id").alias("value"),
        (utc_instant(start) + F.make_dt_interval(secs=F.col("id") * step_ms / 1000))
        .alias("timestamp"))
    return demo_records(ticks, keys, n_keys, seed)
