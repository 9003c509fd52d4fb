"""Running streaming jobs durably, and the stream jobs that keep no record per key.

Every job writes under a checkpoint with a stable query name, so a restart on the
same checkpoint continues where the last run stopped. Sinks are Spark's parquet file
sink (exactly once through its own log) or ``foreachBatch`` writers that overwrite one
folder per batch id, so a batch that is run again after a failure replaces, never
duplicates, its output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflux.functions.storage import from_storage_columns
from keyflux.functions.text import decimal_text_is_valid
from keyflux.operators.keyed import order_violations
from keyflux.session import conf_int, ensure_stateful_settings, ship_package
from keyflux.functions.timeutil import utc_date


class StreamFailed(RuntimeError):
    pass


def start_stream(df: DataFrame, sink: str | None, checkpoint: str, name: str, output_mode: str = "append",
                 partition_by: list[str] | None = None, available_now: bool = True,
                 sink_format: str = "parquet") -> StreamingQuery:
    """Start a query into a file sink (parquet by default) under ``checkpoint`` with a stable name.

    ``sink_format="console"`` prints each batch instead (``sink`` is then ignored).
    """
    ensure_stateful_settings(df.sparkSession)
    ship_package(df.sparkSession)
    w = df.writeStream.format(sink_format).option("checkpointLocation", checkpoint)
    if sink_format != "console":
        w = w.option("path", sink)
    w = w.queryName(name).outputMode(output_mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_batches(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                  output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start a query whose batches go to ``write_batch(batch_df, batch_id)`` (must be idempotent)."""
    ensure_stateful_settings(df.sparkSession)
    ship_package(df.sparkSession)
    w = (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .queryName(name).outputMode(output_mode))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def await_done(q: StreamingQuery) -> None:
    """Wait for an available-now run to drain its input; fail loudly on error."""
    q.awaitTermination()
    if q.exception() is not None:
        raise StreamFailed(str(q.exception()))


STATE_PARTITIONS_CONF = "keyflux.streaming.statePartitions"


def run_once(spark: SparkSession, start: Callable[[], StreamingQuery], partitions: int | None = None) -> None:
    """Start an available-now query, wait until it has drained its input.

    A stateful query keeps the shuffle partition count of its first start in its
    checkpoint, and that count is the number of state stores every later batch
    opens. The run uses ``partitions`` (else ``keyflux.streaming.statePartitions``,
    else the cluster's total cores) and restores the session's own setting after.
    """
    n = partitions or conf_int(spark, STATE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    # A drained run needs no empty batch after its data: state eviction, if any, happens
    # with the next run's first batch instead.
    settings = {"spark.sql.shuffle.partitions": str(n), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        await_done(start())
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


ROWS_PER_PART_CONF = "keyflux.streaming.rowsPerPart"
DEFAULT_ROWS_PER_PART = 250_000


@contextmanager
def dealt_by_size(batch: DataFrame, *beside: DataFrame | None) -> Iterator[None]:
    """Shuffle a batch, and stored tables that are read beside it, in parts of a bounded size.

    A stream keeps the number of partitions of its first start, so without this a task's share would grow with the
    batch. For batches of stored columns only, since these are counted without reading them.
    """
    conf, key = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
    rows = sum(x.count() for x in (batch, *beside) if x is not None)
    own = conf.get(key)
    conf.set(key, str(max(int(own), -(-rows // conf_int(batch.sparkSession, ROWS_PER_PART_CONF, DEFAULT_ROWS_PER_PART)))))
    try:
        yield
    finally:
        conf.set(key, own)


def batch_folder_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
                        partition_by: dict[str, list[str]] | None = None):
    """A foreachBatch function writing each output to ``<path>/batch_id=<id>`` (overwrite: idempotent)."""
    parts = partition_by or {}
    many = len(outputs) > 1

    def write(batch: DataFrame, batch_id: int) -> None:
        if many:
            batch.persist()
        try:
            for key, (path, select) in outputs.items():
                w = select(batch).write.mode("overwrite")
                if parts.get(key):
                    w = w.partitionBy(*parts[key])
                w.parquet(f"{path}/batch_id={batch_id}")
        finally:
            if many:
                batch.unpersist()

    return write


def read_batch_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`batch_folder_writer` wrote, without the batch id."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


# ---------------------------------------------------------------------------
# Records seen before


class SeenRecords:
    """The ids of the records that a stream has brought, by the UTC date of their arrival.

    Copies of a record share their arrival time, so a batch looks only at the dates that it brings. Each batch
    adds its own part and replaces it if it runs again.
    """

    def __init__(self, path: str):
        self.path = path

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch, with their ``arrival_date``, whose record no earlier batch brought."""
        rows = batch.withColumn("arrival_date", utc_date("arrived_at"))
        ids = rows.select("arrival_date", "seq").distinct()
        ids.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id == 0:
            return rows
        seen = read_batch_folders(batch.sparkSession, self.path, ids.schema)
        dates = [r[0] for r in seen.where(F.col("batch_id") == batch_id).select("arrival_date").distinct().collect()]
        seen = seen.where((F.col("batch_id") < batch_id) & F.col("arrival_date").isin(dates)).select("arrival_date", "seq")
        return rows.join(seen, ["arrival_date", "seq"], "left_anti")


# ---------------------------------------------------------------------------
# Order violations per source partition


VIOLATION_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source_part", T.IntegerType()),
    T.StructField("instant_ms", T.LongType()), T.StructField("max_before", T.LongType()),
    T.StructField("lag_ms", T.LongType()),
])


def order_violations_writer(violations: str, memory: str, partition_col: str = "source_part") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each batch's out-of-order records per source partition.

    Every batch also saves, under ``memory``, the largest event time of each partition so far, one row per partition,
    and the next batch puts those rows before its own. A record counts as read after all earlier batches, whatever its
    arrival time; a copy of an earlier record counts for nothing, also in a later batch.
    """
    seen = SeenRecords(f"{memory}/seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        with dealt_by_size(batch):
            rows = seen.new(batch.select(partition_col, "seq", "arrived_at", "instant_ms"), batch_id).drop("arrival_date")
            if batch_id > 0:
                before = batch.sparkSession.read.schema(rows.select(partition_col, "instant_ms").schema)
                rows = rows.unionByName(before.parquet(f"{memory}/maxima/batch_id={batch_id - 1}"), allowMissingColumns=True)
            order_violations(rows, partition_col).write.mode("overwrite").parquet(f"{violations}/batch_id={batch_id}")
            (rows.groupBy(partition_col).agg(F.max("instant_ms").alias("instant_ms"))
             .write.mode("overwrite").parquet(f"{memory}/maxima/batch_id={batch_id}"))

    return write


# ---------------------------------------------------------------------------
# Continuous ingest


def ingest_writer(table: str, quarantine: str, memory: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that adds a record batch to the domain table and the quarantine.

    Both get one folder per batch, partitioned by ``arrival_date`` and overwritten if the batch runs again. The ids of
    stored records are kept under ``memory``: however late a record comes, and however often, it is stored once.
    """
    seen = SeenRecords(memory)

    def write(batch: DataFrame, batch_id: int) -> None:
        with dealt_by_size(batch):
            new = seen.new(batch, batch_id).dropDuplicates(["seq"]).persist()
            try:
                ok = decimal_text_is_valid("decimal_text")
                good = new.where(ok).select("arrived_at", "source_part", *from_storage_columns(), "arrival_date")
                bad = new.where(~ok).select("seq", "decimal_text", "arrived_at", "rec_key", "arrival_date")
                for rows, path in ((good, table), (bad, quarantine)):
                    rows.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{path}/batch_id={batch_id}")
            finally:
                new.unpersist()

    return write
