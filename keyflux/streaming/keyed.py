"""Keyed streams on a table of any shape: every record beside its key's previous one.

A micro-batch is a table, so its records are paired like those of any other table, with hot keys split
over tasks (:mod:`keyflux.operators.ordered`). Only the last record of every key that the batch brings
comes from the batches before (:mod:`keyflux.streaming.last_records`). The result does not depend on how
input in order is cut into batches.

A record that comes behind its key's saved position has no predecessor to be compared with. It is stored
apart, so that those keys can be computed again. Copies of a record that meet in
a batch, or of the saved one, count once. Late event times are processed like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators import keyed
from keyflux.operators.ordered import pair_with_previous
from keyflux.streaming.jobs import dealt_by_size
from keyflux.streaming.last_records import LastRecords, StoredForm

RECORD_FIELDS = ["source_part", "int_value", "decimal_text", "instant_ms", "nested", "option_text", "list_items", "map_entries"]


def with_event_time(records: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Declare event time from epoch milliseconds with an ascending watermark."""
    return records.withColumn("event_time", F.timestamp_millis("instant_ms")).withWatermark("event_time", delay)


def record_state(checkpoint: str, forms: Sequence[StoredForm] | None = None) -> LastRecords:
    """The last records of a stream of log records by ``rec_key``, in arrival order."""
    return LastRecords(checkpoint, "rec_key", ("arrived_at", "seq"), forms or [StoredForm(1, RECORD_FIELDS)])


def split_late(batch: DataFrame, held: DataFrame, state: LastRecords) -> tuple[DataFrame, DataFrame | None]:
    """(records after their key's saved position, those before it or None); copies of saved records are left out."""
    key, at = state.key, F.struct(*state.order)
    first = batch.groupBy(key).agg(F.min(at).alias("_first")).alias("f")
    passed = held.select(F.col(key).alias("_key"), at.alias("_held_at")).join(first, F.col("_key").eqNullSafe(F.col(f"f.{key}")))
    passed = passed.filter("_first <= _held_at").select("_key", "_held_at")
    if passed.isEmpty():
        return batch, None
    rows = batch.join(passed, batch[key].eqNullSafe(passed["_key"]), "left")
    new, late = rows.filter(F.col("_held_at").isNull() | (at > F.col("_held_at"))), rows.filter(at < F.col("_held_at"))
    return new.select(batch.columns), late.select(batch.columns)


def pairs_writer(state: LastRecords, carry: Sequence[str], rows: Callable[[DataFrame], DataFrame], sink: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes ``rows(pairs)`` of each batch and saves the keys' last records.

    ``pairs`` are the distinct records with ``_prev``, a struct of the ``carry`` fields of the key's record before, null for
    its first. Read the sink with ``jobs.read_batch_folders``. Records that come behind go to ``<sink>-behind`` as they are.
    """
    order = [F.col(c) for c in state.order]

    def write(batch: DataFrame, batch_id: int) -> None:
        with dealt_by_size(batch, state.stored(batch.sparkSession, batch_id)):
            held = state.read(batch.sparkSession, batch_id, batch.select(state.key).distinct())
            records, late = batch, None
            if held is not None:
                held = held.persist()
                records, late = split_late(batch, held, state)
                records = records.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)), allowMissingColumns=True)
            pairs = pair_with_previous(records.withColumn("_at", F.struct(*order)), [state.key], order, list(carry), "_at").drop("_at")
            if held is not None:
                pairs = pairs.filter("not _held").drop("_held")
            rows(pairs).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            if late is not None:
                late.write.mode("overwrite").parquet(f"{sink}-behind/batch_id={batch_id}")
            state.write(records, batch_id)
            if held is not None:
                held.unpersist()

    return write


def keyed_diff_writer(state: LastRecords, sink: str) -> Callable[[DataFrame, int], None]:
    """Writes the keyed difference of a stream of log records."""
    return pairs_writer(state, ["seq", "int_value", "decimal_text"], keyed.diff_from_pairs, sink)


def with_previous_writer(state: LastRecords, sink: str) -> Callable[[DataFrame, int], None]:
    """Writes each log record that has a predecessor beside it."""
    return pairs_writer(state, ["seq", "instant_ms", "int_value", "decimal_text"],
                        lambda pairs: keyed.previous_columns(pairs.filter(F.col("_prev").isNotNull())), sink)


def change_feed_writer(state: LastRecords, sink: str) -> Callable[[DataFrame, int], None]:
    """Writes each insert and update of a key with the record's content before and after."""
    return pairs_writer(state, keyed.CONTENT, keyed.change_feed_rows, sink)


def latest_by_key_stream(records: DataFrame) -> DataFrame:
    """The last record per key as a streaming aggregation; run it in update mode.

    Each batch emits the keys it changed with their new last record. The state is
    Spark's own aggregation state (one ``max_by`` buffer per key, kept in the state
    store and checkpointed), so no Python runs, a hot key is pre-aggregated on the map
    side, and the result does not depend on how input is cut into batches.
    """
    cols = ["seq", "arrived_at", *RECORD_FIELDS]
    last = records.groupBy("rec_key").agg(
        F.max_by(F.struct(*cols), F.struct("arrived_at", "seq")).alias("_last"))
    return last.select("rec_key", *[F.col(f"_last.{c}").alias(c) for c in cols])
