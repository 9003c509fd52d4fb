"""The last record of every key of a stream, kept as typed tables beside its checkpoint.

Each micro-batch writes the last records of the keys that it brought, and every ``FULL_EVERY``-th
batch those of all keys, so later batches read from the latest full table on. A batch that runs
again finds what the batches before it left, and replaces its own part.

A record type can change between two starts on one checkpoint. Every form in which the job has
stored its records has a number and says how record fields are read from it; each is stored under
its number, with its own columns, and read back as records of today.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_EVERY = 16
SEED = -1  # the batch id of records that a job starts from


@dataclass(frozen=True)
class StoredForm:
    """One form of the stored record.

    ``fields`` names the record fields that it holds. ``store`` has expressions over the record for those held
    in another form, ``load`` expressions over the stored row for record fields in another form or missing.
    """

    number: int
    fields: Sequence[str]
    store: Mapping[str, Column] = field(default_factory=dict)
    load: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class LastRecords:
    """The saved last records of the stream with this checkpoint; ``forms`` ends with the form it writes now.

    ``order`` names the columns that order the records of a ``key``, nulls first; every form holds them.
    """

    checkpoint: str
    key: str
    order: Sequence[str]
    forms: Sequence[StoredForm]

    @property
    def path(self) -> str:
        return f"{self.checkpoint}/last_records"

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """All stored rows as records of the current form, with the form and batch that wrote them."""
        parts = []
        fields = self.forms[-1].fields
        for form in self.forms:
            try:
                rows = spark.read.parquet(f"{self.path}/form={form.number}")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            known = [form.load.get(f, F.col(f)).alias(f) for f in fields if f in form.load or f in form.fields]
            parts.append(rows.select(self.key, *self.order, *known, F.struct("batch_id", F.lit(form.number)).alias("_written")))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def stored(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The stored rows that tell every key's last record before a batch or now; None if none is stored."""
        rows = self._stored(spark)
        if rows is None:
            return None
        batch = F.col("_written.batch_id")
        if before is None:
            before = (rows.agg(F.max(batch)).first()[0] or 0) + 1
        return rows.filter((batch < before) & (batch >= before // FULL_EVERY * FULL_EVERY - 1))

    def read(self, spark: SparkSession, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The last record of every key, or of those in ``keys``, as it was before a batch or is now; None if none is stored."""
        rows = self.stored(spark, before)
        if rows is None:
            return None
        if keys is not None:
            rows = rows.join(keys, rows[self.key].eqNullSafe(keys[self.key]), "left_semi")
        columns = [c for c in rows.columns if c not in (self.key, "_written")]
        last = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), "_written").alias("_last"))
        return last.select(self.key, *(F.col(f"_last.{c}").alias(c) for c in columns))

    def write(self, records: DataFrame, batch_id: int) -> None:
        """Save the last record of every key in a batch; none may come before what is saved."""
        fields = [f for f in self.forms[-1].fields if f not in (self.key, *self.order)]
        columns = [*self.order, *fields]
        rows = records.select(self.key, *columns)
        if (batch_id + 1) % FULL_EVERY == 0 and (before := self.read(records.sparkSession, batch_id)) is not None:
            rows = rows.unionByName(before.select(rows.columns))
        last = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), F.struct(*self.order)).alias("_last"))
        last = last.select(self.key, *(F.col(f"_last.{c}").alias(c) for c in columns))
        stored = last.select(self.key, *self.order, *(self.forms[-1].store.get(f, F.col(f)).alias(f) for f in fields))
        stored.write.mode("overwrite").parquet(f"{self.path}/form={self.forms[-1].number}/batch_id={batch_id}")

    def seed(self, records: DataFrame) -> None:
        """Start from these records, one per key, instead of from none; call it before the first batch."""
        self.write(records, SEED)
