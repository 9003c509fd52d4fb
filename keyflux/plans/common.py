"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflux.session import new_run_dir
from keyflux.sources.registry import RecordFormat, load_format
from keyflux.sources.tables import read_table


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_log")


def record_format(spark: SparkSession, base_dir: str) -> RecordFormat:
    return load_format(read_table(spark, base_dir, "schema_registry"))


def write_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None,
                   path: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table (a fresh folder under the shared root) and read it back.

    Writing cuts the lineage: later steps read the stored table, so a lost executor
    recomputes from the table, not from the whole plan.
    """
    spark = df.sparkSession
    path = path or new_run_dir(spark, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
    return out.select(*df.columns)


# Expected-result SQL building blocks (DuckDB dialect) used by the per-job SQL constants
# that tests compare the Spark jobs with. Tables are views under their own names.

# Decimal text read as decimal(37,18) under the strict grammar, else NULL.
DEC_SQL = ("CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST({x} AS DECIMAL(37,18)) END")

# Integer text read as a 32-bit int: sign and digits only, in range, else NULL.
INT_TEXT_SQL = ("CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
                "AND TRY_CAST({x} AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647 "
                "THEN CAST({x} AS INTEGER) END")

# a - b with NULL read as 0, wrapped to 32-bit two's complement.
WRAP_DIFF_SQL = ("CAST(((COALESCE({a}, 0)::BIGINT - COALESCE({b}, 0)::BIGINT + 2147483648) % 4294967296 "
                 "+ 4294967296) % 4294967296 - 2147483648 AS INTEGER)")

# Distinct records of the log (rows sharing a seq are copies).
RECORDS_SQL = "SELECT DISTINCT ON (seq) * FROM record_log"


def utc(col: str) -> str:
    return f"timezone('UTC', {col})"
