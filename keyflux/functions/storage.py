"""Conversions between the stored record and the domain record, as Column expressions.

Stored form (as written by the log and the state store) and domain form differ in:

- the decimal field is text in storage and ``decimal(37,18)`` in the domain;
- event time is epoch milliseconds in storage and a timestamp in the domain;
- the map is stored as an array of (key, entry) structs and is a map in the domain;
- a null int field, and a null ``entry`` inside a nested record, read as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions.text import parse_decimal_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_zero(c) -> Column:
    return F.coalesce(_col(c), F.lit(0)).cast(T.IntegerType())


def nested_from_storage(c) -> Column:
    """A stored nested record to the domain: null stays null, a null entry reads 0."""
    c = _col(c)
    return F.when(c.isNotNull(), F.struct(int_or_zero(c["entry"]).alias("entry")))


def entries_to_map(c) -> Column:
    """Stored (key, entry) structs to a map of nested records; null stays null, order is free."""
    c = _col(c)
    return F.map_from_entries(F.transform(
        c, lambda x: F.struct(x["key"].alias("key"),
                              F.struct(int_or_zero(x["entry"]).alias("entry")).alias("value"))))


def map_to_entries(c) -> Column:
    """A map of nested records back to stored (key, entry) structs."""
    c = _col(c)
    return F.transform(F.map_entries(c), lambda e: F.struct(e["key"].alias("key"),
                                                            e["value"]["entry"].alias("entry")))


def millis_to_timestamp(c) -> Column:
    return F.timestamp_millis(_col(c))


def timestamp_to_millis(c) -> Column:
    return F.unix_millis(_col(c))


def decimal_to_text(c) -> Column:
    """Plain decimal text (no exponent); parses back to the same value."""
    return _col(c).cast(T.StringType())


def from_storage_columns() -> list[Column]:
    """The domain projection of a stored record."""
    return [
        F.col("seq"), F.col("rec_key"), int_or_zero("int_value").alias("int_value"),
        parse_decimal_text("decimal_text").alias("dec"),
        millis_to_timestamp("instant_ms").alias("event_time"),
        nested_from_storage("nested").alias("nested"),
        F.col("option_text"), F.col("list_items"),
        entries_to_map("map_entries").alias("entry_map"),
    ]


def to_storage_columns() -> list[Column]:
    """The stored projection of a domain record."""
    return [
        F.col("seq"), F.col("rec_key"), F.col("int_value"),
        decimal_to_text("dec").alias("decimal_text"),
        timestamp_to_millis("event_time").alias("instant_ms"),
        F.col("nested"), F.col("option_text"), F.col("list_items"),
        map_to_entries("entry_map").alias("map_entries"),
    ]
