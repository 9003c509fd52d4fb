"""Keys that find a document's row again in another pass over its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("_key_id", "_key_text")


def with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``_key_id`` and ``_key_text``: the id and a hash of the text.

    Both are the same each time the table is read, so facts found in one pass can be joined
    to the rows in a later one. Rows equal in both are one document to the callers.
    """
    return docs.withColumns({"_key_id": F.col(id_col), "_key_text": F.xxhash64(F.col(text_col).cast("string"))})


def same_key(a: DataFrame, b: DataFrame) -> Column:
    """Join condition for two tables with keys; null ids match each other."""
    return a["_key_id"].eqNullSafe(b["_key_id"]) & (a["_key_text"] == b["_key_text"])
