"""Quality rules with cross-document line frequency, in DataFrame functions only.

Lines that many documents of one host share (menus, licences, footers) carry no text of the
document itself. ``judge`` counts, per host, the distinct documents behind each normalised
line, takes lines above the limit out, and rejects documents that keep too little, beside
simple rules on length and repetition. ``clean`` applies the verdict and the removal.

Exact copies count as one document, so they don't make a line frequent; other documents count each, however
much they share. A limit is a share of the host's documents, with a floor, so it means the same at any corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.keys import KEY, with_key
from keyflux.plans.common import write_and_read

SPACE = r"[\x20\x09-\x0D]+"


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D0-9]+", " "))))


def _word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, SPACE), ""))


def with_repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Add ``name``: how many words lie in 3-word windows that the text holds twice or more.

    A window becomes one long, its hash in the upper bits and its position in the lower ones,
    so that equal windows lie side by side once sorted.
    """
    position = "((1L << _bits) - 1)"
    return (docs
            .withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumns({"_second": F.expr("slice(_hashes, 2, size(_hashes))"),
                          "_third": F.expr("slice(_hashes, 3, size(_hashes))"),
                          "_bits": F.length(F.bin(F.size("_hashes")))})
            .withColumn("_windows", F.expr("""
                sort_array(transform(
                    slice(zip_with(zip_with(_hashes, _second, (a, b) -> xxhash64(a, b)), _third, (ab, c) -> xxhash64(ab, c)),
                          1, size(_third)),
                    (hash, i) -> (hash << _bits) | i))"""))
            .withColumn("_next", F.expr("slice(_windows, 2, size(_windows))"))
            .withColumn("_starts", F.expr(f"""
                sort_array(array_distinct(flatten(transform(
                    filter(arrays_zip(_windows, _next), p -> (p._windows >> _bits) = (p._next >> _bits)),
                    p -> array(p._windows & {position}, p._next & {position})))))"""))
            .withColumn("_next_start", F.expr("slice(_starts, 2, size(_starts))"))
            .withColumn(name, F.expr("""
                aggregate(arrays_zip(_starts, _next_start), 0L,
                          (n, p) -> n + least(3, coalesce(p._next_start - p._starts, 3)))"""))
            .drop("_hashes", "_second", "_third", "_bits", "_windows", "_next", "_starts", "_next_start"))


def measure(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per document: its key, host, counts of words, symbols and repeats, and its distinct lines as (hash, words)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = (with_key(docs, id_col, text_col)
            .select(*KEY, F.col(host_col).cast("string").alias("host"), text.alias("text"))
            .withColumns({"words": F.array_remove(F.split("text", SPACE), ""), "all_lines": _lines(F.col("text"))})
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": (F.size("all_lines") - F.size(F.array_distinct("all_lines"))).cast("long"),
                "lines": F.transform("all_lines", lambda x: F.struct(_line_hash(x).alias("hash"),
                                                                     _word_count(x).alias("words")))}))
    return with_repeated_words(rows, "words", "n_repeat_words").drop("text", "words", "all_lines")


def frequent_lines(measured: DataFrame, max_share: float, min_docs: int) -> DataFrame:
    """(host, hash) of lines in more than ``max_share`` of the host's distinct documents and more than ``min_docs``."""
    sizes = measured.groupBy("host").agg(F.count_distinct("_key_text").alias("docs")).alias("s")
    hashes = F.array_distinct(F.transform("lines", lambda x: x["hash"]))
    counts = (measured.select("host", "_key_text", F.explode(hashes).alias("hash")).groupBy("host", "hash")
              .agg(F.count_distinct("_key_text").alias("n")).filter(F.col("n") > min_docs).alias("c"))
    return (counts.join(sizes, F.col("c.host").eqNullSafe(F.col("s.host")))
            .filter(F.col("n") > max_share * F.col("docs")).select("c.host", "c.hash"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_share: float = 0.002, min_docs: int = 20, min_left: float = 0.3) -> DataFrame:
    """One row per document with its counts and the verdict ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word windows.
    ``left_words``: words outside frequent lines. A document is rejected if it fails the base
    rules or keeps less than ``min_left`` of its words. Null texts count as empty and fail;
    documents without a host share one. ``removed``: hashes of the lines taken out.
    """
    # Written once: the counts, the limits and the verdict all read it, and row numbers in it stay.
    measured = write_and_read(measure(docs, id_col, text_col, host_col)
                              .withColumn("row", F.monotonically_increasing_id()), "line_counts")
    frequent = write_and_read(frequent_lines(measured, max_share, min_docs), "frequent_lines")
    lines = measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*").alias("l")
    removed = (lines.join(frequent.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.hash") == F.col("f.hash")))
               .groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_set("l.hash").alias("removed")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (measured.join(removed, "row", "left")
            .select(F.col("_key_id").alias(id_col), "_key_text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
                    left.alias("left_words"), "removed"))


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits) -> DataFrame:
    """The documents that ``judge`` keeps, with their frequent lines removed; same columns."""
    verdicts = judge(docs, id_col, text_col, host_col, **limits)
    kept = (verdicts.filter("kept").select(F.col(id_col).alias("_key_id"), "_key_text", "removed")
            .groupBy("_key_id", "_key_text").agg(F.first("removed").alias("removed")).alias("k"))
    rows = with_key(docs, id_col, text_col).alias("d")
    text = F.array_join(F.filter(F.split(F.col(f"d.`{text_col}`").cast("string"), "\n", -1),
                                 lambda x: ~F.array_contains("k.removed", _line_hash(x))), "\n")
    text = F.when(F.col("k.removed").isNull(), F.col(f"d.`{text_col}`")).otherwise(text).alias(text_col)
    return (rows.join(kept, F.col("d._key_id").eqNullSafe(F.col("k._key_id")) & (F.col("d._key_text") == F.col("k._key_text")))
            .select(*(text if c == text_col else F.col(f"d.`{c}`") for c in docs.columns)))
