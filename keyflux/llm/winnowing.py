"""Benchmark decontamination by winnowing, in DataFrame functions only.

A text's fingerprints are the lowest k-gram hashes of its sliding windows. Two texts that share
a span of ``window + k - 1`` words share a fingerprint, so with both sizes set for spans of 13 words,
the join of fingerprints loses no document that holds one. Shorter items are whole spans and are
looked up as such, in a pass of their own that only runs if there are any. Only the documents
it finds are read again, and their hits extended: every span of 13 words (or whole shorter
item) that occurs in them is looked up exactly by its hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.keys import KEY, with_key
from keyflux.plans.common import write_and_read

SPAN = 13
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of ASCII letters and digits and all characters beyond ASCII, A-Z lower-cased."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def sliding(rows: DataFrame, column: str, length: int, combine: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Add ``name``: ``combine`` over every ``length`` neighbours of an array, by doubling.

    Explode the result with the ``_outer`` functions only: for the others Spark infers a filter on
    the array's size and copies the nested steps into it, over and over.
    """
    def joined(a: str, b: str, shift: int) -> Column:
        n = F.greatest(F.size(b) - shift, F.lit(0))
        return F.zip_with(F.slice(a, F.lit(1), n), F.slice(b, F.lit(shift + 1), n), combine)

    whole, done, power, size, made = None, 0, column, 1, []
    while True:
        if length & size:
            if whole is None:
                whole, done = power, size
            else:
                rows = rows.withColumn(step := f"_{name}_{done + size}_of", joined(whole, power, done))
                made, whole, done = [*made, step], step, done + size
        if done == length:
            return rows.withColumn(name, F.col(whole)).drop(*made)
        rows = rows.withColumn(step := f"_{name}_{2 * size}", joined(power, power, size))
        made, power, size = [*made, step], step, 2 * size


def with_spans(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Add ``name``: one hash per run of ``length`` words."""
    return sliding(rows, "words", length, lambda a, b: F.xxhash64(a, b), name)


def with_fingerprints(rows: DataFrame) -> DataFrame:
    """Add ``prints``: fingerprints that any shared span of ``SPAN`` words has in common."""
    rows = sliding(with_spans(rows, GRAM, "grams"), "grams", SPAN - GRAM + 1, lambda a, b: F.least(a, b), "lowest")
    return rows.withColumn("prints", F.array_distinct("lowest")).drop("grams", "lowest")


def _holders_of_short_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Keys of the documents that hold an item of one of these lengths whole."""
    whole = None
    for n in lengths:
        docs = with_spans(docs, n, f"spans_{n}")
        own = with_spans(items.filter(F.col("length") == n), n, "spans").select(F.explode_outer("spans").alias("span"))
        whole = own if whole is None else whole.unionByName(own)
    spans = F.array_distinct(F.concat(*(f"spans_{n}" for n in lengths)))
    return (docs.select(*KEY, F.explode_outer(spans).alias("span"))
            .join(write_and_read(whole.distinct(), "short_items"), "span", "left_semi").select(*KEY))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.05) -> DataFrame:
    """One row per document: its words, those inside spans of benchmark items, and the items.

    A span is 13 consecutive words of an item, or the whole item if that is shorter. A document
    is ``contaminated`` if at least ``min_share`` of its words, and one, are hit. Null texts have
    no words; items without an id are hit but not listed; an id counts once however often it is given.
    """
    items = write_and_read(
        benchmark.select(F.col(item_col).cast("string").alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
        .withColumn("length", F.least(F.size("words"), F.lit(SPAN))).filter("length > 0"), "benchmark_words")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # 13 at most
    words = with_key(docs, id_col, text_col).select(*KEY, word_hashes(F.col(text_col)).alias("words"))
    rows = with_fingerprints(words).select(*KEY, F.size("words").cast("long").alias("n_words"), "prints")
    rows = write_and_read(rows, "fingerprints")

    prints = write_and_read(with_fingerprints(items.filter(F.col("length") == SPAN))
                            .select(F.explode_outer("prints").alias("print")).distinct(), "benchmark_prints")
    found = rows.select(*KEY, F.explode("prints").alias("print")).join(prints, "print", "left_semi").select(*KEY)
    if short := [n for n in lengths if n < SPAN]:
        found = found.unionByName(_holders_of_short_items(words, items, short))
    found = write_and_read(found.distinct(), "contamination_candidates")

    texts = with_key(docs, id_col, text_col).select(*KEY, F.col(text_col).alias("text")).alias("d")
    texts = (texts.join(found.alias("f"), F.col("d._key_id").eqNullSafe(F.col("f._key_id"))
                        & (F.col("d._key_text") == F.col("f._key_text")), "left_semi")
             .select(*KEY, word_hashes(F.col("text")).alias("words")))
    hits = None
    for length in lengths:
        spans = write_and_read(
            with_spans(items.filter(F.col("length") == length), length, "spans")
            .select(F.explode_outer("spans").alias("span"), "item").groupBy("span").agg(F.collect_set("item").alias("items")),
            "benchmark_spans")
        own = (with_spans(texts, length, "spans").select(*KEY, F.posexplode_outer("spans").alias("at", "span"))
               .join(spans, "span").select(*KEY, F.struct("at", (F.col("at") + length).alias("end")).alias("hit"), "items"))
        hits = own if hits is None else hits.unionByName(own)
    out = [F.col("r._key_id").alias(id_col), F.col("r.n_words").alias("n_words")]
    if hits is None:
        hits = rows.select(*KEY, F.expr("struct(0 as at, 0 as end) as hit"), F.expr("array('') as items")).filter("false")
    hits = (hits.groupBy(*KEY).agg(F.sort_array(F.collect_set("hit")).alias("hits"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("n_hit", F.expr("""
                aggregate(hits, struct(0 as end, 0L as n), (s, h) -> struct(
                    greatest(s.end, h.end) as end, s.n + greatest(h.end - greatest(s.end, h.at), 0) as n)).n""")))
    n_hit = F.coalesce("h.n_hit", F.lit(0))
    items_of = F.coalesce("h.items", F.array().cast("array<string>"))
    return (rows.alias("r").join(hits.alias("h"), F.col("r._key_id").eqNullSafe(F.col("h._key_id"))
                                 & (F.col("r._key_text") == F.col("h._key_text")), "left")
            .select(*out, n_hit.alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit >= min_share * F.col("r.n_words"))).alias("contaminated"),
                    F.col("r._key_text").alias("_key_text"), items_of.alias("items")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """The documents that are not contaminated; same columns."""
    bad = (find_contamination(docs, benchmark, id_col, text_col, **options).filter("contaminated")
           .select(F.col(id_col).alias("_key_id"), "_key_text"))
    bad = write_and_read(bad, "contaminated").alias("b")
    rows = with_key(docs, id_col, text_col).alias("d")
    return (rows.join(bad, F.col("d._key_id").eqNullSafe(F.col("b._key_id")) & (F.col("d._key_text") == F.col("b._key_text")),
                      "left_anti").drop(*KEY))
