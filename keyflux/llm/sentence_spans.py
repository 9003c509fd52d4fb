"""Remove passages that repeat across documents, by runs of consecutive sentences.

The shortest runs of at least two sentences and ``min_words`` words are hashed, both from every
sentence on and up to every sentence, so that together they cover a repeated passage to its
last sentence. A sentence of ``LONG`` words is a run of its own; shorter single sentences, such
as licence lines, stay. Runs that occur in more than one place keep their first occurrence, by
document id and place; sentences that any other occurrence covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import text_slices
from keyflux.llm.keys import KEY, with_key
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

STRETCH, LETTER = re.compile(r"[^.!?\n]+[.!?\n]*"), re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]")  # a sentence is a stretch with a letter
LONG = 50
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _runs(min_words: int) -> Callable:
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            lists = pc.split_pattern_regex(pc.ascii_lower(piece.column(2)), r"[.!?\n]+")
            plain = pc.ascii_trim(pc.replace_substring_regex(lists.flatten(), r"[^0-9a-z\x{80}-\x{10FFFF}]+", " "), " ")
            owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
            real = pc.greater(pc.binary_length(plain), 0)
            owner, plain = owner[real.to_numpy(zero_copy_only=False)], plain.filter(real)
            words = np.concatenate(([0], np.cumsum(pc.count_substring(plain, " ").to_numpy(zero_copy_only=False) + 1)))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, plain.to_numpy(zero_copy_only=False)), np.uint64, len(plain))
            first = np.arange(len(plain))
            last = np.maximum(np.searchsorted(words, words[:-1] + min_words), first + 2) - 1  # the run's last sentence
            fits = last < np.searchsorted(owner, owner, side="right")
            end = np.arange(len(plain))
            start = np.minimum(np.searchsorted(words, words[1:] - min_words, side="right"), end) - 1  # of the run up to ``end``
            new = start >= np.searchsorted(owner, owner)
            new[new] = last[start[new]] != end[new]
            alone = np.flatnonzero(np.diff(words) >= LONG)
            first, last = np.concatenate((first[fits], start[new], alone)), np.concatenate((last[fits], end[new], alone))
            order = np.lexsort((last, first))
            first, last = first[order], last[order]
            run = hashes[first].copy()
            step = 1
            while len(at := np.flatnonzero(first + step <= last)):  # as many steps as the longest run has sentences
                run[at] = (run[at] ^ (run[at] >> np.uint64(29))) * _MIX + hashes[first[at] + step]
                step += 1
            starts = np.searchsorted(owner, np.arange(len(piece)))
            place = np.stack([first, last]) - starts[owner[first]]
            spans = pa.StructArray.from_arrays([pa.array(run.view(np.int64)), pa.array(place[0].astype(np.int32)),
                                                pa.array(place[1].astype(np.int32))], ["run", "first", "last"])
            ends = np.searchsorted(owner[first], np.arange(len(piece) + 1)).astype(np.int32)
            counts = np.diff(np.append(starts, len(owner))).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:2], pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), spans)],
                [*KEY, "n_sentences", "runs"])

    return runs


def repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """Per document: its key, number of sentences, and the (first, last) sentences of its non-first repeated runs."""
    ship_package(docs.sparkSession)
    rows = with_key(docs, id_col, text_col).select(*KEY, F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["_key_id"].dataType.simpleString()
    rows = write_and_read(rows.mapInArrow(
        _runs(min_words), f"_key_id {id_type}, _key_text long, n_sentences long, runs array<struct<run:long,first:int,last:int>>"),
        "sentence_runs")
    runs = rows.select(*KEY, F.explode("runs").alias("r")).select("r.run", F.struct(*KEY, "r.first", "r.last").alias("place"))
    # Two different places at least: the lowest and the highest, both kept by partial aggregates.
    repeated = (runs.groupBy("run").agg(F.min("place").alias("origin"), F.max("place").alias("newest"))
                .filter(~F.col("origin").eqNullSafe(F.col("newest"))).select("run", "origin"))
    covered = (runs.join(write_and_read(repeated, "repeated_runs"), "run").filter(~F.col("place").eqNullSafe(F.col("origin")))
               .groupBy("place._key_id", "place._key_text").agg(F.collect_set(F.struct("place.first", "place.last")).alias("spans")))
    r, c = rows.drop("runs").dropDuplicates(list(KEY)).alias("r"), covered.alias("c")
    return r.join(c, F.col("r._key_id").eqNullSafe(F.col("c._key_id")) & (F.col("r._key_text") == F.col("c._key_text")), "left").select(
        "r.*", "c.spans")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch.column(1).to_pylist(), []
        for i, spans in enumerate(batch.column(2)):
            gone = {k for s in spans.as_py() or () for k in range(s["first"], s["last"] + 1)}
            counts.append(len(gone))
            if gone:
                found = [m.span() for m in STRETCH.finditer(texts[i]) if LETTER.search(texts[i], *m.span())]
                edges = [0, *(x for k in sorted(gone) for x in found[k]), len(texts[i])]
                texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                         ["doc", "text", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """One row per document: id, text without the repeated sentences, ``n_sentences`` and ``n_removed``.

    Null texts stay null. Rows equal in id and text are one document: neither counts as the other's repeat.
    """
    found = repeated_sentences(docs, id_col, text_col, min_words).alias("f")
    rows = with_key(docs, id_col, text_col).alias("d")
    rows = rows.join(found, F.col("d._key_id").eqNullSafe(F.col("f._key_id")) & (F.col("d._key_text") == F.col("f._key_text")), "left")
    rows = rows.select(F.struct(F.col(f"d.`{id_col}`").alias("id"), F.coalesce("f.n_sentences", F.lit(0)).alias("n")).alias("doc"),
                       F.col(f"d.`{text_col}`").cast("string").alias("text"), "f.spans")
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_cut, f"doc {kind}, text string, n_removed long").select(
        F.col("doc.id").alias(id_col), F.col("text").alias(text_col), F.col("doc.n").alias("n_sentences"), "n_removed")
