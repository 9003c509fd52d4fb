"""Ranked lexical search: the best documents for each of a set of texts.

Documents are reduced to the terms that the searched texts hold. In every task their term vectors,
rarest term first, form a tree in which documents with a common start share a path. A subtree knows
the largest count of each term and the smallest length below it, which bound the score of all its
documents. A depth-first walk leaves out a subtree for an item once its bound falls below the item's
best scores so far, so most documents are never scored. The best of all tasks are then ranked.

A term is a run of ASCII letters and digits and of characters outside ASCII, without regard to A-Z case.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import text_slices
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

ITEM_CHARS = 1_000_000  # text of the items that are searched in one pass over the documents
TREE_DOCS = 20_000  # documents of one tree
NO_ID = -(1 << 63)


def term_lists(texts: pa.Array) -> pa.ListArray:
    """The terms of each text; a text that starts or ends with another character also gives an empty one."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [c if chr(c).isalnum() else 32 for c in range(128)]
    table[65:91] += 32
    if not len(texts):
        return pc.ascii_split_whitespace(texts)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    plain = table[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)]))


def _vectors(terms: pa.Array) -> Callable:
    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            lists = term_lists(piece.column(1))
            words = lists.flatten()
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            n = np.bincount(row[pc.binary_length(words).to_numpy(zero_copy_only=False) > 0], minlength=len(lists))
            code = pc.fill_null(pc.index_in(words, terms), -1).to_numpy(zero_copy_only=False)
            found, tf = np.unique(row[code >= 0] * len(terms) + code[code >= 0], return_counts=True)
            ends = np.searchsorted(found, np.arange(len(lists) + 1) * len(terms)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array((found % max(len(terms), 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(tf.astype(np.int32)))], ["doc_id", "n", "terms", "tf"])

    return vectors


class Search:
    """The items' best documents so far, and walks through trees that may hold better ones."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, best: int):
        self.terms, self.weights = np.concatenate(items), weights
        self.starts = np.cumsum([0, *map(len, items[:-1])])
        self.points = np.zeros(len(weights), np.int64)
        self.heaps: list[list] = [[(0, 0)] * best for _ in items]
        self.least = np.ones(len(items), np.int64)  # scores below these can't be among the best

    def scores(self, terms: np.ndarray, tf: np.ndarray, m: int) -> np.ndarray:
        """Each item's score for these term counts and length: exact for a document, a bound for a subtree."""
        self.points[terms] = self.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        out = np.add.reduceat(self.points[self.terms], self.starts)
        self.points[terms] = 0
        return out

    def walk(self, node: tuple) -> None:
        stack = [node]
        while stack:
            terms, tf, m, below = stack.pop()
            scores = self.scores(terms, tf, m)
            hits = np.flatnonzero(scores >= self.least)
            if not len(hits):
                continue
            if isinstance(below, list):
                stack += reversed(below)
                continue
            for item in hits.tolist():
                heap = self.heaps[item]
                heapq.heappushpop(heap, (int(scores[item]), -below))
                self.least[item] = max(heap[0][0], 1)


def grow(docs: list[tuple], n_terms: int) -> tuple:
    """The tree over documents (path, terms, tf, m, id): nodes are (terms, largest tf, least m, subtrees or id).

    ``path`` holds the terms by rising frequency as 4 bytes each. Nodes with one subtree are left out.
    """
    docs.sort(key=lambda d: d[0])
    most = np.zeros(n_terms, np.int64)

    def node(subtrees: list[tuple]) -> tuple:
        if len(subtrees) == 1:
            return subtrees[0]
        for terms, tf, _, _ in subtrees:
            most[terms] = np.maximum(most[terms], tf)
        terms = np.flatnonzero(most)
        tf = most[terms]
        most[terms] = 0
        return terms, tf, min(s[2] for s in subtrees), subtrees

    # Open nodes from the root down, as (depth in bytes, subtrees); a document closes those deeper than what it shares.
    open_nodes: list[tuple[int, list]] = [(0, [])]
    for at, (path, terms, tf, m, doc) in enumerate(docs):
        after = docs[at + 1][0] if at + 1 < len(docs) else b""
        shared = min(len(path), len(after))
        if path[:shared] != after[:shared]:
            a, b = (np.frombuffer(x, np.uint32, shared // 4) for x in (path, after))
            shared = 4 * int(np.argmax(a != b))
        done = (terms, tf, m, doc)
        if shared > open_nodes[-1][0]:
            open_nodes.append((shared, [done]))
            continue
        open_nodes[-1][1].append(done)
        while open_nodes[-1][0] > shared:
            _, subtrees = open_nodes.pop()
            if open_nodes[-1][0] < shared:
                open_nodes.append((shared, []))
            open_nodes[-1][1].append(node(subtrees))
    return node(open_nodes[0][1])


def _best(items: list[np.ndarray], df: np.ndarray, n_docs: int, n_terms: int, best: int) -> Callable:
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    place = np.empty(len(df), ">u4")
    place[np.argsort(df, kind="stable")] = np.arange(len(df))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs = Search(items, weights, best), []

        def walk() -> None:
            if docs:
                found.walk(grow(docs, len(df)))
                docs.clear()

        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_pylist()
            m = [10 + 90 * n * n_docs // n_terms for n in batch.column(1).to_pylist()]
            ends = batch.column(2).offsets.to_numpy()
            terms, tf = (np.split(batch.column(c).values.to_numpy()[ends[0]:ends[-1]].astype(np.int64), ends[1:-1] - ends[0]) for c in (2, 3))
            for i, doc in enumerate(ids):
                order = np.argsort(place[terms[i]])
                docs.append((place[terms[i]][order].tobytes(), terms[i], tf[i], m[i], doc))
                if len(docs) == TREE_DOCS:
                    walk()
        walk()
        rows = [(item, -doc, score) for item, heap in enumerate(found.heaps) for score, doc in heap if score]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        ids = pa.array([None if d == NO_ID else d for d in doc], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids, pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return search


def search(docs: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each item's ``best`` documents with a score above 0: the item's id, rank (from 1), document id and score.

    A document scores a term higher the more often it holds it, the shorter it is, and the fewer other documents hold
    the term. Equal scores go by ascending document id, null first; ids are integers. Texts without terms find nothing and are
    not found. Each row of the documents ranks on its own; rows equal in an item's id and text are one item.
    Items are searched in blocks of about ``ITEM_CHARS`` characters, one pass over the documents each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(item_col).alias("id"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text")).distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS + 1
    ranked = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        words = [np.unique([w for w in x if w]) for x in term_lists(part.column("text").combine_chunks()).to_pylist()] if len(part) else []
        kept = [i for i, w in enumerate(words) if len(w)]
        terms, codes = np.unique(np.concatenate([words[i] for i in kept]) if kept else np.array([], str), return_inverse=True)
        split = np.split(codes, np.cumsum([len(words[i]) for i in kept])[:-1]) if kept else []
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        vectors = write_and_read(texts.mapInArrow(_vectors(pa.array(terms.tolist(), pa.string())), "doc_id long, n long, terms array<int>, tf array<int>")
                                 .filter("n > 0"), "term_vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        df = np.zeros(len(terms), np.int64)
        for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the block's terms
            df[r[0]] = r[1]
        found = vectors.filter(F.size("terms") > 0) if kept else vectors.limit(0)
        found = found.mapInArrow(_best(split or [np.array([], np.int64)], df, n_docs, n_terms or 1, best), "item int, doc_id long, score long")
        ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(kept)), pa.int32()), "id": part.column("id").take(pa.array(kept, pa.int64()))}))
        found = found.join(F.broadcast(ids), "item").withColumn("block", F.lit(block))
        ranked = found if ranked is None else ranked.unionByName(found)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc("doc_id"))
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        F.col("id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
