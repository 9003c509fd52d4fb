"""Lexical search, nearest vectors and conversation repair against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflux.llm import block_neighbours, conversation_repair, term_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs: list, items: list, best: int = 10) -> set:
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df, out = Counter(w for _, c in counts for w in c), set()
    for item, text in set(items):
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(terms(text)) if w in c)
            scored += [(-score, doc)] if score else []
        out |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:best])}
    return out


@pytest.mark.parametrize("tree_docs", [20_000, 7])
def test_best_documents_equal_a_plain_ranking(spark, monkeypatch, tree_docs):
    monkeypatch.setattr(term_tree, "TREE_DOCS", tree_docs)
    r = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["É", "ﬀ", "İ"]
    docs = [(i, " ".join(r.choices(words, weights=range(len(words), 0, -1), k=r.randint(1, 60)))) for i in range(300)]
    docs += [(i + 300, docs[0][1]) for i in range(30)] + [(400, None), (401, ""), (402, "-- ,"), (403, "W1, w2; W3."), (404, "w5 " * 50_000)]
    items = [(i, " ".join(r.sample(words, 8))) for i in range(20)] + [(30, None), (31, "?"), (32, "unknown"), (33, docs[0][1]), (33, docs[0][1])]
    frames = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {tuple(x) for x in term_tree.search(*frames).collect()} == plain_ranking(docs, items)
    monkeypatch.setattr(term_tree, "ITEM_CHARS", 100)  # several passes
    assert {tuple(x) for x in term_tree.search(*frames).collect()} == plain_ranking(docs, items)


def test_search_of_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1, 2), (None, "a b", 1, 2), (3, "a", 1, 2), (4, "c", 1, 2), (5, "d", 1, 2)], "doc_id long, text string, score int, item_id int")
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    found = [(r.doc_id, r["rank"]) for r in term_tree.search(docs, items).orderBy("rank").collect()]
    assert found == [(3, 1), (None, 2), (None, 3)]
    assert term_tree.search(docs.limit(0), items).count() == 0 and term_tree.search(docs, items.limit(0)).count() == 0


def test_nearest_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(block_neighbours, "TILE_ROWS", 100)
    monkeypatch.setattr(block_neighbours, "SLICE", 3)
    monkeypatch.setattr(block_neighbours, "BLOCK", 32)
    g = np.random.default_rng(1)
    values = (g.normal(size=(900, 12)) * g.lognormal(size=(900, 1)) * 3).astype(np.float32)
    values[100:160] = values[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(1000, None, "x"), (1020, [0.0] * 12, "x"), (1040, [float("nan")] + [1.0] * 11, "x"), (1060, [float("inf")] * 12, "x"),
           (1080, [None] + [1.0] * 11, "x"), (1100, [], "x"), (1120, [1.0, 2.0], "x"), (1121, [2.0, 2.0], "x"), (None, [1.0] * 12, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    found = sorted(tuple(r) for r in block_neighbours.search(df, F.col("vec_id") % 20 == 0).collect())
    expected = [(1120, 1, 1121, 6.0)]
    for q in range(0, 900, 20):
        scores = block_neighbours.inner(np.repeat(values[q:q + 1], 900, axis=0), values)
        near = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != q][:20]
        expected += [(q, k + 1, i, float(scores[i])) for k, i in enumerate(near)]
    assert found == sorted(expected)
    assert block_neighbours.search(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def plain_repair(symbols: bytes) -> tuple[int, str]:
    """The cheapest edits by trying all of them."""
    fits = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    @functools.cache
    def rest(at: int, state: int, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if at == len(symbols) and state in (0, 3) else []
        following = (2, 2, 3, 2)[state]
        if inserted < 3:
            options.append((2, "I", rest(at, following, inserted + 1)))
        if at < len(symbols):
            options.append((3, "D", rest(at + 1, state, 0)))
            if symbols[at] != 8:
                options.append((2 + symbols[at] % 2, "R", rest(at + 1, following, 0)))
                if kept := fits.get((state, "sua?"[symbols[at] // 2])):
                    options.append((symbols[at] % 2, "K", rest(at + 1, kept, 0)))
        return min((o[0] + o[2][0], o[1] + o[2][1]) if len(o) == 3 else o for o in options) if options else (10 ** 9, "")

    return rest(0, 0, 0)


def test_block_tables_find_the_cheapest_repair():
    r = random.Random(1)
    for n in [*range(12)] * 60:
        symbols = bytes(r.choices(range(9), weights=[1, 1, 5, 2, 5, 2, 1, 1, 2], k=n))
        assert conversation_repair.cheapest_repair(symbols) == plain_repair(symbols)


def test_conversations_are_reported_and_repaired(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"),  # sound
            (2, 0, "user", "Hi."), (2, 3, "user", "Hi."), (2, 5, "assistant", "cut"), (2, None, None, " \n"),
            (3, 7, "assistant", "Yes."), (None, 1, "", "Who?")]
    messages = spark.createDataFrame([(*row, 1, 2) for row in rows], "conv_id long, turn long, role string, text string, place int, audit int")
    report, repaired = conversation_repair.repair(messages, spark.createDataFrame([(1,), (4,)], "conv_id long"))
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 3, 1, 1, 1, 2, 7, "DKDK"), (3, 0, 0, 0, 0, 0, 2, "IK"), (None, 0, 0, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 0, 0, "")}
    lines = {1: "system:Be brief.\nuser:Hi there.\nassistant:Hello!", 2: "user:Hi.\nassistant:cut", 3: "user:\nassistant:Yes."}
    assert dict(map(tuple, conversation_repair.digests(repaired).collect())) == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in lines.items()}
    assert conversation_repair.repair(messages.limit(0))[0].count() == 0


def test_a_conversation_of_very_many_messages(spark):
    n = 50_001
    messages = spark.range(n).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    report, repaired = conversation_repair.repair(messages)
    assert report.first().cost == 2 and report.first().audit == "K" * n + "I" and repaired.count() == n + 1
