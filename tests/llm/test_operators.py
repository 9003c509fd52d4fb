"""Every training-data operator against a plain version over small rows, which are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflux.llm import (line_frequency, mixing, order_minhash, personal_data, secret_scan, sentence_spans, suffix_tree,
                         token_shards, url_digests, winnowing)
from keyflux.llm.components import connected
from keyflux.llm.jobs import tokenizer_file
from keyflux.llm.wavelet import WaveletMatrix
from keyflux.session import new_run_dir

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "")]
SCHEMA = "doc_id long, text string, source string, n_chars long, row long, spans string, place string, key string"


def prose(seed: int, n: int) -> str:
    """Sentences of four to twelve words."""
    r, out = random.Random(seed), []
    while n > 0:
        k = min(n, r.randint(4, 12))
        out.append(" ".join(r.choices(WORDS, k=k)).capitalize() + ".")
        n -= k
    return " ".join(out)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty values, ties, repeated rows, a very long text, and columns named like the operators' own."""
    long = prose(5, 60_000)
    texts = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "One", None), (5, prose(1, 90), "a"), (5, prose(1, 90), "a"),
             (6, prose(1, 90), "b"), (None, prose(2, 80), "b"), (None, None, "b"), (7, long, "c"), (8, "x" * 50_000, "c"),
             (9, "\U0001F600 déjà ſK " * 40, "c")]
    return spark.createDataFrame([(i, t, s, 1, 2, "x", "y", "z") for i, t, s in texts], SCHEMA)


def operators(spark) -> dict:
    bench = spark.createDataFrame([(1, prose(1, 90)), (2, None), (None, "One")], "item_id long, text string")
    rules = {"com/": "allow"}

    def shards(docs):
        return token_shards.read_documents(token_shards.write_shards(docs, new_run_dir(spark, "t") + "/s", tokenizer_file()))

    return {
        "tokens": shards, "secrets": secret_scan.find_secrets, "classes": order_minhash.near_duplicates,
        "scores": lambda d: suffix_tree.score_texts(d, F.col("doc_id") % 7 == 2), "lines": line_frequency.judge,
        "hits": lambda d: winnowing.find_contamination(d, bench), "passages": sentence_spans.remove_repeats,
        "urls": lambda d: url_digests.judge(d, rules, "doc_id", "text"), "personal": personal_data.find_personal_data,
    }


@pytest.mark.parametrize("name", ["tokens", "secrets", "classes", "scores", "lines", "hits", "passages", "urls", "personal"])
def test_odd_rows_and_empty_tables(spark, odd, name):
    run = operators(spark)[name]
    found = run(odd)
    assert Counter(r.doc_id for r in found.select("doc_id").collect()) == Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert run(odd.limit(0)).count() == 0


def test_filters_keep_columns_and_one_of_repeated_rows(spark, odd):
    bench = spark.createDataFrame([(1, prose(2, 80))], "item_id long, text string")
    for kept, ids in ((line_frequency.clean(odd), {5, 6, 7, None}), (order_minhash.deduplicate(odd), {1, None, 3, 4, 5, 7, 8, 9}),
                      (winnowing.decontaminate(odd, bench), {1, 2, 3, 4, 5, 6, 7, 8, 9, None})):
        assert kept.columns == odd.columns
        assert {r.doc_id for r in kept.collect()} <= ids
    assert order_minhash.deduplicate(odd).where("doc_id = 5").count() == 1
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(odd.limit(0)).count() == 0


def test_wavelet_matrix_answers_like_the_plain_sequence():
    tokens = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 999).astype(np.uint16)
    m = WaveletMatrix.from_bytes(WaveletMatrix.of(tokens, 10).to_bytes())
    assert (m.tokens() == tokens).all()
    for at in (0, 1, 511, 512, 4999):
        assert m.access(at) == tokens[at]
        assert m.rank(int(tokens[at]), at) == (tokens[:at] == tokens[at]).sum()
    places = np.flatnonzero(tokens == 3)
    assert [m.select(3, k) for k in range(len(places))] == places.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    texts = ["The déjà vu's END... <|endoftext|> a<|ENDOFTEXT|>b 12²", None, "é İΣ 你好,", "don't stop!?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = token_shards.write_shards(docs, new_run_dir(spark, "t") + "/s", tokenizer_file())
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, text in zip(token_shards.read_documents(shards).orderBy("doc_id").collect(), texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_shards.token_occurrences(shards, 1).count() == 4


def test_new_words_are_encoded_some_at_a_time():
    encoder, asked = token_shards.WordEncoder(tokenizer_file()), []
    whole = encoder.ids_of
    encoder.ids_of = lambda words: asked.append(len(words)) or whole(words)
    text = " ".join(f"w{n} word{'abc'[n % 3]}" for n in range(25_000))
    counts, ids = encoder.encode(pa.array([text]))
    assert sum(asked) >= 25_000 and max(asked) <= token_shards.LEARNT_AT_ONCE
    assert [ids.tolist()] == whole([text]) and counts.tolist() == [len(ids)]


def test_secrets_of_one_owner_are_live_and_shared_ones_are_not(spark):
    shared, own = "password = Zk39dkQp02mfLw", "ghp_9fK2mQ8xZ4bT7vR1cN6wYd3s"
    docs = spark.createDataFrame([(i, f"{shared} {own if i == 0 else ''}", f"s{i}") for i in range(4)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert found[0].n_live == 1 and "vendor:" in found[0].spans and "vendor:" not in found[1].spans
    assert all(r.n_assign == 1 and r.n_example == 1 for r in found.values())


def test_secrets_in_many_repositories_of_one_owner_are_examples(spark):
    shared, own = "password = Zk39dkQp02mfLw", "token = Qm82LxTz71vbRc"  # made up for the test
    docs = spark.createDataFrame([(i, shared if i else own, "s") for i in range(31)], "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_live, r.n_example, r.n_repos) for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: (1, 0, 1)} | {i: (0, 1, 30) for i in range(1, 31)}


def test_mixing_brings_sources_to_their_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('x', 99) as text", "if(id % 6 = 0, 'small', 'large') as source")
    mixed = mixing.mix(docs, {"small": 3.0, "large": 1.0}, copy_col="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 4500) < 350 and abs(counts["large"] - 1500) < 200
    copies = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(copies[4] - 1000 * 0.1898) < 60  # Poisson probability of 4 at a mean of 4.5
    assert mixed.exceptAll(mixing.mix(docs, {"small": 3.0, "large": 1.0}, copy_col="copy")).isEmpty()


def test_near_copies_share_a_class_and_others_do_not(spark):
    rows, r = [], random.Random(3)
    for group in range(12):
        words = prose(group + 100, 300).split()
        for copy in range(5):
            changed = words[:]
            for at in r.sample(range(300), copy):
                changed[at] = "changed"
            rows.append((group * 10 + copy, " ".join(changed)))
    rows += [(1000 + i, prose(100, 300)[:900] + prose(i + 500, 300)) for i in range(20)]  # share a half only
    found = {x.doc_id: x.class_id for x in order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == i - i % 10 for i in found if i < 1000) and all(found[i] == i for i in found if i >= 1000)


def test_near_copies_among_documents_of_one_template(spark):
    r, template = random.Random(4), prose(70, 330).split()
    rows = []
    for i in range(400):
        words = template + prose(i + 1000, 74).split()
        changed = words[:]
        for at in r.sample(range(0, 400, 10), 7):
            changed[at] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = {x.doc_id: x.class_id for x in order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i in range(800)}


def test_edited_copies_are_found_like_by_aligning_all_pairs(spark, sf001):
    """Real texts: classes equal the groups that alignments of all pairs connect, but for a tenth of the links at most."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    counts, words = order_minhash.text_words(pa.array([d.text or "" for d in docs]))
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(spark.createDataFrame(docs)).collect()}
    texts = sorted(zip(map(len, split := [w.tolist() for w in np.split(words, np.cumsum(counts)[:-1])]), range(len(docs)), split))
    near, together = 0, 0
    for k, (n, i, a) in enumerate(texts):
        for m, j, b in texts[k + 1:]:
            least = 0.8 * (n + m) / 1.8
            if not n or n < least:
                break
            if len(set(a) & set(b)) >= 0.6 * len(set(b)) and order_minhash.aligned_words(a, b, m) >= least:
                near += 1
                together += found[docs[i].doc_id] == found[docs[j].doc_id]
    assert near > 100 and together >= 0.9 * near


def test_alignment_counts_the_longest_common_order():
    r = random.Random(1)
    for _ in range(50):
        a, b = ([r.randint(0, 5) for _ in range(r.randint(0, 30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert order_minhash.aligned_words(a, b, 40) == best[-1][-1]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (101, 102)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_suffix_tree_beats_word_frequencies_on_held_out_texts(spark):
    r = random.Random(2)
    rows = [(i, " ".join(f"{a} {a}ish" for a in r.choices(WORDS[:20], k=60))) for i in range(400)]  # every second word follows from the first
    found = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
    base, score = found.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.6 * base


def grown(texts: list[str], held: list[bool]):
    """(probabilities, contexts per length) of a tree over one block, whose own amounts are the sums of all."""
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "held": held, "text": texts})
    [blocks] = map(pa.Table.from_batches, ([x] for x in suffix_tree._blocks([batch])))
    block = {c: blocks[c][0] for c in blocks.column_names}
    own = suffix_tree._block_steps(block, 3, None)[0]
    [(_, [seen])] = next(own)
    steps = suffix_tree._block_steps(block, 3, (int(seen.sum()), int((seen > 0).sum()), int((seen == 1).sum())))[0]
    requests = next(steps)
    while True:
        try:
            requests = steps.send([suffix_tree.answer(amounts) for _, amounts in requests])
        except StopIteration as done:
            return done.value[0], done.value[2]


def test_tree_distributions_sum_to_one_and_follow_the_counts():
    r = np.random.default_rng(3)
    tokens = np.zeros(30_000, np.int64)
    for i in range(1, len(tokens)):  # the next symbol mostly follows from the last two
        tokens[i] = (tokens[i - 1] * 2 + tokens[i - 2]) % 7 if r.random() < 0.8 else r.integers(0, 7)
    every = np.arange(49)
    # Held-out texts ask for each word after each two, then for the end and for a word never seen.
    asked = [f"{c // 7} {c % 7} {x}".strip() for c in every for x in (*range(7), "", "new")]
    p, levels = grown([" ".join(map(str, tokens)), *asked], [False] + [True] * len(asked))
    assert len(levels[1]) == 49 and len(levels[2]) < 49  # of 343: a third symbol tells next to nothing more
    starts = np.cumsum([len(tokens) + 1] + [len(x.split()) + 1 for x in asked])[:-1]
    p = p[starts + 2].reshape(49, 9)
    assert np.allclose(p.sum(axis=1), 1) and (p[every, (every % 7 * 2 + every // 7) % 7] > 0.75).all()


def test_more_text_gives_more_contexts(spark):
    r, found = random.Random(2), []
    for n in (100, 1500):
        rows = [(i, " ".join(f"{a} {a}ish" for a in r.choices(WORDS, k=20))) for i in range(n)]
        _, levels = grown([text for _, text in rows], [i % 7 == 2 for i, _ in rows])
        x = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
        found.append((sum(map(len, levels)), x.where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]))
    assert found[1][0] > 1.5 * found[0][0] and found[1][1] > found[0][1]


def test_words_of_any_rank_have_contexts_and_blocks_share_their_counts(spark):
    r = random.Random(4)
    pairs = [f"w{i} v{i}" for i in range(3000)] * 24  # made up: 6,000 equally frequent words, every second follows from the first
    r.shuffle(pairs)
    rows = [(i, " ".join(pairs[i * 100:i * 100 + 100])) for i in range(720)]
    held = [i % 7 == 2 for i, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {x.doc_id: x.score for x in suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    p, levels = grown([text for _, text in rows], held)
    assert len(levels[0]) > 1500
    assert np.allclose([found[i] for i, _ in rows], np.log10(p).reshape(720, 201).sum(axis=1))
    # By frequency alone each of the 200 words costs log10(6000), 3.8; after a context it costs next to nothing.
    assert np.mean([found[i] for i, _ in rows if held[i]]) > -600


def test_lines_of_a_whole_host_are_removed_but_copies_stay(spark):
    menu = "Home products about us contact and all the other pages of this site"
    rows = [(i, f"{menu}\n{prose(i, 70)}", "a") for i in range(60)] + [(100 + i, "\n".join(prose(k, 30) for k in range(3)), "b") for i in range(60)]
    rows += [(200 + i, "\n".join([menu + " more" * 60, f"{i} own"]), "c") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean(docs, max_share=0.1).collect()}
    assert all(menu not in kept[i] for i in range(60)) and all(kept[100 + i] == rows[60][1] for i in range(60))


def test_pages_that_are_mostly_menu_go_and_groups_of_copies_stay(spark):
    menu = "\n".join(prose(k, 20) for k in range(300, 305))
    rows = [(i, f"{menu}\n{prose(i, 10)}", "menus") for i in range(1000)] + [(1000 + i, prose(7, 200).replace(". ", ".\n"), "copies") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean(docs).collect()}
    assert not [i for i in kept if i < 1000] and all(kept[i] == rows[i][1] for i in range(1000, 1300))


def plain_lines(rows: list, max_share: float, min_docs: int) -> dict:
    """Kept documents and their words outside frequent lines, by counting."""
    norm = lambda x: re.sub(r"[\s0-9]+", " ", x).strip().lower()
    holders, texts = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        texts[host].add(text)
        for line in text.split("\n"):
            holders[host, norm(line)].add(text)
    out = {}
    for doc, text, host in rows:
        own = [x for x in text.split("\n") if len(holders[host, norm(x)]) <= max(min_docs, max_share * len(texts[host]))]
        n, left = len(text.split()), sum(len(x.split()) for x in own)
        windows = list(zip(*(text.split()[k:] for k in range(3))))
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        out[doc] = (left, n >= 50 and 2 * len(repeated) <= n and left >= 0.3 * n)
    return out


def test_line_verdicts_equal_plain_counts(spark):
    r, rows = random.Random(6), []
    for i in range(400):
        lines = [prose(r.choice((r.randint(0, 30), 1000 + i * 9 + k)), 12) for k in range(r.randint(1, 12))]
        rows += [(i, "\n".join(lines), f"h{i % 2}")] * 1 + ([(1000 + i, "\n".join(lines), f"h{i % 2}")] if i % 9 == 0 else [])
    found = line_frequency.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.1, min_docs=15)
    assert {x.doc_id: (x.left_words, x.kept) for x in found.collect()} == plain_lines(rows, 0.1, 15)


def test_a_shared_block_of_many_lines_is_removed(spark):
    block = "\n".join(prose(k, 5) for k in range(200, 216))
    docs = spark.createDataFrame([(i, f"{block}\n{prose(i, 90)}", "a") for i in range(60)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_frequency.clean(docs, max_share=0.1).collect()} == {i: prose(i, 90) for i in range(60)}


def test_hits_equal_a_plain_search(spark):
    items = [(1, prose(1, 40)), (2, "ban bar"), (3, prose(2, 13))]
    rows = [(i, prose(i, 50) + " " + (items[i % 3][1] if i % 2 else "")) for i in range(20)]
    found = winnowing.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    split, spans = lambda t: re.findall(r"[a-z0-9]+", t.lower()), defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1):
            spans[tuple(w[k:k + n])].add(str(item))
    for r in found.collect():
        w, hit, ids = split(rows[r.doc_id][1]), set(), set()
        for n in (2, 13):
            for k in range(len(w) - n + 1):
                if names := spans.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    ids |= names
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (len(w), len(hit), sorted(ids))


def test_only_later_copies_of_a_passage_go(spark):
    passage = prose(9, 60)
    rows = [(i, f"{prose(i + 50, 40)} {passage} {prose(i + 80, 40)}") for i in range(5)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1] and found[0].n_removed == 0
    assert all(found[i].text.split() == f"{prose(i + 50, 40)} {prose(i + 80, 40)}".split() for i in range(1, 5))


def test_long_sentences_and_short_ends_of_passages_go(spark):
    long = " ".join(WORDS[:60]) + "."
    passage = " ".join(" ".join(WORDS[a:b]) + "." for a, b in ((60, 70), (70, 80), (80, 85)))
    around = [(prose(i + 50, 40), prose(i + 80, 40)) for i in range(4)]
    rows = [(i, f"{a} {long if i < 2 else passage} {b}") for i, (a, b) in enumerate(around)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].n_removed for i in range(4)] == [0, 1, 0, 3]
    assert all(found[i].text.split() == " ".join(around[i]).split() for i in (1, 3))


def test_url_rules_by_longest_match_and_full_text(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {"http://a.example.com/en/x?q": ("example.com/en/", "block"), "http://WWW.example.com/en/": ("www.example.com/en/", "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://example.com": (None, "allow"), "example.com/en/": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [(r.rule, r.verdict) for r in url_digests.judge(pages, rules).orderBy("page_id").collect()] == list(urls.values())


def test_personal_data_places_in_code_points(spark):
    text = "\U0001F600 mail ab.c@x.example.org, 10.0.0.255 or 10.0.0.256, 4111 1111 1111 1111 and +1 (386) 555-3733."
    r = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in r.spans.split(","))]
    assert spans == [("email", "ab.c@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (386) 555-3733")]


def test_personal_data_is_learnt_from_every_span(spark, monkeypatch):
    fitted, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: (fitted.append(rows.count()), fit(self, rows))[1])
    # Addresses made up for the test; those of odd rows are out of range.
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('host ', id % 2 * 300, '.1.', id div 250, '.', id % 250) as text")
    personal_data.find_personal_data(docs).count()
    assert fitted == [docs.where("pmod(xxhash64(substr(text, 6)), 5) != 0").count()] and fitted[0] > 20_000


def test_a_tiny_source_is_repeated_by_many_small_draws(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', 999) as text", "if(id = 0, 'tiny', 'large') as source").withColumn(
        "text", F.when(F.col("doc_id") == 0, "Too short").otherwise(F.col("text")))
    mixed = mixing.mix(docs, copy_col="copy").filter("doc_id = 0")
    n, distinct = mixed.agg(F.count("*"), F.count_distinct("copy")).first()
    assert n == distinct and abs(n - 100_000) < 2000


def test_a_one_word_item_is_found_beside_long_ones(spark):
    items = [(1, prose(1, 40)), (2, "Yes"), (3, "quite so"), (4, prose(2, 13))]
    rows = [(0, prose(3, 500)), (1, prose(3, 500) + " yes, " + prose(4, 9)), (2, "It is quite. So!"), (3, prose(1, 40)), (4, "no")]
    found = winnowing.find_contamination(*(spark.createDataFrame(r, f"{n} long, text string") for r, n in ((rows, "doc_id"), (items, "item_id"))))
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == {0: (0, []), 1: (1, ["2"]), 2: (2, ["3"]), 3: (40, ["1"]), 4: (0, [])}


def test_long_stretches_of_symbols_and_long_hosts_take_no_time(spark):
    passage, dashes = prose(9, 60), "-" * 1_000_000
    rows = [(i, f"{prose(i, 30)} {dashes}. {passage}") for i in range(3)]
    found = sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_removed > 0 and passage not in r.text and dashes in r.text for r in found) == 2
    host = "a." * 500_000 + "example.com"
    pages = spark.createDataFrame([(1, f"http://{host}/en/")], "page_id long, url string")
    assert url_digests.judge(pages, {"com/": "allow", "example.com/en/": "block"}).first().rule == "example.com/en/"


def plain_repeats(texts: list[str]) -> list[int]:
    """How many sentences of each text lie in a repeated run of two sentences and 20 words or more, its first place aside."""
    split = [[" ".join(re.findall("[a-z]+", x.lower())) for x in re.split(r"[.!?\n]+", t)] for t in texts]
    split = [[x for x in t if x] for t in split]
    places = defaultdict(list)
    for i, t in enumerate(split):
        for a in range(len(t)):
            for b in range(a + 1, len(t)):
                if len(" ".join(t[a:b + 1]).split()) >= 20:
                    places[tuple(t[a:b + 1])].append((i, a, b))
    gone = defaultdict(set)
    for found in places.values():
        for i, a, b in found[1:]:
            gone[i] |= set(range(a, b + 1))
    return [len(gone[i]) for i in range(len(texts))]


def test_repeats_equal_a_search_of_all_runs(spark):
    r = random.Random(8)
    texts = [" ".join(prose(r.choice((r.randint(0, 9), 100 + i * 20 + k)), 25) for k in range(6)) for i in range(60)]
    found = sentence_spans.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [x.n_removed for x in found.orderBy("doc_id").collect()] == plain_repeats(texts)


def test_without_enough_strict_spans_there_are_no_loose_ones(spark):
    rows = [(1, "Call 0555 123 456 or write to ann (at) example (dot) org."), (2, "bob@example.org")]  # made up for the test
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.collect()} == {1: "", 2: "email:0:15"}


def test_secrets_equal_a_plain_search(spark):
    r = random.Random(9)  # all keys are made up for the test
    parts = ['password = "Zk39dkQp02mf"', "api_key: short", "AKIA" + "Q7" * 9, "AKIAFEW", "0a1b" * 9, "TOKEN=abcdefgh12", "deadbeef", "secret", "x = 1"]
    texts = [" ".join(r.choices([*parts, *WORDS[:5]], k=12)) for _ in range(80)]
    kinds = {"assign": r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    for x in secret_scan.find_secrets(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect():
        spans = sorted((m.start(), list(kinds).index(k), k, m.end()) for k, p in kinds.items() for m in re.finditer(p, texts[x.doc_id])
                       if len(m[1]) >= (least[k] if k != "access" else 16))
        text = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        assert x.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
