"""Near-duplicate documents by order MinHash and banded alignment.

A sketch holds, for each of several hash functions, the ``SAMPLED`` lowest of a text's 5-word
shingles in text order; the n-th occurrence of a shingle is hashed apart from the others. Two
texts agree in a sketch entry if they share shingles in the same order, which follows edit
similarity more closely than a plain MinHash does.

Texts are near if an in-order alignment matches enough of their words: the matched words over all words of both
(each match counted once) reach the threshold. A changed word breaks five shingles, so near copies with scattered
edits share far fewer shingles than words; shingles only choose which pairs are aligned.

Exact copies are one text from the start. Texts that agree in an entry form a bucket. Small
buckets are compared in full. In larger ones each text first meets the most central text, whose
entries many others share, as those of an original among its edited copies are; this joins most
of a group of near copies. Those it leaves out meet the central texts of their other buckets. Texts of
large buckets that are still in different classes are then compared by the shingles that few of them hold, which tell documents of one template apart.
Pairs without such a shingle in common that are almost all template are compared if their shingles
alone reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import text_slices, word_codes
from keyflux.llm.components import connected
from keyflux.llm.keys import KEY, with_key
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

SHINGLE, SAMPLED, ENTRIES = 5, 2, 16
LEAST_SHARED = 0.3  # shingles of either text in common, without which no pair is aligned
FEW = 16  # texts that are compared in full when they share an entry or a shingle
BUCKET = ["entry", "value"]
_ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(29))


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text and the hash of each word, without regard to A-Z case and ASCII punctuation."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"[^0-9a-z\x{80}-\x{10FFFF}]+", " ")
    counts, codes, words = word_codes(plain, lower=False)
    return counts, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[codes]


def shingles(counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles per text and their hashes; a text of fewer words, but not none, is one shingle."""
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    first = at == ends - np.repeat(counts, counts)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        word = np.zeros(len(words), np.uint64)
        word[:len(words) - k] = words[k:]
        hashes = _mix(hashes) + np.where(at + k < ends, word, np.uint64(k))
    return np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0), _mix(hashes)[first | (at + SHINGLE <= ends)]


def sketches(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``ENTRIES`` order-MinHash values for every text with a shingle."""
    counts = counts[counts > 0]
    if not len(counts):
        return np.zeros((0, ENTRIES), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts) - counts
    own = _mix(hashes + text.astype(np.uint64) * np.uint64(_ODD))
    order = np.argsort(own, kind="stable")
    again = np.concatenate(([False], own[order][1:] == own[order][:-1]))
    run = np.arange(len(own)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(own))))
    nth = np.empty(len(own), np.uint64)
    nth[order] = run
    labelled = _mix(hashes + nth * np.uint64(0xD6E8FEB86659FD93))
    # Far fewer values than these are needed; a text with too few below its bound gives all of them.
    bound = np.repeat(np.minimum(2.0 ** 64 * 24 / counts, 2.0 ** 64 - 2 ** 12).astype(np.uint64), counts)
    out = np.empty((len(counts), ENTRIES), np.uint64)
    for entry in range(ENTRIES):
        values = _mix(labelled ^ np.uint64((entry + 1) * 0xA0761D6478BD642F % 2 ** 64))
        low = values <= bound
        few = np.add.reduceat(low, starts, dtype=np.int64) < np.minimum(SAMPLED, counts)
        at = np.flatnonzero(low | np.repeat(few, counts) if few.any() else low)
        at = at[np.lexsort((values[at], text[at]))]
        rank = np.arange(len(at)) - np.searchsorted(text[at], text[at])
        at = np.sort(at[rank < SAMPLED])  # the lowest ones, back in text order
        first = np.searchsorted(text[at], np.arange(len(counts)))
        place = (np.arange(len(at)) - first[text[at]]).astype(np.uint64)
        out[:, entry] = np.add.reduceat(_mix(hashes[at] ^ _mix(place + np.uint64(entry + 1))), first)
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches):
        counts, hashes = shingles(*text_words(piece.column(3)))
        values = pa.array(sketches(counts, hashes).view(np.int64).ravel())
        offsets = np.concatenate(([0], np.cumsum((counts > 0) * ENTRIES))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*piece.columns[:3], pa.ListArray.from_arrays(pa.array(offsets), values)],
                                         [*KEY, "digest", "sketch"])


def aligned_words(a: list[int], b: list[int], band: int) -> int:
    """Words that an in-order alignment of two texts matches, looking ``band`` words to either side.

    Bit j of ``row`` stays set while word j of ``b`` is not needed for a longer match; one addition moves a whole row.
    """
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    full, window = (1 << len(b)) - 1, (1 << 2 * band + 1) - 1
    row = full
    for i, word in enumerate(a):
        if found := places.get(word, 0) & (window << i - band if i >= band else window >> band - i):
            used = row & found
            row = (row + used | row - used) & full
    return len(b) - row.bit_count()


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], threshold: float) -> bool:
    """Whether two texts, each as its words and its distinct shingles, align in enough of their words."""
    common = len(np.intersect1d(a[1], b[1], assume_unique=True))
    least = threshold * (len(a[0]) + len(b[0])) / (1 + threshold)  # matched words
    if common < LEAST_SHARED * max(len(a[1]), len(b[1])) or min(len(a[0]), len(b[0])) < least:
        return False
    short, long = sorted((a[0], b[0]), key=len)
    same = short == long[:len(short)]
    head = len(short) if same.all() else int(np.argmin(same))
    same = short[head:][::-1] == long[head:][::-1][:len(short) - head]
    tail = len(same) if same.all() else int(np.argmin(same))
    x, y = short[head:len(short) - tail].tolist(), long[head:len(long) - tail].tolist()
    band = len(y) - len(x) + int((1 - threshold) * len(long)) + 1
    return head + tail + aligned_words(x, y, band) >= least


def _verify(threshold: float) -> Callable:
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
            counts, words = text_words(texts)
            n, hashes = shingles(counts, words)
            return [(w, np.unique(s)) for w, s in zip(np.split(words, np.cumsum(counts)[:-1]), np.split(hashes, np.cumsum(n)[:-1]))]

        for batch in text_slices(batches, "words_a", 2 << 20):
            for piece in text_slices([batch], "words_b", 2 << 20):
                near = [similar(a, b, threshold) for a, b in zip(parts(piece.column(2)), parts(piece.column(3)))]
                yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.array(near)], ["a", "b", "near"])

    return verify


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches, "words"):
        counts, hashes = shingles(*text_words(piece.column(2)))
        sets = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))],
                                         ["text", "class", "shingles"])


def _both(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the facts on texts to pairs (a, b), with the endings _a and _b."""
    for side in ("a", "b"):
        rows = rows.join(facts.select(F.col("text").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in facts.columns if c != "text")), side)
    return rows


def _meeting(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct pairs that agree in more than one entry; similar texts agree in about half of them."""
    same = F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda x: x)
    return _both(pairs.distinct(), texts.select("text", "sketch")).filter(F.size(same) > 1).select("a", "b")


def _leaders(shared: DataFrame) -> DataFrame:
    """The most central text of every large bucket."""
    large = shared.filter(F.col("size") > FEW)
    central = large.groupBy("text").agg(F.sum("size").alias("central"))
    return large.join(central, "text").groupBy(*BUCKET).agg(F.max(F.struct("central", "text"))["text"].alias("leader"))


def _led(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts with the leaders of their buckets."""
    return members.join(leaders, BUCKET).filter("leader != text").select(F.least("leader", "text").alias("a"), F.greatest("leader", "text").alias("b"))


def _first_pairs(shared: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs (a, b) of small buckets, and of each text with the leaders of its largest and its smallest large bucket."""
    small, large = shared.filter(F.col("size") <= FEW), shared.filter(F.col("size") > FEW)
    full = small.select(*BUCKET, F.col("text").alias("a")).join(small.select(*BUCKET, F.col("text").alias("b")), BUCKET).filter("a < b")
    own = F.struct("size", *BUCKET)
    met = large.groupBy("text").agg(F.max(own).alias("most"), F.min(own).alias("least"))
    met = met.select("text", F.explode(F.array_distinct(F.array("most", "least"))).alias("own")).select("text", "own.*")
    return full.select("a", "b").unionByName(_led(met, leaders))


def _unsettled(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries of the large buckets that hold several classes, with the text's class and the bucket's most frequent one."""
    large = (shared.filter(F.col("size") > FEW).join(roots.withColumnRenamed("node", "text"), "text", "left")
             .select(*BUCKET, "text", F.coalesce("root", "text").alias("class")))
    main = (large.groupBy(*BUCKET, "class").agg(F.count("*").alias("n")).groupBy(*BUCKET)
            .agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes")).filter("classes > 1"))
    return large.join(main.drop("classes"), BUCKET)


def _later_pairs(unsettled: DataFrame, sets: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of different classes in large buckets that can reach the threshold."""
    held = sets.select("text", "class", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("text").alias("text")).filter(F.col("holders") <= FEW)
    holders = write_and_read(holders, "shingle_holders")
    # Most rare shingles have one holder, which is known without looking the shingle up again.
    alone = holders.filter("holders = 1").groupBy("text").agg(F.count("*").alias("alone"))
    rare = write_and_read(held.join(holders.filter("holders > 1").select("shingle"), "shingle"), "rare_shingles")
    facts = (sets.select("text", F.size("shingles").alias("n")).join(alone, "text", "left")
             .join(rare.groupBy("text").agg(F.count("*").alias("rare")), "text", "left")
             .select("text", "n", (F.col("n") - F.coalesce("alone", F.lit(0)) - F.coalesce("rare", F.lit(0))).alias("common")))
    facts = write_and_read(facts, "shingle_counts")

    def reach(same: Column, threshold: float = threshold) -> Column:  # the most that two texts can have in common must do
        return same >= threshold * (F.col("n_a") + F.col("n_b") - same)

    a, b = (rare.select("shingle", F.col("text").alias(x), F.col("class").alias(f"class_{x}")) for x in ("a", "b"))
    by_rare = a.join(b, "shingle").filter("a < b and class_a != class_b").groupBy("a", "b").agg(F.count("*").alias("same"))
    by_rare = _both(by_rare, facts).filter(reach(F.least("common_a", "common_b") + F.col("same"), LEAST_SHARED)).select("a", "b")

    # Without a rare shingle in common, one of two similar texts has at least this share of common ones.
    members = unsettled.join(facts, "text").filter(F.col("common") >= threshold * F.col("n"))
    plain = members.filter(F.col("common") * (1 + threshold) >= 2 * threshold * F.col("n") - 1e-6)

    def across(x: DataFrame, y: DataFrame) -> DataFrame:
        x, y = (d.select(*BUCKET, *(F.col(c).alias(f"{c}_{side}") for c in ("text", "class", "n", "common"))) for d, side in ((x, "a"), (y, "b")))
        pairs = x.join(y, BUCKET).filter("class_a != class_b").filter(reach(F.least("common_a", "common_b")))
        return pairs.select(F.least("text_a", "text_b").alias("a"), F.greatest("text_a", "text_b").alias("b"))

    by_common = across(plain.filter("class != main"), members).unionByName(across(plain.filter("class = main"), members.filter("class != main")))
    return by_rare.unionByName(_meeting(by_common, texts)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: ``class_id`` (the lowest id of its class), ``class_size`` and ``first``, true for the
    document that stands for the class.

    A class holds exact copies and what verified links connect. Null texts count as empty; texts without words are
    near nothing but their exact copies. Rows equal in id and text are one document with one fate.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = with_key(docs, id_col, text_col).select(*KEY, F.md5(text).alias("digest"), text.alias("text"))
    id_type = keyed.schema["_key_id"].dataType.simpleString()
    rows = write_and_read(keyed.mapInArrow(_sketch, f"_key_id {id_type}, _key_text long, digest string, sketch array<long>"), "sketches")
    texts = write_and_read(rows.groupBy("digest").agg(F.first("sketch").alias("sketch"))
                           .withColumn("text", F.monotonically_increasing_id()), "distinct_texts")
    entries = texts.select("text", F.posexplode("sketch").alias("entry", "value"))
    sizes = entries.groupBy(*BUCKET).agg(F.count("*").alias("size")).filter("size > 1")
    shared = write_and_read(entries.join(sizes, BUCKET), "shared_entries")

    def with_words(some: DataFrame) -> DataFrame:
        some = some.join(texts.select("text", "digest"), "text")
        return write_and_read(keyed.select("digest", F.col("text").alias("words")).join(some, "digest")
                              .groupBy(*(c for c in some.columns if c != "digest")).agg(F.first("words").alias("words")), "candidate_texts")

    def near(pairs: DataFrame, words: DataFrame) -> DataFrame:
        return (_both(pairs, words.select("text", "words")).select("a", "b", "words_a", "words_b")
                .mapInArrow(_verify(threshold), "a long, b long, near boolean").filter("near").select("a", "b"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = write_and_read(_meeting(pairs, texts), "candidate_pairs")
        return near(pairs, with_words(pairs.select(F.explode(F.array("a", "b")).alias("text")).distinct()))

    leaders = write_and_read(_leaders(shared), "leaders")
    roots = write_and_read(connected(linked(_first_pairs(shared, leaders))), "first_classes")
    unsettled = write_and_read(_unsettled(shared, roots), "unsettled_entries")
    if not unsettled.isEmpty():  # texts outside their bucket's largest class meet the leaders of all their buckets
        links = linked(_led(unsettled.filter("class != main").select(*BUCKET, "text"), leaders))
        roots = write_and_read(connected(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))), "next_classes")
        unsettled = write_and_read(_unsettled(shared, roots), "unsettled_entries")
    if not unsettled.isEmpty():
        words = with_words(unsettled.select("text", "class").distinct())
        sets = write_and_read(words.mapInArrow(_shingle_sets, "text long, class long, shingles array<long>"), "shingle_sets")
        pairs = write_and_read(_later_pairs(unsettled, sets, texts, threshold), "candidate_pairs")
        roots = connected(near(pairs, words).unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    roots = texts.select("digest", "text").join(roots.withColumnRenamed("node", "text"), "text", "left").select(
        "digest", F.coalesce("root", "text").alias("root"))
    members = write_and_read(rows.select(*KEY, "digest").join(roots, "digest").select(*KEY, "root"), "class_members")
    # Written, so that the join below can split a class of very many members.
    classes = write_and_read(members.groupBy("root").agg(F.min(F.struct(*KEY)).alias("low"), F.count("*").alias("class_size")), "classes")
    return members.join(classes, "root").select(
        F.col("_key_id").alias(id_col), F.col("low._key_id").alias("class_id"), "class_size",
        F.struct(*KEY).eqNullSafe(F.col("low")).alias("first"), "_key_text")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of every class; same columns."""
    kept = near_duplicates(docs, id_col, text_col, threshold).filter("first").groupBy(F.col(id_col).alias("_key_id"), "_key_text").agg(
        F.count("*").alias("rows"))
    kept = write_and_read(kept, "kept_documents")
    rows, k = with_key(docs, id_col, text_col).alias("d"), kept.alias("k")
    rows = rows.join(k, F.col("d._key_id").eqNullSafe(F.col("k._key_id")) & (F.col("d._key_text") == F.col("k._key_text")), "left_semi")
    if not kept.filter("rows > 1").isEmpty():  # rows given more than once
        rows = rows.dropDuplicates(list(KEY))
    return rows.drop(*KEY)
