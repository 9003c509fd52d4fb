"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one or more preceding words. A context is considered if it occurs
``MIN_COUNT`` times in the training texts, and kept if the words after it are distributed differently
enough from those after its own suffix. A state's distribution is smoothed with that of the next shorter
one, and each word is scored in the longest state that fits.

The tree grows with the training texts without a bound, so nobody holds it whole. Texts are stored as blocks of
word numbers. A block asks for what it needs of the tree: it sends its own part of each count, and gets back the
sums over all blocks for the words, contexts and followers that it holds itself. Counts are dealt over tasks by
a hash of the words, not by context, so a context with very many followers is spread as well.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyflux.llm.arrow_words import text_slices, word_codes
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

BLOCK_BYTES = 16 << 20
END = "\n"
MIN_COUNT = 20

REQUEST = "block long, round int, request int, part int, size int, deep int, keys binary, amounts binary"
REQUEST_SCHEMA = pa.schema([("block", pa.int64()), *((c, pa.int32()) for c in ("round", "request", "part", "size", "deep")),
                            ("keys", pa.binary()), ("amounts", pa.binary())])
ANSWER = "block long, round int, request int, part int, size int, sums binary, total long, distinct long, single long"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their width, since most have the same high bytes."""
    return pa.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: pa.Scalar, size: int, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    raw = np.frombuffer(pa.decompress(data.as_buffer(), size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(dtype).ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches, max_bytes=BLOCK_BYTES):
        counts, codes, words = word_codes(piece.column(2))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, [*words, END]), np.uint64, len(words) + 1)
        hashes, places = np.unique(hashes, return_inverse=True)
        tokens = places[np.insert(codes, np.cumsum(counts), len(words))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (piece.column(0).to_pylist(), piece.column(1).to_pylist(), (counts + 1).astype(np.int32),
                                     _pack(tokens), np.int32(len(hashes)), _pack(np.diff(hashes, prepend=np.uint64(0))))],
            ["ids", "held", "lengths", "tokens", "kinds", "words"])


def _followed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each context with the word after it."""
    x = (context ^ (context >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def probabilities(words: np.ndarray, tokens: np.ndarray, trained: np.ndarray, depth: int,
                  whole: tuple[int, int, int] | None) -> Generator[list, list, tuple]:
    """The probability of each token of a block in its longest state.

    ``words`` are sorted hashes that ``tokens`` index; ``whole`` holds the training tokens, the distinct words among them
    and those that came once, known after the first answer. Yields lists of requests (sorted keys, amounts by row) and is
    sent what ``answer`` makes of the amounts' sums over all blocks. Returns the probabilities, the words' counts and the
    kept contexts per length.
    """
    [[total]] = yield [(words, np.bincount(tokens[trained], minlength=len(words))[None])]
    count, _, single = whole
    unknown = (single + 1) / (count + 1)
    p = np.where(total > 0, (1 - unknown) * total / max(count, 1), unknown)[tokens]
    end = np.searchsorted(words, np.uint64(xxhash.xxh64_intdigest(END)))

    at, grams, place, n, states, kept_contexts = np.arange(len(tokens), dtype=np.int32), words, tokens, total, None, []
    for length in range(1, depth + 2):
        requests = [] if states is None else [states[:2]]
        if length <= depth:
            # What came often enough is a context of the token after it.
            often = n >= MIN_COUNT
            use = often[place] & (tokens[at] != end)
            contexts, occurs, state, after = grams[often], n[often], (np.cumsum(often, dtype=np.int32) - 1)[place[use]], at[use] + 1
            grams, place = np.unique(_followed(contexts[state], words[tokens[after]]), return_inverse=True)
            place = place.astype(np.int32)
            requests.append((grams, np.bincount(place, trained[after], len(grams))[None]))
        answers = yield requests
        if states is not None:
            keys, _, times, held_by, where, follows = states
            kinds = answers[0][0]
            kept = kinds > 0
            kept_contexts.append(keys[kept])
            smooth = (follows + (kinds[held_by] + 1) * p[where]) / (times + kinds + 1)[held_by]
            p[where] = np.where(kept[held_by], smooth, p[where])
        if length <= depth:
            at, n = after, answers[-1][0]
            follows, learnt = n[place], trained[at]
            # Each occurrence adds its share, so that the sums over all blocks count every follower once. The divergence
            # must outweigh the cost of describing the context's own distribution.
            times, share = occurs[state[learnt]], 1 / follows[learnt]
            gain = np.log(follows[learnt] / times / p[at[learnt]]) - 0.5 * share * np.log(times)
            amounts = np.stack([np.bincount(state[learnt], x, len(contexts)) for x in (gain, share)]).astype(np.float32)
            states = contexts, amounts, occurs, state, at, follows
    return p, total, kept_contexts


def answer(sums: np.ndarray) -> np.ndarray:
    """Counts as they are; for contexts (gain, followers) the number of different followers, or 0 if it isn't kept."""
    return sums if len(sums) == 1 else np.where(sums[0] > 0, np.maximum(np.rint(sums[1]), 1), 0)[None]


def _replay(steps: Generator, answers: list[list]) -> tuple[list | None, tuple | None]:
    """(next requests, None) after the given answers, or (None, result) at the end."""
    try:
        requests = next(steps)
        for sums in answers:
            requests = steps.send(sums)
        return requests, None
    except StopIteration as done:
        return None, done.value


def _answers(rows: pa.Table) -> list[list[np.ndarray]]:
    """The answers to each round's requests, put together from their parts."""
    found: dict[int, dict[int, list]] = {}
    rows = rows.sort_by([(c, "ascending") for c in ("round", "request", "part")])
    for turn, request, size, sums in zip(*(rows[c].to_pylist() for c in ("round", "request", "size")), rows["sums"]):
        found.setdefault(turn, {}).setdefault(request, []).append(_unpack(sums, size, np.float64)[None])
    return [[np.concatenate(x, axis=1) for x in requests.values()] for requests in found.values()]


def _block_steps(block: dict, depth: int, whole: tuple | None) -> tuple[Generator, np.ndarray, np.ndarray]:
    lengths = block["lengths"].values.to_numpy(zero_copy_only=False)
    tokens = _unpack(block["tokens"], lengths.sum(), np.int32)
    words = np.cumsum(_unpack(block["words"], block["kinds"].as_py(), np.uint64), dtype=np.uint64)
    trained = np.repeat(~block["held"].values.to_numpy(zero_copy_only=False), lengths)
    return probabilities(words, tokens, trained, depth, whole), lengths, tokens


def _ask(depth: int, whole: tuple | None, parts: int) -> Callable:
    """The next requests of a block, cut by ranges of their keys."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for at in range(len(blocks)):
            past = _answers(answers)
            requests, _ = _replay(_block_steps({c: blocks[c][at] for c in blocks.column_names}, depth, whole)[0], past)
            for number, (keys, amounts) in enumerate(requests):
                cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                for part, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    if stop > start or part == 0:
                        rows.append((blocks["block"][at].as_py(), len(past), number, part, stop - start, len(amounts),
                                     _pack(np.diff(keys[start:stop], prepend=np.uint64(0))),
                                     _pack(amounts[:, start:stop].astype(np.float64).ravel())))
        return pa.Table.from_pylist([dict(zip(REQUEST_SCHEMA.names, row)) for row in rows], REQUEST_SCHEMA)

    return ask


def _sums(rows: pa.Table) -> pa.Table:
    """Answer all blocks' requests for one range of keys."""
    rows = rows.sort_by("block")
    sizes, deep = rows["size"].to_numpy(), rows["deep"][0].as_py()
    keys = np.concatenate([np.cumsum(_unpack(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"], sizes)])
    amounts = np.concatenate([_unpack(a, deep * n, np.float64).reshape(deep, n) for a, n in zip(rows["amounts"], sizes)], axis=1)
    found, place = np.unique(keys, return_inverse=True)
    sums = answer(np.stack([np.bincount(place, a, len(found)) for a in amounts]))[0]
    ends = np.cumsum(sizes)
    whole = [int(sums.sum()), int((sums > 0).sum()), int((sums == 1).sum())]
    return pa.table([rows[c] for c in ("block", "round", "request", "part", "size")]
                    + [pa.array([_pack(sums[place[end - n:end]]) for end, n in zip(ends, sizes)], pa.binary())]
                    + [pa.array([x] + [0] * (len(rows) - 1), pa.int64()) for x in whole], [c.split()[0] for c in ANSWER.split(", ")])


def _scores(depth: int, whole: tuple, schema: pa.Schema) -> Callable:
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        for at in range(len(blocks)):
            block = {c: blocks[c][at] for c in blocks.column_names}
            steps, lengths, tokens = _block_steps(block, depth, whole)
            _, (p, total, _) = _replay(steps, _answers(answers))
            starts, base = np.cumsum(lengths) - lengths, np.log10((total + 1) / (whole[0] + whole[1] + 1))
            found.append(pa.table(
                [block["ids"].values, block["held"].values, lengths.astype(np.int64),
                 np.add.reduceat((total > 0)[tokens], starts, dtype=np.int64), np.full(len(lengths), whole[0], np.int64),
                 np.add.reduceat(base[tokens], starts), np.add.reduceat(np.log10(p), starts)], schema.names).cast(schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = 3) -> DataFrame:
    """Score every text with a tree learnt from those that are not ``held_out``.

    Tokens are the text's words between white space, A-Z lower-cased, and one end. Returns per document: id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    word frequencies) and ``score``, both log10 probabilities of the text. Words never seen in training count as
    one unknown word. Null texts count as empty; where ``held_out`` is null the text trains.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    blocks = rows.mapInArrow(_blocks, f"ids array<{id_type}>, held array<boolean>, lengths array<int>, tokens binary, kinds int, words binary")
    # Dealt and stored once, so that each round moves only its answers.
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).repartition(parts, "block").persist(StorageLevel.DISK_ONLY)

    answers, whole = docs.sparkSession.createDataFrame([], ANSWER), None
    for _ in range(depth + 2):
        asked = _with_answers(blocks, answers).applyInArrow(_ask(depth, whole, parts), REQUEST)
        found = write_and_read(asked.groupBy("request", "part").applyInArrow(_sums, ANSWER), "tree_sums")
        whole = whole or tuple(found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct", "single"))).first())
        answers = answers.unionByName(found)
    result = f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], result).schema)
    scored = write_and_read(_with_answers(blocks, answers).applyInArrow(_scores(depth, whole, schema), result), "text_scores")
    blocks.unpersist()
    return scored.withColumnRenamed("id", id_col)


def _with_answers(blocks: DataFrame, answers: DataFrame):
    return blocks.groupBy("block").cogroup(answers.groupBy("block"))
