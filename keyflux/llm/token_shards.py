"""Token ids of a corpus as files: one wavelet matrix per shard.

``write_shards`` encodes every text and stores the ids in Parquet files of one shard each:
the documents' ids and lengths beside the wavelet matrix of the shard's tokens, under
Parquet's zstd compression. Spark's writer commits the files, so a task that runs twice
leaves one copy, on any store that Spark can write. ``read_documents`` turns shards back
into per-document facts, ``token_occurrences`` looks one token up without unpacking.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from keyflux.llm.arrow_words import spread, text_slices, word_codes, worker_cache
from keyflux.llm.wavelet import WaveletMatrix
from keyflux.session import ship_package

# Byte-level tokenizers write the bytes without a printable Latin-1 character as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTES = {b: 256 + i for i, b in enumerate(_HIDDEN)}
CACHED_WORDS = 600_000
LEARNT_AT_ONCE = 10_000
SHARD_TOKENS = 1 << 22
SLICE_BYTES = 4 << 20


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that never join text across white space. Words are lower-cased first
    (A-Z) where the tokenizer does so itself; a text that may name a special token is not.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length()
        self.lowers = self.ids_of(["THE A"]) == self.ids_of(["the a"])
        # Whether letters and stops are split apart before the model sees them as bytes, which saves the general path.
        tests = ["letters", "d\u00e9j\u00e0", "\u00e0\u00ed.", "stops..."]
        self.by_letters = self.lowers and [self.pieces(w) for w in tests] == self.ids_of(tests)
        self.index: dict[str, int] = {}
        self.starts, self.lengths, self.ids, self.uses = (np.zeros(0, np.int32) for _ in range(4))

    def ids_of(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def keep(self, words: np.ndarray) -> None:
        """Forget all but the words at these places."""
        known = list(self.index)
        self.index = {known[i]: k for k, i in enumerate(words.tolist())}
        self.ids = self.ids[spread(self.starts[words], self.lengths[words])]
        self.lengths, self.uses = self.lengths[words], np.zeros(len(words), np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def pieces(self, word: str) -> list[int] | None:
        """Ids of a word of letters with or without stops behind it, the model alone; None for any other word."""
        letters = word.rstrip(".,;:!?")
        if not letters.isalpha() or word != word.lower() or not unicodedata.is_normalized("NFC", word):
            return None
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTES)
        ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        if stops := word[len(word.rstrip(".,;:!?")):]:
            ids += [t.id for t in self.tokenizer.model.tokenize(stops)]
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode new words, some at a time, since the tokenizer's own results take far more memory than the ids."""
        lengths, tokens = [self.lengths], [self.ids]
        for some in batched(words, LEARNT_AT_ONCE):
            known = {w: ids for w in some if (ids := self.pieces(w))} if self.by_letters else {}
            rest = [w for w in some if w not in known]
            found = [*known.values(), *self.ids_of(rest)]
            self.index.update(zip(chain(known, rest), range(len(self.index), len(self.index) + len(found))))
            lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
            tokens.append(np.fromiter(chain.from_iterable(found), np.int32, lengths[-1].sum()))
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(tokens)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.concatenate((self.uses, np.zeros(len(words), np.int32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per text, and all their ids."""
        lower = self.lowers and not pc.any(pc.match_substring(texts, "<|")).as_py()
        counts, codes, words = word_codes(texts, lower)
        if len(self.index) > CACHED_WORDS:  # most words came once only
            again = np.flatnonzero(self.uses > 1)
            self.keep(again if len(again) < CACHED_WORDS // 2 else again[:0])
        if missing := set(words).difference(self.index):
            self.learn(missing)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self.uses[at] += 1
        at = at[codes]
        ends = np.concatenate(([0], np.cumsum(self.lengths[at])))
        stops = np.cumsum(counts)
        return ends[stops] - ends[stops - counts], self.ids[spread(self.starts[at], self.lengths[at])]


def word_encoder(tokenizer_file: str) -> WordEncoder:
    cache = worker_cache("encoders")
    if tokenizer_file not in cache:
        cache[tokenizer_file] = WordEncoder(tokenizer_file)
    return cache[tokenizer_file]


def _shard_writer(tokenizer_file: str, end_id: int, shard_tokens: int, schema: pa.Schema) -> Callable:
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        width = max(encoder.width, end_id.bit_length())
        kind, number = np.uint16 if width <= 16 else np.uint32, 0
        docs, lengths, tokens, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(tokens), width).to_bytes()
            row = [[part], [number], [pa.concat_arrays(docs).to_pylist()], [np.concatenate(lengths)], [held], [matrix]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for piece in text_slices(batches, max_bytes=SLICE_BYTES):
            counts, ids = encoder.encode(piece.column(1))
            pa.default_memory_pool().release_unused()  # else every worker keeps the room of its largest slice
            ends = np.cumsum(counts)
            docs.append(piece.column(0))
            lengths.append(counts + 1)
            tokens.append(np.insert(ids, ends, end_id).astype(kind))
            held += len(tokens[-1])
            if held >= shard_tokens:
                yield shard()
                docs, lengths, tokens, held, number = [], [], [], 0, number + 1
        if docs:
            yield shard()

    return shards


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, shard_tokens: int = SHARD_TOKENS, in_order: bool = True) -> DataFrame:
    """Encode all texts into shard files under ``path`` and return the stored table.

    A null text counts as empty; every document ends with ``end_id``. With ``in_order``
    documents are stored by ascending id over all shards (null ids first, rows of one id
    in any order); without it, in the order in which they come, which keeps a shuffled
    corpus shuffled. A document is never cut, so a shard exceeds ``shard_tokens`` by at
    most one slice of texts. Shards are ordered by (part, number). An empty input gives no shard.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if in_order:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()),
        T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
        T.StructField("n_tokens", T.LongType()), T.StructField("matrix", T.BinaryType())])
    shards = rows.mapInArrow(_shard_writer(tokenizer_file, end_id, shard_tokens, to_arrow_schema(schema)), schema)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            part, number, ids, lengths, matrix = (batch.column(i)[row] for i in range(5))
            tokens = WaveletMatrix.from_bytes(matrix.as_buffer()).tokens().astype("<u4")
            lengths = lengths.values.to_numpy()
            ends = np.cumsum(lengths, dtype=np.int64)
            crc = [zlib.crc32(tokens[a:b]) for a, b in zip(ends - lengths, ends)]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part, n), pa.repeat(number, n), ids.values, pa.array(ends - lengths),
                 pa.array(lengths.astype(np.int64)), pa.array(crc, pa.int64())],
                ["part", "number", "id", "first", "n_tokens", "ids_crc32"])


def read_documents(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: its id, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit integers."""
    ship_package(shards.sparkSession)
    id_type = shards.schema["ids"].dataType.elementType.simpleString()
    docs = shards.select("part", "number", "ids", "lengths", "matrix").mapInArrow(
        _digests, f"part int, number int, id {id_type}, first long, n_tokens long, ids_crc32 long")
    # One row per shard: small beside the tokens, so one running sum over all of them will do.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("base"))
    return docs.join(bases, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def token_occurrences(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: (part, number, position in the shard), by rank and select alone."""
    ship_package(shards.sparkSession)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, matrix in zip(*(batch.column(i) for i in range(3))):
                m = WaveletMatrix.from_bytes(matrix.as_buffer())
                found = [m.select(token, k) for k in range(m.rank(token, m.length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, len(found)), pa.repeat(number, len(found)), pa.array(found, pa.int64())],
                    ["part", "number", "position"])

    return shards.select("part", "number", "matrix").mapInArrow(find, "part int, number int, position long")

