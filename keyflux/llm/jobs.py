"""The training-data jobs: each reads its table in a folder and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import block_neighbours, line_frequency, mixing, order_minhash, personal_data, secret_scan, sentence_spans, suffix_tree, term_tree, token_shards, url_digests, winnowing
from keyflux.session import new_run_dir

# Which pages a crawl keeps: hosts with all their subdomains, by the start of the path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents as wavelet-matrix shards, read back per document."""
    shards = token_shards.write_shards(_table(spark, base_dir, "documents"), new_run_dir(spark, "tokens") + "/shards",
                                       tokenizer_file())
    return token_shards.read_documents(shards)


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict on every document from its own counts and the lines it shares with its source."""
    return line_frequency.judge(_table(spark, base_dir, "documents")).drop("_key_text", "removed")


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark items, and of which."""
    return winnowing.find_contamination(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark")).drop("_key_text", "items")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(_table(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets, and which of them look live."""
    return secret_scan.find_secrets(_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, by its URL."""
    return url_digests.judge(_table(spark, base_dir, "pages"), URL_RULES)


def even_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed so that every source gives about the same amount of text."""
    return mixing.mix(_table(spark, base_dir, "documents"), copy_col="copy")


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents without passages that an earlier document or an earlier place already has."""
    return sentence_spans.remove_repeats(_table(spark, base_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return order_minhash.near_duplicates(_table(spark, base_dir, "documents")).drop("_key_text")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return suffix_tree.score_texts(_table(spark, base_dir, "documents"), held_out)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their terms."""
    return term_tree.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return block_neighbours.search(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
