"""From raw documents to token files for training: five stages, each written before the next reads it.

    python corpus_pipeline.py /path/to/tables

``/path/to/tables`` holds ``documents.parquet`` and ``benchmark.parquet``; TOKENIZER_DIR names the folder
of the tokenizer. Stages take (spark, docs, tables) and return the documents they keep, with the same
columns; the last one returns one row per stored document.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import line_frequency, mixing, order_minhash, token_shards, winnowing
from keyflux.llm.jobs import tokenizer_file
from keyflux.plans.common import write_and_read
from keyflux.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those that are mostly lines of their site; cut such lines elsewhere."""
    return line_frequency.clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of exact and near copies."""
    return order_minhash.deduplicate(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of benchmark items."""
    return winnowing.decontaminate(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and thin documents so that every source gives about the same amount of text, in random order."""
    return mixing.mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token ids in the order of the mix and list what each document became."""
    path = f"{new_run_dir(spark, 'training-tokens')}/shards"
    return token_shards.read_documents(token_shards.write_shards(docs, path, tokenizer_file(), in_order=False))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
