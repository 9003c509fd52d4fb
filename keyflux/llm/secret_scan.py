"""Secrets in texts, told apart by who else holds them.

Patterns find credentials and candidates for more. Over the whole corpus every found value is
counted by distinct owners and repositories: a value that many owners or many repositories hold
is a documentation example, another that a single owner holds and that looks random may be live. Values are compared
by SHA-256 and never leave the step that finds them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import text_slices
from keyflux.plans.common import write_and_read
from keyflux.session import ship_package

# Kind, pattern, group with the secret, least length of that group. The last two only propose candidates.
PATTERNS = [
    ("assign", r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("vendor", r"(?<![A-Za-z0-9_-])(?:gh[pousr]_|github_pat_|glpat-|sk-|xox[abpr]-|AIza|eyJ)[A-Za-z0-9_.-]+", 0, 20),
    ("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}=*", 0, 24),
]
BASE = 3
KINDS = [p[0] for p in PATTERNS]
# One cheap look at a text before the patterns above.
ANY = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}|gh[pousr]_|github_pat_|glpat-|sk-|xox[abpr]-|AIza|eyJ|[A-Za-z0-9+/_-]{24}"


def looks_random(value: str) -> bool:
    """Mixed letters and digits without long repeats, as generated keys have, and no placeholder word."""
    counts, low = Counter(value), value.lower()
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return (bits >= 3 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            and not any(w in low for w in ("example", "sample", "changeme", "your", "xxxx", "12345678")))


def _spans(text: str) -> list[dict]:
    found = []
    for kind, (name, pattern, group, least) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            value = m.group(group)
            if len(value) < least or kind >= BASE and (
                    not looks_random(value) or any(s["start"] < m.end() and m.start() < s["end"] for s in found)):
                continue
            found.append({"kind": kind, "start": m.start(), "end": m.end(), "random": looks_random(value),
                          "value": hashlib.sha256(value.encode()).hexdigest()})
    return found


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                               ("random", pa.bool_()), ("value", pa.string())]))
    for piece in text_slices(batches):
        texts = piece.column(3)
        spans = [[]] * len(piece)
        for i in np.flatnonzero(pc.match_substring_regex(texts, ANY).to_numpy(zero_copy_only=False)):
            spans[i] = _spans(texts[i].as_py())
        yield pa.RecordBatch.from_arrays([*piece.columns[:3], pa.array(spans, kind)], ["id", "repo", "owner", "spans"])


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories per secret; summed up before each shuffle, so a common one stays cheap."""
    return (found.select("value", "owner", "repo").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repos")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3, example_repos: int = 20) -> DataFrame:
    """One row per document: counts per kind, a digest of the base spans, all spans, and what ownership says.

    Spans are ``kind:start:end`` in code points, end exclusive. ``n_live``: spans whose value looks random and
    belongs to one owner, unless it is an example; ``n_example``: spans whose value has ``example_owners`` owners or
    ``example_repos`` repositories or more; ``n_repos``: the most repositories that one of the spans' values has. Candidates of
    the proposing patterns join the spans only when live. Null texts count as empty; null owners are one owner.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(repo_col).cast("string").alias("repo"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.mapInArrow(_scan, f"id {id_type}, repo string, owner string, "
                           "spans array<struct<kind:int,start:long,end:long,random:boolean,value:string>>")
    rows = write_and_read(rows.withColumn("row", F.monotonically_increasing_id()), "secrets")
    found = rows.select("row", "repo", "owner", F.explode("spans").alias("span")).select("row", "repo", "owner", "span.*")
    example = (F.col("owners") >= example_owners) | (F.col("repos") >= example_repos)
    live = F.col("random") & (F.col("owners") == 1) & ~example
    found = (found.join(ownership(found), "value", "left").withColumn("live", live)
             .filter(live | (F.col("kind") < BASE)).groupBy("row").agg(
                 F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("all"),
                 *(F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(KINDS[:BASE])),
                 F.count_if("live").alias("n_live"), F.count_if(example).alias("n_example"), F.max("repos").alias("n_repos")))

    def joined(spans: Column) -> Column:
        text = F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]))
        return F.coalesce(F.array_join(text, ","), F.lit(""))

    counts = [*(f"n_{k}" for k in KINDS[:BASE]), "n_live", "n_example", "n_repos"]
    return rows.select("row", "id").join(found, "row", "left").select(
        F.col("id").alias(id_col), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts[:BASE]),
        F.sha2(joined(F.filter("all", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts[BASE:]))
