"""URL rules looked up in a sorted digest array.

The rules are stored in one file: the sorted 64-bit xxHash of every rule, its verdict and
its full text. Spark copies the file to each executor, which maps it into memory, so all
its workers share one copy. URLs are probed by binary search, a batch at a time, and a hit
counts only if the stored text is equal, so collisions decide nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.arrow_words import worker_cache
from keyflux.session import new_run_dir, ship_package

MAX_BYTES = 2 << 30
URL = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)


class DigestArray:
    """Rules ``host/path-prefix`` with a verdict each, found by hash.

    File: three 64-bit numbers (rules, distinct path lengths, bytes of text), the sorted keys, the ends of the
    texts, the path lengths, one byte per rule (1: block), and the texts.
    """

    def __init__(self, data: np.ndarray):
        n, paths, _ = (int(x) for x in data[:24].view("<u8"))
        self.keys, self.ends = data[24:24 + 8 * n].view("<u8"), data[24 + 8 * n:24 + 16 * n].view("<u8")
        self.path_lengths = data[24 + 16 * n:24 + 16 * n + 8 * paths].view("<u8").tolist()
        rest = data[24 + 16 * n + 8 * paths:]
        self.blocks, self.texts = rest[:n], rest[n:]

    @staticmethod
    def build(rules: Mapping[str, str]) -> bytes:
        coded = sorted((xxhash.xxh64_intdigest(r.encode()), r.encode(), v == "block") for r, v in rules.items())
        texts = b"".join(r for _, r, _ in coded)
        paths = sorted({len(r) - r.index("/") for r in rules})
        parts = [np.array([len(coded), len(paths), len(texts)], "<u8"), np.array([k for k, _, _ in coded], "<u8"),
                 np.cumsum([len(r) for _, r, _ in coded]).astype("<u8"), np.array(paths, "<u8"),
                 np.array([b for _, _, b in coded], np.uint8)]
        return b"".join(p.tobytes() for p in parts) + texts

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The place of each text among the rules, or -1."""
        probes = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.keys, probes)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == probes)
                                if len(self.keys) else []):
            for rule in range(at[i], len(self.keys)):  # rules that share the key
                if self.keys[rule] != probes[i]:
                    break
                if self.texts[int(self.ends[rule - 1]) if rule else 0:int(self.ends[rule])].tobytes() == texts[i]:
                    found[i] = rule
        return found


def publish(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Write the rules' file to the shared folder and have Spark copy it to the executors; returns its name.

    Raises ValueError for a file above 2 GiB, since every executor holds a copy.
    """
    data = DigestArray.build(rules)
    if len(data) > MAX_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; at most {MAX_BYTES} are copied to each executor")
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'url-rules')}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


def judge(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """One row per page: host, path, the rule that fits and the verdict, ``default`` where none does.

    A rule ``host/prefix`` (mapped to ``allow`` or ``block``) fits its host and all subdomains if the URL's path
    starts with the prefix, its slash included; the longest fitting rule wins, of equal ones that with the longer
    host. A null URL, or one without ``://``, has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    ship_package(spark)
    name = publish(spark, rules)
    most = max((r.split("/")[0].count(".") + 1 for r in rules), default=0)  # labels of the longest rule's host

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache("url rules")
        if name not in cache:
            cache[name] = DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        digests = cache[name]
        for batch in batches:
            hosts, paths, texts, owner = [], [], [], []
            for i, url in enumerate(batch.column(1).to_pylist()):
                host, path = m.groups() if (m := URL.match(url or "")) else ("", "")
                host, path = host.encode().lower(), path.encode()
                hosts.append(host)
                paths.append(path)
                labels = host.rsplit(b".", most)[-most:] if host and most else []
                suffixes = [b".".join(labels[k:]) for k in range(len(labels))]
                probes = [s + path[:n] for s in suffixes for n in digests.path_lengths if n <= len(path)]
                texts += probes
                owner += [i] * len(probes)
            rule, verdict = [None] * len(batch), [default] * len(batch)
            found = digests.find(texts)
            for k in np.flatnonzero(found >= 0):
                i = owner[k]
                if rule[i] is None or len(texts[k]) > len(rule[i]):
                    rule[i], verdict[i] = texts[k], "block" if digests.blocks[found[k]] else "allow"
            text = [pa.array(x, pa.binary()).cast(pa.string()) for x in (hosts, paths, rule)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *text, pa.array(verdict, pa.string())],
                                             ["id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(probe, f"id {id_type}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
