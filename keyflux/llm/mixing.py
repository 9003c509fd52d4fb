"""Mix sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings its share of the text to its weight.
A document's number of copies is the Poisson quantile of a number hashed from its id and a
seed, so a run can be repeated, a lost task recomputes the same copies, and no state is
shared between documents. All copies are then dealt and sorted by a hash: a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.plans.common import write_and_read

PART = 50.0  # a higher rate is drawn as a sum of equal parts, which are Poisson distributed too


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], other: float, epochs: float,
                     text_col: str, source_col: str) -> DataFrame:
    """Per source: its mean rate, the parts it is drawn in, and the Poisson distribution function of a part at 0, 1, 2, ..."""
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).alias("size"))
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map().cast("map<string,double>")
    sizes = write_and_read(sizes.withColumn("weight", F.coalesce(F.try_element_at(given, "source"), F.lit(other)).cast("double")),
                           "source_sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(epochs * (total["size"] or 0)) / F.col("size")
    return (sizes.withColumn("rate", rate).withColumn("parts", F.greatest(F.ceil(F.col("rate") / PART), F.lit(1)).cast("long"))
            .withColumn("own", F.col("rate") / F.col("parts"))
            .withColumn("cdf", F.expr("""
                aggregate(sequence(1, cast(own + 12 * sqrt(own) + 20 as int)), struct(exp(-own) as p, array(exp(-own)) as cdf), (s, k) -> struct(
                    s.p * own / k as p, s.cdf || array(element_at(s.cdf, -1) + s.p * own / k) as cdf)).cdf"""))
            .select("source", "rate", "parts", "cdf"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, other: float = 1.0, epochs: float = 1.0,
        seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        copy_col: str | None = None) -> DataFrame:
    """The documents, each as often as drawn, in global random order; same columns, and ``copy_col`` if named.

    ``weights`` are relative shares of the text by source, ``other`` the weight of every source not named; the
    result holds about ``epochs`` times the text of the input. Rows without a source are a source of their own.
    Rows of one id are drawn alike. ``copy_col`` has numbers from 0 that tell a document's copies apart. Documents of very small
    sources, which are repeated most, are dealt to several tasks before they are copied.
    """
    rates = write_and_read(repetition_rates(docs, weights or {}, other, epochs, text_col, source_col), "repetition_rates")
    d, r = docs.alias("d"), rates.alias("r")
    rows = d.join(r, F.col(f"d.`{source_col}`").cast("string").eqNullSafe(F.col("r.source"))).select(F.struct("d.*").alias("doc"), "r.parts", "r.cdf")
    single = rows.withColumn("part", F.lit(0).cast("long"))
    if not rates.filter("parts > 1").isEmpty():
        many = rows.filter("parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        single = single.filter("parts = 1").unionByName(many.repartition(F.col(f"doc.`{id_col}`"), "part"))
    hashed = F.when(F.col("part") == 0, F.xxhash64(F.lit(seed), F.col(f"doc.`{id_col}`"))).otherwise(F.xxhash64(F.lit(seed), F.col(f"doc.`{id_col}`"), "part"))
    drawn = F.shiftrightunsigned(hashed, 11) * F.lit(2.0 ** -53)
    rows = single.select("doc", "part", "parts", F.size(F.filter("cdf", lambda p: p <= drawn)).alias("n"))
    rows = rows.select("doc", "part", "parts", F.posexplode(F.array_repeat(F.lit(0), F.col("n"))).alias("nth", "_"))
    rows = rows.select("doc", (F.col("nth") * F.col("parts") + F.col("part")).alias("copy"))
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed + 1), F.col(f"doc.`{id_col}`"), "copy"))
    rows = rows.repartition("place").sortWithinPartitions("place")
    return rows.select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns), *([F.col("copy").alias(copy_col)] if copy_col else []))
