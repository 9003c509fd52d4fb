"""Personal data in texts: strict formats, and looser candidates that boosted trees select.

Generators propose spans with high recall. Spans of the strict kinds (email, ip, card, phone)
stand if they pass their format's check. Spans of the loose kinds (masked email addresses,
numbers without a country code, account numbers) are redacted only if gradient-boosted trees,
trained here on the checked spans by format and context, score them above a threshold that
held-out spans set. All steps are DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflux.plans.common import write_and_read

# Possessive repeats and the look-behind keep long runs of one character linear; \G lets a match start where the last ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "masked_email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9A-Za-z+.])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){2,5}(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
}
KINDS = [*STRICT, *LOOSE]
ANY = r"[0-9@]|[\[(](?:at|AT)[\])]"
CONTEXT = 24
FEATURES = {
    "length": "length(match)", "digits": "length(regexp_replace(match, '[^0-9]', ''))",
    "letters": "length(regexp_replace(match, '[^A-Za-z]', ''))",
    "groups": "size(split(match, '[^0-9A-Za-z]+'))", "dots": "length(match) - length(replace(match, '.', ''))",
    "spaces": "length(match) - length(replace(match, ' ', ''))", "distinct": "size(array_distinct(split(match, '')))",
    "at": r"int(match rlike '@|[\\[(](at|AT)[\\])]')", "bracket": r"int(match rlike '[()]')",
    "glued": r"int(before rlike '[0-9A-Za-z=_/.:-]$' or after rlike '^[0-9A-Za-z=_/:-]')",
    "assigned": "int(before rlike '[=:][^0-9A-Za-z]*$')",
    "named": "int(lower(before) rlike '(mail|tel|phone|call|fax|mobile|contact|reach|write|iban|account|card|cont[oa]|konto)[^a-z]{0,3}')",
    "version": "int(lower(before) rlike '(version|release|section|page|isbn|doi|no[.])[^a-z]{0,3}')",
}


def _proposed(kind: int) -> Column:
    """A pattern's matches in order, each with the length of text since the match before it, and its context."""
    gaps, found = f"gaps_{kind}", f"found_{kind}"
    around = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.slice(gaps, F.lit(2), F.size(found)), lambda a, b: F.struct(
        F.length(a).alias("gap"), F.right(a, F.lit(CONTEXT)).alias("before"), F.left(b, F.lit(CONTEXT)).alias("after")))
    return F.zip_with(around, found, lambda x, m: F.struct(
        F.lit(kind).alias("kind"), x["gap"].alias("gap"), x["before"].alias("before"), x["after"].alias("after"), m.alias("match")))


def _valid() -> Column:
    """Whether a span of a strict kind passes its format's check."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    small = F.forall(F.split("match", r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\\z"))
    doubled = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("i"), F.lit(0).alias("sum")), lambda s, d: F.struct(
        (s["i"] + 1).alias("i"),
        (s["sum"] + F.when(s["i"] % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0))).alias("sum")))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when((kind == "card") & F.length(digits).between(12, 19), doubled["sum"] % 10 == 0)
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def propose(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a row number, and every proposed span with its place, context and check."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = dict(enumerate([*STRICT.values(), *LOOSE.values()]))
    # Every kind needs a digit or an at sign, so most texts are looked at once only. Splitting by a pattern
    # gives the stretches between its matches, whose lengths tell where the matches are.
    rows = (docs.select(F.col(id_col).alias("id"), F.when(text.rlike(ANY), text).otherwise("").alias("text"))
            .withColumns({f"found_{i}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for i, p in patterns.items()}
                         | {f"gaps_{i}": F.split("text", p, -1) for i, p in patterns.items()}))
    rows = write_and_read(rows.select(
        "id", F.monotonically_increasing_id().alias("row"), F.flatten(F.array(*map(_proposed, patterns))).alias("spans")),
        "proposed_spans")
    earlier = Window.partitionBy("row", "kind").orderBy("at")
    spans = (rows.select("row", F.posexplode("spans").alias("at", "span")).select("row", "at", "span.*")
             .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(earlier))
             .withColumn("start", F.col("end") - F.length("match")).withColumn("valid", _valid()))
    return rows.select("row", "id"), spans.drop("at", "gap")


def _features(spans: DataFrame) -> DataFrame:
    numbers = spans.withColumns({f"f_{k}": F.expr(v).cast("double") for k, v in FEATURES.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in FEATURES], outputCol="features").transform(numbers).drop(
        *(f"f_{k}" for k in FEATURES))


def train(spans: DataFrame, precision: float = 0.95) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that tell checked spans from failed ones, and the score above which they are that precise.

    Learns from all distinct spans of the strict kinds: four in five, by hash, fit the trees and the others set the
    threshold. None if one of the classes has fewer than 20 spans or no threshold is precise enough.
    """
    known = (spans.filter((F.col("kind") < len(STRICT)) & (F.length("match") >= 6))
             .select("match", "before", "after", F.col("valid").cast("int").alias("label")).distinct()
             .withColumn("order", F.xxhash64("match")).repartition("order").sortWithinPartitions("order", "match", "before", "after", "label"))
    known = write_and_read(known, "known_spans")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 20:
        return None
    known = _features(known)
    held = F.pmod("order", F.lit(5)) == 0
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(known.filter(~held))
    scores = (model.transform(known.filter(held)).select(F.round(vector_to_array("probability")[1], 2).alias("score"), "label")
              .groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect())
    threshold, right, total = None, 0, 0
    for r in scores:  # at most 101 scores
        right, total = right + r["right"], total + r["all"]
        if right >= precision * total:
            threshold = r["score"]
    return None if threshold is None else (model, threshold)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """One row per document: counts per strict kind, a digest of the strict spans, and all selected spans.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and then kind; a loose span is
    selected only where it overlaps no strict one, and only by trees: where the table has too few strict spans to
    fit any (see ``train``), it has no loose ones either. Null texts count as empty and have no spans.
    """
    rows, spans = propose(docs, id_col, text_col)
    strict = spans.filter("valid").select("row", "kind", "start", "end")
    trained = train(spans, **training)
    selected = strict
    if trained:
        model, threshold = trained
        loose = model.transform(_features(spans.filter(F.col("kind") >= len(STRICT))))
        loose = loose.filter(F.round(vector_to_array("probability")[1], 2) >= threshold).select("row", "kind", "start", "end")
        overlaps = ((F.col("l.row") == F.col("s.row")) & (F.col("l.start") < F.col("s.end")) & (F.col("s.start") < F.col("l.end")))
        selected = strict.unionByName(loose.alias("l").join(strict.alias("s"), overlaps, "left_anti"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.coalesce(spans, F.array().cast("array<struct<start:long,kind:int,end:long>>")), lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")

    found = selected.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("all"),
        *(F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(STRICT)))
    base = F.filter("all", lambda s: s["kind"] < len(STRICT))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in STRICT),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"))
