"""Secret scan: credential patterns, and credentials whose parts only count when they occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stage

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Certain findings, in the order in which spans of one start are listed. A run
#: of the last two classes that is long enough is the same as a long enough
#: match of the whole run.
CERTAIN = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED = 8

#: Weak candidates: account names, endpoints and long random-looking strings.
#: Each is common by itself. What follows a name in front of an endpoint's host is a password, not the name's value.
WEAK_KINDS = {
    "identifier": r"""(?i:client_?id|account|username|user|login)(?<!://[\w.+-]{1,64})["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    "endpoint": r"""[a-z][a-z0-9+.-]{1,30}://[^\s"'<>]+|(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.])""",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
#: A long string inside an endpoint may be a path in plain words: one part of it must mix letters and digits.
RANDOM_PART = r"(?:^|/)(?=[^/]*(?:\d[A-Za-z]|[A-Za-z]\d))[^/]{20,}"
RANK = {kind: i for i, kind in enumerate([*CERTAIN, *WEAK_KINDS])}

#: What completes a weak part: the kinds of which one must be nearby.
COMPLEMENTS = {
    "identifier": ("assign", "hex", "secret"),
    "endpoint": ("assign", "hex", "secret"),
    "secret": ("access", "identifier", "endpoint"),
}
#: Most characters between the end of a part and the start of another that belongs to it.
SCOPE = 200


def _hits(text: Column, kind: str, pattern: str) -> Column:
    """Each match with its length and the text between it and the match before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull()),
        lambda x, i: F.struct(F.lit(kind).alias("scan"), i.alias("pos"), x["gap"].alias("gap"), x["value"].alias("value")),
    )


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match with its place in code points, and for every text one row without kind.

    One pass over the texts writes the small table of matches; what follows reads only that.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.struct(*(F.lit(None).cast(t).alias(c) for c, t in (("scan", "string"), ("pos", "int"), ("gap", "int"), ("value", "string"))))
    scans = F.concat(F.array(none), *(_hits(text, kind, p) for kind, p in {**CERTAIN, **WEAK_KINDS}.items()))
    hits = stage(
        docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), scans.alias("hits"))
        .select("doc_id", "row", F.explode("hits").alias("hit"))
        .select("doc_id", "row", "hit.*"),
        "secret_matches",
    )
    before = Window.partitionBy("row", "scan").orderBy("pos")
    length = F.char_length("value")
    end = F.sum(F.col("gap") + length).over(before)
    long_enough = F.char_length(F.regexp_extract("value", ASSIGNMENT, 2)) >= MIN_ASSIGNED
    random = F.col("value").rlike(r"\d") & F.col("value").rlike("[A-Za-z]")
    kind = F.when(F.when(F.col("scan") == "assign", long_enough).when(F.col("scan") == "secret", random).otherwise(True), F.col("scan"))
    return hits.select("doc_id", "row", kind.alias("kind"), (end - length).alias("start"), end.alias("end"), "value")


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and ``found``, an array of (start, rank, kind, end, value).

    Certain findings always count. A weak part counts only if a part that
    completes it is at most ``scope`` characters away: an account name or an
    endpoint needs a secret, and a random-looking string needs one of those.
    A secret may lie inside the endpoint that it completes; the value of an
    account name is no secret of its own.
    Parts meet in an interval join on the row and the stretches of text that
    they touch; each part is kept once however many partners it has.

    Positions are code points, ends are exclusive, and ``found`` is in order of
    start. Null and empty texts have no findings. Repeated rows are scanned
    each on their own.
    """
    spans = _spans(docs, id_col, text_col)
    certain = F.col("kind").isin(*CERTAIN)
    order = Window.partitionBy("row").orderBy("start", "end")

    def inside(*kinds: str) -> Column:
        ends = F.max(F.when(F.col("kind").isin(*kinds), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
        return F.coalesce(ends >= F.col("end"), F.lit(False))

    reached = F.max(F.when(certain, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.min(F.when(certain, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & F.coalesce(follows >= F.col("end"), F.lit(True))
    own = ~inside("identifier") & (~inside("endpoint") | F.col("value").rlike(RANDOM_PART))
    counts = F.when(F.col("kind") == "endpoint", ~inside(*CERTAIN)).when(F.col("kind") == "secret", apart & own).when(F.col("kind") == "identifier", apart)
    parts = stage(spans.withColumn("counts", F.coalesce(counts, F.lit(True))).where("counts").drop("counts"), "secret_parts")

    needs = F.create_map(*(x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = parts.where(F.col("kind").isin(*WEAK_KINDS)).select("*", F.explode(F.sequence(first, last)).alias("stretch"), needs[F.col("kind")].alias("needs"))
    around = parts.where("kind is not null").select(
        F.col("row").alias("_row"), F.col("kind").alias("_kind"), F.col("start").alias("_start"), F.col("end").alias("_end"),
        F.explode(F.sequence(first - 1, last + 1)).alias("_stretch"),
    )
    near = (F.col("start") - F.col("_end") <= scope) & (F.col("_start") - F.col("end") <= scope)
    meets = (F.col("row") == F.col("_row")) & (F.col("stretch") == F.col("_stretch")) & near & F.array_contains(F.col("needs"), F.col("_kind"))
    linked = weak.join(around, meets, "left_semi").drop("stretch", "needs").dropDuplicates(["row", "kind", "start"])

    rank = F.create_map(*(F.lit(x) for pair in RANK.items() for x in pair))[F.col("kind")]
    finding = F.when(F.col("kind").isNotNull(), F.struct("start", rank.alias("rank"), "kind", "end", "value"))
    rest = parts.where(~F.coalesce(F.col("kind").isin(*WEAK_KINDS), F.lit(False)))
    return rest.unionByName(linked).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(finding)).alias("found")).drop("row")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the certain spans for every document."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    sure = F.filter("found", lambda x: x["rank"] < len(CERTAIN))
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *map(count, CERTAIN), F.sha2(joined(sure), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
