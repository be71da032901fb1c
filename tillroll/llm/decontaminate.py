"""Benchmark decontamination: short test items found inside documents of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import drop_ids, read_documents, stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-cased words; punctuation and white space only separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, join, length: int = SHINGLE_WORDS) -> Column:
    """``join`` over every run of ``length`` neighbours; fewer words give none."""

    def runs(w: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(w)), lambda i: i <= F.size(w) - length)
        return F.transform(starts, lambda i: join(*(F.get(w, i + k) for k in range(length))))

    # The array of one element names the words, so that they are split once and not for every run.
    return F.flatten(F.transform(F.array(words), runs))


def shingle_hashes(text: Column) -> Column:
    """A 64-bit hash of each shingle; every word is hashed once, and a shingle is the hash of those."""
    return _runs(F.transform(_words(text), lambda w: F.xxhash64(w)), F.xxhash64)


def shingle_texts(text: Column, length: int = SHINGLE_WORDS) -> Column:
    return _runs(_words(text), lambda *w: F.concat_ws(" ", *w), length)


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """MinHash sketch of each test item: columns item, shingle.

    Items fall into size classes that double. The sketch holds the smallest
    hashes of an item, one more than the largest number of shingles that an
    item of its class may miss. A document with enough of the item therefore
    always holds at least one hash of the sketch.
    """
    own = items.select("item", F.array_sort(F.array_distinct(shingle_hashes(F.col("item_text")))).alias("h")).where("size(h) > 0")
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("h"))) + 1) - 1
    length = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    return own.select("item", F.explode(F.slice("h", F.lit(1), length)).alias("shingle"))


def contained_items(
    docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document holds most of a test item.

    Containment is the share of the item's distinct five-word shingles found
    anywhere in the document, so its length does not matter. Document shingles
    are looked up in the items' sketches; the pairs found are then checked on
    the shingles' own words. Neither side is cut short, and the items are
    broadcast only when their staged table is small.

    Null and empty texts and texts of fewer than five words match nothing;
    ``held_phrases`` finds items that short.
    Repeated rows give one pair; of different items with one id the best match
    counts. Documents without an id can't be named and are not reported.
    """
    items = benchmark.select(F.col("item_id"), F.col("text").alias("item_text")).where("item_text is not null").distinct()
    items = stage(items.withColumn("item", F.md5(F.concat_ws(":", "item_id", "item_text"))), "benchmark_items")
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text")).where("doc_id is not null")

    sketches = stage(item_sketches(items, min_containment), "item_sketches")
    held = own.select("doc_id", F.explode(shingle_hashes(F.col("doc_text"))).alias("shingle"))
    candidates = stage(held.join(sketches, "shingle").select("doc_id", "item").distinct(), "leak_candidates")

    wanted = stage(
        items.select("item", "item_id", F.array_distinct(shingle_texts(F.col("item_text"))).alias("all"))
        .select("item", "item_id", F.size("all").alias("n"), F.explode("all").alias("words")),
        "item_shingles",
    )
    found = (
        own.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode(F.array_distinct(shingle_texts(F.col("doc_text")))).alias("words"))
        .join(wanted, "words")
        .join(candidates, ["doc_id", "item"], "left_semi")
    )
    share = F.count_distinct("words") / F.first("n")
    return (
        found.groupBy("doc_id", "item", "item_id").agg(share.alias("containment"))
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def held_phrases(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs (doc_id, item_id, containment) of test items of fewer than five words and the documents that hold them whole.

    Such an item has no shingle, so all its words have to follow each other
    in the document; containment is always 1. Documents are searched only for
    phrases of the lengths that the items have. Null texts, texts without
    words and documents without an id match nothing; repeated rows give one pair.
    """
    words = _words(F.col("text"))
    phrases = stage(
        benchmark.select("item_id", F.size(words).alias("n"), F.concat_ws(" ", words).alias("phrase"))
        .where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct(),
        "item_phrases",
    )
    lengths = sorted(r["n"] for r in phrases.select("n").distinct().collect())
    runs = F.concat(F.array().cast("array<string>"), *(shingle_texts(F.col(text_col), n) for n in lengths))
    held = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.explode(F.array_distinct(runs)).alias("phrase"))
    return held.join(phrases, "phrase").select("doc_id", "item_id", F.lit(1.0).alias("containment")).distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that hold a test item of at least five words.

    Shorter phrases also occur by chance in clean text, so they drop nothing.
    Rows without an id stay.
    """
    return drop_ids(docs, stage(contained_items(docs, benchmark, min_containment).select("doc_id").distinct(), "leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    docs, benchmark = read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    return contained_items(docs, benchmark).unionByName(held_phrases(docs, benchmark))
