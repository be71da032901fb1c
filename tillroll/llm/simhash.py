"""Near-duplicate documents by SimHash, found through a popcount grid."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import components, drop_ids, read_documents, stage

#: A fingerprint is cut into 16 segments of 4 bits, so that a segment's bit
#: count fits the 4 bits it replaces and a grid cell is again one long.
SEGMENTS = 16
LOW_BITS = 0x1111111111111111
HASH_SEED = 42
#: Shingles whose bits are counted at once, to bound memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    ASCII letters are lower-cased. A text of fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    count = len(words) - shingle_words + 1
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, CHUNK):
        part = words[at : at + CHUNK + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _cells(print_: Column, radius: int) -> Column:
    """Grid cells within ``radius`` (Manhattan) of a fingerprint's vector of segment bit counts."""
    own = sum((F.shiftrightunsigned(print_, i).bitwiseAND(F.lit(LOW_BITS)) for i in range(1, 4)), print_.bitwiseAND(F.lit(LOW_BITS)))
    steps = F.array(*(F.lit(1 << 4 * i) for i in range(SEGMENTS)))

    def near(cell: Column) -> Column:
        down = F.filter(steps, lambda s: cell.bitwiseAND(s * 7) != 0)
        return F.concat(F.array(cell), F.transform(steps, lambda s: cell + s), F.transform(down, lambda s: cell - s))

    cells = F.array(own)
    for _ in range(radius):
        cells = F.array_distinct(F.flatten(F.transform(cells, near)))
    return cells


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    Each flipped bit moves one segment's bit count by one, so the Manhattan
    distance between count vectors is a lower bound of the bit distance. Two
    vectors within ``max_bits`` share a cell within half that distance of
    both: every fingerprint enters the cells around it, one equi-join finds
    the candidates and the exact bit distance decides. The cells take up many
    times the room of the fingerprints they are made from, which Spark's size
    estimate misses, so the join is always a sort-merge join.
    """
    near = prints.select("fingerprint", F.explode(_cells(F.col("fingerprint"), (max_bits + 1) // 2)).alias("cell"))
    a = near.select(F.col("fingerprint").alias("a"), "cell")
    b = near.select(F.col("fingerprint").alias("b"), "cell")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b.hint("merge"), (a["cell"] == b["cell"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (long) and component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links. Only distinct fingerprints are compared, so exact copies cost
    nothing more. Null texts count as empty; texts without words link to each
    other. A null id stays in the result and never names a component.

    Files of ids and repeated fingerprints are far smaller than their rows in
    memory, so Spark would broadcast millions of them: joins with tables that
    grow with the documents are sort-merge joins.
    """
    prints = stage(
        docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    groups = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = linked_fingerprints(groups.select("fingerprint"), max_bits)
    # Components are over fingerprints, so that groups whose ids are all null take part.
    roots = components(links)
    rooted = groups.join(roots.hint("merge"), groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group only."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return drop_ids(docs, stage(found.where("doc_id != component_id").select("doc_id"), "near_copies"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
