"""Exact deduplication of a new batch against an immutable snapshot, screened by binary-fuse filters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import fuse_filter
from tillroll.llm.common import drop_ids, read_documents, stage

#: Digests a filter holds on average: its table stays below a megabyte.
KEYS_PER_FILTER = 250_000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SHA-256 (hex) of the UTF-8 text; null counts as empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("sha256")
    )


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text: its rows and the largest id. Copies are combined before the shuffle."""
    return rows.groupBy("sha256").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id"))


def _key(filters: int):
    key = F.conv(F.substring("sha256", 1, 15), 16, 10).cast("bigint")
    return key.alias("key"), F.pmod(key, F.lit(filters)).cast("int").alias("bucket")


def build_filters(groups: DataFrame, filters: int) -> DataFrame:
    """One filter per bucket of the snapshot's digests: columns bucket, filter."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy().astype(np.uint64)
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    return groups.select(*_key(filters)).groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def screen(groups: DataFrame, filters_table: DataFrame, filters: int) -> DataFrame:
    """The new batch's texts that the snapshot may hold: all it does hold, and about one other in 256."""
    schema = "sha256 string, n bigint, last_id bigint"

    def test(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        packed = held["filter"].iloc[0] if len(held) else b""
        return new.loc[fuse_filter.might_hold(packed, new["key"].to_numpy()), ["sha256", "n", "last_id"]]

    keyed = groups.select("sha256", "n", F.col("last_id").cast("bigint").alias("last_id"), *_key(filters))
    return keyed.groupBy("bucket").cogroup(filters_table.groupBy("bucket")).applyInPandas(test, schema)


def same_bytes(snapshot: DataFrame, batch: DataFrame, hits: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The hits (sha256, old_id, new_id) whose two texts are equal byte for byte."""

    def texts(docs: DataFrame, of: str) -> DataFrame:
        # The ids alone pick the texts, as so narrow a table is broadcast far longer than one with digests.
        own = docs.select(F.col(id_col).alias(of), F.coalesce(F.col(text_col), F.lit("")).alias(f"{of}_text"))
        picked = own.join(hits.select(of).withColumnRenamed(of, "_wanted"), F.col(of) == F.col("_wanted"), "left_semi")
        return picked.join(hits.select("sha256", of), of).select("sha256", f"{of}_text")

    both = texts(snapshot, "old_id").join(texts(batch, "new_id"), "sha256")
    return both.where(F.col("old_id_text") == F.col("new_id_text")).select("sha256").distinct()


def duplicate_groups(
    snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of both tables: doc_id, keep_id, group_size, kept, text_sha256.

    Equal texts form a group and the row with the largest id stays. The
    snapshot's digests are held in static filters, one per digest bucket. The
    batch is first grouped within itself; only its distinct texts are screened,
    and those a filter lets pass are looked up in the snapshot's exact groups
    and compared byte by byte with one text of the group.

    Null texts count as empty. Rows repeated with the same id are copies too:
    one of them has ``kept`` true. A null id is kept only if no copy has an id.
    Ids are integers and unique but for repeated rows.
    """
    old_rows, new_rows = (stage(digests(d, id_col, text_col), "digests") for d in (snapshot, batch))
    old, new = stage(_groups(old_rows), "snapshot_groups"), stage(_groups(new_rows), "batch_groups")
    # Buckets follow the larger side, as a bucket's digests of either side are held by one task.
    filters = int(old.sparkSession.conf.get("spark.sql.shuffle.partitions")) + max(old.count(), new.count()) // KEYS_PER_FILTER
    passed = screen(new, stage(build_filters(old, filters), "filters"), filters)
    held = old.select("sha256", F.col("n").alias("old_n"), F.col("last_id").alias("old_id"))
    hits = stage(
        passed.select("sha256", F.col("n").alias("new_n"), F.col("last_id").alias("new_id")).join(held, "sha256"),
        "filter_hits",
    )
    equal = same_bytes(snapshot, batch, hits.where("old_id is not null and new_id is not null"), id_col, text_col)
    unnamed = hits.where("old_id is null or new_id is null").select("sha256")
    shared = stage(
        hits.join(equal.union(unnamed), "sha256", "left_semi").select(
            "sha256", (F.col("old_n") + F.col("new_n")).alias("n"), F.greatest("old_id", "new_id").alias("last_id")
        ),
        "shared_groups",
    )
    apart = old.unionByName(new).join(shared, "sha256", "left_anti")
    groups = apart.unionByName(shared).select("sha256", F.col("n").alias("group_size"), F.col("last_id").alias("keep_id"))
    # Repeated rows are folded, then dealt out again with only the first marked as kept.
    rows = old_rows.unionByName(new_rows).groupBy("sha256", "doc_id").agg(F.count("*").cast("int").alias("copies"))
    return (
        rows.join(groups, "sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )


def split_by_arrival(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The older half of the ids as the snapshot and the newer half as the batch.

    Ids are given in order of arrival. A null id belongs to the batch.
    """
    middle = docs.agg((F.min(id_col) / 2 + F.max(id_col) / 2).cast("bigint")).first()[0]
    older = F.coalesce(F.col(id_col) <= F.lit(middle), F.lit(False))
    return docs.where(older), docs.where(~older)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest id."""
    found = stage(duplicate_groups(*split_by_arrival(docs)).where("not kept").select("doc_id", "keep_id"), "copies")
    rest = drop_ids(docs, found.where("doc_id != keep_id").select("doc_id"))
    repeated = found.where("doc_id = keep_id").select("doc_id").distinct()
    if repeated.isEmpty():
        return rest
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return drop_ids(rest, repeated).unionByName(once)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group, surviving row and digest of every document."""
    return duplicate_groups(*split_by_arrival(read_documents(spark, folder)))
