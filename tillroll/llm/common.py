"""Helpers shared by the corpus operators: staged tables, input reading and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import new_run_folder

#: Words are maximal runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage at a table that outlives any executor, and gives the
    planner the table's true size, so that joins with it are broadcast only
    when it is small. The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, f"llm/{name}")
    df.write.parquet(path, compression=compression)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def drop_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``dropped``; rows with a null id stay."""
    gone = dropped.toDF("_dropped_id")
    return docs.join(gone, docs[id_col] == gone["_dropped_id"], "left_anti")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as two id columns.

    Returns ``node`` and ``component``, the smallest id reachable, for every
    node but the smallest of each component. Alternates large-star and
    small-star steps: each rewires neighbours to the smallest id near them, so
    the edges shrink to one star per component in a logarithmic number of
    rounds, whatever the length of chains. Only a row count and a checksum come
    to the driver.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    now, before = stage(now.distinct(), "edges"), None
    while (state := _checksum(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = (
            both.join(least, "u").where("v > u and v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")
        ).select("e.*").where("u != v").distinct()
        now = stage(small, "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def word_count(text: Column) -> Column:
    """Number of words as a long; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
