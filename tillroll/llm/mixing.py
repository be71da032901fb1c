"""Mixing of sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stage, word_count

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix is this share of all words, and no source or document gives more than so many times its own.
SHARE = 1.5
MAX_COPIES = 2
#: Newton steps end when every source is this close to its target, or after so many.
TOLERANCE = 1e-5
MAX_STEPS = 40
#: Documents rounded in one sorted run; larger sources are cut into several runs.
RUN_ROWS = 1_000_000


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``number``, the place by name from 0, null last.

    Names are sorted in ranges, each numbered by itself and moved up by the
    sizes of the ranges before it, so no task reads all sources.
    """
    name = F.col("source").asc_nulls_last()
    ranges = stage(sources.repartitionByRange(name).withColumn("range", F.spark_partition_id()), "sources_by_name")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    moved = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(name)) - 1
    return ranges.withColumn("within", within).join(moved, "range").withColumn("number", F.col("within") + F.col("first")).drop("range", "within", "first")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Word target of each source: columns source, source_size, target.

    ``sources`` has one row per source with its size. The total is shared by
    weight; a target above the most that its source can give is cut to that,
    and the excess goes to the others by weight until none is above. Each round
    sends two sums to the driver, never the sources.
    """
    cycle = F.array(*map(F.lit, weights))
    own = stage(
        _numbered(sources).withColumn("weight", F.get(cycle, F.pmod("number", F.lit(len(weights))).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(MAX_COPIES))),
        "sources",
    )
    total = own.agg(F.sum("source_size")).first()[0] or 0
    level, cut = 0.0, None
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        held, weight, n = own.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n == cut or not weight:
            break
        cut, level = n, (share * total - held) / weight
    return own.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Copies of a document on average: the tilt multiplies the odds of its rate between none and the most.

    A document without words has one copy; its number doesn't matter to any constraint.
    """
    odds = F.exp(F.greatest(F.least(-tilt * size, F.lit(700.0)), F.lit(-700.0)))
    return F.when(size > 0, MAX_COPIES / (1 + odds)).otherwise(1.0)


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with scale and tilt, the multiplier of each source's word constraint.

    Rates stay as close to one copy each as they can (in entropy relative to
    the bounds of zero and MAX_COPIES) while a source's expected words equal
    its target. The dual of that problem is convex with one multiplier per
    source, and its gradient and curvature are sums over documents. ``sizes``
    is their histogram (source, size, n), so a Newton step reads one row per
    distinct size and source. From zero the steps approach the solution from
    one side and never pass it, so no step needs damping.
    """
    size = F.col("size") / F.col("scale")
    full = F.col("target") >= F.col("source_size") * F.lit(MAX_COPIES * (1 - 1e-9))
    state = stage(
        sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
        .withColumnRenamed("source", "_source").join(targets, F.expr("_source <=> source"))
        .select(
            *targets.columns, F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0).alias("scale"),
            F.when(F.col("source_size") == 0, 0.0).when(full, float("inf")).otherwise(0.0).alias("tilt"),
            (~full).alias("open"),
        ),
        "tilts",
    )
    for _ in range(MAX_STEPS):
        if not state.where("open").limit(1).count():
            break
        rate = _rate(F.col("tilt"), size)
        sums = (
            sizes.withColumnRenamed("source", "_source").join(state.where("open"), F.expr("_source <=> source"))
            .groupBy(*state.columns)
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("given"),
                F.sum(F.col("n") * F.col("size") * size * rate * (1 - rate / MAX_COPIES)).alias("slope"),
            )
        )
        short = F.col("target") - F.col("given")
        stepped = sums.select(
            *targets.columns, "scale", (F.col("tilt") + short / F.col("slope")).alias("tilt"),
            (F.abs(short) > F.lit(TOLERANCE) * F.col("target")).alias("open"),
        )
        state = stage(stepped.unionByName(state.where("not open")), "tilts")
    return state.drop("open")


def _whole_copies(sizes: np.ndarray, rates: np.ndarray) -> list[int]:
    """Copies of each document of a run, given from the longest to the shortest.

    Each gets the number that leaves the fewest words owed to it and the longer
    ones, among those with which the shorter ones can still make up the run's
    words. The run misses these by more than half its shortest document only if
    some document is longer than twice all shorter ones together.
    """
    left, most, owed, copies = float(sizes @ rates), MAX_COPIES * int(sizes.sum()), 0.0, []
    for size, rate in zip(sizes.tolist(), rates.tolist(), strict=True):
        most -= MAX_COPIES * size
        owed += size * rate
        best = min(
            (max(left - n * size - most, n * size - left, 0.0), abs(owed - n * size), abs(rate - n), n) for n in range(MAX_COPIES + 1)
        )[-1]
        left, owed = left - best * size, owed - best * size
        copies.append(best)
    return copies


def _round_run(run: pa.Table) -> pa.Table:
    run = run.sort_by([("size", "descending"), ("place", "ascending")])
    copies = _whole_copies(run["size"].to_numpy(), run["rate"].to_numpy())
    return run.drop_columns(["run", "place", "rate"]).append_column("copies", pa.array(copies, pa.int64()))


def round_to_copies(docs: DataFrame, tilts: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size) with the source's sizes and target, and ``copies``.

    A source's documents are rounded from the longest to the shortest, and the
    words that rounding adds or takes are carried to the next ones, so a
    source's words stay near its target even if one document is very long. Ties
    go by a hash of the id, so reruns agree. Sources of more than RUN_ROWS
    documents are rounded in several runs.
    """
    counts = docs.groupBy("source").agg(F.ceil(F.count("*") / RUN_ROWS).alias("runs")).withColumnRenamed("source", "_counted")
    known = stage(tilts.join(counts, F.expr("_counted <=> source")).withColumnRenamed("source", "_source"), "source_tilts")
    place = F.xxhash64("doc_id")
    rated = docs.join(known, F.expr("_source <=> source")).select(
        "doc_id", "source", "size", "source_size", "target", F.pmod(place, F.col("runs")).alias("run"), place.alias("place"),
        _rate(F.col("tilt"), F.col("size") / F.col("scale")).alias("rate"),
    )
    result = rated.drop("run", "place", "rate").withColumn("copies", F.lit(0).cast("bigint")).schema
    return rated.groupBy("source", "run").applyInArrow(_round_run, result)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, source, size, source_size, target and copies.

    Sizes are words. Null and empty texts have size zero and one copy. A null
    source is a source of its own, the last by name. An empty table gives an
    empty result.
    """
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    sizes = stage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size_histogram")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    return round_to_copies(sized, balance(sizes, source_targets(totals, weights, share)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mix(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    )
