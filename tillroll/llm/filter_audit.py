"""How text filters interact: what each one removes in every order, from contractions of one contingency tensor."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stage

SPACES = r"[\x20\x09-\x0D]+"
#: Selections along an axis that holds the documents that pass a filter, then those that fail it.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
#: Parts whose tensors are contracted at once.
PARTS_AT_ONCE = 100


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions on which a text fails the filters that look at it alone.

    A: fewer than 100 words. B: fewer than 80% distinct words. C: more than 10%
    capitals A-Z. D: one of ``#$%&*|``, as in code and tables.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filtered_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, fails (the letters of all filters that a document fails, in order), good and toxic, one row per row of ``docs``.

    Filter E fails every document whose text a smaller id has too. A null text
    is empty, a null ``lang`` the part "". Rows without an id never fail E and
    have no labels; of several labels of one document the highest count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in text_filters(text).items()))
    rows = stage(
        docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), letters.alias("fails"), F.sha2(text, 256).alias("sha256")),
        "filtered_documents",
    )
    # The first id of each text is looked up by id, so a text with many copies is no hot key.
    first = rows.groupBy("sha256").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").select("doc_id", "sha256", F.lit(True).alias("first"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        rows.join(first, ["doc_id", "sha256"], "left").join(known, "doc_id", "left")
        .select("part", F.concat("fails", F.when(copy, "E").otherwise("")).alias("fails"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    )


def _contract(counts: np.ndarray, filters: str) -> np.ndarray:
    """Measures by part, order and step from counts (part, of what, one axis of length two per filter)."""
    orders = ["".join(p) for p in permutations(filters)]
    axes = "abcdefghijkl"[: len(filters)]
    steps = ",".join(f"z{axis}" for axis in axes)

    def select(now: tuple, earlier: tuple, later: tuple) -> np.ndarray:
        """Documents chosen at every step by what the current, earlier and later filters say of them."""
        chosen = np.array([
            [now if f == order[at] else earlier if order.index(f) < at else later for f in filters]
            for order in orders for at in range(len(filters))
        ])
        found = np.einsum(f"pm{axes},{steps}->pmz", counts, *(chosen[:, i] for i in range(len(filters))), optimize=True)
        return found.reshape(*counts.shape[:2], len(orders), len(filters))

    kept, removed = select(PASS, PASS, ALL)[:, 0], select(FAIL, PASS, ALL)
    place = np.array([[filters.index(f) for f in order] for order in orders])
    by_filter = np.stack([(removed[:, 0] * (place == i)).sum(axis=(1, 2)) for i in range(len(filters))], axis=1)
    return np.stack([
        kept, removed[:, 0], select(FAIL, ALL, ALL)[:, 0] - removed[:, 0], select(FAIL, PASS, PASS)[:, 0],
        removed[:, 1], removed[:, 2], by_filter[:, place],
    ])


def interactions(rows: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with long counts; see MEASURES.

    ``rows`` has part, fails, good and toxic. ``kept`` pass this and all earlier
    steps; ``removed`` fail here first; ``redundant`` fail here but were removed
    before; ``unique_fails`` fail this filter only. ``good_lost`` and
    ``toxic_lost`` are the labelled ones among the removed. ``shapley`` is what
    the step's filter removes, summed over all orders. An empty table gives an
    empty result. Spark counts documents by part and set of failed filters; all
    orders are then read off each part's tensor, which has two cells per filter.
    """
    cells = rows.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "n_good", "n_toxic")).alias("cells"))
    orders = ["".join(p) for p in permutations(filters)]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.iloc[at : at + PARTS_AT_ONCE]
                counts = np.zeros((len(some), 3, *[2] * len(filters)), dtype=np.int64)
                for i, found in enumerate(some["cells"]):
                    for cell in found:
                        counts[(i, slice(None), *(int(f in cell["fails"]) for f in filters))] = cell["n"], cell["n_good"], cell["n_toxic"]
                steps = len(orders) * len(filters)
                yield pd.DataFrame({
                    "part": np.repeat(some["part"].to_numpy(), steps),
                    "filter_order": np.tile(np.repeat(orders, len(filters)), len(some)),
                    "step": np.tile(np.arange(1, len(filters) + 1), len(some) * len(orders)),
                    **dict(zip(MEASURES, _contract(counts, filters).reshape(len(MEASURES), -1), strict=True)),
                })

    return parts.mapInPandas(report, REPORT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes per language in every order of the five filters."""
    return interactions(filtered_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")))
