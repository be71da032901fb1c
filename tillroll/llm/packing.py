"""Packing of tokenized documents into training sequences: shortest pack first, over the histogram of lengths."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stage
from tillroll.llm.tokens import VOCABULARY, encoder

#: Tokens of a full sequence, and the id that ends every document.
CAPACITY = 1024
SEPARATOR = 0
#: The text that stands for one token of its own, the first id after the ranks.
END_OF_TEXT = "<|endoftext|>"
#: Documents of one length that are ranked together; longer lists are cut into several.
RANKED_ROWS = 5_000
PLACEMENT = "rest int, first_rank long, end_rank long, start int, length int, sequence long, offset int"


def document_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids of every document: its token ids and the separator, four bytes each, low byte first.

    ``vocabulary`` is a rank file of a few megabytes that the driver reads.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def ids(text: str | None) -> bytes:
        known = encoder(ranks.value)
        out: list[int] = []
        for part in (text or "").split(END_OF_TEXT):
            out += known.encode(part)
            out.append(known.size)
        out[-1] = SEPARATOR
        return np.array(out, "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(ids)

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("ids"))


def place_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple], int]:
    """Where the documents of each length go: rows of PLACEMENT, and the number of sequences.

    Lengths are placed longest first, each into the sequences that are emptiest
    so far. Sequences filled alike are one pattern with a count, so the work
    depends on the number of lengths, not of documents. New sequences are opened
    only while the open ones can't hold all that is left; from then on a piece
    longer than any gap is cut to fill it, and what is cut off waits for its
    turn among the shorter lengths. The last sequences have the sizes of a power
    of two that make up the rest. So every sequence is full.

    ``first_rank`` to ``end_rank`` (exclusive) are documents of one length, by
    rank; they go to as many sequences from ``sequence`` on.
    """
    left, room, opened = sum(length * n for length, n in histogram.items()), 0, 0
    pieces = [(-length, length, 0, 0, n) for length, n in histogram.items()]
    heapq.heapify(pieces)
    patterns: list[tuple[int, int, int, int]] = []  # -gap, first sequence, sequences, tokens in each
    placed = []
    while pieces:
        length, rest, start, rank, n = heapq.heappop(pieces)
        length = -length
        while n:
            if left > room and (not patterns or -patterns[0][0] < length):
                size = min(capacity, 1 << (left - room).bit_length() - 1)
                count = min(n, (left - room) // size)
                heapq.heappush(patterns, (-size, opened, count, 0))
                opened, room = opened + count, room + size * count
                continue
            gap, sequence, count, used = heapq.heappop(patterns)
            many, part = min(n, count), min(length, -gap)
            placed.append((rest, rank, rank + many, start, part, sequence, used))
            if count > many:
                heapq.heappush(patterns, (gap, sequence + many, count - many, used))
            if part < -gap:
                heapq.heappush(patterns, (gap + part, sequence, many, used + part))
            if part < length:
                heapq.heappush(pieces, (part - length, rest, start + part, rank, many))
            left, room, rank, n = left - part * many, room - part * many, rank + many, n - many
    return placed, opened


def _ranked(tokens: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """``tokens`` with ``rank`` among the documents of the same ``rest`` and ``full_before``, the full pieces of documents before.

    Documents of one length are dealt into lists of about RANKED_ROWS, each
    ranked by itself and then moved up by the sizes of the lists before it.
    """
    spark = tokens.sparkSession
    lists = spark.createDataFrame([(r, 1 + n // RANKED_ROWS) for r, n in histogram.items()], "rest int, lists long")
    dealt = tokens.join(F.broadcast(lists), "rest").withColumn("list", F.pmod(F.xxhash64("row"), F.col("lists")))
    sizes = dealt.groupBy("rest", "list").agg(F.count("*").alias("n"), F.sum("full").alias("n_full"))
    before = Window.orderBy("rest", "list").rowsBetween(Window.unboundedPreceding, -1)
    of_length = Window.partitionBy("rest").orderBy("list").rowsBetween(Window.unboundedPreceding, -1)
    moved = stage(
        sizes.select(
            "rest", "list",
            F.coalesce(F.sum("n").over(of_length), F.lit(0)).alias("rank_from"),
            F.coalesce(F.sum("n_full").over(before), F.lit(0)).alias("full_from"),
        ),
        "list_offsets",
    )
    within = Window.partitionBy("rest", "list").orderBy("row")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).withColumn("full_before", F.coalesce(F.sum("full").over(earlier), F.lit(0)))
    return ranked.join(moved, ["rest", "list"]).select(
        "doc_id", "ids", "rest", "full",
        (F.col("rank") + F.col("rank_from")).alias("rank"), (F.col("full_before") + F.col("full_from")).alias("full_before"),
    )


def pack(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokens`` has doc_id and ids (four bytes a token). A document is cut into
    full sequences and a rest; only rests share sequences, and few are cut
    again. All pieces of a sequence fill it without a gap or padding: it has
    ``capacity`` tokens, or a smaller power of two in the case of the last ones.
    Repeated rows are packed each; a document without ids has no piece; an empty
    table gives an empty result. Only the histogram, at most one row per length
    below ``capacity``, comes to the driver.
    """
    size = (F.octet_length("ids") / 4).cast("long")
    staged = stage(
        tokens.select(
            "doc_id", "ids", F.monotonically_increasing_id().alias("row"),
            F.floor(size / capacity).alias("full"), F.pmod(size, F.lit(capacity)).cast("int").alias("rest"),
        ),
        "document_tokens", compression="zstd",
    )
    histogram = {r["rest"]: r["count"] for r in staged.groupBy("rest").count().collect()}
    placed, shared = place_lengths({length: n for length, n in histogram.items() if length}, capacity)
    places = tokens.sparkSession.createDataFrame(placed, PLACEMENT)
    by_rest = places.groupBy("rest").agg(F.collect_list(F.struct(*places.columns[1:])).alias("places"))
    rows = _ranked(staged, histogram).join(F.broadcast(by_rest), "rest", "left")

    def piece(start, length, sequence, offset):
        return F.struct(
            start.cast("long").alias("start"), length.cast("long").alias("length"),
            F.substr("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"),
        )

    numbers = F.when(F.col("full") > 0, F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).otherwise(F.array().cast("array<long>"))
    full = F.transform(numbers, lambda i: piece(i * capacity, F.lit(capacity), F.lit(shared) + F.col("full_before") + i, F.lit(0)))
    own = F.filter(F.coalesce("places", F.array()), lambda p: (p["first_rank"] <= F.col("rank")) & (F.col("rank") < p["end_rank"]))
    rest = F.transform(
        own, lambda p: piece(F.col("full") * capacity + p["start"], p["length"], p["sequence"] + F.col("rank") - p["first_rank"], p["offset"])
    )
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("doc_tokens"), F.inline(F.concat(full, rest)))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id and ids, the pieces put together by offset."""
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
    return parts.select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, with a checksum of their ids and their place in the sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(document_tokens(read_documents(spark, folder), vocabulary)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
