"""Removal of long byte strings that occur earlier in the corpus.

A string of LENGTH bytes is judged by sampled positions that depend only on
its content (a synchronizing set, the content-defined form of a difference
cover): the position in the string whose GRAM bytes hash lowest. Neighbouring
strings mostly share it, so a text falls into segments of strings with one
sampled position, about forty to a segment. Equal strings always have equal
samples at equal distance, so only segments around equal grams are compared:
first whole, by one hash. Where whole segments differ, they are cut into bands of
neighbouring strings. Bands whose common bytes repeat are again compared whole, and
string by string only where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import drop_ids, read_documents, stage

LENGTH = 100
GRAM = 24
#: Neighbouring strings that are compared together by the bytes common to all of them.
BAND = 8
#: Texts are joined to pieces of about so many bytes, as array operations on single short texts are slow.
PIECE = 1 << 20


def _gram_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of the GRAM (three times eight) bytes from each position."""
    words = np.empty(len(raw) - 7, dtype=np.uint64)
    for r in range(8):
        words[r::8] = np.frombuffer(raw, dtype="<u8", offset=r, count=(len(raw) - r) // 8)
    h = words[:-16] * np.uint64(0x9E3779B97F4A7C15)
    for shift in (8, 16):
        h ^= h >> np.uint64(32)
        h += words[shift : len(words) - 16 + shift]
        h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def segments(raw: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each segment: hash of the sampled gram, its place, first string's start and number of strings.

    ``raw`` holds several texts and ``edges`` where each begins and the last ends; no segment crosses them.
    """
    if len(raw) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    grams = _gram_hashes(raw)
    # The place in the low half settles ties, alike in equal strings.
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: span - width], low[width - span :])
    crossing = np.iinfo(np.uint64).max
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        low[max(begin, end - LENGTH + 1) : end] = crossing
    starts = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    counts = np.diff(np.append(starts, len(low)))
    inside = low[starts] != crossing
    starts, counts = starts[inside], counts[inside]
    places = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return grams[places].view(np.int64), places, starts, counts


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bytes, np.ndarray]]:
    """Rows of about PIECE bytes of text, their texts joined, and the edges between these."""
    for frame in frames:
        texts = [text.encode("utf-8") for text in frame["text"]]
        edges = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        cuts = [0, *(np.flatnonzero(np.diff(edges[1:] // PIECE)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                yield frame.iloc[a:b], b"".join(texts[a:b]), edges[a : b + 1] - edges[a]


def _hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return np.array(found, dtype=np.uint64).view(np.int64)


def _anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, raw, edges in _pieces(frames):
        yield pd.DataFrame({"anchor": segments(raw, edges)[0]})


def _segment_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, raw, edges in _pieces(frames):
        anchors, places, starts, counts = segments(raw, edges)
        row = np.searchsorted(edges, starts, side="right") - 1
        yield pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[row], "anchor": anchors, "whole": _hashes(raw, starts, starts + counts + LENGTH - 1),
            "place": places - edges[row], "start": starts - edges[row], "n": counts,
        })


def _listed(rows: pd.DataFrame, edges: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
    """The rows' lists end to end, after each element's doc_id and the edge at which its text begins."""
    sizes = rows[names[0]].map(len).to_numpy()
    lists = (np.concatenate(rows[name].to_list()).astype(np.int64) for name in names)
    return np.repeat(rows["doc_id"].to_numpy(), sizes), np.repeat(edges[:-1], sizes), *lists


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``sizes`` items of each element: the element's index and the item's number."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]


def _band_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bands of up to BAND neighbouring strings, cut by distance to the sample, with hashes of their common and of all their bytes."""
    for rows, raw, edges in _pieces(frames):
        ids, edge, place, first, count = _listed(rows, edges, "place", "start", "n")
        last = first + count - 1
        nearest = (place - last) // BAND
        owner, number = _spread((place - first) // BAND - nearest + 1)
        band = nearest[owner] + number
        end = place[owner] - band * BAND
        start = np.maximum(first[owner], end - BAND + 1)
        common = _hashes(raw, edge[owner] + end, edge[owner] + end + LENGTH - BAND + 1)
        n = np.minimum(last[owner], end) - start + 1
        whole = _hashes(raw, edge[owner] + start, edge[owner] + start + n + LENGTH - 1)
        yield pd.DataFrame({"doc_id": ids[owner], "band": common ^ band, "whole": whole, "start": start, "n": n})


def _string_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, raw, edges in _pieces(frames):
        ids, edge, band, first, count = _listed(rows, edges, "band", "start", "n")
        owner, number = _spread(count)
        start = first[owner] + number
        strings = _hashes(raw, edge[owner] + start, edge[owner] + start + LENGTH)
        yield pd.DataFrame({"doc_id": ids[owner], "band": band[owner], "string": strings, "start": start})


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a staged table, with the shuffle files that made it given up.

    Spark deletes a shuffle's files once the driver's garbage collector finds its
    plan unused, which may take until the job ends. Asking for a collection after
    each table keeps one table's shuffles on disk at a time instead of all.
    """
    table = stage(df, name, "zstd")
    df.sparkSession._jvm.System.gc()
    return table


def _later_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text is that of a document of smaller id: doc_id and bytes."""
    texts = _written(docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("bytes")), "text_digests")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return _written(texts.join(first, "digest").where("doc_id != first_id").select("doc_id", "bytes"), "whole_copies")


def _with_texts(docs: DataFrame, parts: DataFrame, name: str) -> DataFrame:
    """Texts with a list for each column of their ``parts`` (doc_id and further columns)."""
    fields = [c for c in parts.columns if c != "doc_id"]
    by_doc = _written(parts.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("part")), name)
    return docs.join(by_doc, "doc_id").select("doc_id", "text", *(F.col("part")[c].alias(c) for c in fields))


def _compare_whole(units: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs of all ``units`` (doc_id, start, n, whole and the key) that are whole copies of an earlier one,
    and the first unit of each kind whose key has several kinds: these may still share single strings.
    """
    others = [c for c in units.columns if c not in (key, "whole", "doc_id", "start")]
    kinds = _written(
        units.groupBy(key, "whole").agg(F.min(F.struct("doc_id", "start", *others)).alias("first"), F.count("*").alias("c")), name
    )
    later = units.join(kinds.where("c > 1"), [key, "whole"]).where("doc_id != first.doc_id or start != first.start")
    mixed = kinds.groupBy(key).count().where("count > 1").select(key)
    return later.select("doc_id", "start", "n"), kinds.join(mixed, key, "left_semi").select(key, "first.*")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs (doc_id, start, n) of strings that also start earlier, from ``docs`` (doc_id, text) without nulls.

    Earlier means in a document of smaller id or before in the same document.
    Copies of whole documents repeat in every string, so one of each text is
    searched. Segments whose gram occurs once in the corpus are done after one count.
    """
    copies = _later_copies(docs)
    entire = copies.where(F.col("bytes") >= LENGTH).select(
        "doc_id", F.lit(0).cast("bigint").alias("start"), (F.col("bytes") - LENGTH + 1).cast("bigint").alias("n")
    )
    docs = drop_ids(docs, copies.select("doc_id"))

    rows = docs.mapInPandas(_segment_rows, "doc_id bigint, anchor bigint, whole bigint, place int, start int, n int")
    anchors = docs.mapInPandas(_anchor_rows, "anchor bigint")
    again = _written(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_grams")
    seen = _written(rows.join(again, "anchor", "left_semi"), "repeated_segments")
    in_segments, segments_left = _compare_whole(seen, "anchor", "segment_kinds")

    bands = _written(
        _with_texts(docs, segments_left.drop("anchor"), "segments_to_compare")
        .mapInPandas(_band_rows, "doc_id bigint, band bigint, whole bigint, start int, n int"),
        "bands",
    )
    shared = _written(bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band", "left_semi"), "shared_bands")
    in_bands, bands_left = _compare_whole(shared, "band", "band_kinds")

    strings = _written(
        _with_texts(docs, bands_left, "bands_to_compare").mapInPandas(_string_rows, "doc_id bigint, band bigint, string bigint, start int"),
        "strings_to_compare",
    )
    earliest = strings.groupBy("band", "string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("c")).where("c > 1")
    single = strings.join(earliest, ["band", "string"]).where("doc_id != first.doc_id or start != first.start")
    return in_segments.unionByName(in_bands).unionByName(single.select("doc_id", "start", F.lit(1).alias("n"))).unionByName(entire)


def _without(text: str | None, runs: list | None) -> dict:
    """The text's bytes without those that the runs' strings cover."""
    raw = (text or "").encode("utf-8")
    edges = np.zeros(len(raw) + 1, dtype=np.int64)
    for run in runs if runs is not None else ():
        edges[run["start"]] += 1
        edges[run["start"] + run["n"] + LENGTH - 1] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    kept = np.frombuffer(raw, dtype=np.uint8)[~covered].tobytes()
    spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return {"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": spans, "kept": kept}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept (the remaining UTF-8 bytes).

    Every byte covered by a string of LENGTH bytes that also starts earlier is
    removed; strings overlap, and all are judged on the input. Matches never
    cross documents. Null and empty texts have nothing to remove. Ids are
    unique; rows without an id are never earlier than others and stay whole.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    runs = repeated_strings(own.where("doc_id is not null and text is not null"))
    by_doc = _written(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeats")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r) for t, r in zip(texts, runs, strict=True)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = own.join(by_doc, "doc_id", "left")
    return found.select("doc_id", without("text", "runs").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document, with a digest of what is left."""
    found = remove_repeats(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
