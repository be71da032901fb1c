"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's training text was cut into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern's look-ahead, which fails on about a million characters.
LONG_SPACE_CHARS = 100_000
LONG_SPACE = regex.compile(rf"(?<!\s)\s{{{LONG_SPACE_CHARS},}}")
RULES = ("middle", "start")
SECTION_TYPE = "array<struct<section:int,start:bigint,end:bigint,tokens:bigint,shared:bigint>>"


class Encoder:
    """The tokenizer of a rank file, for texts of any length and content."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.size = max(table.values()) + 1
        #: Bytes of each token.
        self.lengths = np.zeros(self.size, dtype=np.int64)
        self.lengths[list(table.values())] = [len(token) for token in table]
        self._text = tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``.

        Very long white space is encoded apart, as the one piece that the
        pattern makes of it: all of it, but for the last character before a word.
        """
        if len(text) < LONG_SPACE_CHARS:
            return self._text.encode_ordinary(text)
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            start, end = space.start(), space.end() - (space.end() < len(text))
            ids += self._text.encode_ordinary(text[at:start]) + self._piece.encode_ordinary(text[start:end])
            at = end
        return ids + self._text.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def section_tokens(text: str | None, ranks: bytes, rule: str = "middle") -> list[dict]:
    """Tokens of each line of ``text``; a line break ends the line before it.

    A token's bytes follow those of the token before, so running sums of token
    lengths are the offsets. A token that crosses a boundary counts once: for
    the line that holds its middle byte (the earlier of two), or its first
    byte if ``rule`` is "start". ``shared`` is the number of a line's tokens
    that reach into another line. Offsets are code points, ends exclusive.
    """
    if not text:
        return []
    known = encoder(ranks)
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    ends = np.cumsum(known.lengths[np.asarray(known.encode(text))])
    starts = np.concatenate(([0], ends[:-1]))
    breaks = np.flatnonzero(raw == 10) + 1
    lines = np.concatenate(([0], breaks[breaks < len(raw)]))
    place = (starts + ends - 1) // 2 if rule == "middle" else starts
    owner = np.searchsorted(lines, place, side="right") - 1
    crosses = np.searchsorted(lines, starts, side="right") != np.searchsorted(lines, ends - 1, side="right")
    tokens = np.bincount(owner, minlength=len(lines))
    shared = np.bincount(owner[crosses], minlength=len(lines))
    points = np.concatenate(([0], np.cumsum(raw & 0xC0 != 0x80)))
    edges = points[np.append(lines, len(raw))]
    return [
        {"section": i, "start": a, "end": b, "tokens": t, "shared": s}
        for i, (a, b, t, s) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), tokens.tolist(), shared.tolist(), strict=True))
    ]


def count_tokens(
    docs: DataFrame, vocabulary: str, rule: str = "middle", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per line of every document: doc_id, section, start, end, tokens, shared.

    ``vocabulary`` is a rank file that the driver reads and sends to the
    executors; such files have a few megabytes. A null or empty text gives one
    row without section and with zero tokens. Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(SECTION_TYPE)
    def sections(texts: pd.Series) -> pd.Series:
        return pd.Series([section_tokens(t, ranks.value, rule) for t in texts], dtype=object)

    rows = docs.select(F.col(id_col).alias("doc_id"), sections(F.col(text_col)).alias("sections"))
    return rows.select("doc_id", F.inline_outer("sections")).fillna(0, ["tokens", "shared"])


def token_counts_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
