"""Packing, the filter audit and the prefix trie against brute force. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import tokenizers

from tillroll.llm.filter_audit import MEASURES, filter_interactions, filtered_documents, interactions
from tillroll.llm.packing import CAPACITY, document_tokens, pack, packed_documents, place_lengths, sequences
from tillroll.llm.prefix_trie import conversation_paths, prefix_trie

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: ``start`` and ``part`` clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, start string, part string"


def written(spark, folder, rows, labels=()):
    """A folder with a table of documents and one of labels."""
    spark.createDataFrame([(i, t, lang, "s", "x", "y") for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    words = [a + b for a in ("ka", "Lo", "MI", "nu", "$p") for b in ("tan", "ver", "sol", "dim")]
    pick = random.Random(5)
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 50, 120, 900]))) for _ in range(40)]
    texts += texts[:9] + texts[:4] + [None, "", " \n\t ", "one", "UP", "a<|endoftext|>b", " " * 1_200_000 + "x", "naïve café 漢字 " * 700]
    return [(i, t, pick.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]


def test_packed_documents_hold_every_token_once_without_padding(spark, rows, tmp_path):
    found = packed_documents(spark, written(spark, tmp_path, rows)).collect()
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, _ in rows:
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(by_doc.pop(i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    assert not by_doc
    sizes = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert all(size & (size - 1) == 0 and size <= CAPACITY for size in sizes)
    assert sum(size < CAPACITY for size in sizes) <= 10


def test_sequences_put_the_pieces_together(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (None, "x" * 50)], "doc_id long, text string")
    tokens = document_tokens(docs, VOCABULARY)
    whole = sequences(pack(tokens, capacity=8)).collect()
    assert Counter(len(r["ids"]) // 4 for r in whole).keys() <= {1, 2, 4, 8}
    assert sum(len(r["ids"]) for r in whole) == sum(len(r["ids"]) for r in tokens.collect())
    assert pack(tokens.limit(0)).count() == 0


@pytest.mark.parametrize("histogram", [{600: 10_001}, {5: 3, 700: 2, 1: 1}, {n: 10**6 // n for n in range(1, 1024)}, {1023: 5, 2: 1}])
def test_places_cover_every_document_and_fill_every_sequence(histogram):
    placed, opened = place_lengths(histogram)
    total = sum(length * n for length, n in histogram.items())
    assert opened == total // CAPACITY + (total % CAPACITY).bit_count()
    by_rest = defaultdict(list)
    for rest, first, end, start, length, *_ in placed:
        by_rest[rest].append((first, end, start, length))
    for rest, n in histogram.items():
        assert sum((end - first) * length for first, end, _, length in by_rest[rest]) == rest * n
        assert sum(end - first for first, end, start, _ in by_rest[rest] if start == 0) == n
    assert len(placed) < 20 * CAPACITY


def test_filter_audit_matches_filtering_in_every_order(spark, rows, tmp_path):
    labels = [(i, i % 2, i % 3 % 2) for i, _, _ in rows if i % 5] + [(5, None, 1), (10_000, 1, 1)]
    found = filter_interactions(spark, written(spark, tmp_path, rows, labels)).collect()
    known, seen, parts = {i: (q == 1, t == 1) for i, q, t in labels}, set(), defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        parts[lang or ""].append(({f for f, yes in fails.items() if yes}, *known.get(i, (False, False))))
    want = {}
    for part, docs in parts.items():
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            kept, gone = docs, []
            for step, letter in enumerate(order, 1):
                removed = [d for d in kept if letter in d[0]]
                kept = [d for d in kept if letter not in d[0]]
                redundant = sum(letter in d[0] for d in gone)
                gone += removed
                removed_by[letter] += len(removed)
                want[part, order, step] = [
                    len(kept), len(removed), redundant, sum(d[0] == {letter} for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed),
                ]
        for (own, order, step), row in want.items():
            if own == part:
                row.append(removed_by[order[step - 1]])
    assert {(r["part"], r["filter_order"], r["step"]): [r[m] for m in MEASURES] for r in found} == want


def test_filter_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en"), (1, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, None), (None, 1, 1)], "doc_id long, quality long, toxic long")
    found = sorted((r["fails"], r["good"], r["toxic"]) for r in filtered_documents(docs, labels).collect())
    assert found == [("A", False, False)] * 2 + [("A", True, False)] * 2 + [("AE", False, False)]
    assert interactions(filtered_documents(docs.limit(0), labels)).count() == 0


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
        ends[tuple(turns)].append(i)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_trie_matches_brute_force(spark, limit):
    pick = random.Random(limit)
    talk = {i: [(pick.choice(["user", "bot", ""]), pick.choice(["hi", "né", ""])) for _ in range(pick.choice([1, 2, 3, 6]))] for i in range(60)}
    talk |= {i: [("user", "same")] * 9 for i in range(60, 200)} | {70_000 * i: [("user", "same")] * 9 for i in range(1, 4)} | {-5: [("user", "same")] * 4, 999: []}
    turns = [(i, at or None, role or None, text or None, "x", 1) for i, said in talk.items() for at, (role, text) in enumerate(said)]
    pick.shuffle(turns)
    turns = spark.createDataFrame([*turns, (None, 1, "user", "lost", "x", 1)], "conv_id long, turn long, role string, text string, path string, depth int")
    found = prefix_trie(conversation_paths(turns, spark.createDataFrame([(999,), (1,)], "conv_id long")), limit).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == brute_force_trie(talk)
    assert prefix_trie(conversation_paths(turns.limit(0))).count() == 0
