"""Importance resampling against the definition on single texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from quarry.llm import digests, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_definition(docs, target, percent=5):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d for _, d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    rows, able = {}, []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        able += [(-score, i)] * (n >= 20)
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("batch", [1 << 15, 7])
def test_draw_equals_the_definition(spark, monkeypatch, batch):
    monkeypatch.setattr(resampling, "BATCH", batch)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "CAPS", "a1", "x" * 70]
    docs = [(i, rng.choice([" ", "\n", ", -- "]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(120)]
    docs += [(120, None), (121, ""), (122, "..."), (123, docs[5][1]), (124, "one"), (125, "long word " * 3000)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(10)] + [None, ""]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted, percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == by_definition(docs, target, 30)


def test_empty_tables_and_missing_ids(spark):
    table = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(table.limit(0), table).count() == 0
    found = resampling.resample(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]


def test_digests_of_many_strings_equal_single_ones():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 9000).astype(np.uint8)
    starts, lengths = rng.integers(0, 5000, 500), np.append(rng.integers(0, 90, 499), 3000)
    strings = [data[a: a + n].tobytes() for a, n in zip(starts, lengths, strict=True)]
    assert digests.xxhash64(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    assert digests.crc32(data, starts, lengths).tolist() == [zlib.crc32(s) for s in strings]


def test_strings_of_equal_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxhash64", lambda data, starts, lengths: np.zeros(len(starts), np.uint64))
    text = b"aa ab aa abcdefghi abcdefghj ab" + b" " * 8
    data = np.frombuffer(text, np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 19, 29]), np.array([2, 5, 8, 18, 28, 31])
    table = resampling.NgramTable(data, starts, ends)
    groups = [[i for i in range(6) if table.slots[i] == s] for s in range(4)]
    assert sorted(groups) == [[0, 2], [1, 5], [3], [4]]
