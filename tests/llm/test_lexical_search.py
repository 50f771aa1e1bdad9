"""Ranked search against a score of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from quarry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def by_scoring_all(docs, items, k):
    """Every score from the definition, highest first."""
    words = [(i, terms(t)) for i, t in docs if terms(t)]
    total = sum(len(w) for _, w in words)
    out = {}
    for item, text in items:
        scores = []
        for i, w in words:
            m, score = 50 + 50 * len(w) * len(words) // total, 0
            for term in set(terms(text)):
                df, tf = sum(term in other for _, other in words), w.count(term)
                weight = math.floor(1000 * math.log((2 * len(words) + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        out[item] = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return {i: found for i, found in out.items() if found}


@pytest.mark.parametrize("part, depth", [(1 << 16, 64), (16, 1)])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, part, depth):
    monkeypatch.setattr(lexical_search, "PART", part)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", depth)
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "né", "Ab9"]
    docs = [(i, " ".join(rng.choices(vocabulary, range(43, 0, -1), k=rng.randint(1, 60)))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "--- !"), (153, docs[3][1]), (154, docs[3][1]), (155, "AB9,ab9;w1" * 2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(8)] + [(8, None), (9, "unknown"), (10, "w1 W1 é")]
    table = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(6)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    found = {}
    for r in lexical_search.rank_documents(table, queries, k=10).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert found == by_scoring_all(docs, items, 10)
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0


def test_many_items_are_answered_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (None, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (2, "b"), (None, "c")], "item_id long, text string")
    whole = sorted(map(str, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2)
    assert sorted(map(str, lexical_search.rank_documents(docs, items).collect())) == whole
    assert len(whole) == 7
