"""Ranked search: the lists equal a plain scoring of every document for every item."""

import math
import os
import random
import re
from collections import Counter

import pytest

from tarmac.llm import ranking
from tarmac.llm.ranking import best_documents, ranked_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, listed):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in asked.items():
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in words if c[t]
            )
            if score:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:listed], 1)}
    return out


def results(df):
    return {tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()}


@pytest.mark.parametrize("seed, small", [(0, True), (1, False), (2, True)])
def test_equals_plain_scoring(spark, monkeypatch, seed, small):
    monkeypatch.setattr(ranking, "SHARD_DOCS", 40)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", 5)
    monkeypatch.setattr(ranking, "OWNERS", (0.02, 0.1, 1.0))
    if not small:
        monkeypatch.setattr(ranking, "BROADCAST_PAIRS", 0)
    rng = random.Random(seed)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(300)]
    some = lambda n: " ".join(rng.choice(words[: rng.choice([5, 40, 300])]) for _ in range(rng.randint(0, n)))
    docs = [(i, some(60)) for i in range(400)] + [(400 + i, docs_text) for i, docs_text in enumerate(["w1 w2 W299 é3"] * 60)]
    items = [(i, some(12)) for i in range(20)] + [(20, "w299, é3"), (3, "w7 w8")]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert results(best_documents(df, asked)) == plain_ranking(docs, items, 10)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (None, "rare words"), (4, "rare words"), (4, "rare words"), (5, "words " * 5000)]
    items = [(1, "rare"), (2, "Words, rare; unknown"), (None, "words"), (3, None), (4, ""), (5, "unknown")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert results(best_documents(df, asked)) == plain_ranking(docs, items, 10)
    assert best_documents(df.limit(0), asked).count() == 0
    assert best_documents(df, asked.limit(0)).count() == 0


def test_delivered_documents(spark, sf0001):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert results(ranked_documents(spark, sf0001)) == plain_ranking(docs, items, 10)
