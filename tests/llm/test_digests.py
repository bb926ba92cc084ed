"""Similarity digests: entropy ranks are exact, edits keep texts alike, every document meets the next."""

import hashlib
import random
from collections import Counter
from math import log2

import numpy as np

from tarmac.llm.digests import RESULT, WINDOW, compare_with_next, digest, edited_likeness, likeness, repetition, with_next


def words(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_repetition_ranks_by_entropy():
    data = words(random.Random(1), 60).encode()
    exact = [sum(c * log2(c) for c in Counter(data[i : i + WINDOW]).values()) for i in range(len(data) - WINDOW + 1)]
    assert np.allclose(repetition(np.frombuffer(data, np.uint8)) / 1000, exact, atol=0.05)


def test_likeness():
    rng = random.Random(2)
    for n in (40, 400, 4000):
        a, b = words(rng, n), words(rng, n)
        cut = len(a) * 3 // 4
        assert likeness(digest(a.encode()), digest((a[:cut] + b[: len(a) - cut]).encode())) > 0.5
        assert likeness(digest(a.encode()), digest(b.encode())) < 0.2
    assert likeness(b"", b"") == 1 and likeness(b"", digest(b"x")) == 0 and digest(b"x" * 99) == digest(b"x" * 99)


def test_each_document_meets_the_next(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i * 3, words(rng, rng.randint(0, 60))) for i in range(300)] + [(9, "again"), (None, "no id"), (12, None)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = edited_likeness(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id is not None, r.doc_id) for r in got if r.doc_id) == sorted((True, i) for i, _ in rows if i)
    ordered = dict(r for r in rows if r[0] is not None and r[0] > 12)
    ids = sorted(ordered)
    for a, b in zip(ids, [*ids[1:], None]):
        k = len(ordered[a]) // 4
        edited = ordered[a][: len(ordered[a]) - k] + ("no id" if b is None else ordered[b])[:k]
        row = next(r for r in got if r.doc_id == a)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.fingerprint == digest(ordered[a].encode()).hex()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_next(empty).mapInArrow(compare_with_next, RESULT).count() == 0
    one = with_next(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")).mapInArrow(compare_with_next, RESULT).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and one.near_next == 1
