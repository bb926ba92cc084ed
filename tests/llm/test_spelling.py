"""Spelling variants: near words, forms and roots equal those found by comparing all words."""

import os
import random
import re
import zlib
from collections import Counter

import pytest

from tarmac.llm.spelling import corpus_words, near_words, spelling_variants, variant_groups


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return out


def plain_words(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzÀÿ"])
def test_equals_comparing_all_words(spark, letters):
    rng = random.Random(len(letters))
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 12)))
        for n in (30_000, 2_000, 150, 9, 2):
            counts[word] = n
            i, letter = rng.randrange(len(word)), rng.choice(letters)
            word = rng.choice([word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :], word[:i] + word[i + 1 :]])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in variant_groups(words).collect()} == plain_groups(counts)


def test_very_long_and_odd_words(spark):
    long = "ab" * 20_000
    rows = [(long, 100), (long[:-1], 2), (long + "c", 3), ("🙂aaaaaaa", 5), ("aaaaaaa", 50)]
    words = spark.createDataFrame(rows, "word string, n long")
    pairs = {(r.word, r.other) for r in near_words(words).collect()}
    assert pairs == {p for a, b in [(long, long[:-1]), (long, long + "c"), rows_pair(rows)] for p in [(a, b), (b, a)]}
    assert variant_groups(words.limit(0)).count() == 0


def rows_pair(rows):
    return rows[3][0], rows[4][0]


def test_words_of_odd_documents(spark):
    docs = [(i, f"Spelling spelling, SPELLINGS variants{'x' * (i % 3)} ÉCOLES÷écoles") for i in range(200)]
    docs += [(1, "repeated repeated"), (1, "repeated repeated"), (None, "unnamed unnamed"), (0, "zeroes-zeroess zeroess"), (7, None), (8, "")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int")
    assert {r.word: r.n for r in corpus_words(df).collect()} == plain_words(docs)


def test_delivered_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()]
    assert {tuple(r) for r in spelling_variants(spark, sf0001).collect()} == plain_groups(plain_words(docs))
