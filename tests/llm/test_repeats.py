"""Repeated passages: the ranges found equal those of a brute-force search over all windows."""

import random
from collections import Counter

import pytest

from corpus_pipeline import repeated_text
from tarmac.llm.repeats import WORD, cut_repeated, passages_removed, repeated_passages, without


def plain(texts, passage):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + passage] for d in data for i in range(len(d) - passage + 1))
    for d in data:
        covered = {i + k for i in range(len(d) - passage + 1) if often[d[i : i + passage]] > 1 for k in range(passage)}
        starts = sorted(i for i in covered if i - 1 not in covered)
        yield [(s, next(e for e in range(s, len(d) + 1) if e not in covered)) for s in starts]


def made_up(seed):
    """Texts that share and repeat passages, cut at any place."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [letters(rng.randint(20, 150)) for _ in range(6)] + ["ab" * 60, "x" * 90]
    texts = [None, "", "short", shared[0], shared[0]]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            s = rng.choice(shared)
            parts.append(rng.choice([letters(rng.randint(0, 60)), s, s[rng.randint(0, 30) :], s[: rng.randint(20, 90)]]))
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("seed, in_memory", [(1, 1000), (2, 1), (3, 1000)])
def test_ranges_equal_brute_force(spark, seed, in_memory):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i // 2 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, data int")
    found = repeated_passages(docs, passage=40, gram=12, in_memory=in_memory)
    rows = {r.row["data"]: r for r in found.collect()}
    for i, (text, expected) in enumerate(zip(texts, plain(texts, 40), strict=True)):
        assert [tuple(x) for x in rows[i].repeated] == expected
        data = (text or "").encode()
        rest = bytes(b for at, b in enumerate(data) if not any(s <= at < e for s, e in expected))
        assert rows[i].rest == (rest if expected else None)


@pytest.mark.parametrize("seed", [1, 2])
def test_ranges_of_words_equal_brute_force(spark, seed):
    texts = [t and t.replace("a", " ").replace("e", ", ") for t in made_up(seed)]
    words = [list(WORD.finditer(t or "")) for t in texts]
    runs = lambda w: [tuple(m[0] for m in w[i : i + 12]) for i in range(len(w) - 11)]
    often = Counter(run for w in words for run in runs(w))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.row["doc_id"]: r for r in repeated_passages(docs, passage=12, gram=4, words=True).collect()}
    for i, (text, w) in enumerate(zip(texts, words)):
        covered = {k for at, run in enumerate(runs(w)) if often[run] > 1 for k in range(at, at + 12)}
        first = [k for k in sorted(covered) if k - 1 not in covered]
        last = [k for k in sorted(covered) if k + 1 not in covered]
        size = lambda end: len(text[:end].encode())
        assert [tuple(x) for x in rows[i].repeated] == [(size(w[a].start()), size(w[b].end())) for a, b in zip(first, last)]


def test_short_words_make_a_passage(spark):
    passage = lambda n: " ".join(f"{chr(97 + n % 7)}{i}" for i in range(n))
    texts = [f"one {passage(51)}. two", f"three, {passage(51)}; four", f"five {passage(50)} six", f"seven {passage(50)} eight"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = [r.text for r in repeated_text(spark, docs, "").orderBy("doc_id").collect()]
    assert cut == ["one . two", "three, ; four", *texts[2:]]


def test_cut_text(spark):
    passage = "".join(random.Random(5).choice("abcdefgh ") for _ in range(60))
    rows = [(1, f"né {passage} ßend", "a"), (2, f"{passage}", "b"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, repeated string")
    cut = cut_repeated(docs, passage=40, gram=12)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "né  ßend", "a"), (2, "", "b"), (3, None, None)]
    assert cut_repeated(docs.limit(0)).count() == 0


def test_halved_characters_go():
    data = "aéßb".encode()  # é is bytes 1-2, ß bytes 3-4
    assert without(data, [(2, 3)], whole_characters=True) == "aßb".encode()
    assert without(data, [(2, 4)], whole_characters=True) == b"ab"
    assert without(data, [(2, 4)], whole_characters=False) == data[:2] + data[4:]
    assert without(data, [(1, 2), (4, 6)], whole_characters=True) == b"a"


def test_removal_from_a_corpus(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text), (2, text + "!"), (3, "other"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in passages_removed(spark, str(tmp_path)).collect()}
    n = len(text)
    assert got == {1: (n, n, 1), 2: (n + 1, n, 1), 3: (5, 0, 0), 4: (0, 0, 0)}
