"""Toxicity: the automaton finds exactly the terms one edit away, context counts, held-out texts are scored right."""

import os
import random

from tarmac.llm.common import read_corpus
from tarmac.llm.toxicity import Lexicon, document_toxicity, learn_lexicon, toxicity_scores


def one_edit(a, b):
    letters = "abcd"
    near = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))}
    near |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    return b in near


def test_misspelled_terms_equal_brute_force():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcd") for _ in range(rng.randint(4, 8)))
    terms = [w for w in {word() for _ in range(150)} if len(w) >= 5]
    lexicon = Lexicon((t, 1.0 + i) for i, t in enumerate(terms))
    for w in [word() for _ in range(1500)]:
        assert lexicon.misspelled(w) == max((1.0 + i for i, t in enumerate(terms) if one_edit(t, w)), default=0.0)


def test_misspelled_forms_of_every_term_count():
    rng = random.Random(7)
    terms = sorted({"".join(rng.choice("abcdefghij") for _ in range(8)) for _ in range(2000)})
    lexicon = Lexicon((t, 1.0) for t in terms)
    assert all(lexicon.look_up(t + "z") == (1.0, True) for t in terms)


def test_context_and_stems():
    lexicon = Lexicon([("nasty", 2.0), ("foul*", 3.0)])  # made up for the test
    assert lexicon.features("You nasty thing") == [2.0, 2.0, 0.0, 0.0]
    assert lexicon.features("She wrote the word nasty here") == [0.0, 0.0, 2.0, 0.0]
    assert lexicon.features("you nassty") == [0.0, 0.0, 0.0, 2.0]
    assert lexicon.features("Fouler and fouler") == [3.0, 3.0, 0.0, 0.0]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = document_toxicity(spark, folder).where("held_out").join(read_corpus(spark, folder, "labels"), "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity_scores(docs, labels).collect())
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0


def test_words_of_an_often_copied_text_are_no_terms(spark):
    """Invented texts: one with an insult is copied, so only the insult occurs in different toxic texts."""
    toxic = ["you vile thing from the harbour"] * 40 + [f"vile number{i}" for i in range(20)]
    texts = toxic + [f"a plain text {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, toxic int")
    new = spark.createDataFrame([(1000, "so vile"), (1001, "at the harbour"), (1002, "so vyle")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity_scores(docs.union(new), labels).collect()}
    assert score[1000] > score[1001] and score[1001] == score[len(toxic)]


def test_every_sure_term_is_kept(spark):
    """3,000 invented insults, each in 60 toxic texts."""
    rows = [(" ".join(letters(i) for i in range(n, 3000, 50)), 1) for n in range(50) for _ in range(60)]
    rows += [("plain", 0)] * 3000
    terms = dict(learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")))
    assert all(letters(i) in terms for i in range(3000))


def letters(i):
    return "".join(chr(97 + i // 26**k % 26) for k in range(3))
