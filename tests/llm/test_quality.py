"""Quality rules: measures equal a plain computation, and the order of the rules changes no verdict."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tarmac.llm.common import let
from tarmac.llm.quality import RULES, cheapest_first, keep_good, lines, measures, passes, quality_verdicts, repeated_lines, repeated_words, symbols, word_chars, words


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered)


def sample_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x y   z\x1f", "é 🙂🙂 ##\n##\n##", "w " * 5000]
    for _ in range(200):
        texts.append("".join(rng.choice(["a ", "b ", "cc\n", "d\r\n", "#*", "É ", "the end\n"]) for _ in range(rng.randint(0, 120))))
    return texts


def test_measures(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(sample_texts())], "doc_id int, text string")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", words(text).alias("w"), text.alias("t")).select(
        "text", F.size("w"), word_chars(F.col("w")), symbols(F.col("t")), let(lines(F.col("t")), repeated_lines), repeated_words(F.col("w"))
    )
    for row in rows.collect():
        assert tuple(row)[1:] == plain(row.text), row.text


def test_any_order_gives_the_same_verdict(spark):
    good = " ".join(f"word{i}" for i in range(80))
    # Junk made up for the test.
    texts = sample_texts() + [good, good + " &&&" * 20, good.upper(), "same line here\n" * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, words int")
    text = F.coalesce("text", F.lit(""))
    verdicts = docs.select(*(passes(measures(text, words(text)), RULES, list(o)) for o in list(permutations(RULES))[::90])).collect()
    assert all(len(set(v)) == 1 for v in verdicts)
    kept = keep_good(docs)
    assert kept.columns == docs.columns and good in {r.text for r in kept.collect()}
    assert not {r.text for r in kept.collect()} & {*texts[-3:], None, ""}
    assert sorted(cheapest_first(docs.limit(0), RULES)) == sorted(RULES) and keep_good(docs.limit(0)).count() == 0


def test_verdicts_of_a_corpus(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(sample_texts())], "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in quality_verdicts(spark, str(tmp_path)).collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
