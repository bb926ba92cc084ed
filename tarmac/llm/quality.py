"""Quality rules for texts, applied as a short-circuit cascade of column expressions.

Each rule says from the text alone whether it rejects.  A sample tells what each rule costs and
how much it rejects, and the cascade tries the rules by rejections per cost: most junk falls to
a cheap rule, and the dear ones run only on what is left.  The order changes the time that a
text takes, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import ids_and_texts, let, read_corpus

SPACE = r"[\x20\x09-\x0D]+"
#: Rows on which the costs and rejections of the rules are estimated.
SAMPLE_ROWS = 1000


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(lines: Column) -> Column:
    """How many lines equal an earlier one."""
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in runs of three that occur twice or more, the first occurrence included.

    Runs are told apart by 64-bit hashes.  Only texts in which one repeats sort them to find
    where; the rest end with the count of distinct runs.
    """
    runs = let(words, lambda all_words: F.transform(
        F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(all_words, i + 1), F.get(all_words, i + 2)),
    ))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twice = let(placed, lambda p: let(p.run, lambda run: F.filter(
            p["at"], lambda _, i: (F.get(run, i) == F.get(run, i - 1)) | (F.get(run, i) == F.get(run, i + 1))
        )))
        starts = F.sort_array(twice)
        new = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(3)), F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))).cast("long")


class Measures(NamedTuple):
    """What the rules look at: columns already computed, or expressions worked out when a rule asks."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_lines: Column
    n_dup_lines: Column
    n_repeat_words: Column


def measures(text: Column, words: Column) -> Measures:
    return Measures(
        text=text,
        n_words=F.size(words).cast("long"),
        word_chars=word_chars(words),
        n_symbols=symbols(text),
        n_lines=F.size(lines(text)).cast("long"),
        n_dup_lines=let(lines(text), repeated_lines),
        n_repeat_words=repeated_words(words),
    )


#: Whether a rule rejects the text that has these measures.
RULES: dict[str, Callable[[Measures], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_runs": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "capitals": lambda m: 2 * F.length(F.regexp_replace(m.text, r"[^\p{Lu}]+", "")) > m.word_chars,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
}
BASE_RULES = ("few_words", "repeated_runs")


def cheapest_first(docs: DataFrame, rules: dict[str, Callable[[Measures], Column]], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by their rejections per second on a sample of ``docs``.

    The sample comes from the first partitions that hold enough rows; the others are not read.  What
    a job takes that looks at nothing is no cost of a rule.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    sample = docs.sparkSession.createDataFrame(docs.select(text).head(sample_rows), "text string").persist()
    sample.count()

    def tried(rejects: Column) -> tuple[int, float]:
        began = time.monotonic()
        return sample.where(rejects).count(), time.monotonic() - began

    tried(F.length("text") < 0)  # the first job also starts what all of them use
    idle = tried(F.length("text") < -1)[1]
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = tried(rule(measures(F.col("text"), words(F.col("text")))))
        gain[name] = rejected / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def passes(measured: Measures, rules: dict[str, Callable[[Measures], Column]], order: list[str]) -> Column:
    """Whether no rule rejects the text; later rules run only if the earlier ones let it through."""
    verdict = F.when(rules[order[0]](measured), False)
    for name in order[1:]:
        verdict = verdict.when(rules[name](measured), False)
    return verdict.otherwise(True)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns; a null text counts as empty."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    order = cheapest_first(docs, RULES)
    return docs.where(let(words(text), lambda w: passes(measures(text, w), RULES, order)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures of every document and whether the rules keep it.

    A null or empty text has no words and is not kept; repeated rows are judged each on their own.
    """
    corpus = read_corpus(spark, data_dir)
    further = {name: rule for name, rule in RULES.items() if name not in BASE_RULES}
    order = cheapest_first(corpus, further)
    split = ids_and_texts(corpus).select("doc_id", "text", words(F.col("text")).alias("words"))
    columns = [c.alias(name) for name, c in measures(F.col("text"), F.col("words"))._asdict().items()]
    measured = split.select("doc_id", *columns)
    m = Measures(*(F.col(name) for name in Measures._fields))
    failed = F.greatest(*(RULES[name](m) for name in BASE_RULES))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(m, further, order)))
        .drop("text", "n_lines")
    )
