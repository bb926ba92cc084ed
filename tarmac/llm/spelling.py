"""Group spelling variants: words that differ in one letter, each led to its most frequent form.

Letters are hashed to a few symbols, which makes the words of a vocabulary share few reduced
words.  The neighbourhood of a reduced word, all that one edit makes of it, is small enough to
list in full; those that are reduced words themselves name the candidates, and the original words
decide.  An edit of a word changes its reduced word by one edit at most, so no pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import checkpointed, ids_and_texts, read_corpus, text_slices

#: Shorter words have near words by chance.
SHORTEST = 7
#: A word must occur so often, and its form so many times as often.
OCCURRENCES, TIMES_AS_OFTEN = 2, 10
#: One in so many words of a document is delivered with a letter missing, to give known misspellings.
MISSPELLED = 31
#: Words that a task counts before it passes their counts on.
COUNTED = 200_000
#: Multiplier of the keys of reduced words, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

WORDS = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")


def misspelled(word: str, seed: int) -> str:
    """The word, or for one in ``MISSPELLED`` seeds the word without one of its letters."""
    if seed % MISSPELLED:
        return word
    at = seed % len(word)
    return word[:at] + word[at + 1 :]


def corpus_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all documents, with some words misspelled; a null text has none.

    Which words of a document lose a letter follows from its id (null: empty) and the word, so
    it is the same at any partitioning, and for repeated rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for part, texts in text_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(WORDS.findall(text.lower().decode())).items():
                    counts[misspelled(word, crc32(word.encode(), seed))] += n
            if len(counts) > COUNTED:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    texts = ids_and_texts(docs).select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))
    counted = texts.mapInArrow(count, "word string, n long").where(F.char_length("word") >= SHORTEST)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def symbols(words: list[str], kinds: int) -> np.ndarray:
    """Words of one length as rows of symbols from 1 to ``kinds``, letters dealt out in turn."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return letters.astype(np.uint64) % np.uint64(kinds) + np.uint64(1)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [BASE] * (length - 1), np.uint64), dtype=np.uint64)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words of each length with their places, few long ones at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, -(-len(places) * int(length) // 100_000)):
            yield part, [words[i] for i in part]


def reduced_key(word: Column, kinds: int) -> Column:
    """A number for each word that is the same for all words with the same reduced word."""

    @F.arrow_udf("long")
    def key(words: pa.Array) -> pa.Array:
        keys = np.zeros(len(words), np.uint64)
        for places, same in by_length(words.to_pylist()):
            keys[places] = (symbols(same, kinds) * powers(len(same[0]))).sum(axis=1, dtype=np.uint64)
        return pa.array(keys.view(np.int64))

    return key(word)


def neighbourhoods(words: DataFrame, kinds: int) -> DataFrame:
    """(key, near): the key of each reduced word and those of all its neighbours.

    ``words`` has one word for each reduced one.  Of two neighbours only one lists the other: the
    longer one, or that with the higher symbol.  Each also lists itself.
    """

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, same in by_length(batch.column("word").to_pylist()):
                reduced, power = symbols(same, kinds), powers(len(same[0]))
                parts = reduced * power
                upto = np.cumsum(parts, axis=1, dtype=np.uint64)
                whole = upto[:, -1:]
                shorter = upto - parts + (whole - upto) * np.uint64(UNBASE)
                first_of_run = np.ones(reduced.shape, bool)  # deleting any other symbol of a run gives the same
                first_of_run[:, 1:] = reduced[:, 1:] != reduced[:, :-1]
                found = [(np.arange(len(same)), whole[:, 0]), (np.nonzero(first_of_run)[0], shorter[first_of_run])]
                for less in range(1, kinds):
                    higher = reduced > less
                    found.append((np.nonzero(higher)[0], (whole - np.uint64(less) * power)[higher]))
                rows, near = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"key": whole[rows, 0].view(np.int64), "near": near.view(np.int64)})

    return words.select("word").mapInArrow(generate, "key long, near long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has each ``word`` once, with its ``n``.
    """
    words = checkpointed(words.select("word", "n"))
    # About four times as many reduced words of eight letters as words; any number gives the same pairs.
    kinds = max(4, round((4 * words.count()) ** (1 / 8)))
    keyed = checkpointed(words.select("word", "n", reduced_key(F.col("word"), kinds).alias("key")))
    reduced = keyed.groupBy("key").agg(F.min("word").alias("word"))
    links = neighbourhoods(reduced, kinds).join(reduced.select(F.col("key").alias("near")), "near", "left_semi")
    other = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("key").alias("near"))
    candidates = links.join(keyed, "key").join(other, "near").where((F.col("key") != F.col("near")) | (F.col("word") < F.col("other")))
    pairs = candidates.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )).alias("pair")).select("pair.*")


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the forms of forms lead to in the end.

    Every pass doubles the way that a row has gone.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.drop("next")
        if further.where("next is not null").isEmpty():
            return roots


def variant_groups(words: DataFrame, times_as_often: int = TIMES_AS_OFTEN) -> DataFrame:
    """The usual form of each word of a vocabulary (``word``, ``n``), and the root it leads to.

    A word's form is the most frequent word that differs from it in one letter (of equals the
    first), if it is ``times_as_often`` as frequent; words without one are their own root.
    """
    words = checkpointed(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= times_as_often * F.col("n")
    near = checkpointed(near.select(
        "word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")
    ))
    roots = followed(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their usual forms."""
    return variant_groups(corpus_words(read_corpus(spark, data_dir)))
