"""Find licences in texts by the relative places of their rarest words.

Each sentence of a licence notice is indexed by its words of highest inverse document frequency in
the corpus, with their positions.  Each of them that a text holds proposes a place where the notice
may begin; the share of the words' weight that is where it belongs scores the place.  A licence is
reported if enough of a sentence is in place and its mandatory phrase stands in the text.  Texts without any
such phrase, by far the most, are finished after one search for them.
"""

from __future__ import annotations

from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import ids_and_texts, let, read_corpus

#: Words of lower-cased texts, and the same on texts as they are.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Indexed words of a sentence, and the share of their weight that must be in place.
RARE_WORDS = 5
LEAST_SCORE = 0.6

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    label: str
    phrase: str
    text: str


#: Sentences of common licence notices, with the phrase that must be present.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("mit", "without restriction including without limitation the rights", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Notice("mit", "copyright notice and this permission notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("apache", "in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3"),
    Notice("gpl", "general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("lgpl", "lesser general public license", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("bsd", "source code must retain", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    Notice("bsd", "binary form must reproduce", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("mpl", "copy of the mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
]


def words_of(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency, in all texts of ``docs``, of each word that a notice holds."""
    vocabulary = sorted({word for notice in NOTICES for word in notice.text.split()})
    held = F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))
    # An empty word stands for the text itself, so one pass counts texts and words.
    counts = docs.select(F.explode(F.concat(F.coalesce(held, F.array().cast("array<string>")), F.array(F.lit(""))))).groupBy("col").count()
    texts = {r[0]: r[1] for r in counts.collect()}  # one row per word of the vocabulary, at most
    return {word: log((2 + texts.get("", 0)) / (1 + texts.get(word, 0))) for word in vocabulary}


def rare_words(notice: Notice, rarity: dict[str, float]) -> list[tuple[str, int, float]]:
    """The rarest words of a notice with position and weight, the rarest first."""
    words = notice.text.split()
    weighed = [(w, i, rarity[w]) for i, w in enumerate(words) if w not in words[:i]]
    return sorted(weighed, key=lambda x: (-x[2], -len(x[0]), x[1]))[:RARE_WORDS]


def phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase stands, in order."""

    def at(word: Column, i: Column) -> Column:
        found = F.when(F.lit(False), F.struct(i.alias("start"), F.lit("").alias("label")))
        for phrase, label in PHRASES.items():
            rest = [F.get(words, i + k) == w for k, w in enumerate(phrase.split()) if k]
            stands = reduce(Column.__and__, rest, word == phrase.split()[0])
            found = found.when(stands, F.struct(i.alias("start"), F.lit(label).alias("label")))
        return found

    return F.filter(F.transform(words, at), lambda x: x.isNotNull())


def notice_scores(words: Column, rarity: dict[str, float]) -> Column:
    """For each notice its label and best score in a text; 0 where its phrase is missing."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    scores = []
    for notice in NOTICES:
        rare = rare_words(notice, rarity)
        total = sum(weight for _, _, weight in rare)

        def begin(word: Column, i: Column) -> Column:
            return reduce(lambda found, x: found.when(word == x[0], i - x[1]), rare, F.when(F.lit(False), i))

        def score(start: Column) -> Column:
            there = (F.when(F.get(words, start + at) == word, weight).otherwise(0.0) for word, at, weight in rare)
            return reduce(Column.__add__, there) / total

        begins = F.array_distinct(F.filter(F.transform(words, begin), lambda x: x.isNotNull()))
        best = F.when(text.contains(f" {notice.phrase} "), F.coalesce(F.array_max(F.transform(begins, score)), F.lit(0.0))).otherwise(0.0)
        scores.append(F.struct(F.lit(notice.label).alias("label"), best.alias("score")))
    return F.array(*scores)


def licences(text: Column, rarity: dict[str, float]) -> Column:
    """Struct of ``places`` (phrases found) and ``notices`` (notices in place) of a text; null if it has no licence phrase.

    ``rarity`` weighs the words of the notices, see ``word_rarity``.
    """
    marks = [BETWEEN_WORDS.join(phrase.split()) for phrase in sorted({n.phrase for n in NOTICES} | set(PHRASES))]
    found = let(words_of(text), lambda words: F.struct(
        phrase_places(words).alias("places"),
        F.filter(notice_scores(words, rarity), lambda x: x.score >= LEAST_SCORE).alias("notices"),
    ))
    return F.when(text.rlike(f"(?i){'|'.join(marks)}"), found)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: places and labels of the phrases, all labels, and the best score.

    A null or empty text has no words and no licence; repeated rows are scanned each on their own.
    """
    docs = ids_and_texts(read_corpus(spark, data_dir))
    docs = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
        licences(F.col("text"), word_rarity(docs)).alias("found"),
    )
    places = F.coalesce("found.places", F.array().cast("array<struct<start:int,label:string>>"))
    notices = F.coalesce("found.notices", F.array().cast("array<struct<label:string,score:double>>"))
    docs = docs.select("doc_id", "n_words", places.alias("places"), notices.alias("notices"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.greatest(F.when(F.size("places") > 0, LEAST_SCORE).otherwise(0.0), F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )
