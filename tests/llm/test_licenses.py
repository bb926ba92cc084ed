"""Licences: phrases are found at their word positions, notices by their rare words."""

import re
from math import isclose, log

from pyspark.sql import functions as F

from tarmac.llm.licenses import NOTICES, licences, license_scan, rare_words, word_rarity

#: Made up for the test.
TEXTS = [
    None, "", "Released under the MIT License.", "a MIT\nlicense, the apache-license; General Public License!", "mitlicense x mit licenses",
    "Licensed under CC BY-NC 4.0. " * 3, "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "é License MIT license", "the license of redistribution", "Kit License mIt LICENSE",
]


def plain(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    at = [(i, label) for i in range(len(w)) for p, label in phrases.items() if tuple(w[i : i + len(p)]) == p]
    starts = [i for i, _ in at] or [None]
    return len(w), len(at), starts[0], starts[-1], ",".join(sorted({x for _, x in at}))


def test_rarity_counts_texts(spark):
    texts = ["Software, the software", "the", None, "", "softwares"]
    rarity = word_rarity(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert isclose(rarity["the"], log(7 / 3)) and isclose(rarity["software"], log(7 / 2)) and isclose(rarity["mpl"], log(7))


def test_any_word_of_a_notice_may_be_changed(spark):
    """Each sentence is found by its rare words when one of them is another word, and not without its phrase."""
    rarity = word_rarity(spark.createDataFrame([(n.text,) for n in NOTICES], "text string"))
    rows = []
    for notice in NOTICES:
        rows.append((notice.label, True, f"see below: {notice.text}."))
        rows.append((notice.label, False, notice.text.replace(notice.phrase, "something else")))
        if notice.label == "mit":
            for word, _, _ in rare_words(notice, rarity):
                if word not in notice.phrase.split():
                    rows.append((notice.label, True, " ".join("other" if w == word else w for w in notice.text.split())))
    docs = spark.createDataFrame(rows, "label string, there boolean, text string")
    for r in docs.select("*", licences(F.col("text"), rarity).alias("found")).collect():
        assert r.there == (r.label in [n.label for n in (r.found.notices if r.found else ())]), r


def test_long_text_and_empty_table(spark, tmp_path):
    text = "plain words " * 200_000 + "MIT License " + "more of them " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "long" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    row = license_scan(spark, str(tmp_path / "long")).first()
    assert (row.n_words, row.n_base, row.first_word, row.labels) == (700_002, 1, 400_000, "mit")
    assert license_scan(spark, str(tmp_path / "none")).count() == 0


def test_licences(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in license_scan(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert rows[5].labels == "cc-by-nc" and rows[6].labels == "bsd" and rows[8].labels == ""
