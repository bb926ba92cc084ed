"""Token counts: equal to the public library's for whole texts and for every prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.tokencounts import (
    TokenCounter, document_token_counts, longest_within, prefix_token_counts, token_counts, tokens_of_first,
)

#: Made up for the test.
TEXTS = [
    None, "", " ", "It's   the end\n\n of\tthe  line ", "naïve Straße 北京 🙂🙂", "a" * 900, "x = [1, 22, 333];;;;  \r\n",
    "we'll they'd 'tis '", "one<|endoftext|>two  <|endoftext|><|endoftext|> <|endoftext", "!<|endoftext|>\n\n<|endoftext|>",
    "\x00\x7f\x1c\x85\xa0 \x1f½²", "new ࢏౜ letters \U00010940", "It's   the end\n\n of\tthe  line ", " " * 300, "é  　x",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_whole_texts_and_budgets(spark, path, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    counts = prefix_token_counts(docs.text, path)
    docs = docs.select("text", token_counts(docs.text, path).alias("n"), counts.alias("counts")).select(
        "*", tokens_of_first(F.col("counts"), 7).alias("first"), longest_within(F.col("counts"), 5).alias("cut")
    )
    for row in docs.collect():
        text = row.text or ""
        assert row.n == library(text) == row.counts[-1]
        assert row.first == (library(text[:7]) if len(text) >= 7 else None)
        assert row.cut == max(k for k in range(len(text) + 1) if library(text[:k]) <= 5)


@pytest.mark.parametrize("seed", range(40))
def test_every_prefix(seed, path, library):
    rng = random.Random(seed)
    parts = ["a", "e", "th", "ing", " ", "  ", "'", "l", "re", "s", "1", "é", "!", "\n", "ß", "tion", "北", "🙂", "<|endoftext|>", "<|"]
    text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
    own = TokenCounter(path) if seed == 0 else shared(path)
    assert own.count_prefixes(text) == [library(text[:k]) for k in range(len(text) + 1)]


def shared(path, made={}):
    return made.setdefault(path, TokenCounter(path))


def test_delivered_documents(spark, sf0001, library):
    rows = document_token_counts(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), library(text), library(text) > 1024)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert docs.select(token_counts(docs.text, path)).count() == 0
