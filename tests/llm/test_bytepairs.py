"""Byte-level BPE: ids equal the public library's, decoding gives the text back, edits stay exact."""

import os
import random

import pytest
import tiktoken

from tarmac.llm.bytepairs import SPLIT_PATTERN, EncodedText, decoded, encoded, vocabulary

#: Made up for the test.
TEXTS = [
    None, "", " ", "It's   the end\n\n of\tthe  line ", "naïve Straße 北京 🙂🙂", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "x = [1, 22, 333];;;;  \r\n", "we'll they'd 'tis '", "\x00\x7f́", "It's   the end\n\n of\tthe  line ", "          " * 50,
]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(ranks).ranks, special_tokens={})


def test_ids_and_round_trip(spark, ranks, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    docs = docs.select("doc_id", "text", encoded(docs.text, ranks).alias("ids"))
    for row in docs.withColumn("bytes", decoded(docs.ids, ranks)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


@pytest.mark.parametrize("seed", range(20))
def test_random_texts_and_edits(seed, ranks, library):
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choice(["a", "e", "th", "ing", " ", "  ", "'", "l", "s", "1", "é", "!", "\n", "ß", "tion"]) for _ in range(rng.randint(0, n)))
    text = some(80)
    edited = EncodedText(vocabulary(ranks), text)
    for _ in range(25):
        assert edited.ids() == library.encode_ordinary(text)
        start = rng.randint(0, len(text))
        stop, new = rng.randint(start, min(len(text), start + 9)), some(6)
        text = text[:start] + new + text[stop:]
        edited.replace(start, stop, new)
    edited.append("ing the'll")
    assert edited.ids() == library.encode_ordinary(text + "ing the'll") and edited.text == text + "ing the'll"


def test_latin_texts(ranks, library):
    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choice([*map(chr, range(256)), " ", " ", "'s", "'ll"]) for _ in range(rng.randint(0, 15)))
        assert vocabulary(ranks).encode(text) == library.encode_ordinary(text)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert docs.select(decoded(encoded(docs.text, ranks), ranks)).count() == 0
