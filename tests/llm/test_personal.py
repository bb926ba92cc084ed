"""Personal data: spans equal those of plain patterns, checksums reject, context decides, masks hold."""

import random
import re

import pytest

from tarmac.llm.personal import BASE_KINDS, find_spans, luhn, mask, masked, mod_97, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, m.start(), m.end()


@pytest.mark.parametrize("seed", range(40))
def test_base_spans_equal_plain_patterns(seed):
    rng = random.Random(seed)
    parts = ["@", ".", "a", "b_", "-", "%", " ", "1", "25", "0", "255", "+", "+4", "(", "4111 1111 1111 1111", "a@b.c", "é", "1.2.3.4"]
    for _ in range(200):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        assert [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in BASE_KINDS] == list(plain_spans(text))


def test_checksums_and_context():
    # Public example numbers, not anybody's.
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765433")
    assert [s["kind"] for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    assert not find_spans("part 123-45-6789 of the list")
    assert [s["kind"] for s in find_spans("my SSN is 123-45-6789")] == ["ssn"]
    plain, told = find_spans("xx 10.0.0.1")[0]["score"], find_spans("server 10.0.0.1")[0]["score"]
    assert told > plain


def test_bank_accounts_end_where_their_country_says():
    # Public example numbers, not anybody's.
    assert mask("DE89370400440532013000 BIC COBADEFFXXX") == "[IBAN] BIC COBADEFFXXX"
    assert mask("DE89 3704 0044 0532 0130 00 EUR 50") == "[IBAN] EUR 50"
    assert mask("REF AB12 GB82 WEST 1234 5698 7654 32 DE89370400440532013000") == "REF AB12 [IBAN] [IBAN]"
    assert mask("DE89370400440532013000X") == "DE89370400440532013000X"


def test_masks():
    assert mask("écrire à a.b@c.de, +1 (017) 555-7713.") == "écrire à [EMAIL], [PHONE]."


def test_odd_rows(spark):
    # Made up for the test: long runs must not take time that grows with their square.
    texts = [None, "", "a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 100_000, "x@y.zz", "x@y.zz"]
    docs = spark.createDataFrame([(i, t, "kind") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    rows = docs.select("doc_id", personal_spans("text").alias("s"), masked("text").alias("m")).orderBy("doc_id").collect()
    assert [len(r.s) for r in rows] == [0, 0, 0, 0, 25_000, 0, 1, 1]
    assert [r.m for r in rows][:2] == [None, ""] and rows[7].m == "[EMAIL]"
    assert docs.limit(0).select(personal_spans("text")).count() == 0
