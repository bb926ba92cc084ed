"""Find and mask personal data: patterns propose spans, checksums confirm them, context scores them.

Every finder works in one pass over a text, whatever it holds: long runs of digits or letters
are taken as a whole instead of being tried from each of their characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.common import ids_and_texts, read_corpus

#: Characters on either side of a span in which context words count.
CONTEXT_CHARS = 40
#: Spans that score less are not reported.
LEAST_SCORE = 0.5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows the check digits, by country: exactly the rest of the number, whatever stands after it.
IBAN_REST = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in IBAN_COUNTRIES.items() for country in countries.split()
}
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next address can begin at the earliest
    for match in DOMAIN.finditer(text):
        at = match.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            yield at - local, match.end()
            free = match.end()
        else:
            free = at + 1


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in DOTTED_NUMBERS.finditer(text):
        if match[0].count(".") < 3:
            continue
        parts, start = match[0].split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            length = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, start + length
            start += length + 1


def bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next number can begin at the earliest
    for match in IBAN_START.finditer(text):
        rest = match.start() >= free and match[1] in IBAN_REST and IBAN_REST[match[1]].match(text, match.end())
        if rest and mod_97((match[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield match.start(), free


def matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def card_number(found: str) -> bool:
    digits = NOT_DIGITS.sub("", found)
    return 16 <= len(digits) <= 19 and luhn(digits)


class Kind(NamedTuple):
    """A kind of personal data; ``alone`` is the score of a confirmed span without context."""

    find: Callable[[str], Iterator[tuple[int, int]]]
    alone: float
    context: re.Pattern


def near(*words: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?:{'|'.join(words)})(?!\w)", re.IGNORECASE)


KINDS = {
    "email": Kind(emails, 0.8, near("e-?mail", "mail", "contact", "write to")),
    "ip": Kind(addresses, 0.6, near("ip", "host", "server", "address", "login")),
    "card": Kind(matches(CARD, card_number), 0.8, near("card", "visa", "credit", "debit", "payment")),
    "phone": Kind(matches(PHONE, lambda s: 8 <= len(NOT_DIGITS.sub("", s)) <= 15), 0.7, near("phone", "tel", "call", "mobile", "fax")),
    "iban": Kind(bank_accounts, 0.8, near("iban", "account", "bank", "transfer")),
    "ssn": Kind(matches(SOCIAL_SECURITY, lambda s: s[:3] not in ("000", "666") and s[0] != "9"), 0.4, near("ssn", "social security")),
}
BASE_KINDS = ("email", "ip", "card", "phone")

SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("score", T.DoubleType())
)


def find_spans(text: str, least_score: float = LEAST_SCORE) -> list[dict]:
    """Spans by kind and start; the end is exclusive, and both count characters."""
    spans = []
    for kind, (find, alone, context) in KINDS.items():
        for start, end in find(text):
            around = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
            score = alone + (1 - alone) / 2 * bool(context.search(around))
            if score >= least_score:
                spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def mask(text: str) -> str:
    """The text with the name of its kind in place of each span; overlapping spans become one."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    """Spans of personal data in each text; none in a null text."""
    return pa.array((find_spans(t.as_py() or "") for t in texts), to_arrow_type(SPANS))


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array) -> pa.Array:
    """Each text with its personal data masked; null stays null."""
    return pa.array((t.as_py() and mask(t.as_py()) for t in texts), pa.string())


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four base kinds, their digest, and all spans.

    A null or empty text has no spans; repeated rows are searched each on their own.
    """
    docs = ids_and_texts(read_corpus(spark, data_dir)).select("doc_id", personal_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    return docs.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s.score).alias("scores"),
    )
