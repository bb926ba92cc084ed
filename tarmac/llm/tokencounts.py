"""Count the tokens of texts, and of all their prefixes, without building the tokens.

Two neighbouring tokens can stand in an encoding only if the merge rules leave that pair as it
is.  Every byte prefix of a word therefore has exactly one token that can end it, and its number
of tokens is one more than that of the prefix before this token.  The numbers are stored per
prefix: longer words go on from them, and where to cut a text for a budget is read off them.
"""

from __future__ import annotations

import os
import re
from itertools import accumulate
from unicodedata import category

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.bytepairs import LATIN_SPLIT, WIDE_SPLIT, is_latin
from tarmac.llm.common import ids_and_texts, read_corpus

CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
#: Entries of a worker's memory of words, prefixes or token pairs; beyond it the memory starts afresh.
MEMORY = 500_000
#: Longer words are rare, and share no prefixes with others.
WORD_BYTES = 100
#: A text of more tokens does not fit a training sequence.
TOKEN_LIMIT = 1024

_counters: dict[str, TokenCounter] = {}


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class TokenCounter:
    """Numbers of tokens that a byte-level BPE tokenizer file gives."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model, self.pre_tokenizer = tokenizer.model, tokenizer.pre_tokenizer
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.special, self.special_split = special, re.compile(f"({'|'.join(longest_first)})") if special else None
        symbols = byte_symbols()
        as_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.symbols = dict(enumerate(symbols))
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.tokens = {bytes(map(as_byte.__getitem__, token)) for token in vocabulary}
        self.longest = max(map(len, self.tokens))
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._ends: dict[bytes, tuple[bytes, int]] = {b"": (b"", 0)}
        self._words: dict[str, int] = dict.fromkeys(special, 1)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merge rules turn the bytes of two tokens into just these two."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > MEMORY:
                self._apart.clear()
            merged = self.model.tokenize((left + right).decode("latin-1").translate(self.symbols))
            known = self._apart[left, right] = len(merged) == 2 and len(merged[0].value) == len(left)
        return known

    def end_of(self, prefix: bytes) -> tuple[bytes, int]:
        """The last token of a short prefix and its number of tokens."""
        end = self._ends.get(prefix)
        if end is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = prefix[start:]
                if token in self.tokens:
                    last, count = self.end_of(prefix[:start])
                    if not start or self.stay_apart(last, token):
                        end = self._ends[prefix] = token, count + 1
                        break
        return end

    def prefixes(self, word: bytes) -> list[int]:
        """Number of tokens of every byte prefix of a word, the empty one first."""
        if len(word) <= WORD_BYTES:
            return [self.end_of(word[:end])[1] for end in range(len(word) + 1)]
        last, counts = [b""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in self.tokens and (not start or self.stay_apart(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded each on their own; special tokens are pieces too."""
        if self.special_split and any(token in text for token in self.special):
            parts = self.special_split.split(text)
            return [w for part in parts if part for w in ([part] if part in self.special else self.split(part))]
        return self.split(text)

    def split(self, text: str) -> list[str]:
        if is_latin(text):
            return LATIN_SPLIT.findall(text)
        if any(category(c) == "Cn" for c in set(text)):  # newer than some Unicode tables: only the library's own count
            return [text[start:end] for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(text)]
        return WIDE_SPLIT.findall(text)

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        words = self.words(text)
        if len(self._words) > MEMORY:
            self._words = dict.fromkeys(self.special, 1)
        if len(self._ends) > MEMORY:
            self._ends = {b"": (b"", 0)}
        for word in set(words).difference(self._words):
            raw = word.encode()
            self._words[word] = self.end_of(raw)[1] if len(raw) <= WORD_BYTES else self.prefixes(raw)[-1]
        return sum(map(self._words.__getitem__, words))

    def count_prefixes(self, text: str) -> list[int]:
        """Number of tokens of ``text[:k]`` for every ``k`` from 0 to its length."""
        counts, before, settled, total = [0], "", 0, 0
        for word in self.words(text):
            if word in self.special or word in CONTRACTIONS:  # shorter starts of it are split otherwise
                inside, unsettled = [0] + [1] * len(word), range(1, len(word))
            else:
                by_byte = self.prefixes(word.encode())
                inside = [by_byte[end] for end in accumulate((len(c.encode()) for c in word), initial=0)]
                unsettled = range(1, 2) if before.isspace() and word[0].isspace() else ()
            counts += [total + n for n in inside[1:]]
            for length in unsettled:  # a text that ends here is split otherwise from the piece before on
                counts[length - len(word) - 1] = settled + self.count(before + word[:length])
            before, settled, total = word, total, total + inside[-1]
        return counts


def counter(path: str) -> TokenCounter:
    """This worker's counter for a tokenizer file, loaded once."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def token_counts(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = counter(tokenizer_path)
        return pa.array((own.count(t.as_py() or "") for t in texts), pa.int64())

    return count(text)


def prefix_token_counts(text: Column, tokenizer_path: str) -> Column:
    """Numbers of tokens of a text's first 0, 1, 2, ... characters, as an array; [0] for a null text.

    ``tokens_of_first`` and ``longest_within`` answer from it what a cut text holds.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        own = counter(tokenizer_path)
        return pa.array((own.count_prefixes(t.as_py() or "") for t in texts), pa.list_(pa.int32()))

    return count(text)


def tokens_of_first(counts: Column, n_chars: Column | int) -> Column:
    """Number of tokens of a text's first ``n_chars`` characters; null beyond its end."""
    return F.get(counts, F.lit(n_chars) if isinstance(n_chars, int) else n_chars)


def longest_within(counts: Column, budget: Column | int) -> Column:
    """Length in characters of the longest start of a text that has at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda n, length: F.when(n <= budget, length)))


def default_tokenizer() -> str:
    """The byte-level tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a training sequence.

    A null or empty text has neither bytes nor tokens; repeated rows are counted each on their own.
    """
    docs = ids_and_texts(read_corpus(spark, data_dir))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_counts(F.col("text"), default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
