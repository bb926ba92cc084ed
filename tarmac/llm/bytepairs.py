"""Encode texts as byte-level BPE tokens, and decode them again.

A text is split into pieces, and each piece is encoded by dynamic programming over its byte
prefixes.  Two neighbouring tokens can stand in an encoding only if the merge rules leave that
pair as it is, so every prefix has exactly one token that can end it.  Those last tokens are
all that is stored: walking back through them gives the encoding, longer pieces go on from
them, and after an edit only the pieces near it are worked out anew.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import ids_and_texts, read_corpus

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPLIT = regex.compile(SPLIT_PATTERN)
#: The same split for texts of Latin-1 characters alone, which the plain ``re`` module finds faster.
SPACES, LETTERS, DIGITS = r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
LATIN_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: Entries of a worker's memory of pieces, prefixes or token pairs; beyond it the memory starts afresh.
MEMORY = 500_000
#: Longer pieces are rare, and share no prefixes with others.
WORD_BYTES = 100

_vocabularies: dict[str, Vocabulary] = {}


def is_latin(text: str) -> bool:
    """Whether a text has only characters of Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Vocabulary:
    """Tokens of a rank file, with the encoding of single pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.in_order = pa.array([self.tokens.get(rank) for rank in range(max(self.tokens) + 1)], pa.binary())
        self._merged = tiktoken.Encoding("pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self._apart: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._last: dict[bytes, int] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules turn the bytes of two tokens into just these two."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > MEMORY:
                self._apart.clear()
            known = self._merged._encode_single_piece(self.tokens[left] + self.tokens[right]) == [left, right]
            self._apart[left, right] = known
        return known

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last = list(known or ())
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(piece[start:end])
                if token is not None and (not start or self.stay_apart(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def last_token(self, prefix: bytes) -> int:
        """The last token of a short prefix; words share many, so they are remembered."""
        token = self._last.get(prefix)
        if token is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and (not start or self.stay_apart(self.last_token(prefix[:start]), token)):
                    break
            self._last[prefix] = token
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        if len(piece) > WORD_BYTES:
            return self.walk_back(self.last_tokens(piece))
        ids = []
        while piece:
            ids.append(self.last_token(piece))
            piece = piece[: -len(self.tokens[ids[-1]])]
        return ids[::-1]

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text, without special tokens, as 32-bit numbers one after the other."""
        pieces = (LATIN_SPLIT if is_latin(text) else WIDE_SPLIT).findall(text)
        for memory in (self._pieces, self._last):
            if len(memory) > MEMORY:
                memory.clear()
        for piece in set(pieces).difference(self._pieces):
            self._pieces[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
        return b"".join(map(self._pieces.__getitem__, pieces))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed(text)).tolist()


class EncodedText:
    """A text that stays encoded while it is edited."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self.ends: list[int] = []  # of the pieces, in characters
        self.last: list[list[int]] = []
        self.append(text)

    def ids(self) -> list[int]:
        return [i for last in self.last for i in self.vocabulary.walk_back(last)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``."""
        text = self.text[:start] + new + self.text[stop:]
        grown = len(text) - len(self.text)
        # A split depends on the piece itself and at most two characters behind it.
        first = bisect_left(self.ends, start - 1)
        ends, last, rest = [], [], len(self.ends)
        for match in WIDE_SPLIT.finditer(text, self.ends[first - 1] if first else 0):
            if match.start() >= start + len(new):
                old = bisect_left(self.ends, match.start() - grown)
                if old < len(self.ends) and self.ends[old] == match.start() - grown:
                    rest = old + 1
                    break
            known = None
            if not ends and first < len(self.ends):
                old_piece = self.text[match.start() : self.ends[first]]
                same = len(os.path.commonprefix([old_piece, match[0]]).encode())
                known = self.last[first][:same]
            ends.append(match.end())
            last.append(self.vocabulary.last_tokens(match[0].encode(), known))
        self.ends[first:] = ends + [end + grown for end in self.ends[rest:]]
        self.last[first:] = last + self.last[rest:]
        self.text = text


def vocabulary(path: str) -> Vocabulary:
    """This worker's vocabulary of a rank file, loaded once."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def encoded(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = vocabulary(ranks_path)
        packed = [own.encode_packed(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode(text)


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
        tokens = vocabulary(ranks_path).in_order.take(lists.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), pa.scalar(b""))

    return decode(ids)


def default_ranks() -> str:
    """The rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them.

    A null or empty text has no tokens; repeated rows are encoded each on their own.
    """
    ranks = default_ranks()
    docs = ids_and_texts(read_corpus(spark, data_dir)).select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
