"""Pack tokenised documents into fixed-length training sequences.

The packer works on the histogram of piece lengths, whose size is bounded by the sequence
length and not by the corpus:

* pieces longer than a third of a sequence meet at most one other such piece in a sequence,
  so they are matched greedily, the longest with the longest that still fits;
* shorter pieces then fill the tightest remaining gap first (best fit, longest first).

The plan names, per length, which ranks of pieces go to which run of sequences.  Spark numbers
the pieces of each length and joins them with that plan, so no task sees the whole corpus.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import checkpointed, ids_and_texts, read_corpus, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Distinct words whose ids a worker remembers; beyond it the memory starts afresh.
WORD_MEMORY = 150_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, per_sequence long, base long"

#: The printable symbol by which byte-level vocabularies name each byte: itself where it is
#: printable Latin-1, else the next free character from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SYMBOLS = [chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256)]

WORD_END = b"\xff"

_encoders: dict[str, WordEncoder] = {}


def merge_function(vocab: dict[str, int], merges: list, suffix: str) -> tuple[Callable[[bytes], list[int]], list[int]]:
    """The vocabulary's merge rules as a compiled function from a word's bytes to ranks, and each rank's id.

    The byte 0xFF, which UTF-8 never holds, stands for the end-of-word suffix.  It joins the
    last byte before any other merge, as in the vocabulary, whose last symbol carries it.
    """
    from tiktoken import Encoding

    byte_of = {symbol: b for b, symbol in enumerate(BYTE_SYMBOLS)}

    def as_bytes(symbols: str) -> bytes:
        core = symbols.removesuffix(suffix)
        return bytes(map(byte_of.__getitem__, core)) + WORD_END * (core != symbols)

    symbols = BYTE_SYMBOLS + [s + suffix for s in BYTE_SYMBOLS if s + suffix in vocab]
    symbols += ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    ranks = {as_bytes(s): rank for rank, s in enumerate(symbols)}
    if len(ranks) != len(symbols):
        raise ValueError("the vocabulary merges the same string in two ways")
    encoding = Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    return encoding._core_bpe.encode_single_piece, [vocab.get(s, -1) for s in symbols]


class WordEncoder:
    """Token ids of a text, one word at a time.

    The tokenizer lower-cases, drops white space and cuts a text into letters, digits and
    symbols before it merges anything, so a text's ids are its words' ids in a row.  Words
    repeat, so most come from memory; only new ones reach the tokenizer's merge rules.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model = rules["model"]
        self.pieces = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.merge, self.ids = merge_function(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.known: dict[str, bytes] = {}

    def remember(self, word: str) -> None:
        ranks = [r for p in self.pieces(word) for r in self.merge(p.encode() + WORD_END)]
        self.known[word] = struct.pack(f"<{len(ranks)}I", *map(self.ids.__getitem__, ranks))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            # The tokenizer lower-cases letter by letter: no special sigma at the end of a word.
            lowered = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            words = lowered.replace("\n", " ").split(" ")
            if len(self.known) > WORD_MEMORY:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.remember(word)
            yield b"".join(map(self.known.__getitem__, words))


def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every document and cut those longer than ``capacity`` into pieces.

    Each document ends with the end-of-document id, so an empty or null text is one piece of
    length 1.  Rows with a null or repeated id are documents of their own.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch, texts in text_slices(batches):
            rows: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return ids_and_texts(docs).mapInArrow(cut, PIECE_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Plan sequences for ``counts`` pieces by length; see PLAN_SCHEMA for the rows.

    A row places ``pieces`` pieces of one length, ``per_sequence`` side by side from token
    ``base`` on, in sequences numbered from ``first_sequence``.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, ...]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def place(length: int, first: int, runs: int, each: int, base: int) -> None:
        plan.append((length, used[length], runs * each, first, each, base))
        used[length] += runs * each
        left[length] -= runs * each

    def keep(first: int, runs: int, gap: int) -> None:
        if gap and runs:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, runs))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            partner = large[at] if at >= 0 else None
            if partner is None or partner == length and left[length] == 1:
                at -= 1
                while partner is not None and at >= 0 and not left[large[at]]:
                    at -= 1
                partner = large[at] if partner is not None and at >= 0 else None
            runs = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            if partner == length:
                place(length, sequences, runs, 2, 0)
            else:
                place(length, sequences, runs, 1, 0)
                if partner is not None:
                    place(partner, sequences, runs, 1, length)
            keep(sequences, runs, capacity - length - (partner or 0))
            sequences += runs

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = capacity // length
                runs = max(1, left[length] // each)
                keep(sequences, runs, capacity)
                sequences += runs
                continue
            gap = open_gaps[at]
            first, runs = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(gap // length, left[length])
            filled = min(runs, left[length] // each)
            keep(first + filled, runs - filled, gap)
            place(length, first, filled, each, capacity - gap)
            keep(first, filled, gap - each * length)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times and must give the same rows each time (a checkpoint or a
    written table).  Repeated rows are packed as pieces of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # As many groups as a group of the commonest length has rows at most: both stay small.
    groups = max(1, isqrt(sum(counts.values())))
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)

    # Number the pieces of a length: within a hashed group, plus the pieces of earlier groups.
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "pack_group").agg(F.count("*").alias("n"))
        .select(
            "length", "pack_group",
            (F.sum("n").over(Window.partitionBy("length").orderBy("pack_group")) - F.col("n")).alias("pieces_before"),
        )
    )
    in_group = Window.partitionBy("length", "pack_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        grouped.withColumn("rank_in_group", F.row_number().over(in_group) - 1)
        .join(before, ["length", "pack_group"])
        .withColumn("length_rank", F.col("pieces_before") + F.col("rank_in_group"))
    )
    p = F.broadcast(plan).alias("p")  # bounded by the sequence length, not by the corpus
    r = ranked.alias("r")
    nth = F.col("r.length_rank") - F.col("p.first_rank")
    fits = (F.col("r.length") == F.col("p.length")) & (nth >= 0) & (nth < F.col("p.pieces"))
    return r.join(p, fits).select(
        *(F.col(f"r.{c}") for c in pieces.columns),
        (F.col("p.first_sequence") + F.expr("(r.length_rank - p.first_rank) div p.per_sequence")).alias("sequence_id"),
        (F.col("p.base") + nth % F.col("p.per_sequence") * F.col("r.length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece with its place in a sequence."""
    return pack_pieces(checkpointed(token_pieces(docs, tokenizer_path, capacity)), capacity)


def default_tokenizer() -> str:
    """The word-level tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in as few 2048-token sequences as the packer finds."""
    return pack_documents(read_corpus(spark, data_dir), default_tokenizer())
