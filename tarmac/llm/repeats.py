"""Remove passages of at least 400 bytes, or of a number of words, that also occur elsewhere in a corpus.

Suffixes are ordered like in a suffix array, but only as deep as the passage length and one
digit at a time, from the most significant one; a group that holds a single suffix is finished.

1. The first digit is a sampled gram.  Every 400-byte window is led by the least-hashed gram in
   it, and neighbouring windows with the same leader form a block.  Equal windows have equal
   leaders, so a gram that occurs once settles its whole block.
2. The second digit is the block.  Equal blocks consist of equal windows.
3. What is left are blocks that share a gram but differ, at the edges of repeated passages.
   One block of each kind is ordered down to single windows; equal windows are repeated.

Only grams, digests and the blocks of the third pass are shuffled.  Texts move once, to meet
what was found about them.

To count passages in words, the same search runs over a code of a few bytes for each word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import checkpointed, read_corpus

PASSAGE_BYTES = 400
GRAM_BYTES = 64
#: A word, whatever stands around it; scripts without spaces (Thai to Khmer, Chinese, Japanese) count by character.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
CODE_BYTES = 4
#: Windows of a text that are hashed at a time, and blocks that are compared at a time where
#: their grams allow it: both bound what a worker holds in memory.
CHUNK = 1 << 17
BLOCKS_AT_ONCE = 2_000
POSITION = np.uint64(CHUNK * 2 - 1)
#: Different blocks around one gram that a task compares in memory; beyond it single windows are shuffled.
BLOCKS_IN_MEMORY = 20_000

FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling hash's factor and of its inverse, modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < n:
        size = max(1 << 14, 1 << n.bit_length())
        _powers[:] = []
        for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers.append(np.multiply.accumulate(row))
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: bytes):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * up[:-1], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Of every stretch of this length, by start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def least_in_runs(keys: np.ndarray, length: int) -> np.ndarray:
    """The least key in every run of ``length`` neighbours, by start."""
    rows = np.full((-(-len(keys) // length), length), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[: len(keys)] = keys
    to_here = np.minimum.accumulate(rows, axis=1).ravel()
    from_here = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - length + 1
    return np.minimum(from_here[:n], to_here[length - 1 : length - 1 + n])


def blocks(data: bytes, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """Gram hash, block hash, first window and end of the last one, for each block of a text."""
    found = []
    for at in range(0, len(data) - passage + 1, CHUNK):
        part = data[at : at + CHUNK + passage - 1]
        hashes = Hashes(part)
        grams = hashes.all(gram)
        # Position breaks ties: of equal grams the first one leads, wherever the window stands.
        leaders = least_in_runs(grams & ~POSITION | np.arange(len(grams), dtype=np.uint64), passage - gram + 1)
        first = np.flatnonzero(np.concatenate([[True], leaders[1:] != leaders[:-1]]))
        end = np.concatenate([first[1:], [len(leaders)]]) + passage - 1
        own = grams[(leaders[first] & POSITION).astype(np.int64)]
        whole = mixed(hashes.of(first, end) + (end - first).astype(np.uint64))
        found.append((own.view(np.int64), whole.view(np.int64), first + at, end + at))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def union(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(starts) else starts
    return list(zip(starts[new].tolist(), ends[np.concatenate([new[1:] - 1, [len(ends) - 1]])].tolist())) if len(starts) else []


def searched(text: str, words: bool) -> bytes:
    """What is searched for repeats: the bytes of a text, or the codes of its words."""
    if not words:
        return text.encode()
    return np.fromiter((xxhash.xxh32_intdigest(m[0]) for m in WORD.finditer(text)), np.uint32).tobytes()


def places_of_words(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges in a text of the whole words in ranges of their codes."""
    found, words, read, at, size = [], WORD.finditer(text), 0, 0, 0
    for start, end in ranges:
        first, last = -(-start // CODE_BYTES), end // CODE_BYTES - 1
        opening = next(islice(words, first - read, None))
        closing = next(islice(words, last - first - 1, None)) if last > first else opening
        begin = size + len(text[at : opening.start()].encode())
        at, read = closing.end(), last + 1
        size = begin + len(text[opening.start() : at].encode())
        found.append((begin, size))
    return found


FOUND = T.StructType().add(
    "repeated", T.ArrayType(T.StructType().add("start", T.LongType()).add("end", T.LongType()))
).add("rest", T.BinaryType())
ARROW_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def without(data: bytes, ranges: list[tuple[int, int]], whole_characters: bool) -> bytes:
    """The bytes outside the ranges; on request also without characters that a cut would halve."""
    kept, at = [], 0
    for start, end in ranges:
        while whole_characters and data[start] & 0xC0 == 0x80:  # inside a character
            start -= 1
        while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def text_blocks(text: Column, passage: int, gram: int, words: bool) -> Column:
    """The different blocks of a text with their number of places in it."""
    kind = T.StructType().add("gram", T.LongType()).add("block", T.LongType()).add("places", T.LongType())
    names = [f.name for f in kind]

    @F.arrow_udf(T.ArrayType(kind))
    def find(texts: pa.Array) -> pa.Array:
        columns, offsets = [], [0]
        for text in texts:
            grams, whole, _, _ = blocks(searched(text.as_py(), words), passage, gram)
            _, first, places = np.unique(whole, return_index=True, return_counts=True)
            columns.append((grams[first], whole[first], places))
            offsets.append(offsets[-1] + len(first))
        flat = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns)] or [pa.array([], pa.int64())] * 3
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, names))

    return find(text)


EDGES = "text_id binary, gram long, first long, alone boolean, content binary"


def edge_blocks(texts: DataFrame, passage: int, gram: int, words: bool) -> DataFrame:
    """The content of the blocks that ``compare`` names, from the texts that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for text_id, row, compare in zip(*(batch.column(c) for c in ("text_id", "row", "compare"))):
                if text_id == before:  # joined rows come sorted, and one of equal texts is enough
                    continue
                before = text_id
                data = searched(row["text"].as_py(), words)
                wanted = {x["block"]: x["alone"] for x in compare.as_py()}
                grams, whole, first, end = blocks(data, passage, gram)
                _, once = np.unique(whole, return_index=True)
                for i in once[np.isin(whole[once], list(wanted))].tolist():
                    rows.append((text_id.as_py(), int(grams[i]), int(first[i]), wanted[int(whole[i])], data[first[i] : end[i]]))
            types = (pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "gram", "first", "alone", "content"])

    return texts.select("text_id", "row", "compare").mapInArrow(cut, EDGES)


def window_hashes(contents: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of some blocks, one after the other, and where each block's begin."""
    hashed = [Hashes(c).all(passage) for c in contents]
    return np.concatenate(hashed), np.concatenate([[0], np.cumsum([len(h) for h in hashed])])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew into small ones that no group is spread over."""
    kept: list[pa.RecordBatch] = []
    for batch in (b.slice(at, BLOCKS_AT_ONCE) for b in batches for at in range(0, b.num_rows, BLOCKS_AT_ONCE)):
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if len(keys) and kept and (cut or keys[0] != kept[-1].column(key)[-1].as_py()):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        if len(keys):
            kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def repeated_edges(edges: DataFrame, passage: int) -> DataFrame:
    """Ranges of the windows that blocks with the same gram share, for blocks that occur once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "gram"):
            hashed, begins = window_hashes(group.column("content").to_pylist(), passage)
            order = np.argsort(hashed)
            equal = np.concatenate([[False], np.diff(hashed[order]) == 0, [False]])
            twice = np.empty(len(hashed), bool)
            twice[order] = equal[1:] | equal[:-1]
            ids, starts, ends = [], [], []
            for i, (text_id, first, alone) in enumerate(zip(*(group.column(c).to_pylist() for c in ("text_id", "first", "alone")))):
                if alone:
                    a, b = spans(twice[begins[i] : begins[i + 1]])
                    ids += [text_id] * len(a)
                    starts += (a + first).tolist()
                    ends += (b + first + passage - 1).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["text_id", "start", "end"])

    return edges.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "text_id binary, start long, end long")


def repeated_windows(edges: DataFrame, passage: int) -> DataFrame:
    """As ``repeated_edges``, for grams with any number of blocks: each window is a row of its own."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashed = Hashes(row["content"]).all(passage).view(np.int64)
                n = len(hashed)
                columns = [pa.array([row["text_id"]] * n, pa.binary()), pa.array(hashed), pa.array(np.arange(n) + row["first"]), pa.array([row["alone"]] * n)]
                yield pa.RecordBatch.from_arrays(columns, ["text_id", "hash", "start", "alone"])

    windows = edges.mapInArrow(explode, "text_id binary, hash long, start long, alone boolean")
    twice = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return windows.where("alone").join(twice, "hash").select("text_id", "start", (F.col("start") + passage).alias("end"))


def repeated_passages(
    docs: DataFrame,
    passage: int = PASSAGE_BYTES,
    gram: int = GRAM_BYTES,
    in_memory: int = BLOCKS_IN_MEMORY,
    whole_characters: bool = False,
    words: bool = False,
) -> DataFrame:
    """Find the byte ranges of each text that lie in a passage found elsewhere too.

    Returns one row per row of ``docs``: ``row`` (its columns, so that no name can clash),
    ``repeated`` (the ranges) and ``rest`` (the bytes outside them, null where there are none to
    remove).  ``whole_characters`` keeps halved characters out of ``rest``, so that it is text.
    With ``words``, ``passage`` and ``gram`` count words, and what stands between words may differ.

    A place elsewhere may be in the same text, and may overlap.  Texts are compared as UTF-8; a
    null text is empty.  Rows with equal texts count as different places, whatever their ids.
    """
    least = passage  # bytes of a text that can hold a passage
    if words:
        passage, gram = passage * CODE_BYTES, gram * CODE_BYTES
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    text_id = F.coalesce(F.unhex(F.md5(data)), F.lit(b"")).alias("text_id")  # never null, so that joins add no filter
    texts = docs.select(F.struct(*docs.columns).alias("row"), text_id)

    # First digit: grams with one place in the corpus are finished.
    placed = docs.where(F.length(data) >= least).select(text_id, F.inline(text_blocks(F.col("text"), passage, gram, words)))
    grams = placed.groupBy("gram").agg(F.sum("places").alias("n"), F.min("block").alias("least"), F.max("block").alias("most"))
    # Written first, it leaves Spark free to split a gram with very many places.
    shared = checkpointed(grams.where("n > 1").select("gram", (F.col("least") != F.col("most")).alias("differs")))
    rest = checkpointed(placed.join(shared, "gram"))

    # Second digit: blocks with several places are repeated; one text speaks for each kind of block.
    kinds = rest.groupBy("gram", "block", "differs").agg(F.sum("places").alias("n"), F.min("text_id").alias("speaker"))
    many = kinds.where("differs").groupBy("gram").agg((F.count("*") > in_memory).alias("many")).where("many")
    kinds = checkpointed(kinds.join(many, "gram", "left"))
    speaks = F.col("differs") & (F.col("text_id") == F.col("speaker"))
    alone = F.col("n") == 1
    told = checkpointed(
        rest.select("gram", "block", "text_id").distinct().join(kinds, ["gram", "block"]).groupBy("text_id").agg(
            F.collect_list(F.when(~alone, F.col("block"))).alias("blocks"),
            F.collect_list(F.when(speaks & F.col("many").isNull(), F.struct("block", alone.alias("alone")))).alias("compare"),
            F.collect_list(F.when(speaks & F.col("many"), F.struct("block", alone.alias("alone")))).alias("compare_many"),
        )
    )

    # Last digits: windows of the blocks that differ.
    def edges(column: str) -> DataFrame:
        named = told.where(F.size(column) > 0).select("text_id", F.col(column).alias("compare"))
        return edge_blocks(texts.join(named, "text_id"), passage, gram, words)

    ranges = repeated_edges(edges("compare"), passage)
    if not kinds.where("many").isEmpty():
        ranges = ranges.unionByName(repeated_windows(edges("compare_many"), passage))
    ranges = ranges.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    marks = told.select("text_id", "blocks").join(ranges, "text_id", "left")

    @F.arrow_udf(FOUND)
    def covered(texts: pa.Array, repeated: pa.Array, more: pa.Array) -> pa.Array:
        found, rest = [], []
        for text, known_blocks, edge_ranges in zip(texts, repeated, more):
            known_blocks, edge_ranges = known_blocks.as_py() or [], edge_ranges.as_py() or []
            starts, ends = (np.array([r[k] for r in edge_ranges], np.int64) for k in ("start", "end"))
            text = (text.as_py() or "") if known_blocks or edge_ranges else ""
            if known_blocks:
                _, whole, first, end = blocks(searched(text, words), passage, gram)
                hit = np.isin(whole, known_blocks)
                starts, ends = np.concatenate([starts, first[hit]]), np.concatenate([ends, end[hit]])
            ranges = places_of_words(text, union(starts, ends)) if words else union(starts, ends)
            found.append([{"start": a, "end": b} for a, b in ranges])
            rest.append(without(text.encode(), ranges, whole_characters) if ranges else None)
        return pa.StructArray.from_arrays([pa.array(found, ARROW_RANGES), pa.array(rest, pa.binary())], FOUND.names)

    # Texts meet Python once here: a second function would need a worker of its own in each task.
    return texts.join(marks, "text_id", "left").select("row", covered("row.text", "blocks", "ranges").alias("found")).select(
        "row", "found.*"
    )


def cut_repeated(docs: DataFrame, passage: int = PASSAGE_BYTES, gram: int = GRAM_BYTES, words: bool = False) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; all columns stay, a null text too."""
    found = repeated_passages(docs, passage, gram, whole_characters=True, words=words)
    text = F.coalesce(F.col("rest").cast("string"), F.col("row.text")).alias("text")
    return found.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes and runs of repeated passages are removed, a digest of the rest, and its text.

    The text stands under its name in the documents, so that the result can take their place.
    Where a cut halves a character, it has a replacement character for what is left of it.
    """
    found = repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
    length = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, r: total + r.end - r.start)
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    return found.select(
        "row.doc_id",
        F.octet_length(data).cast("long").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("rest", data), 256).alias("kept_sha256"),
        F.make_valid_utf8(F.coalesce("rest", data).cast("string")).alias("text"),
    )
