"""Similarity digests of texts from their most improbable byte windows.

Windows are ranked by how little they repeat bytes, that is by entropy: the higher it is, the
rarer such a window and the more it says about its text.  Windows that rank first among their
neighbours are features.  They go into a chain of Bloom filters of fixed size, and two texts are
as alike as the bits that their filters share, beyond those shared by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import ids_and_texts, read_corpus
from tarmac.llm.repeats import Hashes, least_in_runs, mixed

WINDOW = 16
#: A feature leads at least ``LEADS`` of the runs of ``NEIGHBOURS`` windows around it.
NEIGHBOURS, LEADS = 32, 8
FILTER_BITS, HASHES, FEATURES_PER_FILTER = 2048, 5, 128
#: Bytes of a text that are ranked at a time.
CHUNK = 1 << 20

#: What one more of ``c`` equal bytes in a window takes from its entropy, in thousandths of a bit.
_c = np.arange(WINDOW + 1, dtype=float)
REPEATED = np.round(1000 * ((_c + 1) * np.log2(_c + 1) - _c * np.log2(np.maximum(_c, 1)))).astype(np.int64)


def repetition(data: np.ndarray) -> np.ndarray:
    """How much each window repeats bytes; it grows as the window's entropy falls."""
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = data[distance:] == data[:-distance]
        earlier[distance:] += same
        later[:-distance] += same
    entered, left = np.cumsum(REPEATED[earlier]), np.cumsum(REPEATED[later])
    result = entered[WINDOW - 1 :].copy()
    result[1:] -= left[: len(data) - WINDOW]
    return result


def features(text: bytes) -> np.ndarray:
    """Hashes of the features of a text, in order; a text shorter than a window is its own feature."""
    if len(text) < WINDOW:
        return Hashes(text).all(len(text))[:1] if text else np.zeros(0, np.uint64)
    found = []
    for at in range(0, len(text) - WINDOW + 1, CHUNK):
        part = text[at : at + CHUNK + WINDOW + NEIGHBOURS - 2]
        if len(part) < WINDOW:
            break
        hashed = Hashes(part).all(WINDOW)
        ranks = (repetition(np.frombuffer(part, np.uint8)).astype(np.uint64) << np.uint64(44)) | (hashed >> np.uint64(20))
        leaders = least_in_runs(ranks, min(NEIGHBOURS, len(ranks)))
        begins = np.flatnonzero(np.concatenate([[True], leaders[1:] != leaders[:-1]]))
        often = np.diff(np.append(begins, len(leaders))) >= min(LEADS, len(leaders))
        found.append(leaders[begins[often]] << np.uint64(20))
    return mixed(np.concatenate(found))


def digest(text: bytes) -> bytes:
    """The chained filters of a text, each of 256 bytes; empty for an empty text."""
    hashed = features(text)
    filters = np.zeros((-(-len(hashed) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    row = np.arange(len(hashed)) // FEATURES_PER_FILTER
    for k in range(HASHES):
        filters[row, ((hashed >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    return np.packbits(filters, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """0 for digests that share no more bits than by chance, 1 for equal ones."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = (np.unpackbits(np.frombuffer(x, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32) for x in sorted((a, b), key=lambda x: (len(x), x)))
    sizes, weight, score = many.sum(axis=1), few.sum(axis=1), 0.0
    for bits, size in zip(few, weight):
        chance, most = size * sizes / FILTER_BITS, np.minimum(size, sizes)
        score += size * float(np.max((many @ bits - chance) / np.maximum(most - chance, 1)))
    return min(1.0, max(0.0, score / float(weight.sum())))


def with_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) to ranges of ids, so that each document meets the next one in its task.

    Each range begins with an id of the table.  The documents that begin a range also go, as
    guests, to the range before; those that begin the first one go to the last.
    """
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    cuts = docs.agg(F.min("place"), F.percentile_approx("place", [i / count for i in range(1, count)], 10 * count)).first()
    begins = sorted({cuts[0] or 0, *(cuts[1] or ())})
    own = F.size(F.filter(F.array(*map(F.lit, begins)), lambda b: b <= F.col("place"))) - 1
    before = F.pmod(own - 1, F.lit(len(begins)))
    seats = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")))
    both = F.concat(seats, F.array(F.struct(before.alias("range"), F.lit(True).alias("guest"))))
    seated = docs.select("*", F.inline(F.when(F.col("place").isin(begins), both).otherwise(seats)))
    return seated.repartition(count // 4, "range").sortWithinPartitions("range", "guest", "place", F.xxhash64("text"))


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document, of its edited text, and their likeness; see ``edited_likeness``."""
    last = None
    for batch in batches:
        rows = []
        for doc_id, text, place, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "range", "guest"))):
            text, place = text.as_py(), place.as_py()
            if guest.as_py() and (last is None or last[2] != place):
                continue  # the range's last document has met its next one
            own = digest(text.encode())
            if last is not None:
                before, before_text, _, before_own = last
                part = len(before_text) // 4
                edited = (before_text[: len(before_text) - part] + text[:part]).encode()
                changed = digest(edited)
                rows.append((before, len(before_text), hashlib.sha256(edited).hexdigest(), before_own.hex(), changed.hex(), likeness(before_own, changed), likeness(before_own, own)))
            last = None if guest.as_py() else (doc_id.as_py(), text, place, own)
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document.

    The edited version has the last quarter replaced by the beginning of the next document in
    order of ``doc_id`` (the first one follows the last).  A null text is empty; rows without an
    id come first, and rows with equal ids follow each other in a fixed order.
    """
    return with_next(ids_and_texts(read_corpus(spark, data_dir))).mapInArrow(compare_with_next, RESULT)
