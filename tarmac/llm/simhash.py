"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints link if few of their bits differ.  Candidates come from a ring of segments: if two
fingerprints differ in at most ``d`` of 64 bits, then from some segment on, every chain of
consecutive segments holds no more than its proportional share of ``d`` differences.  Short
chains must therefore be equal, and they and half of the chain behind them make the join key.
The longer chains prune what the key lets through, before all bits are compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import checkpointed, read_corpus
from tarmac.llm.components import component_roots

SHINGLE_WORDS = 3
MOST_BITS = 2
SEGMENTS = 16
HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if over half of the text's word shingles have it in their hash."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashed = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, runs)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashed), BLOCK):
        bits = np.unpackbits(hashed[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashed), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number; 0 for a null text."""

    @F.arrow_udf(T.LongType())
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())

    return compute(text.cast("binary"))


def rotated(number: Column, bits: int) -> Column:
    """A 64-bit number turned left, so that its ring of segments starts ``bits`` later."""
    return F.shiftleft(number, bits).bitwiseOR(F.shiftrightunsigned(number, 64 - bits)) if bits else number


def linked_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs of different fingerprints with at most ``most_bits`` differing bits.

    ``distinct`` has each fingerprint once, in the column ``fingerprint``.  As fingerprints are
    distinct, the number of partners of each is bounded by the number of bits, not by the data.
    """
    if 64 % segments or most_bits >= segments:
        raise ValueError("segments must divide 64 and outnumber the bits that may differ")
    width = 64 // segments
    equal = -(-segments // most_bits) - 1 if most_bits else segments
    # The longest chain that may hold one difference: one half of what follows ``equal`` is equal too.
    one = min(segments, -(-2 * segments // most_bits) - 1) if most_bits else segments
    half = (one - equal) // 2
    parts = [(equal, half), (equal + half, one - equal - half)] if half else [(equal, 0)]
    keys = []
    for start in range(segments):
        ring = rotated(F.col("fingerprint"), start * width)
        head = F.shiftrightunsigned(ring, 64 - equal * width)
        for part, (first, length) in enumerate(parts):
            next_bits = F.shiftrightunsigned(F.shiftleft(ring, first * width), 64 - length * width) if length else F.lit(0).cast("long")
            keys.append(F.struct(F.lit(2 * start + part).alias("chain"), head.alias("head"), next_bits.alias("next")))
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct.repartition(partitions, "fingerprint")  # few bytes, but many keys each
    keyed = spread.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    # Spark takes the keys for as few rows as the fingerprints, and would send them all through its driver.
    other = keyed.withColumnRenamed("fingerprint", "other").hint("merge")
    pairs = keyed.join(other, ["chain", "head", "next"]).where("fingerprint < other")
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    turn = f"chain div 2 * {width}"  # Spark's shifts take it modulo 64, so no turn needs no case of its own
    ring = F.expr(f"shiftleft(fingerprint ^ other, {turn}) | shiftrightunsigned(fingerprint ^ other, 64 - {turn})")
    within_share = F.lit(True)
    for length in range(equal + 1, segments):
        share = length * most_bits // segments
        within_share &= F.bit_count(F.shiftrightunsigned(ring, 64 - length * width)) <= share
    return pairs.where(within_share).where(F.bit_count(differing) <= most_bits).select("fingerprint", "other").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash of its text, which tells rows
    with equal or null ids apart), ``fingerprint`` and ``component``, the least fingerprint of
    its group.  Documents without words have fingerprint 0 and form one group.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_key"), fingerprints(text, shingle_words).alias("fingerprint"))
    docs = checkpointed(docs)
    distinct = docs.select("fingerprint").distinct()
    roots = component_roots(linked_fingerprints(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    return docs.join(roots, "fingerprint", "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("root", "fingerprint").alias("component")
    )


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all its columns.

    Of rows with the same id and text, one stays.  Rows without an id stay only where nothing
    else is in their group.
    """
    groups = near_duplicate_groups(docs, shingle_words, most_bits)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    per_row = groups.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    kept = checkpointed(
        per_row.groupBy("component").agg(F.min_by(F.struct("doc_id", "text_key", "rows"), order).alias("kept")).select("kept.*")
    )
    own = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))

    def rows(of: DataFrame) -> DataFrame:
        return docs.join(of, docs["doc_id"].eqNullSafe(of["doc_id"]) & (own == of["text_key"]), "left_semi")

    single = rows(kept.where("rows = 1"))
    repeated = kept.where("rows > 1")
    return single if repeated.isEmpty() else single.union(rows(repeated).dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its group of near duplicates."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    # Written first, it leaves Spark free to split a component with very many documents.
    least = checkpointed(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return groups.join(least, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
