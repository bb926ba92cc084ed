"""Rank documents for query items by the words they share, rare words counting most.

The words of the items are dealt to owners by rarity.  A bundle of items visits the owners one
after another, the owner of the rarest words first, and carries with it the documents found so
far with their scores.  Each owner adds what its words contribute.  A document is dropped, or not
taken up, only if even the greatest contributions of all later owners cannot bring it among an
item's best, so the result is exact although few documents travel.

Documents are held in shards of bounded size with an inverted list per word; a bundle is in each
shard on its own, so no task holds more than one shard, however frequent a word is.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import checkpointed, ids_and_texts, read_corpus, text_slices
from tarmac.session import work_dir

#: Documents listed for each item.
LISTED = 10
#: Most documents and postings of a shard, and about how many items a bundle has.
SHARD_DOCS, SHARD_POSTINGS, BUNDLE_ITEMS = 8192, 2_000_000, 256
#: Greatest share of the documents that may hold a word of each owner, rarest words first.
OWNERS = (0.002, 0.02, 1.0)
#: Bits of the filter that tells which words of the documents any item may ask for: 1 MB for any number of items.
FILTER_BITS = 1 << 23
#: Up to so many pairs of item and word (about 30 bytes each) are sent to every executor; more are joined by shuffling.
BROADCAST_PAIRS = 300_000
#: A word's weight is multiplied by less than this in any document.
MOST = 1_000_000
#: Words that a worker knows to be asked for or not; beyond it the memory starts afresh.
MEMORY = 1_000_000

#: Bytes of a term: ASCII letters, made small, digits, and all bytes of other characters.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def numbered_items(queries: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, item_id, bundle, terms): one row per item id with a number of its own and its distinct terms."""

    @F.arrow_udf("array<binary>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array((sorted(set(terms_of(t.as_py() or b""))) for t in texts), pa.list_(pa.binary()))

    asked = queries.select(F.col(item_col).alias("item_id"), terms(F.col(text_col).cast("string").cast("binary")).alias("terms"))
    items = asked.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    items = checkpointed(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "terms"))
    bundles = max(1, -(-items.count() // BUNDLE_ITEMS))
    return items.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)))


def asked_words(items: DataFrame) -> np.ndarray:
    """The filter of all items' terms: bit ``hash mod FILTER_BITS`` is set for each."""
    terms = items.select(F.explode("terms").alias("term"))
    places = terms.select(F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS)).alias("place"))
    blocks = places.groupBy(F.expr("place div 64").alias("block"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for row in blocks.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toLocalIterator():
        bits[row.block] = row.bits
    return bits


def inverted_shards(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Inverted lists of the asked words, shard by shard.

    A row with a term lists the documents that hold it by their number in the shard, with the
    term's count and the document's length in terms.  A row without one has the lengths and ids of
    all documents of the shard.  Documents are numbered by ascending id.
    """
    id_type = docs.schema["doc_id"].dataType
    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("term", T.BinaryType()), T.StructField("docs", ints),
        T.StructField("counts", ints), T.StructField("lengths", ints), T.StructField("ids", T.ArrayType(id_type)),
    ])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        seen, wanted = set(), set()
        ids, lengths, numbers, postings = [], array("i"), {}, array("i")

        def closed() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
            place = np.empty(len(ids), np.int32)
            place[order] = np.arange(len(ids), dtype=np.int32)
            sizes = np.frombuffer(lengths, np.int32)
            word, doc, count = np.frombuffer(postings, np.int32).reshape(-1, 3).T if postings else np.empty((3, 0), np.int32)
            by_word = np.lexsort((place[doc], word))
            offsets = np.concatenate([[0, 0], np.cumsum(np.bincount(word, minlength=len(numbers)))]).astype(np.int32)
            # The first row holds the documents themselves.
            first = len(ids)
            own = np.concatenate([[0, first], first + offsets[2:]]).astype(np.int32)

            def lists(of: np.ndarray, at: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(at), pa.array(of.astype(np.int32)))

            sorted_ids = pa.array([ids[i] for i in order], kind)
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(numbers) + 1, shard)),
                pa.array([None, *numbers], pa.binary()),
                lists(place[doc][by_word], offsets),
                lists(count[by_word], offsets),
                lists(np.concatenate([sizes[order], sizes[doc][by_word]]), own),
                pa.ListArray.from_arrays(pa.array(np.array([0] + [first] * (len(numbers) + 1), np.int32)), sorted_ids),
            ], names=schema.names)

        for part, texts in text_slices(batches):
            kind = part.schema.field("doc_id").type
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                words = terms_of(text)
                counts = Counter(words)
                if len(seen) > MEMORY:
                    seen, wanted = set(), set()
                new = counts.keys() - seen
                seen |= new
                for word in new:
                    place = xxhash.xxh64_intdigest(word, seed=42) % FILTER_BITS
                    if asked[place // 64] >> (place % 64) & 1:
                        wanted.add(word)
                for word in wanted.intersection(counts):
                    postings.extend((numbers.setdefault(word, len(numbers)), len(ids), counts[word]))
                ids.append(doc_id)
                lengths.append(len(words))
                if len(ids) >= SHARD_DOCS or len(postings) >= 3 * SHARD_POSTINGS:
                    yield closed()
                    shard += 1
                    ids, lengths, numbers, postings = [], array("i"), {}, array("i")
        if ids:
            yield closed()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(invert, schema)


CARRIED = "bundle long, shard long, item long, docs array<int>, scores array<long>"


def contributions(n_docs: int, n_terms: int, listed: int):
    """The function by which an owner adds to the scores of one bundle in one shard."""

    def add(key: tuple, carried: pa.Table, lists: pa.Table) -> pa.Table:
        floors = {item: (0, None) for item in carried["item"].to_pylist()}
        asked = [row.as_py() for row in lists["items"].combine_chunks()] if lists.num_rows else []
        for items in asked:
            floors.update((i["item"], (i["reached"], i["later"])) for i in items)
        rows = {item: row for row, item in enumerate(floors)}
        docs = [[np.asarray(d.values) for d in t["docs"].combine_chunks()] if t.num_rows else [] for t in (carried, lists)]
        width = 1 + max(int(d.max()) for d in docs[0] + docs[1] if len(d))
        scores = np.zeros((len(rows), width), np.int64)
        if carried.num_rows:
            for item, of, found in zip(carried["item"].to_pylist(), docs[0], carried["scores"].combine_chunks()):
                scores[rows[item], of] = np.asarray(found.values)
        if lists.num_rows:
            columns = (lists[c].combine_chunks() for c in ("counts", "lengths", "weight"))
            for items, of, counts, lengths, weight in zip(asked, docs[1], *columns):
                count = np.asarray(counts.values).astype(np.int64)
                length = 10 + 90 * np.asarray(lengths.values).astype(np.int64) * n_docs // n_terms
                gain = weight.as_py() * (1_000_000_000 * count // (1000 * count + 8 * length))
                for item in items:
                    scores[rows[item["item"]], of] += gain
        out = {"item": [], "docs": [], "scores": []}
        for item, row in rows.items():
            reached, later = floors[item]
            found = np.flatnonzero(scores[row])
            if later is not None and len(found) > listed:
                own = scores[row, found]
                least = max(reached, np.partition(own, -listed)[-listed]) - later
                found = found[own >= least]
                if not later:  # nothing is added any more: equal scores go by document
                    found = np.sort(found[np.argsort(-scores[row, found], kind="stable")[:listed]])
            if len(found):
                out["item"].append(item)
                out["docs"].append(found.astype(np.int32))
                out["scores"].append(scores[row, found])
        bundle, shard = (k.as_py() for k in key)
        n = len(out["item"])
        return pa.table({
            "bundle": pa.array([bundle] * n, pa.int64()), "shard": pa.array([shard] * n, pa.int64()),
            "item": pa.array(out["item"], pa.int64()), "docs": pa.array(out["docs"], pa.list_(pa.int32())),
            "scores": pa.array(out["scores"], pa.list_(pa.int64())),
        })

    return add


def best_documents(
    docs: DataFrame, queries: DataFrame, listed: int = LISTED, item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``listed`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has ``doc_id`` and ``text``; a null or empty text has no terms and is never listed.
    Rows that repeat a document are ranked each on their own; one without an id comes after others
    of the same score.  Rows that repeat an item's id count as one item with all their terms.
    Items that share no term with any document get no rows.
    """
    spark = docs.sparkSession
    items = numbered_items(queries, item_col, text_col)
    path = work_dir(spark, "ranking")
    inverted_shards(ids_and_texts(docs), asked_words(items)).write.parquet(path)
    index = spark.read.parquet(path)
    shards, lists = index.where("term is null"), index.where("term is not null").drop("ids")
    lengths = shards.select(F.explode("lengths").alias("n")).agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    n_docs, n_terms = lengths[0], lengths[1] or 1

    holders = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    rarity = F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)
    owner = F.lit(len(OWNERS) - 1)
    for number, share in reversed(list(enumerate(OWNERS[:-1]))):
        owner = F.when(F.col("df") <= share * n_docs, number).otherwise(owner)
    weighted = checkpointed(
        items.select("item", "bundle", F.explode("terms").alias("term")).join(holders, "term")
        .select("item", "bundle", "term", F.floor(1000 * F.log(rarity)).alias("weight"), owner.alias("owner"))
    )
    small = weighted.count() <= BROADCAST_PAIRS

    carried = spark.createDataFrame([], CARRIED)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"))
    for number in range(len(OWNERS)):
        later = F.sum(F.when(F.col("owner") > number, F.col("weight")).otherwise(0)) * MOST
        last_listed = (
            carried.select("item", F.explode("scores").alias("score"))
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") == listed).select("item", "score")
        )
        bounds = weighted.groupBy("item").agg(later.alias("later")).join(last_listed, "item", "left")
        wanted = (
            weighted.where(F.col("owner") == number).join(bounds, "item").groupBy("bundle", "term", "weight")
            .agg(F.collect_list(F.struct("item", F.coalesce("score", F.lit(0)).alias("reached"), "later")).alias("items"))
        )
        own = lists.join(F.broadcast(wanted) if small else wanted, "term").drop("term")
        stops = carried.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard"))
        carried = checkpointed(stops.applyInArrow(contributions(n_docs, n_terms, listed), CARRIED))

    found = carried.select("shard", "item", F.explode(F.arrays_zip("docs", "scores")).alias("f")).select(
        "shard", "item", F.col("f.docs").alias("doc"), F.col("f.scores").alias("score")
    )
    ids = shards.select("shard", F.posexplode("ids").alias("doc", "doc_id"))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.join(ids, ["shard", "doc"]).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= listed)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, searched among all documents."""
    return best_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
