"""Packing: plans are gapless and near the lower bound, ids equal the tokenizer's own."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.packing import pack_documents, pack_pieces, plan_sequences, token_pieces


def placed(plan):
    """Every planned piece as (length, rank, sequence, offset)."""
    for length, rank, pieces, first, each, base in plan:
        for k in range(pieces):
            yield length, rank + k, first + k // each, base + k % each * length


def check_gapless(items, capacity):
    by_sequence = defaultdict(list)
    for length, sequence, offset in items:
        by_sequence[sequence].append((offset, length))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    counts = Counter(rng.choice([rng.randint(1, capacity), rng.randint(1, max(1, capacity // 4))]) for _ in range(rng.randint(1, 400)))
    items = list(placed(plan_sequences(dict(counts), capacity)))
    assert Counter(i[0] for i in items) == counts
    assert all(sorted(i[1] for i in items if i[0] == n) == list(range(c)) for n, c in counts.items())
    used = check_gapless([(n, s, o) for n, _, s, o in items], capacity)
    total = sum(n * c for n, c in counts.items())
    halves = sum(c for n, c in counts.items() if 2 * n > capacity)
    assert used <= max(-(-total // capacity), halves) * 1.25 + 1


def test_large_pieces_are_matched_in_pairs():
    plan = plan_sequences({60: 2, 40: 2, 35: 1, 5: 1}, 100)
    assert len({s for _, _, s, _ in placed(plan)}) == 3


def test_documents_are_cut_and_hold_the_tokenizers_ids(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    texts = {
        1: "A cat sat.", 2: "", 3: None, 4: "word " * 90, 5: "  two  spaces\n\nand\tlines\r\n", 6: "It's Straße ΣΑΣ á ́x",
        7: "<|endoftext|> x\x1c!\x1cy \x85 　z", 8: "A cat sat.",
    }
    docs = spark.createDataFrame([*texts.items(), (None, "no id"), (8, "A cat sat.")], "doc_id long, text string")
    docs = docs.withColumn("length", docs.doc_id).withColumn("piece", docs.text)
    rows = pack_documents(docs, path, 32).collect()
    assert check_gapless([(r.length, r.sequence_id, r.offset) for r in rows], 32) <= 10
    assert len([r for r in rows if r.doc_id == 8]) == 2 and len([r for r in rows if r.doc_id is None]) == 1
    for doc_id in range(1, 8):
        ids = [*own.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        parts = [ids[i : i + 32] for i in range(0, len(ids), 32)]
        assert got == [(k, 32 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = token_pieces(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert pack_pieces(pieces).count() == 0
