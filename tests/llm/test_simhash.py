"""Near duplicates: fingerprints follow their definition, links and groups equal brute force."""

import random
from collections import defaultdict

import pytest
import xxhash

from tarmac.llm.components import component_roots
from tarmac.llm.simhash import fingerprint, linked_fingerprints, near_duplicate_groups, one_per_group

SIGNED = 1 << 63


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >= SIGNED) * 2 * SIGNED


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 4, 50, 400]:
        text = " ".join(rng.choice(["Ab", "é", "c\t", "d e", "\x1f"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("most_bits, segments", [(2, 16), (1, 8), (3, 16), (5, 32), (0, 4), (2, 4)])
def test_no_link_is_missed(spark, most_bits, segments):
    rng = random.Random(most_bits)
    numbers = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(8):
            near = base
            for _ in range(rng.randint(0, 4)):
                near ^= 1 << rng.randrange(64)
            numbers.add(near - (near >= SIGNED) * 2 * SIGNED)
    df = spark.createDataFrame([(n,) for n in numbers], "fingerprint long")
    found = {(r.fingerprint, r.other) for r in linked_fingerprints(df, most_bits, segments).collect()}
    mask = 2 * SIGNED - 1
    assert found == {(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) & mask).bit_count() <= most_bits}


def test_keys_are_not_broadcast(spark):
    found = linked_fingerprints(spark.createDataFrame([(n,) for n in range(9)], "fingerprint long"))
    assert found.count() == 28
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60) if i % 20] + [(100, i) for i in range(101, 140)] + [(7, 7), (30, 25)]
    rng.shuffle(links)
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: next(s for s in (1, 21, 41) if s <= i < s + 20) for i in range(1, 61)} | dict.fromkeys(range(100, 140), 100)
    assert roots == {n: r for n, r in expected.items() if n != r}


def test_groups_and_survivors_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(900))
    rows = [(3, long), (1, long + " x"), (2, "other words"), (2, "other words"), (None, "no id"), (None, "none either"), (5, None), (4, ""), (6, " \n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    groups = defaultdict(list)
    for r in near_duplicate_groups(docs).collect():
        groups[r.component].append(r.doc_id)
    assert sorted(map(len, groups.values())) == [1, 1, 2, 2, 3]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id"), (0, "none either"), (1, long + " x"), (2, "other words"), (4, "")]
    assert one_per_group(docs.limit(0)).count() == 0
