"""SimHash fingerprints, pair search and components against brute force."""

import random
import re

import pytest
import xxhash

from cartlens.llm import components, simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text",
    [None, "", " \t\n", "One", "one TWO", "a b c", "a b c d a b c", "Été ÉTÉ  x\x0by z", "the of and " * 3000],
)
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_pairs_are_those_of_brute_force(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in list(values):
        for flips in (1, 2, 3, 4):
            values.append(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = sorted({v - (v >> 63 << 64) for v in values})
    expected = {
        (a, b) for k, a in enumerate(values) for b in values[k + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "simhash long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_components_of_stars_chains_and_loops(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(500), rng.randrange(500)) for _ in range(250)]
    pairs += [(k, k + 1) for k in range(1000, 1100)] + [(2000, 2000 + k) for k in range(100)] + [(3, 3)]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = components.connected(spark.createDataFrame(pairs, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {x: find(x) for x in root}


def test_no_pairs_give_no_components(spark):
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_survivors_of_odd_rows(spark):
    # Made-up rows: copies, texts without words, a missing id, a repeated row and one id with two texts.
    long = " ".join(f"w{k}" for k in range(400))
    rows = [(5, long, "x"), (4, long.upper(), "x"), (7, None, "x"), (6, " ", "x"), (None, long, "x")]
    rows += [(9, "other words here", "x"), (9, "other words here", "x"), (9, "not the same text at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = [(r["doc_id"], r["component"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(5, 4), (4, 4), (7, 6), (6, 6), (None, 4), (9, 9), (9, 9), (9, 9)], key=str
    )
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 4 and texts.count("other words here") == 1 and "not the same text at all" in texts
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
