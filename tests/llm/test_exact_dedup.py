"""Exact de-duplication against a plain dictionary of texts."""

import hashlib

import numpy as np
import pytest

from cartlens.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string"


def resolved(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows: copies, a null and an empty text, a repeated row, and a column named like a working one.
    texts = ["a", "b", "a", None, "", "x" * 50_000, "a", "b ", "é"]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(8, "é", "extra")]
    return spark.createDataFrame(rows, SCHEMA)


def test_largest_id_of_equal_texts_stays(docs):
    index = exact_dedup.build_index(docs)
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    expected, seen = [], set()
    for doc_id, text in rows:
        stays = max(groups[text])
        kept = doc_id == stays and text not in seen
        if kept:
            seen.add(text)
        expected.append((doc_id, stays, len(groups[text]), kept, hashlib.sha256(text.encode()).hexdigest()))
    assert resolved(exact_dedup.resolve(docs, index)) == sorted(expected, key=str)


def test_texts_unknown_to_the_index_are_grouped_among_themselves(spark, docs):
    index = exact_dedup.build_index(docs)
    fresh = spark.createDataFrame([(100, "new"), (101, "new"), (102, "a")], "doc_id long, text string")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.resolve(fresh, index).collect()}
    assert found == {100: (101, 2, False), 101: (101, 2, True), 102: (6, 3, False)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    index = exact_dedup.build_index(none)
    assert exact_dedup.resolve(none, index).count() == 0
    assert exact_dedup.resolve(docs, index).where("kept").count() == 6


def test_every_key_gets_a_slot_of_its_own():
    hashes = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 1000)
    seeds, taken = exact_dedup.perfect_hash(hashes)
    assert sorted(taken) == list(range(1000))
    for slot, at in enumerate(taken):
        key = int(hashes[at])
        seed = seeds[key % len(seeds)]
        assert slot == (-1 - seed if seed < 0 else exact_dedup._slot_of(key % 2**64, seed, 1000))


def test_keys_of_equal_hash_stay_out_of_the_index():
    hashes = np.array([5, 5, 6, 7, 8], dtype=np.int64)
    _, taken = exact_dedup.perfect_hash(hashes)
    assert not {0, 1} & set(taken)
