"""Source mixing: every deadline is met and every row has its place."""

import random
from collections import Counter

import pytest

from cartlens.llm import mixing


@pytest.mark.parametrize("seed", range(20))
def test_sources_stay_within_a_block_of_their_weight(seed):
    rng = random.Random(seed)
    weights = {str(k): rng.random() ** 3 + 1e-9 for k in range(rng.randrange(1, 30))}
    counts = mixing.block_counts(weights, 500)
    schedule = mixing.cycle_schedule(counts)
    assert sorted(slot for slots in schedule.values() for slot in slots) == list(range(500))
    placed = Counter()
    order = {slot: name for name, slots in schedule.items() for slot in slots}
    for slot in range(500):
        placed[order[slot]] += 1
        assert all(abs(placed[s] - (slot + 1) * n / 500) < 1 for s, n in counts.items())


def test_more_sources_than_slots_get_a_slot_each():
    assert mixing.block_counts({str(k): k for k in range(10)}, 4) == {str(k): 1 for k in range(10)}


def test_every_row_has_a_place_of_its_own(spark):
    rng = random.Random(1)
    rows = [(k, "x" * rng.randrange(200), rng.choice("aaaab"), "old") for k in range(2000)]
    rows += [(None, None, None, "old"), (7, "", "c", "old"), (7, "", "c", "old"), (8, "y" * 9000, "c", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    found = mixing.mix_sources(docs, block_bytes=1000, cycle_slots=16).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = sorted((r["place"], len(r["text"] or "") + 1) for r in found if r["source"] == source)
        ends = 0
        for place, size in own:
            assert place == ends
            ends += size
    owners = {}
    for r in found:
        assert r["block"] == r["place"] // 1000
        assert owners.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])


def test_small_sources_weigh_more_than_their_size(spark):
    # Source a has 16 times the text of b, so it weighs 16 ** 0.7 = 7 times as much.
    rows = [(k, "x" * 99, "b" if k % 17 == 0 else "a") for k in range(17 * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    early = Counter(r["source"] for r in mixing.mix_sources(docs, block_bytes=100).where("slot < 800").collect())
    assert early["a"] + early["b"] == 800 and abs(early["b"] - 800 / (1 + 16**mixing.SIZE_POWER)) < 2


def test_given_weights_and_kept_columns(spark):
    rows = [(k, "x" * 99, "ab"[k % 2], "s", "p") for k in range(400)] + [(900, "x", "unknown", "s", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string, place string")
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1}, block_bytes=100, cycle_slots=4)
    early = Counter(r["source"] for r in mixed.where("slot < 100").collect())
    assert early == {"a": 75, "b": 25}
    ordered = mixing.in_mixed_order(docs, {"a": 3, "b": 1})
    assert ordered.columns == docs.columns
    found = ordered.collect()
    assert len(found) == 401 and found[-1]["source"] == "unknown" and found[0]["slot"] == "s"
    assert mixing.mix_sources(docs.limit(0)).count() == 0
