"""Edit-distance fingerprints: neighbours, likeness and near texts."""

import hashlib
import random
import string

from cartlens.llm import edit_embedding


def text(rng, size):
    return "".join(rng.choices(string.ascii_lowercase + "  é漢", k=size))


def test_neighbours_and_edited_texts(spark):
    rng = random.Random(1)
    rows = [(k * 7 % 101, text(rng, rng.randrange(400)), "x") for k in range(101)]
    rows[3] = (rows[3][0], None, "x")
    found = {r["doc_id"]: r for r in edit_embedding.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string, run string")).collect()}
    order = sorted(((k, t or "") for k, t, _ in rows), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, own), (_, following) in zip(order, order[1:] + order[:1]):
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert found[doc_id]["n_chars"] == len(own)
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id]["fingerprint"], found[doc_id]["edited_fingerprint"]) == tuple(
            p.decode() for p in edit_embedding.embed([own, edited])
        )
        if len(own) > 150:
            assert found[doc_id]["near_edited"] > 0.5 > found[doc_id]["near_next"]


def test_one_row_follows_itself_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    row = edit_embedding.edit_likeness(docs).first()
    assert row["near_next"] == 1.0 and row["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest()
    assert edit_embedding.edit_likeness(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, text string")
    found = edit_embedding.edit_likeness(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1)]


def test_likeness_falls_with_the_number_of_edits():
    rng = random.Random(2)
    base = text(rng, 3000)
    versions = [base]
    for edits in (3, 100):
        changed = list(base)
        for _ in range(edits):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randrange(2)] = rng.choice(string.ascii_uppercase)
        versions.append("".join(changed))
    prints = edit_embedding.embed([*versions, text(rng, 3000)])
    near = [edit_embedding.likeness(prints[0], p) for p in prints]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.8 and near[-1] < 0.2


def test_near_texts_are_grouped(spark):
    rng = random.Random(3)
    texts = [text(rng, 600) for _ in range(40)]
    texts += [t[:500] + "#" + t[501:] for t in texts[:20]]
    prints = [p.decode() for p in edit_embedding.embed(texts)]
    found = dict(map(tuple, edit_embedding.near_texts(spark.createDataFrame([(p,) for p in prints], "fingerprint string")).collect()))
    together = sum(p in found and found[p] == found.get(q) for p, q in zip(prints[:20], prints[40:]))
    assert together >= 18 and not set(prints[20:40]) & set(found)


def test_recall_against_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for size in (40, 90, 170, 400, 1100, 4000):
        for _ in range(15):
            base = text(rng, size + rng.randrange(size // 2))
            for _ in range(2):
                at = rng.randrange(len(base))
                texts.append(base[:at] + rng.choice(["", "#", "##"]) + base[at + 1 :])
    prints = edit_embedding.embed(texts)
    found = dict(map(tuple, edit_embedding.near_texts(spark.createDataFrame([(p.decode(),) for p in prints], "fingerprint string")).collect()))
    pairs = [(a, b) for k, a in enumerate(prints) for b in prints[:k] if a != b and edit_embedding.likeness(a, b) >= edit_embedding.LEAST_LIKENESS]
    together = sum(found.get(a.decode(), 0) == found.get(b.decode(), 1) for a, b in pairs)
    assert len(pairs) > 50 and together >= 0.9 * len(pairs)
    assert edit_embedding.near_texts(spark.createDataFrame([], "fingerprint string")).count() == 0
