"""Vector codes and codebooks against plain whole-number clustering."""

import math
import random

import numpy as np
import pytest

from cartlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of ``vectors`` (id to list), computed one part at a time."""
    ints = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(ints.values()))) // parts
    cut = {i: [tuple(v[k * width : (k + 1) * width]) for k in range(parts)] for i, v in ints.items()}
    books = [[v[part] for v in list(cut.values())[:entries]] for part in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda book, part: min(range(len(book)), key=lambda e: (apart(book[e], part), e))
    for _ in range(rounds):
        for part, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[near(book, v[part])].append(v[part])
            books[part] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for e, m in zip(book, members)]
    codes = {i: [near(book, p) for book, p in zip(books, v)] for i, v in cut.items()}
    errors = {i: sum(apart(books[k][c], cut[i][k]) for k, c in enumerate(code)) for i, code in codes.items()}
    return codes, errors, books


def test_codes_errors_and_codebooks_are_those_of_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", 37)
    rng = random.Random(1)
    # float32 numbers, so that both versions see the same ones; some vectors repeat.
    vectors = {i: np.float32([rng.gauss(0, 0.3) for _ in range(24)]).tolist() for i in range(5, 400)}
    vectors |= {i: vectors[i - 300] for i in range(400, 450)}
    odd = [(1, None), (2, [float("nan")] * 24), (3, [None] + [0.0] * 23), (4, [float("inf")] * 24), (900, [0.5] * 16), (901, []), (902, [3e38] * 24)]
    rows = [(i, v, i % 3 or None, "x") for i, v in [*vectors.items(), *odd]]
    rng.shuffle(rows)
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=9, rounds=5)
    codes, errors, expected = plain(vectors, 4, 9, 5)
    assert books.tolist() == [[list(e) for e in book] for book in expected]
    assert {r["vec_id"]: (list(r["code"]), r["error"], r["label"]) for r in found.collect()} == {
        i: (codes[i], errors[i], i % 3 or None) for i in vectors
    }


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_or_no_vectors(spark, count):
    rows = [(k, [float(k)] * 8, None, "x") for k in range(count)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((list(r["code"]), r["error"]) for r in found.collect()) == [([k] * 8, 0) for k in range(count)]
    assert books.shape[:2] == (8, count)


def test_registered_columns(spark, tmp_path):
    rng = random.Random(2)
    rows = [(k, [rng.random() for _ in range(8)], k % 2 or None, "x") for k in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes_job(spark, str(tmp_path)).collect()
    codes, errors, books = plain({k: np.float32(v).tolist() for k, v, _, _ in rows}, 8, 16, 6)
    of_label = {half: sum(e for k, e in errors.items() if k % 2 == half) for half in (0, 1)}
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found} == {
        k: (bytes(codes[k]).hex(), errors[k], of_label[k % 2]) for k in errors
    }
    assert len({r["codebooks_sha256"] for r in found}) == 1
