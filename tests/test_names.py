"""Similar product names against a comparison of all pairs."""

import itertools
import random
import unicodedata

import pyarrow.parquet as pq
import pytest

from cartlens.operators.similarity import similar_sets
from cartlens.plans import names


def plain(products, least=0.75):
    words = {}
    for product, name in products:
        found = set(unicodedata.normalize("NFC", name or "").lower().split())
        if found:
            words[product] = found
    pairs = {}
    for a, b in itertools.combinations(sorted(words), 2):
        similarity = len(words[a] & words[b]) / len(words[a] | words[b])
        if similarity >= least:
            pairs[a, b] = similarity
    return pairs


def found(spark, products, **options):
    table = spark.createDataFrame(products, "product_id long, product_name string")
    rows = names.similar_product_names(table, **options).collect()
    pairs = {(r["product_a"], r["product_b"]): r["similarity"] for r in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_spelling_variants_are_the_same_name(spark):
    # Made-up names of one product, two near ones and odd ones.
    same = ["Café Crème, 9\" Round", "café  CRÈME, 9\" round", " round 9\" crème, café", "Café café crème, 9\" Round\t"]
    products = [(k, n) for k, n in enumerate([*same, "Café Crème, 9\"", "Café Crème 9\" Round", None, "", "  ", "-", "-"])]
    pairs = found(spark, products)
    assert pairs == plain(products)
    assert all(pairs[k] == 1 for k in itertools.combinations(range(4), 2)) and pairs[0, 4] == 0.75 and pairs[9, 10] == 1


@pytest.mark.parametrize("least", [0.3, 0.6, 0.75, 0.8, 1.0])
def test_random_sets_equal_brute_force(spark, least):
    rng = random.Random(int(least * 100))
    words = [f"w{k}" for k in range(40)]
    products = [(k, " ".join(words[int(40 * rng.random() ** 2)] for _ in range(rng.randrange(1, 9)))) for k in range(300)]
    assert found(spark, products, least=least) == pytest.approx(plain(products, least))


def test_catalog(spark, odd):
    table = pq.read_table(f"{odd}/products.parquet", columns=["product_id", "product_name"]).to_pydict()
    products = list(zip(*table.values()))
    rows = names.similar_product_names_job(spark, odd).collect()
    assert {(r["product_a"], r["product_b"]): r["similarity"] for r in rows} == pytest.approx(plain(products))


def test_least_similarity_must_be_positive(spark):
    with pytest.raises(ValueError):
        similar_sets(spark.createDataFrame([(["a"],)], "words array<string>"), 0)
