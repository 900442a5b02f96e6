"""Stupid-backoff scores against a plain dictionary version."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from cartlens.llm import ngram_scores


def plain_scores(texts, corpus):
    lists = [(t or "").lower().split() for t in corpus]
    words = Counter(w for ws in lists for w in ws)
    pairs = Counter(p for ws in lists for p in zip(ws, ws[1:]))
    total = sum(words.values())
    scores = []
    for text in texts:
        ws = (text or "").lower().split()
        logs = [math.log((words[w] or 1) / total) for w in ws[:1]]
        for a, b in zip(ws, ws[1:]):
            logs.append(math.log(pairs[a, b] / words[a] if pairs[a, b] else ngram_scores.BACKOFF * (words[b] or 1) / total))
        scores.append((len(ws), sum(logs) / len(logs) if logs else None))
    return scores


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_white_space_at_the_end_belongs_to_no_word(blank):
    texts = ["a b" + blank, blank + "b", "b" + blank * 2, blank, blank + "a" + blank]
    words, owner = ngram_scores.hashed_words(pa.array(texts))
    a, b = ngram_scores.hashed_words(pa.array(["a b"]))[0]
    assert words.tolist() == [a, b, b, b, a]
    assert owner.tolist() == [0, 0, 1, 2, 4]


@pytest.mark.parametrize("broadcast_grams", [0, 4, 1000])
def test_scores_match_the_definition(spark, broadcast_grams):
    corpus = ["the cat sat on the mat", "The cat ran", "a dog  sat on\nthe mat", None, "", "x " * 3000]
    texts = ["the cat sat", "a bird", "The", None, "  ", "on the mat on the mat", "x " * 5000]
    frame = lambda rows: spark.createDataFrame([(k, t, "z") for k, t in enumerate(rows)], "doc_id long, text string, word string")
    found = {r["doc_id"]: r for r in ngram_scores.backoff_scores(frame(texts), frame(corpus), broadcast_grams=broadcast_grams).collect()}
    for k, (count, score) in enumerate(plain_scores(texts, corpus)):
        assert found[k]["words"] == count
        assert found[k]["score"] == (None if score is None else pytest.approx(score))


@pytest.mark.parametrize("broadcast_grams", [0, 4, 1000])
@pytest.mark.parametrize("own", [True, False])
def test_a_corpus_scores_itself(spark, monkeypatch, own, broadcast_grams):
    monkeypatch.setattr(ngram_scores, "BYTES_AT_ONCE", 20)
    texts = ["the cat sat", "the cat ran", None, "ran", "", "the the the cat", "x " * 500, "once only", "the cat sat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    options = {"broadcast_grams": broadcast_grams}
    scores = ngram_scores.own_scores(docs, **options) if own else ngram_scores.backoff_scores(docs, docs, **options)
    found = {r["doc_id"]: r["score"] for r in scores.collect()}
    for k, (_, score) in enumerate(plain_scores(texts, texts)):
        assert found[k] == (None if score is None else pytest.approx(score))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    assert ngram_scores.backoff_scores(none, one).count() == 0
    assert ngram_scores.backoff_scores(one, none).count() == 2
    assert ngram_scores.own_scores(none).count() == 0


def test_texts_of_one_id_are_scored_together(spark):
    texts = ["the cat sat", "the cat", None]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    (row,) = ngram_scores.backoff_scores(docs, docs).collect()
    plain = [(n, s) for n, s in plain_scores(texts, texts) if n]
    assert row["words"] == 5
    assert row["score"] == pytest.approx(sum(n * s for n, s in plain) / 5)
