"""Benchmark passages in documents against a search for every single window."""

import random
import re

import pytest

from cartlens.llm import decontamination

ITEMS = "item_id long, text string, doc_id string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """(number of words, words hit, items) by looking for every window of every item at every word."""
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1) if item else ():
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add("" if name is None else str(name))
    return len(doc), hit, sorted(found)


def made_up_texts():
    """Items of few distinct words, so that runs repeat and overlap, and documents that quote them."""
    rng = random.Random(5)
    say = lambda n, letters: rng.choice([" ", ", ", "\n"]).join(rng.choices(letters, k=n))
    items = [(k, say(rng.randrange(0, 14), ["a", "B", "c", "é", "7", "漢x"])) for k in range(25)]
    items += [(30, None), (31, ""), (32, items[3][1]), (3, items[3][1]), (None, "Q r s t u v"), (33, "zz")]
    docs = [say(rng.randrange(0, 80), ["A", "b", "c", "É", "é", "7", "漢x"]) for _ in range(60)]
    docs += [f"{say(30, 'mnop')} {items[k][1]}! {say(9, 'mnop')}" for k in range(12)]
    docs += [None, "", "q R s, t u v", "zz", "zz zz zz", docs[0]]
    return items, docs


@pytest.mark.parametrize("item_chars", [decontamination.ITEM_CHARS, 150])
def test_every_window_is_found(spark, item_chars):
    items, texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    found = decontamination.contamination(docs, bench, window=5, item_chars=item_chars).collect()
    assert len(found) == len(texts)
    for row in found:
        n, hit, names = plain(texts[row["doc_id"]], items, 5)
        assert (row["n_words"], row["items"]) == (n, names)
        stretches = list(zip(row["starts"], row["ends"]))
        assert {w for a, b in stretches for w in range(a, b)} == hit and sum(b - a for a, b in stretches) == len(hit)


def test_passages_are_cut_and_hopeless_documents_dropped(spark):
    passage = "One two three four five"
    rows = [
        (1, f"Before it: {passage}! After this come more words.", "x"),
        (1, f"Before it: {passage}! After this come more words.", "x"),
        (None, f"{passage} six", "x"),
        (2, "Nothing here, one two three four.", "y"),
        (3, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    bench = spark.createDataFrame([(1, f"zero {passage.upper()}", "x")], ITEMS)
    found = decontamination.decontaminate(docs, bench, window=4)
    assert found.columns == docs.columns
    mended = (1, "Before it: ! After this come more words.", "x")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([mended, mended, (3, None, None)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontamination.contamination(docs, none).collect()] == [(1, 2, [], [], [])]
    assert decontamination.contamination(docs.limit(0), none).count() == 0
    assert decontamination.decontaminate(docs, none).collect() == docs.collect()
