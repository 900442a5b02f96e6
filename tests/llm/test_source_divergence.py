"""The divergence audit against a plain version that compares the sources term by term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cartlens.llm import source_divergence as sd


def plain(rows, least, top):
    groups, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = set()
    for lang, documents in having.items():
        kept = [t for t, n in documents.items() if n >= least]
        whole = sum((c for (l, _), c in groups.items() if l == lang), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(whole)
        p = {s: shares(c) for (l, s), c in groups.items() if l == lang}
        for s in p:
            pairs = {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in p if o != s}
            terms = {t: p[s][t] - q[t] for t in kept if groups[lang, s][t] and p[s][t] > q[t]}
            for part, found, most in (("pair", pairs, len(p)), ("term", terms, top)):
                ranked = sorted(found.items(), key=lambda i: (-i[1], i[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def made_up_rows():
    """Random words, common ones more often, from two languages and a few odd rows."""
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("Ka", "lo", "Émi", "ST", "漢") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "a", "b", "c", "É", None])
        some = [words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(60))]
        rows.append((rng.choice([" ", "7", "\x00", "'"]).join(some), lang, source))
    rows += [(None, "en", "empty"), ("", "en", "void"), ("alone", "de", "one"), ("", "de", "two"), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("per_slice, per_block", [(sd.SLICE_TERMS, sd.SOURCES_PER_BLOCK), (70, 2)])
def test_values_and_ranks_are_those_of_the_plain_version(spark, monkeypatch, per_slice, per_block):
    monkeypatch.setattr(sd, "SLICE_TERMS", per_slice)
    monkeypatch.setattr(sd, "SOURCES_PER_BLOCK", per_block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    found = sd.source_divergence(docs.repartition(3), least_documents=8, top_terms=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 8, 5)


def test_terms_are_handed_on_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(f"t{k % 7} u{k}", "en", "s") for k in range(50)], "text string, lang string, source string").coalesce(1)
    whole = sorted(map(tuple, sd.term_counts(docs).collect()))
    monkeypatch.setattr(sd, "TERMS_AT_ONCE", 5)
    assert sorted(map(tuple, sd.term_counts(docs).collect())) == whole


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
