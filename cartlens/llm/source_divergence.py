"""Audit of how differently the sources of a corpus use words, per language.

Every source of a language gives each frequent term a smoothed probability, which
depends only on how often the source has the term.  So the terms of a source that
have the same count form one bitmap, and two sources are compared bitmap by bitmap:
the bits that two bitmaps share, times the difference of their two probabilities.
Terms that a source lacks are the complement of its bitmaps.

Terms are numbered in slices of a bounded size, and a slice is compared for a
bounded number of sources at a time, so no task grows with the vocabulary or with
the number of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

# A term counts in a language once so many of its documents have it.
LEAST_DOCUMENTS = 30
# Occurrences added to every count, so that no probability is 0.
SMOOTHING = 5
# Probabilities are whole numbers of billionths.
UNIT = 1_000_000_000
# Terms that a source uses more than its language, listed per source.
TOP_TERMS = 50

WORD_BITS = 64
SLICE_TERMS = 64 * WORD_BITS
SOURCES_PER_BLOCK = 32
# Distinct terms that a task counts before it hands them on.
TERMS_AT_ONCE = 500_000

# ASCII letters become lower-case ones and all other ASCII characters blanks; the rest stays.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``documents``): occurrences and documents of every term.

    The empty term stands for the group itself, so that groups without terms have a row too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: dict[tuple, Counter] = defaultdict(Counter)
        having: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in having.items():
                times = n[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array([source] * len(terms), pa.string()),
                        pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                        pa.array([times[t] for t in terms], pa.int64()),
                        pa.array(terms.values(), pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "documents"],
                )
            n.clear()
            having.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                group = having[lang, source]
                held -= len(group)
                n[lang, source].update(terms)
                group.update(set(terms))
                group[b""] += 1
                held += len(group)
                if held > TERMS_AT_ONCE:
                    yield from counted()
                    held = 0
        yield from counted()

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")]
    rows = docs.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    found = rows.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def probability(n: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences over ``terms`` terms, exactly, in billionths."""
    times = (F.col(n) if isinstance(n, str) else n).cast("decimal(24,0)") + SMOOTHING
    every = F.greatest(F.col(total).cast("decimal(24,0)") + SMOOTHING * F.col(terms), F.lit(1))
    return F.call_function("div", times * F.lit(UNIT), every) + 1


def pair_distances(blocks: pd.DataFrame) -> pd.DataFrame:
    """(``lang``, ``source``, ``other``, ``value``) for the pairs of sources of one slice of terms and two blocks.

    A row of ``blocks`` with a ``word`` is a bitmap: the ``bits`` of 64 terms to which
    ``source`` gives the probability ``p``.  One with the word -1 tells the source's
    probability of absent terms, and in ``bits`` the number of terms in the slice.
    """
    sources = blocks[blocks["word"] < 0].sort_values(["block", "source"])
    names, absent = sources["source"].to_numpy(), sources["p"].to_numpy()
    in_first = int((sources["block"] == blocks["first"].iloc[0]).sum())
    same = blocks["first"].iloc[0] == blocks["second"].iloc[0]
    place = {name: at for at, name in enumerate(names)}
    # Bitmaps in the order of words and, within a word, of sources.
    maps = blocks[blocks["word"] >= 0]
    of = maps["source"].map(place).to_numpy(dtype=np.int64)
    order = np.lexsort((of, maps["word"].to_numpy()))
    of, p, bits = of[order], maps["p"].to_numpy()[order], maps["bits"].to_numpy()[order].view(np.uint64)
    terms = int(sources["bits"].iloc[0])
    bounds = np.searchsorted(maps["word"].to_numpy()[order], np.arange(-(-terms // WORD_BITS) + 1))
    second = 0 if same else in_first
    sums = np.zeros((in_first, len(names) - second), dtype=np.int64)
    for word, (low, high) in enumerate(zip(bounds, bounds[1:])):
        every = np.uint64((1 << min(WORD_BITS, terms - word * WORD_BITS)) - 1)
        present = np.zeros(len(names), dtype=np.uint64)
        np.bitwise_or.at(present, of[low:high], bits[low:high])
        owner = np.concatenate([of[low:high], np.arange(len(names))])
        by_source = np.argsort(owner, kind="stable")
        owner = owner[by_source]
        level = np.concatenate([p[low:high], absent])[by_source]
        having = np.concatenate([bits[low:high], every & ~present])[by_source]
        starts = np.searchsorted(owner, np.arange(len(names)))
        left, right = np.searchsorted(owner, in_first), np.searchsorted(owner, second)
        cells = np.bitwise_count(having[:left, None] & having[None, right:]).astype(np.int64)
        cells *= np.abs(level[:left, None] - level[None, right:])
        rows = np.add.reduceat(cells, starts[:in_first], axis=0)
        sums += np.add.reduceat(rows, starts[second:] - right, axis=1)
    one, two = np.triu_indices(in_first, 1) if same else map(np.ravel, np.indices(sums.shape))
    return pd.DataFrame(
        {"lang": blocks["lang"].iloc[0], "source": names[one], "other": names[second + two], "value": sums[one, two]}
    )


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms it differs from the language.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, which
    counts from 1 by descending value and ascending item.  In part ``pair``, the item is another source and the
    value the sum of the absolute differences of their probabilities.  In part
    ``term``, the item is a term that the source uses more than the language as a
    whole, and the value is by how much; only the first ``top_terms`` are listed.

    Null texts, languages and sources count as empty ones; an empty table gives no
    rows.  A source without terms is compared like any other.  In a language without
    frequent terms all values are 0.  Repeated rows count as often as they come; one
    very long text is held by its task as a whole; other columns are ignored.
    """
    counts = cut_lineage(term_counts(docs), "term-counts")
    frequent = counts.where("term != ''").groupBy("lang", "term")
    frequent = frequent.agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    frequent = cut_lineage(frequent.where(F.col("documents") >= least_documents).drop("documents"), "terms")
    named = counts.where("term = ''").select("lang", "source")
    # One row per language: its sources in blocks, its terms in slices.
    langs = named.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_PER_BLOCK).alias("blocks"))
    sizes = frequent.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    langs = langs.join(sizes, "lang", "left").fillna(0, ["terms", "lang_total"])
    langs = cut_lineage(langs.withColumn("slices", F.greatest(F.ceil(F.col("terms") / SLICE_TERMS), F.lit(1))), "languages")

    # Terms of similar counts lie side by side, so that one bitmap holds many of them.
    by_count = Window.partitionBy("lang", "slice").orderBy(F.desc("lang_n"), "term")
    placed = frequent.join(langs.select("lang", "slices"), "lang").withColumn(
        "slice", F.pmod(F.xxhash64("term"), F.col("slices"))
    )
    placed = placed.select("lang", "term", "lang_n", "slice", (F.row_number().over(by_count) - 1).alias("at"))
    cells = cut_lineage(counts.drop("documents").join(placed, ["lang", "term"]), "term-places")

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = named.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang")
    sources = cut_lineage(sources.withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks"))), "sources")

    word, bit = F.floor(F.col("at") / WORD_BITS), (F.col("at") % WORD_BITS).cast("int")
    maps = cells.groupBy("lang", "source", "slice", word.alias("word"), "n").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    maps = maps.join(sources, ["lang", "source"])
    slices = sources.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    filled = cells.groupBy("lang", "slice").agg((F.max("at") + 1).cast("long").alias("bits"))
    absent = slices.join(filled, ["lang", "slice"], "left").fillna(0, ["bits"])
    absent = absent.withColumns({"word": F.lit(-1).cast("long"), "n": F.lit(0).cast("long")})
    columns = ["lang", "slice", "source", "block", "blocks", "word", probability("n", "total", "terms").alias("p"), "bits"]
    rows = maps.select(columns).unionByName(absent.select(columns))
    rows = rows.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"first": F.least("block", "partner"), "second": F.greatest("block", "partner")})
    found = rows.drop("partner", "blocks").groupBy("lang", "slice", "first", "second")
    found = found.applyInPandas(pair_distances, "lang string, source string, other string, value long")
    found = found.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = found.select("lang", "value", both.alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    used = cells.join(sources, ["lang", "source"])
    more = probability("n", "total", "terms") - probability("lang_n", "lang_total", "terms")
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """The divergence audit over all documents."""
    return source_divergence(read_table(spark, root, "documents"))
