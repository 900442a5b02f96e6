"""Language-model scores of documents by stupid backoff, computed with joins.

A word that follows another one anywhere in the corpus scores that pair's share of the
first word's occurrences; any other scores the word's own share of the corpus, times a
penalty.  A document's score is the mean logarithm over its words.

The corpus gives one table of n-grams, as hashes, with what each adds to the logarithm
of a text that has it.  The exploded n-grams of the documents are joined to it and
summed per document.  When a corpus scores itself, every pair was seen, so a score is
made of logarithms of counts alone, and n-grams seen once add nothing.

Few n-grams make up most of a text.  The most frequent ones, a bounded number, are
sent to all tasks and summed where the text is read, so that only the rare ones
are shuffled, once per document, and no frequent one makes a heavy task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

BACKOFF = 0.4
# At most so many of the most frequent n-grams are sent to all tasks, with 16 bytes each.
BROADCAST_GRAMS = 1_000_000
# Bytes of text that a task holds as words at a time; a longer text is held alone.
BYTES_AT_ONCE = 2_000_000


def parts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, with at most ``BYTES_AT_ONCE`` of text in the given column at a time, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
            yield batch.slice(at, end - at)
            at = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the words of all ``texts``, and the number of the text that each is from.

    Words are lower-cased and separated by white space; a null text has none.
    """
    # Splitting looks past a text that ends with white space, at whatever lies behind it in memory.
    trimmed = pc.utf8_rtrim_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    lists = pc.utf8_split_whitespace(trimmed)
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled).dictionary_encode(), owner.filter(filled)
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[words.indices.to_numpy()].view(np.int64), owner.to_numpy()


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of word hashes; order matters."""
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def word_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """(``word``, ``n``) for every distinct word, as its hash."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found, n = np.unique(hashed_words(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])

    return corpus.select(text).mapInArrow(words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """(``before``, ``word``, ``n``) for every distinct pair of neighbouring words, as their hashes."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words, owner = hashed_words(batch.column(0))
            same = owner[1:] == owner[:-1]
            before, word = words[:-1][same], words[1:][same]
            order = np.argsort(before)  # equal neighbours make the shuffled rows compress better
            yield pa.RecordBatch.from_arrays([pa.array(before[order]), pa.array(word[order])], names=["before", "word"])

    found = corpus.select(text).mapInArrow(pairs, "before long, word long")
    return found.groupBy("before", "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_scores(corpus: DataFrame, text: str) -> tuple[DataFrame, int]:
    """(``gram``, ``n``, ``log``) for every word and pair of a corpus that scores other texts, and its number of words.

    Every word of a text starts from the logarithm of a word seen once, with the penalty.
    ``log`` is what a word adds to that, or what a pair adds to its second word.
    """
    words = cut_lineage(word_counts(corpus, text), "words")
    total = words.agg(F.sum("n")).first()[0] or 1
    pairs = pair_counts(corpus, text)
    pairs = pairs.join(words.toDF("word", "word_n"), "word").join(words.toDF("before", "before_n"), "before")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = pair_hashes(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(gram), *batch.columns[2:]], names=["gram", "n", "log"])

    gain = F.log(F.col("n") / F.col("before_n")) - F.log(BACKOFF * F.col("word_n") / total)
    scored = pairs.select("before", "word", "n", gain.alias("log")).mapInArrow(hashed, "gram long, n long, log double")
    return cut_lineage(words.select(F.col("word").alias("gram"), "n", F.log("n").alias("log")).unionByName(scored), "grams"), total


def own_counts(docs: DataFrame, text: str) -> tuple[DataFrame, int]:
    """(``gram``, ``n``, ``log``) for every word and pair that a corpus has more than once, and its number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words, owner = hashed_words(batch.column(0))
            same = owner[1:] == owner[:-1]
            grams, n = np.unique(np.concatenate([words, pair_hashes(words[:-1][same], words[1:][same])]), return_counts=True)
            # The number of words goes along, under no n-gram.
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(grams), pa.nulls(1, pa.int64())]), pa.array(np.append(n, len(words)))], names=["gram", "n"]
            )

    counts = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.where("gram is null or n > 1").select("gram", "n", F.log(F.greatest("n", F.lit(1))).alias("log")), "grams")
    total = counts.where("gram is null").agg(F.max("n")).first()[0] or 1
    return counts.where("gram is not null"), total


def _level(n: str):
    """Counts in steps of about a fifth, so that there are only a few hundred levels."""
    return F.floor(4 * F.log2(n))


def frequent_level(scores: DataFrame, most: int) -> int:
    """The lowest level from which upwards ``scores`` has at most ``most`` n-grams."""
    sizes = scores.groupBy(_level("n").alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, grams = 1 << 10, 0
    for level, count in sizes:
        grams += count
        if grams > most:
            break
        lowest = level
    return lowest


# The n-grams of some texts, the text that each is from, how often its logarithm counts, and what each text has without them.
Grams = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _summed(
    docs: DataFrame, id: str, text: str, scores: DataFrame, broadcast_grams: int, split: Callable[[np.ndarray, np.ndarray, int], Grams]
) -> DataFrame:
    """(``id``, ``words``, ``score``) of ``docs``: ``split`` turns their words into n-grams, whose logarithms are in ``scores``."""
    is_frequent = _level("n") >= frequent_level(scores, broadcast_grams)
    frequent = scores.where(is_frequent).select("gram", "log").toArrow().sort_by("gram")
    sent = docs.sparkSession.sparkContext.broadcast([frequent[k].to_numpy() for k in ("gram", "log")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with its words and the sum that is known here, then one per text and rare n-gram."""
        known, logs = sent.value
        for batch in parts(batches, 1):
            words, owner = hashed_words(batch.column(1))
            count = np.bincount(owner, minlength=batch.num_rows)
            gram, of, times, total = split(words, owner, batch.num_rows)
            order = np.lexsort((of, gram))
            gram, of, times = gram[order], of[order], times[order]
            first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (of[1:] != of[:-1]))[: len(gram)])
            gram, of, times = gram[first], of[first], np.add.reduceat(times, first) if len(first) else times
            at = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
            here = known[at] == gram if len(known) else np.zeros(len(gram), bool)
            total = total + np.bincount(of[here], weights=times[here] * logs[at[here]], minlength=batch.num_rows)
            away = ~here & (times != 0)
            texts = np.arange(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate([texts, of[away]]))),
                    # A text's own row matches no n-gram; any number spreads these rows over the tasks.
                    pa.array(np.concatenate([texts, gram[away]])),
                    pa.concat_arrays([pa.array(count), pa.nulls(int(away.sum()), pa.int64())]),
                    pa.array(np.concatenate([total, times[away]])),
                ],
                names=["id", "gram", "words", "value"],
            )

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        look_up, f"id {kind}, gram long, words long, value double"
    )
    rare = scores.where(~is_frequent).select(F.col("gram").alias("key"), "log")
    joined = rows.join(rare, (F.col("gram") == F.col("key")) & F.col("words").isNull(), "left")
    value = F.when(F.col("words").isNotNull(), F.col("value")).otherwise(F.col("value") * F.col("log"))
    sums = joined.groupBy("id").agg(F.sum("words").alias("words"), F.sum(value).alias("sum"))
    return sums.select(F.col("id").alias(id), "words", F.when(F.col("words") > 0, F.col("sum") / F.col("words")).alias("score"))


def backoff_scores(
    docs: DataFrame, corpus: DataFrame, id: str = "doc_id", text: str = "text", broadcast_grams: int = BROADCAST_GRAMS
) -> DataFrame:
    """(``id``, ``words``, ``score``) for every distinct id of ``docs``, under the counts of ``corpus``.

    ``score`` is the mean natural logarithm of the words' backoff scores: 0 at
    best, null for a text without words.  Words that the corpus lacks count as
    seen once.  The texts of one id are scored together; other columns are
    ignored.  A very long text is held by its task as a whole.
    """
    scores, total = corpus_scores(corpus, text)

    def split(words: np.ndarray, owner: np.ndarray, texts: int) -> Grams:
        same = owner[1:] == owner[:-1]
        grams = np.concatenate([words, pair_hashes(words[:-1][same], words[1:][same])])
        count = np.bincount(owner, minlength=texts)
        # The first word has none before it, so it bears no penalty.
        start = count * math.log(BACKOFF / total) - (count > 0) * math.log(BACKOFF)
        return grams, np.concatenate([owner, owner[1:][same]]), np.ones(len(grams)), start

    return _summed(docs, id, text, scores, broadcast_grams, split)


def own_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", broadcast_grams: int = BROADCAST_GRAMS) -> DataFrame:
    """What ``backoff_scores(docs, docs)`` gives, with less to count and to join."""
    scores, total = own_counts(docs, text)

    def split(words: np.ndarray, owner: np.ndarray, texts: int) -> Grams:
        same = owner[1:] == owner[:-1]
        grams = np.concatenate([words, pair_hashes(words[:-1][same], words[1:][same])])
        # A pair counts against the occurrences of its first word, and a text's first word against all words.
        first, last = np.append(True, ~same)[: len(words)], np.append(~same, True)[-len(words) :] if len(words) else same
        times = np.concatenate([first.astype(float) - ~last, np.ones(int(same.sum()))])
        start = (np.bincount(owner, minlength=texts) > 0) * -math.log(total)
        return grams, np.concatenate([owner, owner[1:][same]]), times, start

    return _summed(docs, id, text, scores, broadcast_grams, split)


def language_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """A language-model score for every document, under the counts of all documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return own_scores(docs)
