"""Removal of benchmark passages from training text.

The words of all benchmark items form one suffix automaton, which knows every run of
words that occurs in an item.  A document is read through it word by word, and at each
word the automaton tells the longest run that ends there.  A run as long as the window
is contamination; so is a whole item that is shorter than the window.

Tasks build the automaton from the items' texts.  These are sent in parts of a
bounded size: a benchmark collection of several parts takes several passes over the
documents, so memory does not grow with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

WINDOW_WORDS = 10
# A document with a larger share of its words in benchmark passages is dropped, not mended.
MOST_HIT_SHARE = 0.5
# Characters of benchmark text in one automaton, which takes about a hundred times as many bytes.
ITEM_CHARS = 1_000_000

# Words consist of ASCII letters, which are lower-cased, ASCII digits and all characters beyond ASCII.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

FOUND = "n_words long, starts array<long>, ends array<long>, items array<string>"


class SuffixAutomaton:
    """All runs of words of several items; a state stands for runs that end at the same places."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]  # the state of the longest run that ends in more places
        self.longest = [0]  # words of a state's longest run
        texts = [(name, text.translate(WORD_BYTES).split()) for name, text in items]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # What it means to be in a state: (words, items) of each window or whole short item among its runs.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in texts:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.moves[state][word]
                if at >= size:
                    end = state
                    while self.longest[self.shorter[end]] >= size:
                        end = self.shorter[end]
                    self.windows.setdefault(end, {}).setdefault(size, set()).add(name)
        # The nearest state, from each one towards shorter runs, that has a window; the last entry serves the root's -1.
        self.hit = [-1] * (len(self.moves) + 1)
        for state in sorted(range(len(self.moves)), key=self.longest.__getitem__):
            self.hit[state] = state if state in self.windows else self.hit[self.shorter[state]]

    def _add(self, longest: int, moves: dict[bytes, int], shorter: int) -> int:
        self.moves.append(moves)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        """The state of the run that ``state`` stands for, followed by ``word``."""
        if word in self.moves[state]:
            return self._exact(state, word)
        new = self._add(self.longest[state] + 1, {}, 0)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exact(state, word)
        return new

    def _exact(self, state: int, word: bytes) -> int:
        """Where ``word`` leads from ``state``, split off from longer runs that end in fewer places."""
        to = self.moves[state][word]
        if self.longest[to] == self.longest[state] + 1:
            return to
        part = self._add(self.longest[state] + 1, dict(self.moves[to]), self.shorter[to])
        self.shorter[to] = part
        while state >= 0 and self.moves[state].get(word) == to:
            self.moves[state][word] = part
            state = self.shorter[state]
        return part

    def search(self, words: list[bytes]) -> tuple[list[int], list[int], set[str]]:
        """Starts and ends of the stretches of ``words`` that lie in windows, and the items that have these."""
        moves, shorter, longest, hit = self.moves, self.shorter, self.longest, self.hit
        starts: list[int] = []
        ends: list[int] = []
        seen: set[tuple[int, int]] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            to = moves[state].get(word)
            while to is None and state:
                state = shorter[state]
                length = longest[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            end, covered = hit[state], 0
            while end >= 0:
                for size in self.windows[end]:
                    if size <= length:
                        covered = max(covered, size)
                        seen.add((end, size))
                end = hit[shorter[end]]
            if covered:
                start = at - covered
                while starts and start <= ends[-1]:
                    start = min(start, starts.pop())
                    ends.pop()
                starts.append(start)
                ends.append(at)
        return starts, ends, {name for end, size in seen for name in self.windows[end][size]}


@lru_cache(maxsize=1)
def automaton(names: tuple[str, ...], texts: tuple[bytes, ...], window: int) -> SuffixAutomaton:
    """The automaton of one part of the items, built once by each Python process."""
    return SuffixAutomaton(list(zip(names, texts)), window)


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``docs`` (``key``, ``text`` in bytes) as ``key`` and the columns of ``FOUND``, for one part of the items."""
    rows = items.orderBy("name", "text").collect()
    sent = docs.sparkSession.sparkContext.broadcast((tuple(r["name"] for r in rows), tuple(bytes(r["text"]) for r in rows)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton(*sent.value, window).search
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").translate(WORD_BYTES).split()
                sizes.append(len(words))
                found.append(find(words))
            starts, ends, names = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(starts, pa.list_(pa.int64())),
                    pa.array(ends, pa.list_(pa.int64())),
                    pa.array([sorted(n) for n in names], pa.list_(pa.string())),
                ],
                names=["key", "n_words", "starts", "ends", "items"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(search, f"key {kind}, {FOUND}")


def _merged(stretches: Column) -> Column:
    """An array of (start, end), in which those that touch or overlap are joined."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done: Column, next: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], next["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (next["start"] <= last["end"]), joined).otherwise(F.concat(done, F.array(next)))

    return F.aggregate(F.array_sort(stretches), none, add)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW_WORDS,
    item_chars: int = ITEM_CHARS,
) -> DataFrame:
    """(``id``, ``n_words``, ``starts``, ``ends``, ``items``) for every row of ``docs``.

    A stretch goes from word ``starts[k]`` up to, but not including, word ``ends[k]``,
    counted from 0.  Its words lie in runs of ``window`` words that an item of
    ``benchmark`` has too, or repeat a shorter item as a whole.  ``items`` lists the ids
    of these items once each, as strings in ascending order.

    A null text has no words, and an item without words is never found.  An item without an id goes by the
    empty string.  Repeated rows of ``docs`` stay; repeated items count once.  A very
    long text is held by its task as a whole, and so is a very long item.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("binary").alias("text"))
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col("text").cast("binary").alias("text")
    )
    items = items.where("text is not null").distinct()
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_chars))
    if passes == 1:
        return _scan(rows, items, window).withColumnRenamed("key", id)
    # Rows are numbered and stored, so that all passes agree on the numbers.
    rows = cut_lineage(rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "key").alias("key"), "text"))
    part = F.pmod(F.xxhash64("name", "text"), F.lit(passes))
    found = [_scan(rows, items.where(part == k), window) for k in range(passes)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more.where("size(starts) > 0"))
    pairs = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    every = every.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.flatten(F.collect_list(pairs))).alias("stretches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return every.select(F.col("key.key").alias(id), "n_words", F.col("stretches.start").alias("starts"), F.col("stretches.end").alias("ends"), "items")


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without its words from each start to the end of the same place, and what lies between them."""
    words = [m.span() for m in WORD.finditer(text)]
    cuts = [(words[a][0], words[b - 1][1]) for a, b in zip(starts, ends)]
    edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
    return "".join(text[a:b] for a, b in list(pairwise(edges))[::2])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, most_hit_share: float = MOST_HIT_SHARE) -> DataFrame:
    """``docs`` without the passages of ``benchmark``.

    Passages of at least ``window`` words are cut from ``text``.  Documents with more than ``most_hit_share`` of
    their words in such passages are left out.  All other rows and columns stay as they are.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "documents")
    found = contamination(rows.select("row", "doc.text"), benchmark, "row", window=window).where("size(starts) > 0")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [without_words(*row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string())], names=["row", "mended"])

    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, n: s + n)
    hits = cut_lineage(found.select("row", "starts", "ends", (n_hit > most_hit_share * F.col("n_words")).alias("drop")), "hits")
    mended = rows.select("row", "doc.text").join(hits.where("not drop"), "row").select("row", "text", "starts", "ends")
    mended = mended.mapInArrow(mend, "row long, mended string")
    kept = rows.join(hits.where("drop").select("row"), "row", "left_anti").join(mended, "row", "left")
    text = F.coalesce("mended", "doc.text").alias("text")
    return kept.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages and which items they are from."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, n: s + n)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )
