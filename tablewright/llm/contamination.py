"""Passages of benchmark items in documents, found with a suffix automaton of the items.

The automaton accepts every run of words of every item. A document's words are streamed
through it, which gives at each word the longest run ending there that an item has too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import annotate
from tablewright.llm.text_arrays import BASE, PLAIN_WORDS, mix, word_hashes

WINDOW = 13
# Documents are streamed only where runs of this many words occur in some item.
SEED = 4
_TABLE_BITS = 22


class ItemAutomaton:
    """A generalised suffix automaton over the word hashes of benchmark items.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[frozenset[str]] = [frozenset()] * len(self.next)
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        self._name_items(items)
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.seed = min(SEED, self.shortest)
        self.seeds = np.zeros(1 << _TABLE_BITS, bool)
        for _, words in items:
            self.seeds[_runs(np.array(words, np.uint64), self.seed)] = True

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` made longer by ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            longer = self.length[known] != self.length[at] + 1
            self.link[new] = self._split(at, word, known) if longer else known
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        twin = self._add(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = twin
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = twin
            at = self.link[at]
        return twin

    def _name_items(self, items: list[tuple[str, list[int]]]) -> None:
        """Note which items have the window that a state stands for, and which end there."""
        names: dict[int, set[str]] = {}
        whole: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            at = 0
            for word in words:
                at = self.next[at][word]
                if self.length[at] >= self.window:
                    names.setdefault(self.window_state(at), set()).add(name)
            if len(words) < self.window:
                whole.setdefault(at, set()).add((len(words), name))
        for at, found in names.items():
            self.items[at] = frozenset(found)
        for at in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[at] = (*self.short[self.link[at]], *sorted(whole.get(at, ())))

    def window_state(self, at: int) -> int:
        """The state of the last ``window`` words of a run."""
        while self.length[self.link[at]] >= self.window:
            at = self.link[at]
        return at

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, str]]:
        """(first word, last word, item) of every window of an item in ``words``."""
        at = matched = 0
        for i, word in enumerate(words):
            while at and word not in self.next[at]:
                at = self.link[at]
                matched = self.length[at]
            if word not in self.next[at]:
                continue
            at, matched = self.next[at][word], matched + 1
            if matched >= self.window:
                for item in self.items[self.window_state(at)]:
                    yield i - self.window + 1, i, item
            for length, item in self.short[at]:
                if length <= matched:
                    yield i - length + 1, i, item

    def find(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words (end exclusive) and the items that hit them."""
        seeded = self.seeds[_runs(words, self.seed)]
        edges = np.flatnonzero(np.diff(np.r_[False, seeded, False].astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            last += self.seed - 1
            if last - first < self.shortest:
                continue
            hit = set()
            for begin, end, item in self.stream(words[first:last].tolist()):
                hit.add((first + begin, first + end + 1))
                items.add(item)
            for begin, end in sorted(hit):
                if spans and begin <= spans[-1][1]:
                    spans[-1] = spans[-1][0], max(end, spans[-1][1])
                else:
                    spans.append((begin, end))
        return spans, items


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A table slot for every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * np.uint64(pow(BASE, i + 1, 1 << 64))
    return mix(total) >> np.uint64(64 - _TABLE_BITS)


def read_items(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata of all items, each of items with about ``block_words`` words together."""
    block: list[tuple[str, list[int]]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        words, _ = word_hashes(pa.array([row["text"]], pa.string()), PLAIN_WORDS)
        block.append((row["item_id"] or "", words.tolist()))
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    if block:
        yield ItemAutomaton(block, window)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = 2_000_000
) -> tuple[DataFrame, str]:
    """``documents`` with a struct column of what the benchmark shares with them, and its name.

    Fields: ``n_words``; ``spans``, the merged runs of hit words (``first``, ``last``, both
    inclusive, from 0); and ``items``, the ids of the items with a window in the text, in
    order. Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case
    for A to Z. Null and empty texts and items have no words and hit nothing.

    A larger benchmark than ``block_words`` takes several automata. Each is a pass of its own
    over the texts, and the finds are put together at the end, so a task holds one automaton
    for each pass it is in.
    """
    context = documents.sparkSession.sparkContext
    fields = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"

    def searcher(automaton: ItemAutomaton | None):
        shared = context.broadcast(automaton)

        def search(rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
            words, offsets = word_hashes(rows.column("text"), PLAIN_WORDS)
            spans, items = [], []
            for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
                found, named = shared.value.find(words[begin:end]) if shared.value else ([], ())
                spans.append([{"first": a, "last": b - 1} for a, b in found])
                items.append(sorted(named))
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            return pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))

        return search

    searched, found = annotate(documents, fields, searcher(None)) if benchmark.isEmpty() else (documents, "")
    for automaton in read_items(benchmark, window, block_words):
        before = found
        searched, found = annotate(searched, fields, searcher(automaton))
        if before:
            both = F.struct(
                F.col(found)["n_words"].alias("n_words"),
                _merged(F.concat(F.col(before)["spans"], F.col(found)["spans"])).alias("spans"),
                F.array_sort(F.array_union(F.col(before)["items"], F.col(found)["items"])).alias("items"),
            )
            searched, found = searched.withColumn(before, both).drop(found), before
    return searched, found


def _merged(spans: Column) -> Column:
    """Spans in order, those that touch or overlap as one."""

    def step(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(
            (F.size(done) > 0) & (span["first"] <= F.coalesce(F.try_element_at(done, F.lit(-1))["last"], F.lit(-2)) + 1),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first:long,last:long>>"), step)


def hit_words(spans: Column) -> Column:
    """The number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(found: str, share: int = 20) -> Column:
    """Whether hit words are at least one in ``share`` of a text's words."""
    hit = hit_words(F.col(found)["spans"])
    return (hit > 0) & (hit * share >= F.col(found)["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the contaminated ones; same columns."""
    searched, found = find_contamination(documents, benchmark)
    return searched.where(~is_contaminated(found)).select(*documents.columns)


# A word of a text as it stands, before lower-casing.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def _cut(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [word.span() for word in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["first"]][0]])
        at = places[span["last"]][1]
    return "".join([*kept, text[at:]])


def remove_passages(documents: DataFrame, benchmark: DataFrame, most_words: int = WINDOW, share: int = 20) -> DataFrame:
    """The documents, their texts without passages of the benchmark; same columns and rows.

    A passage goes if it has over ``most_words`` words, and every passage goes where together they are
    at least one in ``share`` of a text's words. What stands around a passage stays as it is, so two spaces may
    meet. Null and empty texts stay.
    """
    searched, found = find_contamination(documents, benchmark)
    spans = F.col(found)["spans"]
    long = F.filter(spans, lambda s: s["last"] - s["first"] + 1 > most_words)
    searched = searched.withColumn(found, F.when(is_contaminated(found, share), spans).otherwise(long))

    def cut(rows: pa.RecordBatch) -> tuple[pa.Array]:
        pairs = zip(rows.column("text").to_pylist(), rows.column(found).to_pylist(), strict=True)
        return (pa.array([_cut(text, gone) if gone else text for text, gone in pairs], pa.string()),)

    searched, left = annotate(searched, "text string", cut)
    return searched.withColumn("text", F.col(left)["text"]).select(*documents.columns)
