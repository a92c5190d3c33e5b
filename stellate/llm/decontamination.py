"""Find benchmark items, exact or edited, inside documents.

Edit distance is hard to search by, Hamming distance is easy.  A random walk
turns one into the other: it reads a text word by word, writes down a pair of
letters of the word under its pointer at every step, and a random bit of these
letters decides whether the pointer moves on.  Two texts that differ by a few
edits soon walk in step again, so their embeddings agree in most places.  Each
walk prefers other pairs of letters, so a word with an edited letter still
looks the same to most walks.

A window starts at every word of a document.  Some steps of its walk are its
key, and it becomes a candidate where an item has the same key at any of its
own words; several walks with different random bits repeat this until an
edited item is unlikely to be missed.  Short items have shorter walks, so that
many windows fit between their edits too.  Candidates whose other words look
unlike the item's, by their letters, are left out; the rest is confirmed by its
exact edit distance to the item.

Documents are read once, whole, without a shuffle.  The keys of the benchmark
travel with the tasks; a benchmark above ``BLOCK_CHARS`` is searched in parts,
so they have a known size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.sources import read_source

WALKS = 10
# Walks by the least number of words in an item: steps, how many of them make the key, and words to get past.
STEPS = {15: (12, 7, 5), 6: (6, 4, 3), 0: (1, 1, 0)}
WINDOWS = 1 << 15  # walked together, few enough for the processor's cache
BLOCK_CHARS = 8_000_000
AROUND = np.arange(-12, 20)  # words compared before and after the start of a window that an item shares
ALIKE = 0.45
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGNS = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
ODD = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "doc_id long, item_id long, start long, end long, edits long, item_length long"


def plain_words(text: str) -> list[bytes]:
    """Words in lower case (A-Z) without ASCII signs."""
    return text.encode().lower().translate(None, SIGNS).split()


@cache
def order_of_pairs(walk: int) -> np.ndarray:
    return np.random.default_rng(walk).permutation(1 << 16).astype(np.uint16)


class Words:
    """A text's words in order, each distinct one looked at only once."""

    def __init__(self, words: list[bytes]):
        distinct: dict[bytes, int] = defaultdict(count().__next__)
        self.number = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        letters = np.frombuffer(b" " + b" ".join(distinct), np.uint8).astype(np.uint16)
        self.pairs = letters[1:] | letters[:-1] << np.uint16(8)
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.blanks = self.first[1:] - 1

    def firsts(self, walk: int) -> np.ndarray:
        """For each word the pair of its letters (a blank before the first) that comes first in this walk's order."""
        order = order_of_pairs(walk)[self.pairs]
        order[self.blanks] = (1 << 16) - 1
        return (np.minimum.reduceat(order, self.first) if len(self.first) else order[:0])[self.number]

    def marks(self, walk: int) -> np.ndarray:
        mark = (self.firsts(walk).astype(np.uint64) + np.uint64(1)) * (ODD + np.uint64(2 * walk))
        return mark ^ mark >> np.uint64(29)

    def two_marks(self) -> np.ndarray:
        """Pairs of letters in two orders that no walk has."""
        return np.stack([self.firsts(WALKS), self.firsts(WALKS + 1)])


def walk_keys(marks: np.ndarray, steps: set[tuple[int, int, int]], windows: int) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """For each kind of walk in ``steps``: the keys of the first ``windows`` windows, and the last word that each walk read."""
    longest = max(n for n, _, _ in steps)
    marks = np.append(marks, np.arange(longest, dtype=np.uint64))
    read = {kind: set(np.linspace(0, kind[0] - 1, kind[1]).astype(int).tolist()) for kind in steps}
    at = np.arange(windows)
    keys = {kind: np.full(windows, kind[0], np.uint64) for kind in steps}
    out = {}
    for step in range(longest):
        mark = marks.take(at)
        for kind in steps:
            if step in read[kind]:
                keys[kind] ^= mark
                keys[kind] *= ODD
            if step == kind[0] - 1:
                out[kind] = (keys[kind] ^ (keys[kind] >> np.uint64(32)), at.copy())
        mark >>= np.uint64(step + 20)
        mark &= np.uint64(1)
        at += mark.view(np.int64)
    return out


def closest_part(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends (bit-parallel, exact)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score, best, best_end = full, 0, len(item), len(item), 0
    for end, same in enumerate(map(places.get, text, repeat(0)), 1):
        across = ((same & plus) + plus) ^ plus | same | minus
        up, down = minus | ~(across | plus) & full, plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best, best_end = score, end
        same |= minus
        up = up << 1 & full
        plus, minus = down << 1 & full | ~(same | up) & full, up & same
    return best, best_end


class ItemIndex:
    """Keys of all items at all their words."""

    def __init__(self, items: list[tuple[int, str]], share: float = 0.2):
        self.ids, self.words = [], []
        for item_id, text in items:
            if words := plain_words(text or ""):
                self.ids.append(item_id)
                self.words.append(words)
        self.texts = [b" ".join(w).decode() for w in self.words]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.slack = np.maximum(2, np.ceil(self.sizes * share)).astype(np.int64)
        self.steps = [next(kind for least, kind in STEPS.items() if len(w) >= least) for w in self.words]
        self.tables, self.seen = {}, None
        self.first = np.cumsum(self.sizes) - self.sizes
        self.marks = Words([w for words in self.words for w in words]).two_marks()
        found: dict[tuple, list] = {}
        for i, (words, kind) in enumerate(zip(map(Words, self.words), self.steps)):
            for walk in range(WALKS):
                keys, last = walk_keys(words.marks(walk), {kind}, self.sizes[i])[kind]
                # A walk that hardly moved has seen too few words to tell an item by.
                inside = np.flatnonzero((last < self.sizes[i]) & (last - np.arange(self.sizes[i]) >= kind[2]))
                # One look covers all starts within the slack, so a repeated key is kept once there.
                _, once = np.unique(np.stack([keys[inside], (inside // self.slack[i]).astype(np.uint64)]), axis=1, return_index=True)
                inside = inside[once]
                found.setdefault((walk, kind), []).append(np.stack([keys[inside], np.full(len(inside), i, np.uint64), inside.astype(np.uint64)]))
        for which, parts in found.items():
            table = np.concatenate(parts, axis=1)
            self.tables[which] = table[:, np.argsort(table[0], kind="stable")]

    def prepare(self) -> None:
        """Make the tables that are quicker to make in a task than to send there."""
        self.seen = {}
        for which, table in self.tables.items():
            self.seen[which] = np.zeros(1 << 20, bool)
            self.seen[which][table[0] >> np.uint64(44)] = True

    def alike(self, marks: np.ndarray, item: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether enough words of the items around ``place`` look like those of the text around ``at``, or like a neighbour of those."""
        inside = (place[:, None] + AROUND >= 0) & (place[:, None] + AROUND < self.sizes[item][:, None])
        own = np.clip((self.first[item] + place)[:, None] + AROUND, 0, self.marks.shape[1] - 1)
        near = at[:, None] + AROUND
        score = np.zeros(near.shape, np.int8)
        for theirs, ours in zip(marks, self.marks):
            ours = ours[own]
            score += np.logical_or.reduce([theirs[np.clip(near + shift, 0, len(theirs) - 1)] == ours for shift in (-1, 0, 1)])
        return (score * inside).sum(axis=1) >= ALIKE * len(marks) * inside.sum(axis=1)

    def candidates(self, text: list[bytes]) -> np.ndarray:
        """Distinct (item, word of the text where it would start)."""
        if self.seen is None:
            self.prepare()
        words, kinds = Words(text), set(self.steps)
        two = words.two_marks()
        pairs, longest = [np.zeros((2, 0), np.int64)], max(n for n, _, _ in kinds)
        for walk in range(WALKS):
            marks = words.marks(walk)
            for first in range(0, len(text), WINDOWS):
                for kind, (keys, _) in walk_keys(marks[first:first + WINDOWS + longest], kinds, min(WINDOWS, len(text) - first)).items():
                    if (walk, kind) not in self.tables:
                        continue
                    table = self.tables[walk, kind]
                    at = np.flatnonzero(self.seen[walk, kind][keys >> np.uint64(44)])
                    low, high = np.searchsorted(table[0], keys[at], "left"), np.searchsorted(table[0], keys[at], "right")
                    times = high - low
                    row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                    item, place, at = table[1, row].astype(np.int64), table[2, row].astype(np.int64), np.repeat(at, times) + first
                    for part in range(0, len(item), WINDOWS):
                        i, p, w = (x[part:part + WINDOWS] for x in (item, place, at))
                        pairs.append(np.stack([i, w - p])[:, self.alike(two, i, p, w)])
        return np.unique(np.concatenate(pairs, axis=1), axis=1)


def find_in_text(index: ItemIndex, text: str, words: list[bytes], starts: dict[int, list[int]], share: float) -> list[tuple]:
    """Confirmed (item_id, start, end, edits, item_length) of one text; ``starts`` has the sorted candidate words by item."""
    spans, found = None, set()
    for i, near in starts.items():
        item, size = index.texts[i], len(index.words[i])
        slack = int(index.slack[i])
        checked = -math.inf
        for start in near:
            if start <= checked:
                continue
            checked = start + slack  # one look covers all starts so close by
            low, high = max(0, start - slack), min(len(words), start + 2 * slack + size + slack)
            part = b" ".join(words[low:high]).decode()
            edits, end = closest_part(item, part)
            if edits > share * len(item):
                continue
            back = closest_part(item[::-1], part[:end][::-1])[1]
            if spans is None:
                spans = [m.span() for m in WORD.finditer(text) if m[0].encode().translate(None, SIGNS)]
            first, last = low + part[:end - back].count(" "), low + part[:max(end - 1, 0)].count(" ")
            found.add((index.ids[i], spans[first][0], spans[last][1], edits, len(item)))
    return sorted(found, key=lambda f: f[1:3])


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """Where items of ``benchmark`` (item_id, text) stand in ``docs`` (doc_id, text).

    One row per place: the characters from start to end, and their edit
    distance to the item, which is at most ``share`` of its length (both in
    lower case without signs).  Places with edits in over about a tenth of
    their letters, spread over all words, can be missed.  Null and empty texts or items match nothing;
    repeated rows are searched and found like any others.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def search(index: ItemIndex):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in text_blocks(batches):
                lists = [plain_words(t) for t in texts]
                ends = np.cumsum([len(x) for x in lists])
                rows = []
                item, at = index.candidates([w for x in lists for w in x])
                doc = np.searchsorted(ends, np.maximum(at, 0), "right")
                by_doc: dict[int, dict[int, list[int]]] = {}
                for d, i, start in zip(doc.tolist(), item.tolist(), at.tolist()):
                    # A start before its text is the first word's, where an item's beginning is cut or longer.
                    for one in {d, min(d + 1, len(texts) - 1)} if d < len(texts) and start + len(index.words[i]) > ends[d] else {d}:
                        if one < len(texts) and lists[one]:
                            by_doc.setdefault(one, {}).setdefault(i, []).append(start - int(ends[one]) + len(lists[one]))
                for d, starts in by_doc.items():
                    rows += [(ids[d], *f) for f in find_in_text(index, texts[d], lists[d], starts, share)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [x.split()[0] for x in LEAKS.split(", ")])
        return leaks

    found = docs.sparkSession.createDataFrame([], LEAKS)
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([(r["item_id"], r["text"]) for r in block], share)
        if index.ids:
            found = found.union(docs.mapInArrow(search(index), LEAKS))
    return found


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(read_source(spark, root, "documents"), read_source(spark, root, "benchmark"))
