"""The best-matching items of every seeker by the inner product of their vectors.

Seekers are dealt into parts, and every part meets all items, longest vectors
first.  No product can exceed that of the two lengths, so a seeker whose last
place is already better than this is left out of the rest.  Results are exact; a
task holds the seekers of one part and one batch of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEKERS = 1 << 18  # of one part
TILE = 128  # seekers that are multiplied at once, so that the products stay in the processor's cache


class _Places:
    """The ``top`` best items so far of each row of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, top: int):
        self.ids, self.vectors, self.top = ids, vectors, top
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), top), -np.inf, np.float32)
        self.items = np.zeros((len(ids), top), np.int64)

    def offer(self, items: np.ndarray, vectors: np.ndarray) -> None:
        longest = np.linalg.norm(vectors, axis=1).max() * 1.0001  # room for rounding
        open_ = np.flatnonzero(self.lengths * longest >= self.scores[:, -1])
        for at in range(0, len(open_), TILE):
            rows = open_[at:at + TILE]
            products = self.vectors[rows] @ vectors.T
            better = np.flatnonzero(products > self.scores[rows, -1:])
            if len(better):
                self._merge(rows, better // len(items), items[better % len(items)], products.ravel()[better])

    def _merge(self, rows: np.ndarray, row: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        row = np.concatenate([np.repeat(np.arange(len(rows)), self.top), row])
        items, scores = np.concatenate([self.items[rows].ravel(), items]), np.concatenate([self.scores[rows].ravel(), scores])
        order = np.lexsort((items, -scores, row))
        first = np.searchsorted(row[order], np.arange(len(rows)))
        kept = order[(first[:, None] + np.arange(self.top)).ravel()]
        self.items[rows], self.scores[rows] = items[kept].reshape(-1, self.top), scores[kept].reshape(-1, self.top)

    def batches(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.ids), 10_000):
            scores, items = self.scores[at:at + 10_000], self.items[at:at + 10_000]
            found = scores > -np.inf
            ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
            places = pa.StructArray.from_arrays([pa.array(items[found]), pa.array(scores[found].astype(np.float64))], ["item", "score"])
            yield pa.record_batch([pa.array(self.ids[at:at + 10_000]), pa.ListArray.from_arrays(pa.array(ends), places)], ["seeker", "best"])


def best_matches(seekers: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Per seeker, its ``top`` items by inner product, best first.

    Both frames hold an ``id`` (bigint) and a vector ``features`` (array of
    float) of one length.  Returns seeker and best, an array of (item, score).
    """
    parts = max(-(-seekers.count() // SEEKERS), 2 * seekers.sparkSession.sparkContext.defaultParallelism)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    dealt = seekers.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(float("inf")).alias("length"), "id", "features")
    met = items.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), length.alias("length"), "id", "features")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, places = [], None
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            cut = int(np.isinf(batch["length"].to_numpy()).sum())
            if cut:
                waiting.append((ids[:cut], vectors[:cut]))
            if cut == len(ids) or not waiting and places is None:
                continue
            if places is None:
                places, waiting = _Places(*(np.concatenate(x) for x in zip(*waiting)), top), []
            for start, end in ((cut, cut + 256), (cut + 256, cut + 2048), (cut + 2048, len(ids))):
                if start < min(end, len(ids)):
                    places.offer(ids[start:end], vectors[start:end])
        if places is not None:
            yield from places.batches()

    return dealt.unionByName(met).repartitionById(parts, F.col("part")).sortWithinPartitions(F.desc("length")) \
        .select("length", "id", "features").mapInArrow(ranked, "seeker bigint, best array<struct<item: bigint, score: double>>")
