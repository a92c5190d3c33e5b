"""Tag toxic words with a linear-chain conditional random field and score documents.

Labels are given per document, so words are labelled first: a word of a toxic
document counts as toxic if it, or one of its beginnings, occurs in toxic
documents far more often than chance allows.  A chain of two states (clean,
toxic) is then fitted to those labels, with the word, its beginnings and its
ending as features, and every word of every document gets the probability of
the toxic state from a forward and a backward pass.  A logistic curve over
their sum, density and peak, fitted on documents that the field has not seen,
turns these into the document's score; the likely words are its spans.

The field is fitted on a sample of labelled documents of a stated size
(``SampleSize``), in one task, so the process that builds the job needs no room
for texts.  The model has a fixed size and travels with the tasks that score all rows, whole texts, in one pass
without a shuffle.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.llm.storage import fetched
from stellate.sources import read_source

WORD = re.compile(r"\w+")
FEATURE_BITS = 18
SCORES = "doc_id long, score double, toxic_spans array<struct<start:int,end:int>>"


@dataclasses.dataclass
class SampleSize:
    """Labelled documents to fit on: at most so many of each label, none longer than ``chars``."""

    toxic: int = 2000
    clean: int = 3000
    chars: int = 60_000


@dataclasses.dataclass
class ToxicModel:
    weights: np.ndarray  # of the hashed features, for the toxic state
    chain: np.ndarray  # log potentials of clean-toxic, toxic-clean and toxic-toxic, against clean-clean
    curve: np.ndarray  # of the document's score


def features(word: str) -> list[str]:
    """The word itself, its beginnings from five to nine letters, and its ending with its length."""
    return ["=" + word, *("^" + word[:n] for n in range(5, min(10, len(word)))), f"{word[-4:]}${min(len(word), 12)}"]


def _hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and the word that each belongs to."""
    lists = [[crc32(f.encode()) & ((1 << FEATURE_BITS) - 1) for f in features(w)] for w in words]
    return np.fromiter((f for x in lists for f in x), np.int64), np.repeat(np.arange(len(lists)), [len(x) for x in lists])


def _by_position(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, where the sequences that are so long have their word in the joined words, longest first."""
    order = np.argsort(-sizes, kind="stable")
    starts, ordered = (np.cumsum(sizes) - sizes)[order], sizes[order]
    alive = len(ordered) - np.searchsorted(ordered[::-1], np.arange(ordered[0] if len(ordered) else 0), "right")
    for position, n in enumerate(alive):
        yield starts[:n] + position


def marginals(emissions: np.ndarray, sizes: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for every word, and expected counts of the three marked transitions.

    ``emissions`` are the joined log odds of the words of all sequences.  With
    two states, the ratio of their forward (backward) sums is all that moves
    from word to word; all sequences take each step together.
    """
    odds = np.exp(np.clip(emissions, -30, 30))
    to_toxic, to_clean, stay = np.exp(chain)
    before, after = np.zeros_like(odds), np.ones_like(odds)  # the forward ratio before a word's own evidence; the backward one
    steps = list(_by_position(sizes))
    ratio = np.zeros(0)
    for i, at in enumerate(steps):
        before[at] = to_toxic if i == 0 else (to_toxic + stay * ratio[:len(at)]) / (1 + to_clean * ratio[:len(at)])
        ratio = before[at] * odds[at]
    for at, following in zip(steps[-2::-1], steps[:0:-1]):
        evidence = odds[following] * after[following]
        after[at[:len(following)]] = (to_clean + stay * evidence) / (1 + to_toxic * evidence)
    joint = before * odds * after
    chance = joint / (1 + joint)
    counts = np.zeros(3)
    for at, following in zip(steps, steps[1:]):
        at = at[:len(following)]
        left, right = before[at] * odds[at], odds[following] * after[following]
        total = 1 + to_toxic * right + to_clean * left + stay * left * right
        counts += [np.sum(to_toxic * right / total), np.sum(to_clean * left / total), np.sum(stay * left * right / total)]
    if steps:
        counts[0] += chance[steps[0]].sum()
    return chance, counts


def suspicious_words(codes: np.ndarray, docs: np.ndarray, words: list[str], toxic: np.ndarray, least: float = 15.0) -> np.ndarray:
    """Which words occur, themselves or by a beginning, in toxic documents beyond chance.

    ``least`` is the log-likelihood ratio (against the same share of toxic
    documents as everywhere) that a feature must reach.
    """
    numbers, owner = _hashed(words)
    ends = np.cumsum(np.bincount(owner, minlength=len(words)))
    size = 1 << FEATURE_BITS
    all_docs, hits = np.zeros(size), np.zeros(size)
    for doc, own in zip(np.unique(docs), np.split(codes, np.flatnonzero(np.diff(docs)) + 1)):
        held = np.unique(np.concatenate([numbers[ends[w - 1] if w else 0:ends[w]] for w in np.unique(own)]))
        all_docs[held] += 1
        hits[held] += toxic[doc]
    share, base = np.divide(hits, all_docs, out=np.zeros(size), where=all_docs > 0), toxic[np.unique(docs)].mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(hits * np.log(share / base)) + np.nan_to_num((all_docs - hits) * np.log((1 - share) / (1 - base))))
    marked = (ratio >= least) & (share > (1 + base) / 2)
    return np.bincount(owner, marked[numbers], minlength=len(words)) > 0


def _document_terms(chance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # Faint chances count for nothing, or those of very long texts would add up.
    total = np.bincount(doc, np.where(chance >= 0.1, chance, 0), minlength=len(sizes))
    peak = np.zeros(len(sizes))
    np.maximum.at(peak, doc, chance)
    return np.stack([np.ones(len(sizes)), np.log1p(total), np.log1p(1000 * total / np.maximum(sizes, 1)) / 5, peak], axis=1)


def fit(texts: list[str], toxic: list[int], class_sizes: tuple[int, int], rounds: int = 60) -> ToxicModel:
    """Fit the field on half of the texts and the score's curve on the other half.

    ``class_sizes`` are the numbers of clean and toxic documents that the
    texts were drawn from; the curve is weighted to their proportion.  Without
    texts of both labels, the model scores every document by that proportion.
    """
    label = np.array(toxic, int)
    split = [crc32(t.encode()) % 2 for t in texts]
    weights, chain, curve = np.zeros(1 << FEATURE_BITS), np.array([-4.0, 0.0, -4.0]), np.zeros(4)
    curve[0] = np.log((class_sizes[1] + 0.5) / (class_sizes[0] + 0.5))
    number: dict[str, int] = {}
    coded = [np.array([number.setdefault(w, len(number)) for w in WORD.findall(t.lower())], np.int32) for t in texts]
    sizes, words = np.array([len(x) for x in coded], int), list(number)
    codes = np.concatenate([np.zeros(0, np.int32), *coded])
    if len(set(toxic)) < 2 or not len(words):
        return ToxicModel(weights, chain, curve)
    docs = np.repeat(np.arange(len(texts)), sizes)
    half = np.array(split, bool)
    learn = ~half[docs]
    marked = suspicious_words(codes[learn], docs[learn], words, np.where(half, 0, label)) if (label[~half] == 1).any() else np.zeros(len(words), bool)
    target = (marked[codes] & (label[docs] == 1))[learn].astype(float)
    numbers, owner = _hashed(words)
    own, lengths = codes[learn], sizes[~half]
    follows = np.ones(len(own), bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    earlier = np.append(0.0, target[:-1]) * follows
    seen = np.array([np.sum(target * (1 - earlier)), np.sum(earlier * (1 - target)), np.sum(earlier * target)])
    speed, chain_speed = np.full(len(weights), 1e-3), np.full(3, 1e-3)
    for _ in range(rounds):
        chance, expected = marginals(np.bincount(owner, weights[numbers], minlength=len(words))[own], lengths, chain)
        slope = np.bincount(own, target - chance, minlength=len(words))
        slope = np.bincount(numbers, slope[owner], minlength=len(weights)) - 0.05 * weights
        chain_slope = seen - expected - 0.05 * chain
        speed += slope ** 2
        chain_speed += chain_slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
        chain += 0.5 * chain_slope / np.sqrt(chain_speed)
    own, lengths = codes[~learn], sizes[half]
    chance, _ = marginals(np.bincount(owner, weights[numbers], minlength=len(words))[own], lengths, chain)
    terms, goal = _document_terms(chance, lengths), label[half]
    part = np.bincount(goal, minlength=2)
    weight = np.where(goal == 1, class_sizes[1] / max(1, part[1]), class_sizes[0] / max(1, part[0]))
    weight /= weight.mean() or 1
    def loss(c: np.ndarray) -> float:
        return float(weight @ (np.logaddexp(0, terms @ c) - goal * (terms @ c)) + 0.05 * c @ c)

    for _ in range(40):  # Newton's method; a step that does not help is halved
        p = 1 / (1 + np.exp(-np.clip(terms @ curve, -30, 30)))
        slope = terms.T @ (weight * (goal - p)) - 0.1 * curve
        bend = (terms * (weight * p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(4)
        step = np.linalg.solve(bend, slope)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-6:
            step = step / 2
        curve = curve + step
    return ToxicModel(weights, chain, curve)


def fit_toxicity(labelled: DataFrame, size: SampleSize = SampleSize()) -> ToxicModel:
    """Fit on a sample of ``labelled`` (text, toxic), chosen by hash; rows with a null in either are left out."""
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    class_sizes = counts.get(0, 0), counts.get(1, 0)
    short = rows.where(F.length("text") <= size.chars)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    clean, toxic = (short.where(f"toxic = {k}").where(place < n / max(1, counts.get(k, 0))).orderBy(place, "text").limit(n)
                    for k, n in ((0, size.clean), (1, size.toxic)))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).to_pydict()
        parts = vars(fit(sample["text"], sample["toxic"], class_sizes))
        yield pa.RecordBatch.from_arrays([pa.array([x.tolist()], pa.list_(pa.float64())) for x in parts.values()], list(parts))

    names = [f.name for f in dataclasses.fields(ToxicModel)]
    found = fetched(clean.union(toxic).coalesce(1).mapInArrow(fitted, ", ".join(f"{name} array<double>" for name in names)))
    if not found.num_rows:  # a sample without rows may have no task
        return fit([], [], class_sizes)
    return ToxicModel(*(found[name].combine_chunks().flatten().to_numpy() for name in names))


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """doc_id, score (0 to 1) and toxic_spans (character offsets) of every row of ``docs`` (doc_id, text).

    Null and empty texts are scored as texts without words; equal texts score
    alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches, 1 << 21):
            lists = [WORD.findall(t.lower()) for t in texts]
            sizes = np.array([len(x) for x in lists], int)
            codes, words = pd.factorize(np.array([w for x in lists for w in x], dtype=object))
            numbers, owner = _hashed(list(words))
            chance, _ = marginals(np.bincount(owner, model.weights[numbers], minlength=len(words))[codes], sizes, model.chain)
            scores = 1 / (1 + np.exp(-np.clip(_document_terms(chance, sizes) @ model.curve, -30, 30)))
            ends, spans = np.cumsum(sizes), []
            likely = np.flatnonzero(chance >= 0.5)
            for text, low, high in zip(texts, np.searchsorted(likely, ends - sizes), np.searchsorted(likely, ends)):
                if low == high:
                    spans.append([])
                    continue
                first = ends[len(spans)] - sizes[len(spans)]
                found = [m.span() for m in WORD.finditer(text)]
                spans.append([{"start": found[i][0], "end": found[i][1]} for i in (likely[low:high] - first).tolist() if i < len(found)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(scores), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "score", "toxic_spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)


def held_out(doc_id: str = "doc_id"):
    """One document in five is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks, held-out ones excepted."""
    learnt = labels.where(~held_out()).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(learnt, "doc_id"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    docs = read_source(spark, root, "documents")
    model = fit_on_labels(docs, read_source(spark, root, "labels"))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
