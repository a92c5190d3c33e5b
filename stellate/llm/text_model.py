"""Score texts with a language model that mixes the predictions of hashed contexts, bit after bit.

A text is read in its order, as words and an end.  Each word known to the
vocabulary has a binary code, short for frequent words; any other word is
announced by a code of its own and then spelt, eight bits a byte.  Every bit is
predicted by several contexts at once.  For a bit of a word's code these are the
word frequencies, the one, two and three words before, and the last very common
word, which tells the language; for a bit of a spelling the word so far, alone
and after the last common word, and the last one, two and three bytes, which
reach back into the word before.

A context is hashed to a slot that holds how often each bit followed it in
training texts.  The predictions are combined in the logistic domain by weights
that a gate selects (how many contexts have been seen before), learnt online;
a last table refines the result by what followed when the mix had said the same
before.  A word outside the code that was met in training has half of its
probability from its frequency.  While a text is read, the model adapts to it: each word raises its own
probability further on.

At scale: counts, weights and the refining table are learnt in tasks over all
training texts and merged.  The slots grow with the corpus up to a number that
fits a task's memory.  Texts are scored where they are read; only the words
outside the code are joined with the vocabulary, for their frequencies.
"""

from __future__ import annotations

import dataclasses
import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.llm.storage import fetched, stored
from stellate.sources import read_source

CONTEXTS = 5
WORDS_BEFORE = ((1,), (1, 2), (1, 2, 3))
COMMON_WORDS = 200
CODED_WORDS = 150_000
END, OTHER = 0, 1  # places of a text's end and of words to be spelt in the code
MOST_SLOT_BITS = 22  # per context of codes; those of spellings have a quarter as many slots
TOKENS_PER_TASK = 1 << 22
SLOTS_PER_ROW = 1 << 15
PART_TOKENS = 1 << 13  # decided on together, few enough for the processor's cache
ADAPTATION = 5000.0  # words of a text that weigh as much as the corpus
REFINE_STEPS = 48
READINGS = ("row long, doc_id long, learn boolean, n_tokens long, n_bytes long, n_known long, base double, score double, "
            "rare array<struct<word:binary,n:long,spelt:double>>")
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return (x ^ (x >> np.uint64(27))) * ODD


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class WordCode:
    """A Huffman code: for each word the nodes on its way, the bit taken there, and what word frequencies say about it."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.number = {word: i for i, word in enumerate(words) if i != OTHER}
        n = len(words)
        parent, side, prior = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8), np.zeros(2 * n - 1, np.float32)
        heap = [(max(c, 0.5), i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(n, 2 * n - 1):
            (a, zero), (b, one) = heapq.heappop(heap), heapq.heappop(heap)
            parent[zero] = parent[one] = node
            side[one] = 1
            prior[node] = math.log(b / a)
            heapq.heappush(heap, (a + b, node))
        word, at, ways = np.arange(n), np.arange(n), []
        while len(at):
            ways.append((word, parent[at], side[at]))
            inner = parent[at] != 2 * n - 2
            word, at = word[inner], parent[at][inner]
        word, node, self.bit = (np.concatenate(x) for x in zip(*ways))
        order = np.argsort(word, kind="stable")
        self.bit, node = self.bit[order], node[order]
        self.key, self.prior = _hash(node.astype(np.uint64)), prior[node]
        self.size = np.bincount(word, minlength=n)
        self.first = np.cumsum(self.size) - self.size


@dataclasses.dataclass
class Tokens:
    """Words and ends of several texts, in order."""

    words: list[bytes]
    number: np.ndarray  # in the code
    name: np.ndarray  # a hash that tells words apart
    text: np.ndarray
    before: np.ndarray  # hashes of the words before, per context


def read_tokens(code: WordCode, texts: list[str]) -> Tokens:
    words, sizes = [], []
    for text in texts:
        own = text.encode().lower().split()
        words += own
        words.append(b"")
        sizes.append(len(own) + 1)
    number = np.fromiter((code.number.get(w, OTHER) for w in words), np.int64, len(words))
    name = np.fromiter(map(crc32, words), np.uint64, len(words))
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = {k: np.where(place >= k, np.roll(name, k) + np.uint64(1), np.uint64(0)) for k in (1, 2, 3)}
    before = np.zeros((CONTEXTS - 1, len(words)), np.uint64)
    for i, places in enumerate(WORDS_BEFORE, 1):
        for k in places:
            before[i] = _hash(before[i] + last[k] + np.uint64(i))
    common = np.maximum.accumulate(np.where((number > OTHER) & (number < COMMON_WORDS), np.arange(len(words)), -1))
    common = np.append(-1, common[:-1])
    before[0] = _hash(np.where(common >= np.arange(len(words)) - place, name[common] + np.uint64(1), np.uint64(0)))
    return Tokens(words, number, name, text, before)


def slots_in_all(slot_bits: int) -> int:
    return (CONTEXTS - 1 << slot_bits) + (CONTEXTS << slot_bits - 2)


def decisions(code: WordCode, slot_bits: int, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]]:
    """All bits of ``tokens``: slots (contexts x bits), what word frequencies say (None in spellings), the bits, and the token of each.

    Word frequencies take the place of the first context, so codes have one row of slots less.
    """
    shift, spelling_shift = np.uint64(64 - slot_bits), np.uint64(66 - slot_bits)
    base = np.arange(CONTEXTS - 1, dtype=np.int64)[:, None] << slot_bits
    spelling_base = (CONTEXTS - 1 << slot_bits) + (np.arange(CONTEXTS, dtype=np.int64)[:, None] << slot_bits - 2)
    for low in range(0, len(tokens.words), PART_TOKENS):
        number = tokens.number[low:low + PART_TOKENS]
        size = code.size[number]
        way = np.repeat(code.first[number] - np.cumsum(size) + size, size) + np.arange(size.sum())
        slots = (np.repeat(tokens.before[:, low:low + PART_TOKENS], size, axis=1) + code.key[way]) >> shift
        yield slots.astype(np.int64) + base, code.prior[way], code.bit[way], np.repeat(np.arange(low, low + len(number)), size)
        spelt = np.flatnonzero(number == OTHER) + low
        if len(spelt):
            for slots, bit, word in _spelling([tokens.words[i] for i in spelt], [tokens.words[i - 1] if i else b"" for i in spelt],
                                              tokens.before[0, spelt], spelling_shift):
                yield slots.astype(np.int64) + spelling_base, None, bit, spelt[word]


def _spelling(words: list[bytes], previous: list[bytes], before: np.ndarray, shift: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots, bits and word for each of the eight bits of all bytes; a blank ends each word, which makes the spellings a code."""
    data = np.frombuffer(b"".join(p[-3:].rjust(3) + b" " + w + b" " for p, w in zip(previous, words)), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(word)) + 4 * (word + 1)
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = [data[at - k] + np.uint64(1) for k in (1, 2, 3)]
    data = data[at]
    powers = np.multiply.accumulate(np.full(int(sizes.max()), ODD))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[np.arange(len(data)) - start]))
    so_far = sums[:-1] - sums[start]
    contexts = [so_far, last[0], last[0] << np.uint64(9) | last[1], last[0] << np.uint64(18) | last[1] << np.uint64(9) | last[2], so_far ^ before[word]]
    contexts = np.stack([_hash(c + np.uint64(i + 11)) for i, c in enumerate(contexts)])
    node = np.ones(len(data), np.uint64)
    for high in range(7, -1, -1):
        bit = data >> np.uint64(high) & np.uint64(1)
        yield (contexts + node * MIX) >> shift, bit.astype(np.int8), word
        node = node << np.uint64(1) | bit


def _shrunk(counts: np.ndarray, most: int) -> np.ndarray:
    """Pairs of counts, scaled down where one is above ``most``; what was seen stays seen."""
    large = np.flatnonzero(counts.max(axis=1) > most)
    own = counts[large]
    counts[large] = np.ceil(own * (most / own.max(axis=1, keepdims=True)))
    return counts


def _logits(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """What a slot's counts say; never 0 for a context that has been seen."""
    return np.where(ones + zeros > 0, np.log((ones + 0.3) / (zeros + 0.3)) + 1e-6, 0.0).astype(np.float32)


ONES, ZEROS = np.arange(1 << 16) >> 8, np.arange(1 << 16) & 255
LOGIT = _logits(ONES, ZEROS)
# The same without one zero, and then without one one.
LOGIT_OF_OTHERS = np.concatenate([_logits(ONES, np.maximum(ZEROS - 1, 0)), _logits(np.maximum(ONES - 1, 0), ZEROS)])


class Mixer:
    """Mixing weights per gate, and the refining table per gate and step of the mixed prediction."""

    def __init__(self):
        gates = 2 * (CONTEXTS + 1)
        self.weights = np.full((gates, CONTEXTS), 0.3)
        self.trust = np.tile(np.eye(CONTEXTS) * 100, (gates, 1, 1))  # second derivatives of the loss so far
        expected = _squash((np.arange(REFINE_STEPS) + 0.5) * 16 / REFINE_STEPS - 8)
        self.seen = np.full((gates, REFINE_STEPS), 20.0)
        self.hits = np.tile(expected * 20, (gates, 1))

    def mix(self, inputs: np.ndarray, spelt: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gate, mixed prediction (logit) and place in the refining table of each bit."""
        gate = sum((x != 0).view(np.int8) for x in inputs).astype(np.int64) + spelt * (CONTEXTS + 1)
        mixed = sum(w.take(gate) * x for w, x in zip(self.weights.T.astype(np.float32), inputs))
        step = np.clip((mixed + 8) * (REFINE_STEPS / 16), 0, REFINE_STEPS - 1).astype(np.int64)
        return gate, mixed, gate * REFINE_STEPS + step

    def log_chance(self, inputs: np.ndarray, spelt: bool, bit: np.ndarray) -> np.ndarray:
        _, mixed, cell = self.mix(inputs, spelt)
        refined = np.clip(self.hits / self.seen, 1e-4, 1 - 1e-4).ravel()
        chance = (_squash(mixed) + refined.take(cell)) / 2
        return np.log(np.abs(chance + bit - 1))

    def learn(self, inputs: np.ndarray, spelt: bool, bit: np.ndarray) -> None:
        gate, mixed, cell = self.mix(inputs, spelt)
        cells = self.seen.size
        self.seen += np.bincount(cell, minlength=cells).reshape(self.seen.shape)
        self.hits += np.bincount(cell, bit, minlength=cells).reshape(self.seen.shape)
        chance = _squash(mixed)
        order = np.argsort(gate.astype(np.uint8), kind="stable")
        inputs, error, slope = inputs.take(order, axis=1), (bit - chance).take(order), (chance * (1 - chance)).take(order)
        sizes = np.bincount(gate)
        for g, end in enumerate(np.cumsum(sizes)):
            if sizes[g]:
                own = slice(end - sizes[g], end)
                x = inputs[:, own]
                self.trust[g] += (x * slope[own]) @ x.T
                self.weights[g] += np.linalg.solve(self.trust[g], x @ error[own])

    def merge(self, others: list[Mixer]) -> Mixer:
        """One mixer from those of several tasks, each weighing as much as it has learnt."""
        if others:
            start = self.trust.copy()
            pull = np.einsum("gij,gj->gi", start, self.weights) + sum(np.einsum("gij,gj->gi", o.trust - start, o.weights) for o in others)
            self.trust = start + sum(o.trust - start for o in others)
            self.weights = np.linalg.solve(self.trust, pull[..., None])[..., 0]
            seen, hits = self.seen, self.hits
            self.seen, self.hits = (seen + sum(o.seen - seen for o in others), hits + sum(o.hits - hits for o in others))
        return self


@dataclasses.dataclass
class TextModel:
    code: WordCode
    slot_bits: int
    counts: np.ndarray  # per slot: ones and zeros, a byte each
    mixer: Mixer

    def inputs(self, tokens: Tokens, learnt: bool) -> Iterator[tuple[np.ndarray, bool, np.ndarray, np.ndarray]]:
        """Predictions, whether in a spelling, bits and tokens; of ``learnt`` texts each bit is taken out of the counts first."""
        for slots, prior, bit, token in decisions(self.code, self.slot_bits, tokens):
            found = self.counts.take(slots)
            said = LOGIT_OF_OTHERS.take(found + (bit.astype(np.int64) << 16)) if learnt else LOGIT.take(found)
            yield said if prior is None else np.concatenate([prior[None], said]), prior is None, bit, token

    def log_chances(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms of the probability of each text, and of each token's spelling.

        Words outside the code get half of their spelling's probability; the other half is for those with a frequency.
        """
        chance, spelling = np.where(tokens.number == OTHER, -math.log(2), 0.0), np.zeros(len(tokens.words))
        for inputs, spelt, bit, token in self.inputs(tokens, False):
            low = token[0]
            found = np.bincount(token - low, self.mixer.log_chance(inputs, spelt, bit))
            chance[low:low + len(found)] += found
            if spelt:
                spelling[low:low + len(found)] += found
        # Earlier occurrences of each word in its text, and all words before it there.
        order = np.lexsort((tokens.name, tokens.text))
        fresh = np.append(True, (np.diff(tokens.name[order]) != 0) | (np.diff(tokens.text[order]) != 0))
        run = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        earlier = np.empty(len(order))
        earlier[order] = run
        place = np.arange(len(order)) - np.searchsorted(tokens.text, tokens.text)
        adapted = np.log((ADAPTATION * np.exp(np.maximum(chance, -600)) + earlier) / (ADAPTATION + place))
        return np.bincount(tokens.text, np.where(earlier > 0, adapted, chance + np.log(ADAPTATION / (ADAPTATION + place)))), spelling


def count_words(docs: DataFrame) -> DataFrame:
    """(word, known) over ``docs`` (doc_id, text); the end of a text is the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, 1 << 23):
            counts = Counter()
            for text in texts:
                counts.update(text.encode().lower().split())
            counts[b""] += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "known"])

    return docs.select("doc_id", "text").mapInArrow(count, "word binary, known long").groupBy("word").agg(F.sum("known").alias("known"))


def train(docs: DataFrame, code: WordCode, tokens: int) -> TextModel:
    """Learn from all of ``docs`` (doc_id, text), which have ``tokens`` words and ends."""
    slot_bits = min(MOST_SLOT_BITS, max(17, math.ceil(math.log2(max(tokens, 1)))))
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(code)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * slots_in_all(slot_bits), np.int32)
        for _, texts in text_blocks(batches):
            for slots, _, bit, _ in decisions(sent.value, slot_bits, read_tokens(sent.value, texts)):
                np.add.at(counts, (2 * slots + bit).ravel(), np.int32(1))
        rows = counts.reshape(-1, SLOTS_PER_ROW, 2)
        for i in np.flatnonzero(rows.any(axis=(1, 2))):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([_shrunk(rows[i], 65535).astype(np.uint16).tobytes()])], ["at", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint16).astype(np.int64) for x in rows["counts"])
        zeros, ones = _shrunk(total.reshape(-1, 2), 255).T
        return pa.table({"at": rows["at"][:1].cast(pa.int32()), "counts": [(ones << 8 | zeros).astype(np.uint16).tobytes()]})

    # A task's counts take the same room however little it reads.
    docs = docs.select("doc_id", "text")
    counted = docs.coalesce(math.ceil(tokens / TOKENS_PER_TASK) or 1).mapInArrow(count, "at int, counts binary").groupBy("at").applyInArrow(add, "at int, counts binary")
    found = fetched(counted)
    table = np.zeros(slots_in_all(slot_bits), np.uint16).reshape(-1, SLOTS_PER_ROW)
    for at, counts in zip(found["at"].to_pylist(), found["counts"]):
        table[at] = np.frombuffer(counts.as_py(), np.uint16)
    model = TextModel(code, slot_bits, table.ravel(), Mixer())
    untaught = context.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer()
        for _, texts in text_blocks(batches):
            for inputs, spelt, bit, _ in untaught.value.inputs(read_tokens(untaught.value.code, texts), True):
                mixer.learn(inputs, spelt, bit)
        yield pa.RecordBatch.from_arrays([pa.array([x.ravel().tolist()]) for x in vars(mixer).values()], list(vars(mixer)))

    mixers = []
    for row in docs.mapInArrow(learn, ", ".join(f"{name} array<double>" for name in vars(model.mixer))).collect():
        mixers.append(Mixer())
        for name, value in vars(model.mixer).items():
            setattr(mixers[-1], name, np.array(row[name]).reshape(value.shape))
    untaught.destroy()
    model.mixer.merge(mixers)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, learn) with a model of the texts whose ``learn`` is true.

    A-Z count as lower case.  Per row: n_tokens (words and the end), n_known
    (tokens met in training), train_tokens, base_score (log10 probability by
    smoothed word frequencies), score (log10 probability by the model) and
    bits_per_byte.  Null texts count as empty, and a null ``learn`` as false.
    If no text is to be learnt from, every spelling is as likely as its bits.
    """
    docs = docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    lessons = docs.where("learn")
    vocabulary = stored(count_words(lessons), "vocabulary")
    of = vocabulary.agg(F.sum("known").alias("tokens"), F.count("*").alias("words"), F.sum(F.when(F.col("word") == b"", F.col("known"))).alias("texts")).first()
    tokens, words, ends = of["tokens"] or 0, of["words"], of["texts"] or 0
    # Words met once are spelt, which teaches the model how new words look and how often they come.
    top = vocabulary.where("known > 1 and word != X''").orderBy(F.col("known").desc(), "word").limit(CODED_WORDS).toArrow()
    known = np.concatenate([[ends, 0], top["known"].to_numpy()]).astype(np.int64)
    known[OTHER] = tokens - known.sum()
    code = WordCode([b"", b"", *top["word"].to_pylist()], known.tolist())
    model = docs.sparkSession.sparkContext.broadcast(train(lessons, code, tokens))
    smoothed = tokens + 0.1 * (words + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            found = read_tokens(model.value.code, texts)
            coded = found.number != OTHER
            times = known[found.number]
            score, spelling = model.value.log_chances(found)
            rare: list[dict[bytes, dict]] = [{} for _ in texts]
            for i in np.flatnonzero(~coded).tolist():
                word = found.words[i]
                rare[found.text[i]].setdefault(word, {"word": word, "n": 0, "spelt": max(spelling[i], -600.0)})["n"] += 1
            total = lambda values: np.bincount(found.text, values, len(texts))
            columns = {
                "row": pa.array([k["row"] for k in keys], pa.int64()), "doc_id": pa.array([k["doc_id"] for k in keys], pa.int64()),
                "learn": pa.array([k["learn"] for k in keys], pa.bool_()), "n_tokens": pa.array(np.bincount(found.text, minlength=len(texts))),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_known": pa.array(total(coded & (times > 0)).astype(np.int64)),
                "base": pa.array(total(np.where(coded, np.log10((times + 0.1) / smoothed), 0.0))),
                "score": pa.array(score),
                "rare": pa.array([list(r.values()) for r in rare], pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64()), ("spelt", pa.float64())])))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "learn").alias("key"), "text")
    rows = stored(numbered.mapInArrow(read, READINGS), "readings")
    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n", "r.spelt").join(vocabulary, "word", "left")
    # Where a word first stands in a text, its frequency among the words outside the code adds to its spelling.
    frequency = F.coalesce("known", F.lit(0)) / F.lit(max(int(known[OTHER]), 1))
    looked_up = rare.groupBy("row").agg(F.sum(F.log1p(frequency * F.exp(-F.col("spelt")))).alias("more_score"),
                                        F.sum(F.when(F.col("known") > 0, F.col("n")).otherwise(0)).alias("more_known"),
                                        F.sum(F.col("n") * F.log10((F.coalesce("known", F.lit(0)) + 0.1) / smoothed)).alias("more_base"))
    rows = rows.drop("rare").join(looked_up, "row", "left").withColumn("score", (F.col("score") + F.coalesce("more_score", F.lit(0.0))) / math.log(10))
    return rows.select(
        "doc_id", "learn", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score", (-F.col("score") / math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learnt from nine in ten of them."""
    docs = read_source(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
