"""Reject texts that repeat themselves or consist of signs.

The words of a text are numbered and every run of n words gets a rolling hash:
that of n words follows from that of n - 1 and the next word.  A run found again
has a shorter run at its start that was found again too, so each length only looks
at the places that the one before left over.  What counts is how many characters
lie inside repeated runs, each once however many runs cover it.

All texts of a block are handled at once in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.sources import read_source

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGN = re.compile(r"[#*$%&|<>]")
BLANKS = "\x20\x09\x0A\x0B\x0C\x0D"
LEAST_WORDS = 10
WINDOW = 5
MOST_REPEATED_WORDS = 20  # percent of the words
# Published limits for web text (Rae et al. 2021): share of the characters in runs of n words, and in lines, that stood in
# the text before; signs per word.
MOST_REPEATED_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_REPEATED_LINES = 0.20
MOST_SIGNS = 0.10
MOST_STUTTER = 0.20  # share of the characters in words that repeat the word just before them
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["line_repetition", "stutter"]
ODD = np.uint64(0x9E3779B97F4A7C15)


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """A hash of each number, different for each of them."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def repeated_runs(words: np.ndarray, text: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``lengths`` (ascending): which words lie in a run found again in their text, and which in one found before.

    ``words`` and ``text`` number the word and the text at each place.
    """
    def covered(starts: np.ndarray, length: int) -> np.ndarray:
        ends = np.bincount(starts + length, minlength=len(words) + 1)
        return np.cumsum(np.bincount(starts, minlength=len(words) + 1) - ends)[:-1] > 0

    names, value = _scattered(words), _scattered(text)
    starts = np.arange(len(words))
    for length in range(1, max(lengths) + 1):
        starts = starts[starts + length <= len(words)]
        starts = starts[text[starts] == text[starts + length - 1]]
        value[starts] = value[starts] * ODD + names[starts + length - 1]
        order = np.argsort(value[starts], kind="stable")
        same = np.diff(value[starts[order]]) == 0
        before, again = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        before[order[1:]] = same
        again[order[:-1]] = same
        if length in lengths:
            yield length, covered(starts[before | again], length), covered(starts[before], length)
        starts = starts[before | again]


def repeated_lines(text: str) -> tuple[int, int]:
    """Number and characters of the lines with a word that equal an earlier one."""
    seen, count, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            count += 1
            chars += len(line)
        elif line.strip(BLANKS):
            seen.add(line)
    return count, chars


def measure_block(texts: list[str]) -> dict[str, np.ndarray]:
    """Measures of each text: counts, and shares of repeated characters."""
    number: dict[str, int] = {}
    words, sizes = [], []
    for text in texts:
        words.append(np.fromiter((number.setdefault(m[0], len(number)) for m in WORD.finditer(text)), np.int64))
        sizes.append(len(words[-1]))
    words, text = np.concatenate(words), np.repeat(np.arange(len(texts)), sizes)
    chars = np.fromiter(map(len, number), np.int64, len(number))[words]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(texts)).astype(np.int64)

    lines = np.array([repeated_lines(t) for t in texts])
    word_chars = total(chars)
    found = {"n_words": np.array(sizes), "word_chars": word_chars, "n_symbols": np.array([len(SIGN.findall(t)) for t in texts]),
             "n_dup_lines": lines[:, 0]}
    shares = []
    for length, again, before in repeated_runs(words, text, sorted({WINDOW, *MOST_REPEATED_RUNS})):
        if length == WINDOW:
            found["n_repeat_words"] = total(again)
        if length in MOST_REPEATED_RUNS:
            shares.append(total(chars * before) / np.maximum(word_chars, 1))
    stutter = np.append(False, (np.diff(words) == 0) & (np.diff(text) == 0))[:len(words)]
    return found | {"line_repetition": lines[:, 1] / np.maximum([len(t) for t in texts], 1),
                    "stutter": total(chars * stutter) / np.maximum(word_chars, 1), "run_repetition": np.stack(shares, axis=1)}


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Measures of all texts of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in windows of five that stand in the text at least twice),
    line_repetition (share of characters in repeated lines), stutter (share of
    word characters in words equal to the one just before) and run_repetition
    (the same share for repeated runs of 5, 6, ... 10 words).  The shares leave
    first occurrences out.

    Null texts count as empty, and empty texts have zeros throughout.  Every row is
    measured on its own, so repeated rows and ids do not matter.  Other columns
    are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            found = measure_block(texts)
            runs = pa.array(list(found["run_repetition"]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(found[m]) for m in MEASURES),
                 *(pa.array(found[m]) for m in SHARES), runs], ["doc_id", *MEASURES, *SHARES, "run_repetition"])

    columns = ", ".join([f"{m} long" for m in MEASURES] + [f"{m} double" for m in SHARES])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, f"doc_id long, {columns}, run_repetition array<double>")


def judge_quality(measures: DataFrame) -> DataFrame:
    """Add base_failed, kept and reasons to the columns of :func:`measure_repetition`.

    A text fails the base rules if it has fewer than ten words, or if over 20 percent of its words lie in repeated
    windows.  It is kept if no rule speaks against it; ``reasons`` names those that do.
    """
    base = [(F.col("n_words") < LEAST_WORDS, "few words"),
            (100 * F.col("n_repeat_words") > MOST_REPEATED_WORDS * F.col("n_words"), "repeated words")]
    further = [(F.col("n_symbols") > MOST_SIGNS * F.col("n_words"), "signs"), (F.col("line_repetition") > MOST_REPEATED_LINES, "repeated lines"),
               (F.col("stutter") > MOST_STUTTER, "words said twice"),
               *((F.col("run_repetition")[i] > most, f"repeated runs of {n} words") for i, (n, most) in enumerate(MOST_REPEATED_RUNS.items()))]
    reasons = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for rule, name in base + further)))
    return measures.withColumn("base_failed", base[0][0] | base[1][0]).withColumn("reasons", reasons) \
        .withColumn("kept", F.size("reasons") == 0)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its repetitions and signs."""
    judged = judge_quality(measure_repetition(read_source(spark, root, "documents")))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "reasons", *SHARES, "run_repetition")
