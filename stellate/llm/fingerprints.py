"""Merkle fingerprints of documents.

A text is a tree: sections hold paragraphs (lines), paragraphs hold passages
of a few words.  Each passage is hashed, each node is the hash of its
children, and the root stands for the whole text: equal roots mean equal
texts.  Below the root the fingerprint keeps the start of each passage hash in
its branch, so two fingerprints alone tell how alike two texts are and which
paragraphs differ; the texts are not needed.  Edits are located from the root
down: only sections that differ are opened, and their paragraphs compared in order.

Sections and passages end where the content says so (a paragraph whose hash
ends in 0; a space after a sentence or a table cell), so an insertion leaves
the branches around it unchanged.  Where no sentence ends within 100
characters, a passage ends after a word with a certain last letter, in long
words after such a letter, and only without any of these at 100 characters.
So texts that begin with the same 100 characters always have a passage in common.

Fingerprints and likeness are column expressions: one pass over the text, no shuffle.
Null counts as the empty text; an empty text has one empty passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ends of a passage in order of preference; an empty paragraph is one empty passage.
PASSAGE = r"(?s)\A\z|.{1,100}?(?:(?<=[.!?|] )|\z)|.{30,100}?(?<=[dst] )|.{30,100}?(?<=[dst。、，！？])|.{100}"
HASH_DIGITS = 16
ROOT_DIGITS = 64
EDITS = "array<struct<before_start:int,before_end:int,after_start:int,after_end:int>>"


def fingerprint(text: Column) -> Column:
    """``<root>:<tree>`` with sections parted by ``/``, paragraphs by a space, and 16 hex digits per passage."""
    def branch(paragraph: Column) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(paragraph, F.lit(PASSAGE), F.lit(0)),
                                        F.md5), "")

    def node(section: Column) -> Column:
        return F.md5(F.array_join(F.transform(F.split(section, " "), F.md5), ""))

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), branch)
    tree = F.regexp_replace(F.array_join(paragraphs, " "), "(?<=0) ", "/")
    # The root covers whole hashes; their second halves are dropped afterwards.
    # One-element arrays bind the tree to a name, so it is computed once.
    return F.transform(F.array(tree), lambda t: F.concat(
        F.sha2(F.array_join(F.transform(F.split(t, "/"), node), ""), 256), F.lit(":"),
        F.regexp_replace(t, F.lit(f"([0-9a-f]{{{HASH_DIGITS}}})[0-9a-f]{{{32 - HASH_DIGITS}}}"), F.lit("$1"))))[0]


def same_text(a: Column, b: Column) -> Column:
    """Whether two fingerprints have the same root."""
    return F.substring(a, 1, ROOT_DIGITS) == F.substring(b, 1, ROOT_DIGITS)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct passages that two fingerprints have in common: 1 for equal texts only, 0 for nothing in common.

    Texts of the same passages in another order or number count as if one passage differed in one of them.
    """
    def passages(f: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.substring(f, ROOT_DIGITS + 2, 2 ** 31 - 1),
                                                     F.lit(f"[0-9a-f]{{{HASH_DIGITS}}}"), F.lit(0)))

    def dice(x: Column, y: Column) -> Column:
        both = F.size(x) + F.size(y)
        return F.least(2.0 * F.size(F.array_intersect(x, y)), both - 1.0) / both

    both = F.transform(F.array(F.struct(passages(a).alias("a"), passages(b).alias("b"))), lambda s: dice(s["a"], s["b"]))
    return F.when(same_text(a, b), F.lit(1.0)).otherwise(both[0])


def differing_ranges(before: Sequence[str], after: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of ``before`` and of ``after`` that replace each other, in order; all nodes outside are equal.

    Equal nodes at both ends of a range are skipped.  Nodes found once on either
    side hold the rest in place, as many as keep their order, and the ranges
    between them are treated likewise.
    """
    ranges = [(0, len(before), 0, len(after))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and before[a] == after[b]:
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and before[a_end - 1] == after[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
        if a == a_end and b == b_end:
            continue
        times, others = Counter(before[a:a_end]), Counter(after[b:b_end])
        place = {node: i for i, node in enumerate(after[b:b_end], b) if others[node] == 1}
        kept = _longest_rise([(i, place[node]) for i, node in enumerate(before[a:a_end], a) if times[node] == 1 and node in place])
        if not kept:
            yield a, a_end, b, b_end
            continue
        starts = [(a, b), *((i + 1, j + 1) for i, j in kept)]
        ranges += reversed([(i, i_end, j, j_end) for (i, j), (i_end, j_end) in zip(starts, [*kept, (a_end, b_end)])])


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most of ``pairs``, which rise in their first number, that also rise in their second."""
    ends, last, previous = [], [], []
    for at, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        previous.append(last[length - 1] if length else -1)
        ends[length:length + 1], last[length:length + 1] = [j], [at]
    found, at = [], last[-1] if last else -1
    while at >= 0:
        found.append(pairs[at])
        at = previous[at]
    return found[::-1]


def _edits(before: str | None, after: str | None) -> list[dict[str, int]] | None:
    if before is None or after is None:
        return None
    if before[:ROOT_DIGITS] == after[:ROOT_DIGITS]:
        return []
    sections = [[section.split(" ") for section in f[ROOT_DIGITS + 1:].split("/")] for f in (before, after)]
    first = []  # paragraph with which each section starts
    for own in sections:
        first.append([0])
        for section in own:
            first[-1].append(first[-1][-1] + len(section))
    found = []
    for a, a_end, b, b_end in differing_ranges(*([" ".join(s) for s in own] for own in sections)):
        opened = [[p for s in own for p in s] for own in (sections[0][a:a_end], sections[1][b:b_end])]
        for i, i_end, j, j_end in differing_ranges(*opened):
            i, i_end, j, j_end = i + first[0][a], i_end + first[0][a], j + first[1][b], j_end + first[1][b]
            found.append({"before_start": i, "before_end": i_end, "after_start": j, "after_end": j_end})
    return found


def edits(before: Column, after: Column) -> Column:
    """Where two fingerprints differ: ranges of paragraphs (from 0, ends excluded) of ``before`` and what stands there in ``after``.

    An empty range before marks an insertion, an empty one after a deletion; a
    moved paragraph is deleted in one place and inserted in another.  Null if
    either fingerprint is.
    """
    def compare(before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([_edits(a, b) for a, b in zip(before, after)], dtype=object)

    return F.pandas_udf(compare, EDITS)(before, after)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``after`` that are new or changed."""
    fresh = F.filter(edits(before, after), lambda e: e["after_start"] < e["after_end"])
    return F.flatten(F.transform(fresh, lambda e: F.sequence(e["after_start"], e["after_end"] - 1)))


def fingerprint_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint`` of the column ``text``; all other columns stay."""
    return docs.withColumn("fingerprint", fingerprint(F.col(f"`{text}`")))
