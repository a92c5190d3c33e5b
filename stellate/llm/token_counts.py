"""Token counts of the sections of documents.

A document is encoded once, as a whole: encoding its sections one by one
would cut tokens at their borders and count too many.  As byte-level tokens
add up to the text exactly, their widths give each token's span, and a search
in the sections' sorted borders (an interval join inside the task) tells which
section holds it.  A token that crosses a border is allocated by a rule:
``first`` or ``last`` section that it touches, or the one that holds ``most``
of its bytes (the earlier one if equal).  Every token is counted once, so the
sections of a document add up to its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.llm.tokenizer import load_encoder, read_vocabulary
from stellate.sources import read_source

COUNTS = "doc_id long, section long, start long, end long, tokens long, crossing long"
RULES = ("first", "last", "most")


def line_sections(text: str) -> list[tuple[int, int]]:
    """Each line with its line break as a section, as character offsets."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
    ends[-1] -= 1
    spans = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
    return [s for s in spans if s[0] < s[1]]


def allocate(token_ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Interval of ``borders`` (from 0 to the text's end) that each token goes to, and which tokens cross a border."""
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, token_ends - 1, "right") - 1
    crossing = first != last
    given = last.copy() if rule == "last" else first.copy()
    if rule == "most":
        for t in np.flatnonzero(crossing):
            cuts = np.concatenate(([starts[t]], borders[first[t] + 1:last[t] + 1], [token_ends[t]]))
            given[t] = first[t] + int(np.argmax(np.diff(cuts)))
    return given, crossing


def section_tokens(docs: DataFrame, vocabulary_path: str, sections: Callable[[str], list[tuple[int, int]]] = line_sections,
                   rule: str = "most") -> DataFrame:
    """Tokens per section of ``docs`` (doc_id, text).

    ``sections`` gives the sorted, disjoint character spans of a text.  Text
    outside of them is returned as section null if tokens fall there.  One row
    per section: its number from 0, start, end, tokens and how many of these
    cross a border.  Null and empty texts have no sections and give no rows;
    repeated ids are counted row by row.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    content = read_vocabulary(vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(content)
        for ids, texts in text_blocks(batches):
            columns: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(ids, texts):
                if not text:
                    continue
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte offset of each character
                spans = sections(text)
                borders = np.unique(np.array([0, len(text), *(x for s in spans for x in s)]))
                given, crossing = allocate(np.cumsum(encoder.widths[encoder.encode(text)]), at[borders], rule)
                tokens = np.bincount(given, minlength=len(borders) - 1)
                crossed = np.bincount(given, crossing, minlength=len(borders) - 1)
                number = {start: i for i, (start, _) in enumerate(spans)}
                for i, (start, end) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    section = number.get(start)
                    if section is not None or tokens[i]:
                        for column, value in zip(columns, (doc_id, section, start, end, int(tokens[i]), int(crossed[i]))):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "section", "start", "end", "tokens", "crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return section_tokens(read_source(spark, root, "documents"), vocabulary)
