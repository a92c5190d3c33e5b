"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, which are written
with signs between them: prefix, suffix, middle (``psm``) or suffix, prefix,
middle (``spm``).  Where a text is cut, and in which form it is written, follows
from a hash of its id, so a run repeats exactly.

Texts are cut as UTF-8 bytes.  To convert places between bytes and code points,
only the characters of several bytes are recorded, with the bytes that they have
beyond one.  A binary search among them tells how far the two counts are apart;
everywhere between them, and in ASCII texts altogether, the rest is arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.sources import read_source

PREFIX, SUFFIX, MIDDLE = SIGNS = ("<P>", "<S>", "<M>")
UNITS = ("line", "character")


class Places:
    """Converts places in a UTF-8 text between code points and bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # where characters of several bytes start
        first = data[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0)))
        self.characters = self.bytes - self.excess[:-1]

    def to_byte(self, character: int) -> int:
        return int(character + self.excess[np.searchsorted(self.characters, character)])

    def to_character(self, byte: int) -> int:
        return int(byte - self.excess[np.searchsorted(self.bytes, byte)])


def cut(text: str, draw: str, unit: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points in prefix and middle, and output of one text; ``draw`` decides."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    places = Places(data)
    if unit == "line":
        ends = np.append(0, np.flatnonzero(data == 0x0A) + 1)
        ends = ends if ends[-1] == len(raw) else np.append(ends, len(raw))
        n = len(ends) - 1
    else:
        n = places.to_character(len(raw))
    digest = hashlib.sha256(draw.encode()).digest()
    one, other, changed, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or changed % 100 >= rate or any(sign in text for sign in SIGNS):
        return n, "plain", None, None, text
    cuts = sorted((one % (n + 1), other % (n + 1)))
    low, high = (int(ends[c]) if unit == "line" else places.to_byte(c) for c in cuts)
    before = places.to_character(low)
    prefix, middle, suffix = (part.decode() for part in (raw[:low], raw[low:high], raw[high:]))
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, before, places.to_character(high) - before, output


def fill_in_middle(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange all texts of ``docs`` (doc_id, text), cut between lines or characters (``unit``).

    ``rate`` percent of the texts are changed, ``suffix_first`` percent of those
    into the form ``spm``.  Returns doc_id, n (units of the text), form,
    prefix_chars and middle_chars (code points) and output.

    Texts that are empty, null (counted as empty) or hold one of the signs stay
    as they are, with form ``plain`` and null lengths.  Prefix, middle and suffix
    may be empty.  Rows with one id are cut by the same draw, a null id by that
    of the text ``null``.  Other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {UNITS}")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            made = [cut(t, f"{seed}:{'null' if i is None else i}", unit, rate, suffix_first) for i, t in zip(ids, texts)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*made), kinds))],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    def after(sign: str) -> Column:
        return F.instr(output, sign) + len(sign)

    def between(sign: str, following: str) -> Column:
        return F.substring(output, after(sign), F.instr(output, following) - after(sign))

    middle = F.substring(output, after(MIDDLE), F.length(output))
    return F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))) \
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output)


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document by lines; digests of what was written and of what can be read back from it."""
    made = fill_in_middle(read_source(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
