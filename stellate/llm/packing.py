"""Pack tokenised documents into fixed-length training sequences.

Documents are encoded once and cut at multiples of the sequence length; only
the last piece of a document is shorter.  The histogram of piece lengths (at
most one count per possible length) is packed on its own: lengths are placed
longest first, each into the shortest pack that has room, moving whole groups
of equal packs at a time.  The result is a short list of packing patterns with
counts.  Pieces of one length are interchangeable, so a piece finds its place
by its rank among pieces of that length: the patterns become rank intervals,
and a join on length and rank hands out sequence and offset.

At scale: the rows that are ranked are cut by (length, hash bucket), so a
length shared by most documents still spreads over all tasks; the histogram
and the intervals are bounded by the sequence length, not by the data.

Null texts count as empty, and an empty document is its end token alone.
Repeated rows and repeated ids are packed like any other rows.  An empty table
gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.storage import checkpointed
from stellate.llm.tokenizer import load_encoder, read_vocabulary
from stellate.sources import read_source

SEQUENCE_LENGTH = 2048
END_ID = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def encode_pieces(docs: DataFrame, vocabulary_path: str, sequence_length: int = SEQUENCE_LENGTH,
                  end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut each into pieces of at most ``sequence_length`` tokens.

    One row per piece: doc_id, start (tokens before it), length, doc_tokens
    (tokens of the document, its end token included) and ids (the piece's ids
    as little-endian unsigned 32-bit integers).
    """
    content = read_vocabulary(vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(content)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, at, min(sequence_length, len(ids) - at), len(ids),
                          ids[at:at + sequence_length].tobytes()) for at in range(0, len(ids), sequence_length)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Packing patterns (lengths in order, number of packs) for ``counts`` pieces per length.

    Longest lengths first; each goes to the shortest pack with room for it.
    Groups of equal packs stay together, so the work depends on the number of
    distinct lengths and not on the number of pieces.
    """
    room: dict[int, list[tuple[tuple, int]]] = {}  # free space -> (chain of (earlier chain, length), packs)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(room, default=0)
            if space < length:
                fit = capacity // length
                for packs, copies in ((left // fit, fit), (1 if left % fit else 0, left % fit)):
                    if packs:
                        chain: tuple = ()
                        for _ in range(copies):
                            chain = (chain, length)
                        room.setdefault(capacity - copies * length, []).append((chain, packs))
                break
            chain, packs = room[space].pop()
            used = min(packs, left)
            if used < packs:
                room[space].append((chain, packs - used))
            elif not room[space]:
                del room[space]
            room.setdefault(space - length, []).append(((chain, length), used))
            left -= used
    patterns = []
    for space in sorted(room):
        for chain, packs in room[space]:
            lengths = []
            while chain:
                chain, length = chain
                lengths.append(length)
            patterns.append((lengths[::-1], packs))
    return patterns


def rank_intervals(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, sequence of the first rank, offset) per place in a pattern."""
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, packs in patterns:
        offset = 0
        for length in lengths:
            first = given.get(length, 0)
            rows.append((length, first, first + packs, sequence, offset))
            given[length] = first + packs
            offset += length
        sequence += packs
    return rows


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset (in the sequence, without gaps from 0) to every piece.

    ``pieces`` needs the column length (1 to ``sequence_length``); all its
    columns are kept, but ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = pieces.columns
    dealt = pieces.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("piece"),
                          F.col("length").cast("long").alias("size"),
                          F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in keep]), F.lit(buckets)).alias("bucket"))
    groups = checkpointed(dealt.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["size"]: r["n"] for r in groups.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    intervals = spark.createDataFrame(rank_intervals(pack_histogram(histogram, sequence_length)),
                                      "size long, first long, until long, sequence long, place long")
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("size", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("size", "bucket").orderBy("piece")) - 1) \
        .join(starts, ["size", "bucket"]).withColumn("rank", F.col("nth") + F.col("earlier")).alias("r")
    # The intervals hold one row per place in a pattern, which the sequence length bounds.
    placed = ranked.join(F.broadcast(intervals).alias("i"), (F.col("r.size") == F.col("i.size"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
    return placed.select("piece.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
                         F.col("place").alias("offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of ``documents`` in the packed sequences, with a checksum of its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = encode_pieces(read_source(spark, root, "documents"), vocabulary)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(summed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
