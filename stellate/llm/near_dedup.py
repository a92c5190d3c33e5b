"""Group near-duplicate documents by bottom-k sketches of their word shingles.

Every document is a set of hashed word shingles.  Documents with equal sets
form a class that is compared once.  The sketch of a class is the k smallest
hashes of its set under one hash function.

* **Candidates** come from inverted lists of the retained values.  Two sets at
  the threshold share a known least number of retained values (all but some
  six standard deviations of the expected share; for small sets the exact
  minimum), so it is enough to list each class under its rarest values, one
  more than it may miss.  Words and passages that very many documents share
  therefore never bring unrelated documents together.
* **Groups of many near copies** are not expanded into pairs.  Each class is
  first compared with the most central members of its lists (those with the
  fewest values of their own); the links found join most of a group.  Only
  classes that are still in different groups are then compared with each
  other, block by block inside tasks that return links alone, so no link
  between groups is lost.
* **Sketches filter**: the union of two sketches estimates their similarity, and
  pairs clearly below the threshold go.  **Full sets decide**: the remaining
  pairs are confirmed by exact Jaccard similarity.

Groups are the connected components of the links.  Null texts and texts
without words have empty sets and are linked with nothing.  Rows with equal
texts are always in one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.blocks import text_blocks
from stellate.llm.storage import checkpointed, stored
from stellate.operators.components import connected_components
from stellate.sources import read_source

SKETCH = 64
HUBS = 3
BLOCK = 256
FIRST, SECOND, THIRD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * SECOND
    x = (x ^ (x >> np.uint64(27))) * THIRD
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as its only shingle.
    """
    lists = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    hashes = pd.util.hash_array(np.array([w for x in lists for w in x], dtype=object), categorize=False) if any(lists) else np.zeros(0, np.uint64)
    start = 0
    for x in lists:
        own = hashes[start:start + len(x)]
        start += len(x)
        width = min(words, len(x))
        count = len(x) - width + 1 if len(x) else 0
        value = np.full(count, width, np.uint64)
        for i in range(width):
            value = _mixed((value + own[i:i + count]) * FIRST)
        yield np.unique(value)


def _set_rows(docs: DataFrame, words: int, whole: bool) -> DataFrame:
    """doc_id, n, two checksums of the set, and the set's smallest ``SKETCH`` hashes or all of them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            sets = list(shingle_sets(texts, words))
            kept = [s.astype(np.int64) if whole else s[:SKETCH].astype(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)),
                pa.array(np.array([_mixed(s * THIRD).sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(kept)))], ["doc_id", "n", "sum_a", "sum_b", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(rows, "doc_id long, n long, sum_a long, sum_b long, hashes array<long>")


def _rare_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n, alone): each sketch under its rarest values, as many as leave no room for a missed partner.

    ``alone`` counts the values that no other sketch has.
    """
    share = percent / 100
    expected = SKETCH * share
    least = math.floor(expected - 6 * math.sqrt(expected * (1 - share)))
    postings = sketches.select("doc_id", "n", F.size("hashes").alias("held"), F.explode("hashes").alias("value"))
    common = postings.groupBy("value").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    shared = postings.join(common, "value")
    own = Window.partitionBy("doc_id")
    must_share = F.least(F.ceil(F.col("n") * percent / 100), F.lit(least))
    # Values of one document alone come first in the order of rarity and take up places, but lead nowhere.
    return shared.withColumn("alone", F.col("held") - F.count(F.lit(1)).over(own)) \
        .withColumn("place", F.row_number().over(own.orderBy("docs", "value")) + F.col("alone")) \
        .where(F.col("place") <= F.col("held") - must_share + 1).select("value", "doc_id", "n", "alone")


def _least_common(union, percent: int):
    """How many of the ``union`` smallest values of two sets both must hold, less six standard deviations."""
    share = percent / 100
    return union * share - 6 * math.sqrt(share * (1 - share)) * union ** 0.5


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets reach the threshold."""
    def both(frame: DataFrame, sets: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            frame = frame.join(sets.select(F.col("doc_id").alias(side), F.col("hashes").alias(f"{side}_set"), F.col("n").alias(f"{side}_n")), side)
        return frame

    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.slice(F.array_sort(F.array_union("a_set", "b_set")), 1, SKETCH)
    near = F.size(F.array_intersect(F.array_intersect("a_set", "b_set"), union))
    likely = checkpointed(both(pairs, sketches).where(near >= _least_common(F.size(union), percent)).select("a", "b"))
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_set_rows(docs.join(needed, "doc_id", "left_semi"), words, whole=True).select("doc_id", "n", "hashes"), "shingles")
    return checkpointed(both(likely, sets).where(100 * common >= percent * (F.col("a_n") + F.col("b_n") - common)).select("a", "b"))


def _still_apart(members: DataFrame, key: str) -> DataFrame:
    """Those of ``members`` (doc_id, label) whose ``key`` holds several labels, with the most frequent one as ``main``."""
    sizes = members.groupBy(key, "label").agg(F.count(F.lit(1)).alias("members"))
    split = sizes.groupBy(key).agg(F.max(F.struct("members", "label")).alias("main"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    return members.join(split.select(key, F.col("main.label").alias("main")), key)


def _in_blocks(members: DataFrame, sets: DataFrame) -> GroupedData:
    """Members (hub, doc_id, label, main) with their sets, dealt so that those outside the main label meet all others of their hub.

    A group holds about ``BLOCK`` members that ask and ``BLOCK`` that they are compared with.
    """
    sizes = members.groupBy("hub").agg(F.ceil(F.count_if(F.col("label") != F.col("main")) / BLOCK).cast("int").alias("x_blocks"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("y_blocks"))
    dealt = members.join(sizes.where("x_blocks > 0"), "hub").join(sets.select("doc_id", "hashes"), "doc_id")
    columns = ["hub", "doc_id", "label", "hashes"]
    x, y = (F.pmod(F.xxhash64("doc_id"), F.col(c)).cast("int") for c in ("x_blocks", "y_blocks"))
    every_x, every_y = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("x_blocks", "y_blocks"))
    asking = dealt.where("label <> main").select(*columns, x.alias("x"), every_y.alias("y"), F.lit(True).alias("asks"))
    others = dealt.select(*columns, every_x.alias("x"), y.alias("y"), F.lit(False).alias("asks"))
    return asking.union(others).groupBy("hub", "x", "y")


def _meetings(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each asking member of a block: its id and set size, then ids, set sizes and common values of members with other labels."""
    rows = table.select(["doc_id", "label", "hashes", "asks"]).to_pandas()
    ask, rest = rows[rows["asks"]], rows[~rows["asks"]]
    if not len(ask) or not len(rest):
        return
    ids, labels, sizes = rest["doc_id"].to_numpy(), rest["label"].to_numpy(), rest["hashes"].map(len).to_numpy()
    joined, starts = np.concatenate(rest["hashes"].to_numpy()), np.cumsum(sizes) - sizes
    for doc, label, own in zip(ask["doc_id"], ask["label"], ask["hashes"]):
        common = np.add.reduceat(np.isin(joined, own).astype(np.int64), starts)
        apart = labels != label
        yield doc, len(own), ids[apart], sizes[apart], common[apart]


def _links_in_blocks(members: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between members (doc_id, label, main) of one ``hub`` with different labels.

    Sketches tell which members may have a partner at all; only those are compared by their full sets.
    """
    def hopeful(table: pa.Table) -> pa.Table:
        found = set()
        for doc, size, ids, sizes, common in _meetings(table):
            near = ids[common >= _least_common(np.minimum(sizes + size - common, SKETCH), percent)]
            found.update(near.tolist(), [doc] if len(near) else [])
        return pa.table({"doc_id": pa.array(sorted(found), pa.int64())})

    def linked(table: pa.Table) -> pa.Table:
        a, b = [], []
        for doc, size, ids, sizes, common in _meetings(table):
            near = ids[100 * common >= percent * (sizes + size - common)]
            a += [doc] * len(near)
            b += near.tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    open_ids = checkpointed(_in_blocks(members, sketches).applyInArrow(hopeful, "doc_id long").distinct())
    sets = stored(_set_rows(docs.join(open_ids, "doc_id", "left_semi"), words, whole=True).select("doc_id", "hashes"), "shingles")
    return checkpointed(_in_blocks(members.join(open_ids, "doc_id", "left_semi"), sets).applyInArrow(linked, "a long, b long"))


def _similar_size(a: str, b: str, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, label) of the documents in ``nodes`` through links (a, b)."""
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("link")).union(links.select("b", "b")).distinct()
    return connected_components(nodes.select(F.col("doc_id").alias("node")), hung).withColumnRenamed("node", "doc_id")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text; ids unique).

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100 are linked; component_id is the smallest doc_id that can
    be reached over links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(_set_rows(docs, words, whole=False), "sketches")
    same = ["n", "sum_a", "sum_b"]
    classes = checkpointed(sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    sketches = sets.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n", "hashes")
    lists = checkpointed(_rare_lists(sketches, percent))

    seeds = range(HUBS)
    hubs = lists.groupBy("value").agg(*[F.min(F.struct("alone", F.xxhash64("doc_id", F.lit(s)), "doc_id", "n")).alias(f"hub{s}") for s in seeds])
    led = checkpointed(lists.join(hubs, "value").groupBy("doc_id", "n").agg(*[F.min(f"hub{s}").alias(f"hub{s}") for s in seeds]))
    tried = led.select("doc_id", "n", F.explode(F.array(*[f"hub{s}" for s in seeds])).alias("hub")) \
        .where(F.col("hub.doc_id") != F.col("doc_id")).where(_similar_size("n", "hub.n", percent)) \
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
    links = _confirmed(tried, sketches, docs, words, percent)
    labels = checkpointed(_groups(led, links).join(led.select("doc_id", F.col("hub0.doc_id").alias("hub")), "doc_id"))

    within = checkpointed(_still_apart(labels, "hub"))
    links = links.union(_links_in_blocks(within, sketches, docs, words, percent))
    across = checkpointed(_still_apart(lists.select("value", "doc_id", "n").join(labels, "doc_id"), "value"))
    x, y = across.where("label <> main").alias("x"), across.alias("y")
    rest = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.label") != F.col("y.label")) & (F.col("x.hub") != F.col("y.hub"))
                  & ((F.col("y.label") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))) & _similar_size("x.n", "y.n", percent)) \
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    labels = _groups(led, links.union(_confirmed(rest, sketches, docs, words, percent)))

    grouped = classes.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left") \
        .select(*same, F.coalesce("label", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(grouped, same, "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by two-word shingles; the smallest id of a group is kept."""
    found = near_duplicates(read_source(spark, root, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
