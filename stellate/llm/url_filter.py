"""Filter URLs by rules held in a cascade of Bloom filters.

A rule is a host and a path prefix (``example.net/en/``).  It fits its host and
all subdomains where the path starts with the prefix.  A URL is therefore
covered by a rule exactly when one of its own keys (a suffix of its host with a
prefix of its path that ends in a slash) is in the list, so the question is one
of set membership.

The cascade answers it without a join: level 1 encodes the listed keys that
occur in the corpus; level 2 the corpus's keys that level 1 lets through
wrongly; level 3 the listed keys that level 2 wrongly holds, and so on until
nothing is wrong.  As the levels are built over every key of the corpus, the
answer is exact for each of its URLs.  Only the first level looks at all keys;
what it lets through is about as many keys as the list has, so the filters grow
with the list and (by the logarithm) with the corpus.

Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.storage import checkpointed

HASHES = 4
WORD_BITS = 64


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, labels: int, segments: int) -> Column:
    """The keys of a URL that a rule could list, longest first: ``labels`` host labels and ``segments`` path parts at most.

    A rule with more labels or parts than any listed one can't fit, so the two bounds lose nothing.
    """
    host_labels, parts = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(labels))),
                           lambda n: F.array_join(F.slice(host_labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(segments))),
                           lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    ordered = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    return F.when(path.startswith("/") & (host != ""), ordered).otherwise(F.array().cast("array<string>"))


def _positions(key: Column, bits: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def _holds(key: Column, level: int, bits: int, words: Column) -> Column:
    """Whether a filter (its words as an array of 64-bit integers) may hold ``key``."""
    found = None
    for at in _positions(key, bits, level):
        word = F.get(words, F.floor(at / WORD_BITS).cast("int"))
        bit = F.call_function("getbit", word, F.pmod(at, F.lit(WORD_BITS)).cast("int")) == 1
        found = bit if found is None else found & bit
    return found


def _filter_words(keys: DataFrame, level: int, bits: int) -> Column:
    """The filter of ``keys`` as a constant: its size depends on the length of the list alone, so it can travel in the plan."""
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, level))).alias("at"))
    set_words = at.groupBy(F.floor(F.col("at") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(WORD_BITS)).cast("int"))).alias("set"))
    words = [0] * (bits // WORD_BITS)
    for row in set_words.collect():
        words[row["word"]] = row["set"]
    return F.from_json(F.lit(json.dumps(words)), "array<bigint>")


class BloomCascade:
    """Exact membership of a corpus's keys in a list; see the module's description."""

    def __init__(self, levels: list[tuple[int, Column]]):
        self.levels = levels

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must be one of the corpus's, is listed: the first level that lacks it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits, words = self.levels[level]
            answer = F.when(~_holds(key, level, bits, words), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Cascade for the keys of ``listed`` over those of ``universe`` (both one column ``key``; nulls and repeats are ignored)."""
    listed = checkpointed(listed.where("key is not null").distinct())
    n = listed.count()
    levels: list[tuple[int, Column]] = []
    if not n:
        return BloomCascade(levels)
    keys = universe.agg(F.approx_count_distinct("key")).first()[0]

    def add(inside: DataFrame, count: int, rate: float) -> None:
        per_key = -HASHES / math.log(1 - rate ** (1 / HASHES))
        bits = WORD_BITS * math.ceil(max(1, count) * per_key / WORD_BITS)
        levels.append((bits, _filter_words(inside, len(levels), bits)))

    def held(frame: DataFrame) -> DataFrame:
        bits, words = levels[-1]
        return checkpointed(frame.where(_holds(F.col("key"), len(levels) - 1, bits, words)))

    add(listed, n, min(0.5, n / max(1, keys)))
    inside = listed
    outside = checkpointed(held(universe).distinct().join(listed, "key", "left_anti"))
    while (count := outside.count()):
        add(outside, count, 0.25)
        inside, outside = outside, held(inside)
    return BloomCascade(levels)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to ``pages``.

    ``rules`` has host, path (starting and ending with ``/``) and verdict.  The
    longest rule that fits decides (the first verdict by name if it is listed
    under both); a URL that no rule fits is in no list and is allowed.  Columns
    of these names in ``pages`` are replaced, all others and all rows stay.
    Null URLs and URLs without ``://`` fit no rule.
    """
    lists = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"),
        (F.size(F.split("path", "/")) - 1).alias("segments"))
    most = lists.agg(F.max("labels"), F.max("segments")).first()
    host, path = url_parts(F.col(f"`{url}`"))
    parts = pages.withColumn("host", host).withColumn("path", path)
    keys = url_keys(F.col("host"), F.col("path"), most[0] or 0, most[1] or 0) if most[0] else F.array().cast("array<string>")
    universe = parts.select(F.explode(keys).alias("key"))
    allowed = build_cascade(lists.where("verdict = 'allow'").select("key"), universe)
    blocked = build_cascade(lists.where("verdict = 'block'").select("key"), universe)
    rule = F.get(F.filter(keys, lambda k: allowed.contains(k) | blocked.contains(k)), F.lit(0))
    judged = parts.withColumn("rule", rule)
    return judged.withColumn("verdict", F.when(F.col("rule").isNull() | allowed.contains(F.col("rule")), "allow").otherwise("block"))
