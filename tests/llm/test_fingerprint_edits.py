"""Edits located by fingerprints alone.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from stellate.llm import fingerprints


def compared(spark, pairs):
    p, q = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    made = spark.createDataFrame([(i, *x) for i, x in enumerate(pairs)], "id int, a string, b string").select("id", p.alias("p"), q.alias("q"))
    found = made.select("id", fingerprints.likeness(F.col("p"), F.col("q")), fingerprints.edits(F.col("p"), F.col("q"))).orderBy("id").collect()
    return [(x[1], [tuple(e) for e in x[2]]) for x in found]


def test_deleted_swapped_and_repeated_lines(spark):
    lines = ["one", "two", "three", "four", "five"]
    text = "\n".join(lines)
    found = compared(spark, [(text, text), (text, "one\ntwo\nfour\nfive"), (text, "one\nthree\ntwo\nfour\nfive"), (text, text + "\nfive"),
                             (text, "zero\n" + text), (text, "one\n2\nthree\nfour\n5"), (None, ""), ("", "x")])
    assert [e for _, e in found] == [[], [(2, 3, 2, 2)], found[2][1], [(5, 5, 5, 6)], [(0, 0, 0, 1)], [(1, 2, 1, 2), (4, 5, 4, 5)], [], [(0, 1, 0, 1)]]
    assert found[2][1] in ([(1, 1, 1, 2), (2, 3, 3, 3)], [(1, 2, 1, 1), (3, 3, 2, 3)])
    assert [like == 1 for like, _ in found] == [True, False, False, False, False, False, True, False]


def test_edits_turn_one_text_into_the_other(spark):
    r, pairs = random.Random(1), []
    for i in range(60):
        before = [f"line {r.randrange(9 if i % 2 else 900)}" for _ in range(r.randrange(1, 200))]
        after = list(before)
        for _ in range(r.randrange(6)):
            at = r.randrange(len(after) + 1)
            after[at:at + r.randrange(4)] = [f"line {r.randrange(9)}" for _ in range(r.randrange(3))]
        pairs.append((before, after or [""]))
    for (before, after), (like, edits) in zip(pairs, compared(spark, [("\n".join(a), "\n".join(b)) for a, b in pairs])):
        made, at = [], 0
        for i, i_end, j, j_end in edits:
            made += before[at:i]
            assert len(made) == j
            made += after[j:j_end]
            at = i_end
        assert made + before[at:] == after and (like == 1) == (before == after)
        assert len(before) < 20 or sum(i_end - i for i, i_end, _, _ in edits) < len(before)
