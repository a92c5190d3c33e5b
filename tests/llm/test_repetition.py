"""Measures of repetition against counts of word tuples.  All texts are made up for the tests."""

import random
import re

import pytest

from stellate.llm import repetition

LONG = "the quick brown fox jumps over it " * 400
WORDS = "a bb é 漢字  x $$$ end.".split(" ")
TEXTS = [None, "", " \n\t ", "one", "same same " * 3, "a\n\na\n \n \na\na ", "x\r\nx\ny\nx\r\n", "un\x1cit \x85 next line", "<a>|#*$%&",
         LONG, "z" * 50_000, *(" ".join(random.Random(i).choices(WORDS[:2 + i % 6], k=i)) for i in range(80)),
         *("\n".join(random.Random(i).choices(["some line here", "other line", "", " ", "third line of text"], k=9)) for i in range(20))]


def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def marked(n):
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        seen, again, before = set(), set(), set()
        for i, run in enumerate(runs):
            if runs.count(run) > 1:
                again.update(range(i, i + n))
            if run in seen:
                before.update(range(i, i + n))
            seen.add(run)
        return again, before

    lines = text.split("\n")
    repeated = [x for i, x in enumerate(lines) if x.strip(" \t\n\v\f\r") and x in lines[:i]]
    chars = sum(map(len, words))
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(marked(5)[0]), sum(map(len, repeated)) / max(len(text), 1),
            sum(len(b) for a, b in zip(words, words[1:]) if a == b) / max(chars, 1),
            *(sum(len(words[i]) for i in marked(n)[1]) / max(chars, 1) for n in range(5, 11)))


@pytest.fixture(scope="module")
def measures(spark):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    return repetition.measure_repetition(docs.repartition(3)).cache()


def test_measures_equal_a_plain_count(measures):
    found = {r["doc_id"]: (*r[1:-1], *r[-1]) for r in measures.collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if text != LONG:
            assert found[i] == pytest.approx(measured_by_hand(text)), text


def test_long_repeated_text(measures):
    found = measures.where(f"doc_id = {TEXTS.index(LONG)}").first()
    assert found["n_words"] == found["n_repeat_words"] == 2800 and min(found["run_repetition"]) > 0.99


def test_verdicts(spark, tmp_path):
    r = random.Random(2)
    prose = " ".join(f"{r.choice('the of river stone cloud'.split())}{r.randrange(90)}" for _ in range(60))
    page = "\n".join(["Home and more"] * 6 + [prose[:60]])
    texts = [prose, prose + "\n" + prose, "few words", " $$$ ".join(prose.split()), page, "", None, " ".join(f"{w} {w}" for w in prose.split())]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {x["doc_id"]: x for x in repetition.judged_documents(spark, str(tmp_path)).collect()}
    assert [found[i]["kept"] for i in range(8)] == [True] + [False] * 7
    assert [found[i]["base_failed"] for i in range(8)] == [False, True, True, False, True, True, True, False]
    assert found[3]["reasons"] == ["signs"] and "repeated lines" in found[4]["reasons"] and found[6]["reasons"] == ["few words"]
    assert repetition.measure_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
