"""Fill-in-the-middle texts against a plain computation on Python strings.  All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from stellate.llm import infilling

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "ü\n漢字\n😀 x\r\n\n", "has <P> inside\nit", "ends with <", "<\nS>\n<S", "no end\n" * 500,
         "x" * 200_000 + "é\n" * 1000, "😀" * 3000, *("".join(random.Random(i).choices("ab\né漢😀< ", k=50)) for i in range(60))]


def filled_by_hand(key, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), output


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_outputs_equal_a_plain_computation(spark, unit):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "again\nit\n", "x"), (None, "a\nb\n", "x")], "doc_id long, text string, output string")
    found = infilling.fill_in_middle(docs, unit).collect()
    expected = [(i, *filled_by_hand("null" if i is None else i, t, unit)) for i, t, _ in docs.collect()]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_every_text_can_be_read_back(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = infilling.infilled_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert infilling.infilled_documents(spark, str(tmp_path / "none")).count() == 0


def test_a_share_of_the_texts_stays_plain(spark):
    docs = spark.createDataFrame([(i, "one\ntwo\n") for i in range(600)], "doc_id long, text string")
    forms = [r["form"] for r in infilling.fill_in_middle(docs, rate=50, suffix_first=0).collect()]
    assert "spm" not in forms and 230 < forms.count("plain") < 370


def test_places_convert_both_ways():
    text = "aé漢😀b" * 50 + "z" * 1000 + "漢"
    places = infilling.Places(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        assert places.to_byte(i) == len(text[:i].encode()) and places.to_character(len(text[:i].encode())) == i
    assert len(places.bytes) == 151
