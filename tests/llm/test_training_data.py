"""Each operator against a plain computation over small rows.  All texts are made up for the tests."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.llm import decontamination, fingerprints, license_scan, near_dedup, packing, text_model, token_counts, toxicity, url_filter, warc

WORDS = "the of and river stone cloud winter garden letter music silver window morning paper shadow mountain".split()
DOCS = "doc_id long, text string, lang string"
ODD = [(900, None, None), (901, "", "x"), (902, " \n ", "x"), (903, "word", None), (904, "word", None), (905, "é😀 x " * 3000, "x")]


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fingerprints_tell_equal_and_edited_texts(spark):
    a = "One line. Two parts.\nSecond line.\nThird line."
    rows = [(1, a, a), (2, a, a.replace("Second", "Other")), (3, None, ""), (4, "x. y", "x.  y")]
    p, q = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = {r[0]: r[1:] for r in spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", fingerprints.same_text(p, q), fingerprints.likeness(p, q), fingerprints.edited_paragraphs(p, q)).collect()}
    assert got[1] == (True, 1.0, []) and got[3] == (True, 1.0, [])
    assert got[2][0] is False and got[2][1] == 0.75 and got[2][2] == [1]
    assert got[4][0] is False


def test_fingerprints_of_long_lines_share_their_unchanged_half(spark):
    texts = ["onion " * 60, "word$$$ other&&& " * 20, "x" * 300, "河流石头云" * 60, prose(1, 50), "end. " * 50, prose(2, 50) + " "]
    rows = [(t, t[:len(t) - len(t) // 2] + prose(9, 90)[:len(t) // 2]) for t in texts]
    p, q = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(p, q), fingerprints.same_text(p, q)).collect()
    assert all(0 < like < 1 and not same for like, same in found)


def test_packing_keeps_every_token_once(spark, vocabulary):
    from tokenizers import Tokenizer
    docs = [(i, prose(i, 5 + i * 7), "en") for i in range(40)] + ODD
    found = packing.pack_pieces(packing.encode_pieces(spark.createDataFrame(docs, DOCS), vocabulary, 128), 128).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encoder = Tokenizer.from_file(vocabulary)
    for i, text, _ in docs:
        assert [x for _, p in sorted(pieces[i].items()) for x in p] == encoder.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert packing.pack_pieces(spark.createDataFrame([], packing.PIECES)).count() == 0


def test_section_tokens_add_up(spark, vocabulary):
    from tokenizers import Tokenizer
    docs = [(1, "A line\n\n\nand  more\n", None), *ODD]
    spans = lambda text: [(i, min(i + 5, len(text))) for i in range(0, len(text), 5)]  # borders inside tokens
    encoder = Tokenizer.from_file(vocabulary)
    for rule in token_counts.RULES:
        found = token_counts.section_tokens(spark.createDataFrame(docs, DOCS), vocabulary, spans, rule)
        total = {r["doc_id"]: r["n"] for r in found.groupBy("doc_id").agg(F.sum("tokens").alias("n")).collect()}
        assert total == {i: len(encoder.encode(t).ids) for i, t, _ in docs if t}


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(3)
    texts = [(prose(i) + (" vilebad foulbad" * 2 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit([t for t, _ in texts[:500]], [y for _, y in texts[:500]], (330, 170))
    docs = spark.createDataFrame([(i, t, "en") for i, (t, _) in enumerate(texts[500:])] + ODD, DOCS)
    found = {x["doc_id"]: x for x in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(found[i]["score"] >= 0.5) == y for i, (_, y) in enumerate(texts[500:])]) > 0.95
    toxic = next(i for i, (_, y) in enumerate(texts[500:]) if y)
    assert {texts[500 + toxic][0][s["start"]:s["end"]] for s in found[toxic]["toxic_spans"]} == {"vilebad", "foulbad"}
    assert all(0 <= found[i]["score"] < 0.5 for i, *_ in ODD) and r


def test_toxicity_is_fitted_in_a_task(spark, monkeypatch):
    fit = lambda texts, toxic, class_sizes: toxicity.ToxicModel(np.array([os.getpid(), len(texts), sum(toxic)]), np.array(class_sizes), np.zeros(4))
    monkeypatch.setattr(toxicity, "fit", fit)
    labelled = spark.createDataFrame([(prose(i), i % 3 // 2) for i in range(30)] + [(None, 1), ("word", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    assert model.weights[0] != os.getpid() and model.weights[1:].tolist() == [30, 10] and model.chain.tolist() == [20, 10]
    assert toxicity.fit_toxicity(labelled.where("false")).chain.tolist() == [0, 0]


def test_marginals_equal_enumeration():
    odds, chain = np.array([0.3, -1.0, 2.0, 0.5]), np.array([-0.7, 0.2, 0.4])
    step = {(0, 0): 0.0, (0, 1): chain[0], (1, 0): chain[1], (1, 1): chain[2]}
    total, toxic = 0.0, np.zeros(3)
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(odds[i] * s for i, s in enumerate(path)) + sum(step[x] for x in zip((0, *path), path)))
        total += weight
        toxic += weight * np.array(path)
    chance, _ = toxicity.marginals(odds, np.array([3, 0, 1]), chain)
    assert np.allclose(chance[:3], toxic / total)


def test_url_rules_against_a_loop(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x/y/", "block")]
    urls = [None, "", "no scheme", "http://NET/", "http://www.Example.net/en/a?b=/de/", "http://example.net/en", "https://b.a.org/x/y/z#q",
            "https://ba.org/x/y/", "http://x.net", "http://x.net/#/en/", *(f"http://h{i}.example.{t}/{p}/1" for i in range(50) for t in ("net", "com") for p in ("en", "de"))]
    found = url_filter.filter_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string"),
                                   spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [(h + p, v) for h, p, v in rules if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == max(fits, key=lambda f: len(f[0]), default=(None, "allow"))


def test_licences_by_their_sentences(spark):
    mit = "\n".join(license_scan.SENTENCES[s] + ".\n" for s in ("mit-grant", "mit-notice", "mit-as-is"))
    docs = [(1, f"Intro\n{mit} More.\nLicensed under CC BY-NC 4.0.", None), (2, "Licensed under the Foo License.", None), *ODD]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert found[1]["licenses"] == ["MIT", "CC-BY-NC-4.0"]
    assert found[2]["licenses"] == [] and found[2]["unknown_notices"] == ["Licensed under the Foo License"]
    assert all(found[i]["licenses"] == [] for i, *_ in ODD)


def test_reserved_rights(spark):
    bsd = "\n".join(license_scan.SENTENCES[s] + "." for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = ["Some text.\nAll rights reserved.", "(c) A. ALL RIGHTS RESERVED by A", f"(c) A. All rights reserved.\n\n{bsd}", "All rights of way"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [x["licenses"] for x in found] == [["Proprietary"], ["Proprietary"], ["BSD-2-Clause"], []]
    assert all(x["unknown_notices"] == [] for x in found)


def test_notice_without_an_end_nearby(spark):
    text = "Licensed under the Foo License\n" + "word\n" * 400
    found = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert found["unknown_notices"] == ["Licensed under the Foo License"]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_against_all_pairs(spark, words):
    r = random.Random(5)
    docs = []
    for i in range(150):
        text = prose(i % 25, 80).split()
        for _ in range(r.randrange(8)):
            text[r.randrange(len(text))] = r.choice(WORDS)
        docs.append((i, " ".join(text), "en"))
    docs += ODD
    sets = {}
    for i, text, _ in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, DOCS), words=words).collect()
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_edit_distance_and_leaks(spark):
    def distance(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            now = [i]
            for j, b in enumerate(text, 1):
                now.append(min(row[j - 1] + (a != b), row[j] + 1, now[-1] + 1))
            row = now
        return min(row)
    r = random.Random(1)
    for _ in range(200):
        item, text = ("".join(r.choice("abc") for _ in range(r.randint(1, 12))) for _ in range(2))
        assert decontamination.closest_part(item, text)[0] == distance(item, text)
    items = [(i, prose(1000 + i, 30)) for i in range(20)] + [(98, None), (99, "")]
    docs = []
    for i in range(60):
        words = items[i % 20][1].split()
        for _ in range(i // 20):
            words[r.randrange(30)] = "changed"
        docs.append((i, f"{prose(i)} {' '.join(words)}, {prose(i + 500)}", "en"))
    docs += [(i + 100, prose(i + 5000), "en") for i in range(40)] + ODD
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x["doc_id"], x["item_id"]) for x in found} == {(i, i % 20) for i in range(60)}
    assert all(x["edits"] == 0 and docs[x["doc_id"]][1][x["start"]:x["end"]].rstrip(",") == items[x["item_id"]][1] for x in found if x["doc_id"] < 20)


@pytest.mark.parametrize("size", [8, 15, 24, 29, 47, 60, 100])
def test_edited_items_of_any_length_are_candidates(size):
    r = random.Random(size)
    items = [(i, prose(i + 7000, size)) for i in range(100)]
    index, missed = decontamination.ItemIndex(items), Counter()
    for i, text in items:
        some, every, letters = text.split(), text.split(), list(text)
        for at in r.sample(range(size), round(0.3 * size)):
            some[at] += "x"
        for at, word in enumerate(every):
            cut = r.randrange(len(word) + 1)
            every[at] = word[:cut] + "x" + word[cut:]
        for at in r.sample(range(len(letters)), len(letters) // 10):
            letters[at] = r.choice(["", "x", letters[at] + "x"])
        for kind, words in (("some", some), ("every", every), ("letters", "".join(letters).split())):
            missed[kind] += i not in index.candidates([w.encode() for w in words])[0]
    assert missed["some"] <= 2 and missed["every"] <= 10 and missed["letters"] <= 10, missed


def test_items_of_one_repeated_word_are_found_without_a_look_at_every_place():
    index = decontamination.ItemIndex([(1, "again " * 100)])
    item, start = index.candidates([b"again"] * 5000)
    assert len(item) <= 6 * 5000 and {0, 4900} <= set(start.tolist())


def test_text_model_counts_and_beats_word_frequencies(spark):
    docs = [(i, prose(i, 200), i % 10 > 0) for i in range(200)] + [(i, t, None) for i, t, _ in ODD]
    found = {x["doc_id"]: x for x in text_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string, learn boolean")).collect()}
    counts = Counter(w for i, t, learn in docs if learn for w in [*t.encode().lower().split(), b""])
    total, known = sum(counts.values()), len(counts)
    for i, text, _ in docs:
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        x = found[i]
        assert (x["n_tokens"], x["n_known"], x["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert np.isclose(x["base_score"], base) and x["score"] < 0
    code = text_model.WordCode([b"", b"", b"a", b"b"], [3, 2, 2, 1])
    model = text_model.TextModel(code, 17, np.zeros(text_model.slots_in_all(17), np.uint16), text_model.Mixer())
    assert np.exp(model.log_chances(text_model.read_tokens(code, [chr(b) for b in range(33, 127)]))[0]).sum() <= 1


def test_text_model_reads_words_in_their_order(spark):
    r = random.Random(2)
    lines = [[r.choice(WORDS) for _ in range(8)] for _ in range(5)]
    texts = [" ".join(w for _ in range(10) for w in r.choice(lines)) for _ in range(220)]
    shuffled = [" ".join(r.sample(t.split(), 80)) for t in texts[200:]]
    docs = [(i, t, i < 200) for i, t in enumerate(texts + shuffled)]
    score = {x["doc_id"]: x["score"] for x in text_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string, learn boolean")).collect()}
    assert all(score[i] > score[i + 20] + 20 for i in range(200, 220))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a b", "x\r\n\r\n" * 9), (2, None, "x\r\n\r\n" * 9), (3, "u", ""), (4, "u", None), (5, "u", "é" * 5001 + "\r\n"), (6, "u", "\r\n\r\nWARC/1.1\r\n")]
    records = spark.createDataFrame(pages, "record_id long, url string, html string") \
        .select("record_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    warc.write_archives(warc.mark_revisits(records), str(tmp_path / "archives"), chunk_bytes=1000)
    chunks = defaultdict(list)
    for r in warc.read_archives(spark, str(tmp_path / "archives")).orderBy("record_id", "chunk").collect():
        chunks[int(r["record_id"])].append(r)
    for i, _, html in pages:
        data, last = (html or "").encode(), chunks[i][-1]
        assert (last["payload_bytes"], last["payload_digest"], last["intact"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), True)
        assert last["refers_to"] == {2: "1", 4: "3"}.get(i)
        assert b"".join(c["data"] for c in chunks[i]) == (b"" if i in (2, 4) else data)
    assert len(chunks[5]) == 11
