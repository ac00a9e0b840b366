"""Sketches, separators, archives, labels, scores and tiling against plain versions on small made-up tables."""

import gzip
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import arc_archives, containment_sketch, domain_scores, language, separator_scan, string_tiling, toxicity


def test_sketches_estimate_containment_and_merge(spark, odd_docs, no_docs):
    text = F.col("text")
    rows = odd_docs.select("text", containment_sketch.sketch(text, 1.0).alias("all"), containment_sketch.sketch(text).alias("some")).collect()
    by_text = {}
    for r in rows:
        words = re.findall(r"[^ \t\n\x0b\f\r]+", (r["text"] or "").lower())
        assert len(r["all"]) == len({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else ())
        assert set(r["some"]) <= set(r["all"]) and bool(r["some"]) == bool(words)
        assert by_text.setdefault(r["text"], r["some"]) == r["some"]
    words = [f"w{i}" for i in range(6000)]
    pair = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words))], "a string, b string")
    a, b = (containment_sketch.sketch(F.col(c)) for c in "ab")
    got = pair.select(containment_sketch.containment(a, b).alias("c"), (containment_sketch.merge(a, b) == b).alias("merged")).first()
    assert got["c"] == 1.0 and got["merged"]
    assert no_docs.select(containment_sketch.sketch(text)).count() == 0


def test_separators_across_blocks(spark, tmp_path):
    rng, expected = np.random.default_rng(2), set()
    for name, lengths, rest in (("a", rng.integers(1, 40, 60), 3), ("b", [1, 1, 90], 0), ("c", [], 5), ("d", [], 0)):
        ids = [np.append(rng.integers(0, 9, n - 1), 9) for n in lengths] + [rng.integers(0, 9, rest)]
        (tmp_path / f"{name}.u16").write_bytes(np.concatenate(ids).astype("<u2").tobytes())
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype(int)
        expected |= {(name, i, int(starts[i]), int(n), True) for i, n in enumerate(lengths)}
        expected |= {(name, len(lengths), int(starts[-1]), rest, False)} if rest else set()
    # A stopped write can leave half an id.
    with open(tmp_path / "a.u16", "ab") as cut:
        cut.write(b"\x09")
    found = separator_scan.scan_documents(spark, str(tmp_path), 9, block_bytes=16).collect()
    assert {(r["file"][-5], r["document"], r["start"], r["n_tokens"], r["closed"]) for r in found} == expected


@pytest.mark.parametrize("packed", [True, False])
def test_archives_of_both_versions(spark, tmp_path, packed):
    bodies = {1: [b"same", b"", b"one\n\nline"], 2: [b"same", b"same", b""]}
    for version, payloads in bodies.items():
        extra = b" 200 - - 0 x.arc" if version == 2 else b""
        contents = [(b"filedesc://x.arc", b"%d 0 Test\nURL\n" % version)]
        contents += [(b"http://a.example/ %d" % i, b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % (10 * version + i) + p) for i, p in enumerate(payloads)]
        records = [url + b" 192.0.2.7 20010203040506 text/html" + extra + b" %d\n" % len(c) + c + b"\n" for url, c in contents]
        (tmp_path / f"{version}.arc").write_bytes(b"".join(gzip.compress(r) if packed else r for r in records))
    files = spark.createDataFrame([(f"{tmp_path}/{v}.arc",) for v in bodies], "archive string")
    written = arc_archives.convert_archives(files, f"{tmp_path}/warc", "X-Key")
    rows = arc_archives.resolve_revisits(arc_archives.read_warc(written, "X-Key")).collect()
    got = {r["key"]: (r["type"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in rows if r["key"] is not None}
    same, empty, other = (arc_archives.sha1(b) for b in (b"same", b"", b"one\n\nline"))
    assert got == {
        10: ("revisit", 4, same, 21), 11: ("revisit", 0, empty, 22), 12: ("response", 9, other, None),
        20: ("revisit", 4, same, 21), 21: ("response", 4, same, None), 22: ("response", 0, empty, None),
    }
    assert {r["date"] for r in rows} == {"2001-02-03T04:05:06Z"} and sum(r["type"] == "warcinfo" for r in rows) == 2


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_their_damaged_records(spark, tmp_path, packed):
    """The damage is made for the test: cut files, a wrong header line, a file without its first record."""

    def record(url, content, length=None):
        return b"%s 192.0.2.7 20010203040506 text/html %d\n%s\n" % (url, len(content) if length is None else length, content)

    first = record(b"filedesc://x.arc", b"1 0 Test\nURL\n")
    pages = [record(b"http://a.example/", b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\nbody %d" % (i, i)) for i in range(4)]
    pack = gzip.compress if packed else bytes
    files = {
        "whole": b"".join(map(pack, [first, pages[0]])),
        "cut": b"".join(map(pack, [first, pages[1], pages[2]]))[:-12],
        "header": b"".join(map(pack, [first, b"no header\n", pages[3]])),
        "headless": pack(pages[0]),
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / f"{name}.arc").write_bytes(data)
    archives = spark.createDataFrame([(f"{tmp_path}/{name}.arc",) for name in files], "archive string")
    damaged = arc_archives.scan_archives(archives, "X-Key").where("kind = 'damaged'").collect()
    assert sorted(r["archive"].rpartition("/")[2] for r in damaged) == ["cut.arc", "header.arc", "headless.arc"]
    assert all(r["damage"] for r in damaged)
    written = arc_archives.convert_archives(archives, f"{tmp_path}/warc", "X-Key")
    keys = {r["key"] for r in arc_archives.read_warc(written, "X-Key").collect()} - {None}
    # Only compressed records show where the next one starts when a header line is lost.
    assert keys == ({0, 1, 3} if packed else {0, 1})


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts, penalty = rng.integers(0, 6, 4), rng.random()
        scores, at = rng.normal(size=(counts.sum(), 3)), 0
        found = language.best_labels(scores, counts, penalty)
        for n in counts:
            value = lambda lab: sum(scores[at + i, k] for i, k in enumerate(lab)) - penalty * sum(a != b for a, b in itertools.pairwise(lab))
            assert value(found[at : at + n].tolist()) == pytest.approx(max(value(x) for x in itertools.product(range(3), repeat=n)))
            at += n


def test_labels_beyond_a_byte():
    scores = np.zeros((6, 300))
    scores[[0, 1, 2, 3, 4, 5], [299, 299, 299, 130, 130, 130]] = 5.0
    assert language.best_labels(scores, np.array([4, 2]), 1.0).tolist() == [299, 299, 299, 130, 130, 130]


def test_held_out_languages(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 5 != 0"))
    rows = language.label_languages(docs, model).join(docs.where("doc_id % 5 = 0").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    odd = {r["doc_id"]: r for r in language.label_languages(odd_docs, model).collect()}
    assert {odd[i]["lang_pred"] for i in (0, 7, 14)} == {"und"} and len(odd) == 10
    kept = language.keep_recognised(odd_docs, model)
    assert kept.schema == odd_docs.schema and kept.where("doc_id IN (0, 7, 14)").count() == 0
    nothing = language.train(no_docs)
    assert {r["lang_pred"] for r in language.label_languages(odd_docs, nothing).collect()} == {"und"}


def test_texts_in_several_known_languages_stay(spark):
    # Made-up languages, each with an alphabet of its own.
    words = {"aa": "abcd bcda cdab ", "bb": "бвгд вгдб гдбв ", "cc": "αβγδ βγδα γδαβ "}
    model = language.train(spark.createDataFrame([(i, text * 20, lang) for i, (lang, text) in enumerate(words.items())], "doc_id long, text string, lang string"))
    texts = [words["aa"] * 8 + words["bb"] * 7 + words["cc"] * 5, words["aa"] * 4 + "אבגד " * 20, "12 34"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in language.keep_recognised(docs, model).collect()] == [0]
    # Letters count as known by the language of their span: without a change of language, one language has to cover all.
    text = [words["aa"] * 8 + words["bb"] * 4]
    assert language.LanguageLabeler(model).known_shares(text).tolist() == [1.0]
    assert language.LanguageLabeler(model, penalty=1e9).known_shares(text) == pytest.approx(2 / 3)


def test_held_out_toxicity(spark, odd_docs, no_docs):
    # Invented words stand for insults.
    random.seed(4)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        words, bad = random.choices(plain, k=random.randint(5, 80)), i % 5 == 0
        if bad:
            words.insert(random.randrange(len(words)), random.choice(["grumbleface", "snotling"]))
        rows.append((i, " ".join(words), "xx", int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs.where("doc_id % 4 != 2"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in found]) > 0.97
    assert toxicity.score_toxicity(odd_docs, model).where("score BETWEEN 0 AND 1").count() == 10
    assert toxicity.keep_harmless(odd_docs, model).schema == odd_docs.schema
    unlabelled = toxicity.train(no_docs, no_docs.selectExpr("doc_id", "1 AS toxic"))
    assert toxicity.score_toxicity(odd_docs, unlabelled).count() == 10


def test_texts_like_the_target_score_higher(spark, odd_docs):
    random.seed(5)
    rows = [(i, " ".join(random.choices([f"{'ab'[i % 2]}{k}" for k in range(60)] + [f"c{k}" for k in range(60)], k=80))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = domain_scores.score_against_target(docs, docs.where("doc_id % 4 = 0")).collect()
    like, unlike = ([r["score"] for r in found if r["doc_id"] % 4 in rest] for rest in ([2], [1, 3]))
    assert min(like) > max(unlike)
    odd = domain_scores.score_against_target(odd_docs, odd_docs.limit(0)).collect()
    assert len(odd) == 10 and all(r["score"] == 0 for r in odd if not r["n_words"])


def test_losses_come_from_exact_counts(spark, monkeypatch):
    """Thousands of rare words and pairs keep counts of their own, in one chunk or many."""
    random.seed(7)
    texts = [[f"w{int(random.paretovariate(0.3)) % 10**6}" for _ in range(random.randint(0, 1500))] for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(ws)) for i, ws in enumerate(texts)], "doc_id long, text string").repartition(3)
    count = lambda ws: (Counter(ws), Counter(["", *ws][: len(ws)]), Counter(zip(["", *ws], ws)))
    near = lambda i: int(i % 3 == 0)
    models = [[sum((count(ws)[part] for i, ws in enumerate(texts) if near(i) == k), Counter()) for part in range(3)] for k in (0, 1)]
    sizes, distinct = [m[0].total() for m in models], len(models[0][0] | models[1][0])

    def loss(i, k):
        words, contexts, pairs = (m - own if near(i) == k else m for m, own in zip(models[k], count(texts[i])))
        scale, total = min(sizes) / sizes[k], words.total()
        overall = lambda w: (words[w] * scale + 0.1) / (total * scale + 0.1 * distinct)
        return -sum(math.log((pairs[v, w] * scale + 20 * overall(w)) / (contexts[v] * scale + 20)) for v, w in zip(["", *texts[i]], texts[i])) / max(1, len(texts[i]))

    for most in (1_000_000, 5000):
        monkeypatch.setattr(domain_scores, "CHUNK_WORDS", most)
        found = domain_scores.score_against_target(docs, docs.where("doc_id % 3 = 0")).collect()
        assert sorted(r["doc_id"] for r in found) == list(range(60))
        for r in found:
            assert r["n_words"] == len(texts[r["doc_id"]])
            assert (r["background_loss"], r["target_loss"]) == pytest.approx((loss(r["doc_id"], 0), loss(r["doc_id"], 1)))


def longest_run(a, b, least):
    runs = [(n, -i) for i in range(len(a)) for j in range(len(b)) for n in range(least, min(len(a) - i, len(b) - j) + 1) if a[i : i + n] == b[j : j + n] and min(a[i : i + n]) > 0]
    return max(runs, default=(0, 0))[0]


def test_tiles_are_the_longest_free_runs():
    random.seed(6)
    for _ in range(150):
        item, text = ([random.randint(1, 4) for _ in range(random.randint(1, 14))] for _ in range(2))
        tiles = string_tiling.tile(np.array(item, np.uint64), np.array(text, np.uint64), 2)
        for a, b, n in tiles:
            assert n == longest_run(item, text, 2) and item[a : a + n] == text[b : b + n]
            item[a : a + n], text[b : b + n] = [-1] * n, [-2] * n
        assert longest_run(item, text, 2) == 0


def test_benchmark_passages_without_spaces(spark):
    items = {1: "水在一百度时沸腾并变成蒸汽。", 2: "น้ำเดือดที่อุณหภูมิหนึ่งร้อยองศา"}
    texts = {1: f"众所周知,{items[1]}这是常识。", 2: f"ครูบอกว่า{items[2]}เสมอ", 3: "今天天气很好我们去公园散步吧", 4: "plain words only in this short text"}
    docs, benchmark = (spark.createDataFrame(list(rows.items()), f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id")))
    found = string_tiling.find_benchmark_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_reordered_benchmark_passages(spark, odd_docs, no_docs):
    words = [f"q{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "short")], "item_id long, text string")
    filler = " ".join(f"z{i}" for i in range(500))
    texts = {1: f"{filler} {' '.join(words[15:])}, {filler} {' '.join(words[:15])}!", 2: " ".join(words[:8]) + filler, 3: filler, 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = string_tiling.find_benchmark_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["tiles"], r["longest"]) for r in found] == [(1, 1, 1.0, 2, 15)]
    assert string_tiling.find_benchmark_passages(odd_docs, items).count() == 0
    assert string_tiling.find_benchmark_passages(no_docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_texts(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "blue green red"), (3, "!")], "item_id long, text string")
    texts = {1: "yes", 2: "yes and no", 3: "Blue, green: red", 4: "blue green", 5: "!", 6: "it is yes or blue green red today"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = string_tiling.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(1, 1, 1.0), (3, 2, 1.0)}


def test_accents_alone_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "́̂ ̃", "en"), (2, "plain words", "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.label_languages(docs, language.train(docs)).collect()}
    assert found == {1: "und", 2: "en"}


def test_long_labelled_texts_train_the_classifier(spark):
    # An invented word stands for an insult; it occurs in long texts only.
    random.seed(8)
    rows = [(i, " ".join(random.choices([f"word{k}" for k in range(300)], k=9000) + ["snotling"] * (i % 2)), "xx", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.train(docs, docs.select("doc_id", "toxic"))).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in found]) > 0.95


def test_responses_equal_a_loop_over_words(spark):
    random.seed(9)
    rows = [(i, " ".join(random.choices([f"w{k}" for k in range(40)], k=random.randint(0, 30))), "xx", i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    counts = np.array([0, 1, 2, 7, 0, 30])
    flat = np.random.default_rng(1).integers(0, len(model.words) + 1, counts.sum())
    found, _ = toxicity._responses(model, flat, counts)
    for score, words in zip(found, np.split(flat, np.cumsum(counts)[:-1])):
        padded, row, tops = [*words.tolist(), *[len(model.words)] * 3], 0, []
        for width in (1, 2, 3):
            replies = [sum(model.parts[row + k][padded[i + k]] for k in range(width)) for i in range(max(1, len(words)))]
            tops += np.max(replies, axis=0).tolist()
            row += width
        hidden = np.maximum(np.array(tops) + model.bias, 0)
        assert abs(hidden @ model.output[:-1] + model.output[-1] - score) < 1e-3
