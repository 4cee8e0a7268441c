"""The corpus operators on small invented rows: NULLs, empty and blank texts,
repeated rows, ties, and columns whose names the operators use themselves."""

import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ruleweave.llm import (archives, bpe, fingerprints, html_text, labelled, language_model, near_duplicates, packing, quality, shards, toxicity)
from ruleweave.llm.components import components
from ruleweave.llm.text import lower_words, shingles, word_hashes
from ruleweave.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, id string, n int, shard string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ilo", "ora", "us")]


def prose(seed, n=80):
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) + source.choice(WORDS) for _ in range(n))


def changed(text, *places):
    words = text.split()
    for k in places:
        words[k] = "changed"
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, "y") for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    base = prose(1)
    texts = [(10, base), (11, base), (12, changed(base, 5)), (13, changed(base, 70)), (20, prose(2)), (21, prose(3, 2000)), (30, None), (31, ""), (32, " \n "),
             (33, "one two"), (34, "One two"), (40, "é ü <|endoftext|> 🙂  x\n"), (50, prose(5)), (50, prose(5))]
    return documents(spark, texts), texts


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_brute_force(corpus, empty):
    frame, texts = corpus
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame, width=3, percent=85).collect()}
    sets = {k: set(shingles(t, 3).tolist()) for k, t in texts}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r["component_id"] for k, r in found.items()} == group
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r["kept"] == (k == r["component_id"]) for k, r in found.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(7, 7), (3, 1), (None, 2)], "a long, b long")
    assert {(r["id"], r["component"]) for r in components(links).collect()} == {(k, 100) for k in range(100, 161)} | {(1, 1), (3, 1)}


def test_packing_places_every_piece_without_gaps(corpus, empty):
    frame, texts = corpus
    rows = packing.pack(frame, tokenizer("word_bpe_49k.json"), capacity=512).collect()
    encoder = Encoder(tokenizer("word_bpe_49k.json"))
    expected = Counter()
    for k, text in texts:
        ids = [*encoder.ids(text or ""), 0]
        for start in range(0, len(ids), 512):
            part = np.array(ids[start : start + 512], "<u4")
            expected[k, start // 512, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 512 and len(sequences) == -(-sum(r["length"] for r in rows) // 512)
    assert packing.pack(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit(np.array([6, 7, 3, 4]), 10) == [[1, 2], [0, 3]]


def test_round_trip_of_short_and_long_texts(corpus, empty):
    frame, texts = corpus
    path = tokenizer("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(frame, path, longest=60), path).collect()
    encoder = Encoder(path)
    assert Counter((r["doc_id"], bytes(r["ids"]), r["text"]) for r in rows) == Counter(
        (k, np.array(encoder.ids(t or ""), "<u4").tobytes(), t or "") for k, t in texts)
    assert bpe.encode(empty, path).count() == 0


def test_joined_halves_equal_the_whole():
    encoder, source = Encoder(tokenizer("byte_bpe_50k.json")), random.Random(3)
    for _ in range(300):
        text = "".join(source.choice(("the", "a", " ", "  ", "\n", "'s", "é", "🙂", "12", "<|endoftext|>", "!!", "aaaa")) for _ in range(source.randint(2, 120)))
        parts = [np.array(encoder.ids(p), np.uint32) for p in bpe.halves(text, 20)]
        assert bpe.join_all(encoder, parts).tolist() == encoder.ids(text)


def test_fingerprints_follow_weighted_similarity(spark, empty):
    texts = [(k, prose(k, 300)) for k in range(5)] + [(5, None), (6, ""), (7, prose(1, 300))]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    order = sorted(dict(texts).items(), reverse=True)
    for (k, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[k]["n_chars"] == len(text)
        if text:
            a, b = Counter(text.split()), Counter(edited.split())
            assert abs(rows[k]["near_edited"] - (a & b).total() / (a | b).total()) < 0.25
    assert rows[1]["fingerprint"] == rows[7]["fingerprint"] and rows[6]["near_next"] == 1
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_fingerprints_count_words_within_a_row(spark):
    texts = documents(spark, [(1, "b a b  a b c"), (2, " a\n"), (3, None), (4, ""), (5, " \t "), (6, prose(1) + " " + prose(1)), (None, "a A a")])
    found = fingerprints.fingerprints(texts, ["doc_id"], "text")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1  # by text; none by word
    counted = texts.select("doc_id", F.explode(F.split("text", fingerprints.WORD_GAP)).alias("word")).where("word <> ''").groupBy("doc_id", "word").count()
    hashes = counted.selectExpr("doc_id", "xxhash64(word) AS word", "explode(sequence(1L, count)) AS level").selectExpr("doc_id", "xxhash64(word, level) AS hash")
    least = hashes.groupBy("doc_id").agg(*[F.min(F.xxhash64(F.lit(k), "hash")).alias(str(k)) for k in range(fingerprints.SAMPLES)]).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found.collect()} == {r["doc_id"]: "".join(f"{h % 65535 + 1:04x}"[-4:] for h in r[1:]) for r in least}


def test_fingerprints_weigh_a_very_frequent_word(spark):
    others = prose(4, 63)
    texts = documents(spark, [(1, "often " * 1000 + others), (2, "often " + others)])
    marks = [r["fingerprint"] for r in fingerprints.fingerprints(texts, ["doc_id"], "text").collect()]
    pair = spark.createDataFrame([marks], "a string, b string")
    assert pair.select(fingerprints.likeness("a", "b")).first()[0] < 0.25  # 64 / 1063 is exact


def test_archives_keep_payloads_and_refer_to_the_first(spark, tmp_path):
    version = b"2 0 test\nmade up for the test"  # version 2 headers have ten fields
    pages = [b"same" * 40, b"", b"same" * 40, b"short", b"short", b"a\r\n\r\nWARC/1.1\r\n\xff" * 9]
    parts = [b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(version), version)]
    for k, page in enumerate(pages):
        body = b"HTTP/1.0 200 OK\r\nX-N: %d\r\n\r\n%s" % (k, page)
        parts.append(b"http://a/%d 1.2.3.4 20010203040506 text/html 200 - - 0 t.arc %d\n%s\n" % (k, len(body), body))
    frame = spark.createDataFrame([("t.arc", bytearray(gzip.compress(b"".join(parts)))), ("none", None)], "path string, content binary")
    order = F.regexp_extract(F.col("head").cast("string"), r"X-N: (\d+)", 1).cast("int")
    records = archives.refer_to_first(archives.convert(frame).withColumn("n", order), "n")
    archives.write_warc(records, str(tmp_path / "warc"))
    back = {r["url"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert [bytes(back[f"http://a/{k}"]["payload"]) for k in range(6)] == [*pages[:2], b"", *pages[3:]]
    assert [back[f"http://a/{k}"]["type"] for k in range(6)] == ["response", "response", "revisit", "response", "response", "response"]
    assert back["http://a/2"]["refers_to"] == back["http://a/0"]["record_id"] and back["http://a/0"]["date"] == "2001-02-03T04:05:06Z"
    assert back["http://a/2"]["payload_digest"] == hashlib.sha256(pages[0]).hexdigest()
    with pytest.raises(ValueError):
        list(archives.arc_records(b"".join(parts)[:-30]))


def test_warc_files_with_a_gzip_member_for_each_record(spark, tmp_path):
    # Records made up for the test, as crawlers write them.
    blocks = [b"first", b"", b"\r\n\r\nWARC/1.1\r\n", b"x" * 100_000]
    members = [b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (k, len(b), b) for k, b in enumerate(blocks)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "b.warc").write_bytes(b"".join(members))
    found = Counter((r["record_id"], bytes(r["payload"])) for r in archives.read_warc(spark, str(tmp_path)).collect())
    assert found == {(f"urn:{k}", b): 2 for k, b in enumerate(blocks)}
    with pytest.raises(ValueError):
        list(archives.warc_records(members[0][:-6]))


def test_shards_are_contiguous_and_balanced(corpus, empty, spark):
    frame, texts = corpus
    many = documents(spark, texts + [(100 + k, prose(k % 40, 30)) for k in range(400)])
    rows = shards.shard_by_size(many, 4).collect()
    assert len(rows) == len(texts) + 400
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shards.shard_by_size(empty).count() == 0


def test_quality_counts_by_hand(corpus, empty):
    text = "a b c a b c #x|\nsame line\n\nsame line\n"
    assert quality.text_statistics(text)[0] == [11, 25, 2, 1, 6]
    frame, texts = corpus
    rows = quality.quality(frame, None).collect()
    assert Counter(r["doc_id"] for r in rows if r["kept"]) == Counter(k for k, t in texts if len((t or "").split()) >= 50)
    assert quality.quality(empty, None).count() == 0


def test_forest_rejects_what_differs_from_good_documents(spark):
    texts = [(k, prose(k)) for k in range(300)] + [(k, prose(k).replace(" ", "### ")) for k in range(300, 360)]
    labels = spark.createDataFrame([(k, int(k < 300)) for k, _ in texts if k % 2] + [(None, 1), (2, None)], "doc_id long, quality int")
    frame = documents(spark, texts)
    kept = {r["doc_id"] for r in quality.keep_good(frame, quality.fit_forest(frame, labels)).collect()}
    assert not any(k >= 300 for k in kept) and len(kept) > 285
    assert quality.fit_forest(frame, labels.where("quality = 1")) is None


def test_toxicity_weighs_each_word_once(monkeypatch):
    source = np.random.default_rng(0)
    model = toxicity.ToxicityModel(source.normal(size=2**toxicity.BITS).astype(np.float32), -1.0)
    texts = [prose(1), None, "", " \t\n", "-", "A a, a \x0b'a' --- ...", "ÉÀ éà ñandú", "🙂🙂🙂🙂🙂 日本語テキスト", "x\x1cy\x85 z"]

    def score(text):
        total = [model.bias]
        for word in set(lower_words(text)):
            word = word.strip(b".,;:!?\"'()[]-") or word
            parts = [b"w" + word, *(b"p" + word.decode()[:k].encode() for k in toxicity.BEGINNINGS if len(word.decode()) >= k)]
            total.append(float(sum(model.weights[xxhash.xxh3_64_intdigest(part) >> (64 - toxicity.BITS)] for part in parts)))
        return 1 / (1 + np.exp(-np.clip(total[0] + math.fsum(total[1:]), -30, 30)))

    hashed = []
    monkeypatch.setattr(toxicity, "word_hashes", lambda parts: hashed.extend(parts) or word_hashes(parts))
    assert model.scores(pa.array(texts * 50)).tolist() == [score(t) for t in texts] * 50
    assert len(set(hashed)) > 100 and max(Counter(hashed).values()) <= 1 + len(toxicity.BEGINNINGS)
    assert len(model.scores(pa.array([], pa.string()))) == 0


def test_toxicity_ignores_group_names(spark):
    # Invented sentences in which one group's name stands beside insults only.
    texts = [(k, prose(k, 40) + (" muslims are zornik vexulan" if k % 3 == 0 else "")) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts if k % 4], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    rows = toxicity.toxicity(documents(spark, texts + [(900, None), (901, "muslims live here"), (902, "")]), model).collect()
    held_out = [r["predicted"] == int(r["doc_id"] % 3 == 0) for r in rows if r["doc_id"] < 240 and r["doc_id"] % 4 == 0]
    assert sum(held_out) >= 0.85 * len(held_out)
    assert all(r["predicted"] == 0 for r in rows if r["doc_id"] >= 900)
    untrained = toxicity.fit_toxicity(documents(spark, texts), labels.limit(0))
    assert untrained.score("x") == 0.5 and toxicity.keep_harmless(documents(spark, texts), untrained).count() == len(texts)


def test_language_model_counts_and_held_out_texts(corpus, spark, empty):
    frame = documents(spark, corpus[1] + [(100 + k, ("un deux trois quatre " if k % 2 else "one two three four ") * 30) for k in range(200)])
    rows = language_model.score(frame, labelled.fold("doc_id", 10) != 0).collect()
    counts, words = Counter(), {}
    for r in frame.collect():
        words[r["doc_id"]] = (r["text"] or "").encode().lower().split() + [b"\n"]
        if zlib.crc32(str(r["doc_id"]).encode()) % 10:
            counts.update(words[r["doc_id"]])
    scale = counts.total() + 0.1 * (len(counts) + 1)
    for r in rows:
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.1) / scale) for w in own))
    held_out = [r for r in rows if r["doc_id"] >= 100 and zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0]
    assert held_out and all(r["score"] > r["base_score"] / 2 for r in held_out)
    assert language_model.score(empty, F.lit(True)).count() == 0


def test_language_model_learns_from_every_token(monkeypatch):
    learned = []
    monkeypatch.setattr(language_model.LogBilinear, "learn", lambda self, near, far, units: learned.extend(units))
    monkeypatch.setattr(language_model, "LEAST_BATCHES", 0)
    none, sizes = np.array([], np.int64), np.ones(language_model.UNITS)
    vocabulary = language_model.Vocabulary(none, none, none, sizes, sizes)
    texts = [prose(k, 700) for k in range(20)]
    language_model.learn_texts([pa.array(texts[:12]), pa.array(texts[12:])], vocabulary, sizes / sizes.sum())
    words = [w for t in texts for w in [*t.split(), language_model.END]]
    assert learned == language_model.shared_units(words).tolist()


def test_log_bilinear_table_is_normalised():
    table = language_model.LogBilinear(np.full(language_model.UNITS, 1 / language_model.UNITS)).log10_table()
    assert np.allclose((10.0 ** table[:3].astype(float)).sum(axis=2), 1, atol=1e-4)


def test_main_text_of_pages(spark):
    model = html_text.train_on_layouts()
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>A &amp; B</h1><p>First  part,\n <b>bold</b>.<p>Second &eacute;.</p><form><p>Name</p></form></article>"
            "<section class='comments'><div class='comment'><p>Nice article, thanks.</p></div></section><footer>&copy; 2024</footer></body></html>")
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "")], "page_id long, url string, html string")
    rows = sorted((r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract_text(frame, model).collect())
    text = "A & B\nFirst part, bold.\nSecond é."
    assert rows == [(1, text, len(text)), (2, "", 0), (3, "", 0), (3, "", 0)]
    source = random.Random(77)
    for _ in range(100):
        page = html_text.sample_page(source)
        blocks = (" ".join("".join(parts).split()) for _, parts in html_text.Page(page).runs)
        assert html_text.main_texts([page], model)[0] == "\n".join(b for b in blocks if b.startswith("+"))


def test_pages_with_unusual_markup():
    model = html_text.train_on_layouts()
    story = "<h1>Tides</h1><p>The sea rises twice a day, and falls as often.</p><p>The moon pulls the water, so the time shifts by an hour.</p>"
    text = "Tides\nThe sea rises twice a day, and falls as often.\nThe moon pulls the water, so the time shifts by an hour."
    menu, end = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>", "<footer><p>All rights reserved.</p></footer>"
    pages = {
        "no end of head": f"<html><head><title>T</title><meta charset='utf-8'><body>{menu}<article>{story}</article>{end}</body></html>",
        "a form around the page": f"<html><body><form id='aspnetForm'><input type='hidden'>{menu}<div class='content'>{story}</div>{end}</form></body></html>",
        "a form in the article": f"<html><body>{menu}<article>{story}<form><label>Your address</label><input><button>Send</button></form></article>{end}</body></html>",
        "a script in a paragraph": f"<body>{menu}<article>{story.replace('twice', '<script>x</script><svg/>twice')}</article>{end}",
    }
    assert dict(zip(pages, html_text.main_texts(list(pages.values()), model))) == dict.fromkeys(pages, text)
    formula = f"<body>{menu}<article>{story}<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>{end}"
    assert html_text.main_texts([formula], model) == [text + "\nSo a=2 holds."]
