"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ruleweave.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(texts, least, best):
    """Counts every phrase of up to five words and applies the rules one by one."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and " " in p}
        inside = set()
        for longer, b in frequent.items():
            words = longer.split(" ")
            parts = {" ".join(words[i : i + k]) for k in range(2, len(words)) for i in range(len(words) - k + 1)}
            inside |= {p for p in parts if 100 * b >= 100 * own[p]}
        ranked = []
        for phrase in frequent.keys() - inside:
            words, a = phrase.split(" "), own[phrase]
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), *cuts[k]))
        rows += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(rows)


def generated(seed, n=600):
    """Made-up texts in which some phrases come up again and again."""
    source = random.Random(seed)
    fixed = ["New York City", "as a matter of fact", "é à ü", "a a a a a a", "x. y", "one\ttwo  three", "Ä\x0bÖ ß"]
    texts = []
    for k in range(n):
        words = [source.choice(fixed) if source.random() < 0.3 else source.choice("the of and to in it is was he for".split()) for _ in range(source.randint(0, 40))]
        texts.append((" ".join(words), (None, "en", "fr")[k % 3]))
    return texts + [(None, "en"), ("", None), (" \t\n,", "de"), ("alone", "de")]


@pytest.mark.parametrize("least, best, shards", [(5, 2000, 4), (40, 7, 3), (2, 50, 1)])
def test_phrases_equal_a_plain_count(spark, least, best, shards):
    texts = generated(least)
    frame = spark.createDataFrame([(k, t, lang, "own", 1) for k, (t, lang) in enumerate(texts)], SCHEMA)
    found = collocations(frame, least=least, best=best, shards=shards).collect()
    want = brute_force(texts, least, best)
    assert len(want) > 10 and sorted(map(tuple, found)) == want


def test_phrases_seen_late_get_a_full_cycle(spark):
    # The phrase stands in the last rows only, so that its words are frequent at the end of a cycle.
    texts = [("filler words here", "en")] * 40 + [("red green blue black white", "en")] * 12
    frame = spark.createDataFrame([(k, t, lang, "own", 1) for k, (t, lang) in enumerate(texts)], SCHEMA).coalesce(1)
    found = {r["phrase"]: r["a"] for r in collocations(frame, least=12).collect()}
    assert found == {"filler words here": 40, "red green blue black white": 12}


def test_nothing_to_count(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "own", 1)], SCHEMA), least=1).count() == 0
