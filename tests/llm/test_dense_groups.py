"""A crowd of differing copies of one page, against all its pairs compared exactly."""

import random

import numpy as np

from ruleweave.llm.near_duplicates import agreeing, least_agreement, near_duplicates, signature
from ruleweave.llm.text import shingles


def copies(n):
    """Made-up pages from one template; many differ from their nearest one by about a fifth."""
    source = random.Random(11)
    template = [f"word{k}" for k in range(150)]
    texts = []
    for k in range(n):
        words = list(template)
        for _ in range(source.choice((1, 2, 3, 4, 5, 6, 7))):
            words[source.randrange(150)] = f"own{source.randrange(40)}" if k % 3 else f"own{k}"
        texts.append(" ".join(words))
    return texts


def exact_groups(texts):
    sets = [shingles(t, 5) for t in texts]
    column = {s: k for k, s in enumerate(np.unique(np.concatenate(sets)).tolist())}
    table = np.zeros((len(sets), len(column)), np.float32)
    for row, items in zip(table, sets):
        row[[column[s] for s in items.tolist()]] = 1
    common, sizes = table @ table.T, table.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    group = np.arange(len(sets))
    while True:
        smaller = np.where(linked, group, len(sets)).min(axis=1)
        if (smaller == group).all():
            return dict(enumerate(group.tolist()))
        group = smaller


def test_differing_copies_equal_an_exact_comparison(spark):
    texts = copies(2500)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = exact_groups(texts)
    assert 50 < len(set(expected.values())) < 2400
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()} == expected


def test_each_text_of_a_crowd_finds_its_only_near_copy(spark):
    """Made-up pages from one template: two with a word in common that is not the template's are just similar enough, others just not."""
    n, texts = 750, []
    for k in range(2 * n):
        words = [f"word{w}" for w in range(200)]
        words[10] = f"pair{k % n}"
        for place in (50, 90, 130, 170):
            words[place] = f"own{k}"
        texts.append((k, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}
    assert found == {k: k % n for k in range(2 * n)}


def test_sketches_of_similar_sets_agree_often_enough():
    source = np.random.default_rng(3)
    for _ in range(300):
        items = source.integers(0, 1 << 64, 900, dtype=np.uint64)
        first, second = (np.frombuffer(signature(np.sort(s))[1], np.uint8)[None] for s in (items[:810], items[90:]))  # 720 of 900 are common
        assert agreeing(first, second)[0] >= least_agreement(0.8)
