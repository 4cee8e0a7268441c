"""Token alignment against a plain walk over both tokenizers' byte offsets."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ruleweave.llm.token_alignment import Aligner, aligned_documents

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, links string, n_a int"
PARTS = ["the", "a", " ", "  ", "\n", "'s", "é", "🙂", "中文", "<|endoftext|>", "</s>", "<s>", "12", "▁", "ﬁ", "!!", "\x00", "unbelievable", "‍"]


def plain_walk(texts):
    """Each document's expected row, from offsets where tokens of both sides end."""
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    sizes = Aligner(*PATHS)
    linked, rows = Counter(), []
    for k, text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = b" " + (text or "").encode()
        if b"".join(sizes.bytes_a[i] for i in a) != whole or b"".join(sizes.bytes_b[i] for i in b) != whole:
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            from_a, from_b = [a[i]], [b[j]]
            end_a, end_b = len(sizes.bytes_a[a[i]]), len(sizes.bytes_b[b[j]])
            i, j = i + 1, j + 1
            while end_a != end_b:
                if end_a < end_b:
                    from_a.append(a[i])
                    end_a += len(sizes.bytes_a[a[i]])
                    i += 1
                else:
                    from_b.append(b[j])
                    end_b += len(sizes.bytes_b[b[j]])
                    j += 1
            groups.append((from_a, from_b))
        linked.update((x[-1], y[-1]) for x, y in groups)
        rows.append((k, len(a), len(b), groups))
    most = Counter()
    for (_, y), n in linked.items():
        most[y] = max(most[y], n)
    found = []
    for k, n_a, n_b, groups in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        links = [(x[-1], y[-1]) for x, y in groups]
        found.append((k, n_a, n_b, len(groups), hashlib.sha256(written.encode()).hexdigest() if groups else "",
                      sum(linked[link] == most[link[1]] for link in links), sum(linked[link] for link in links)))
    return sorted(found, key=repr)


def test_documents_equal_a_plain_walk(spark):
    source = random.Random(5)
    texts = [(k, "".join(source.choice(PARTS) for _ in range(source.randint(1, 40)))) for k in range(400)]
    texts += [(900, None), (901, ""), (902, " "), (None, "the end"), (5, "again"), (5, "again"), (903, "very long text, " * 20_000)]
    frame = spark.createDataFrame([(k, t, "own", 1) for k, t in texts], SCHEMA)
    rows = aligned_documents(frame, *PATHS).select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum").collect()
    assert sorted(map(tuple, rows), key=repr) == plain_walk(texts)


def test_no_documents(spark):
    assert aligned_documents(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0
