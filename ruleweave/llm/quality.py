"""Quality rules: text statistics, plain limits, and an isolation forest.

The forest is grown on the statistics of documents labelled as good. A
document that random splits isolate after few steps differs from all of them.
How few is too few is calibrated on labelled documents of both kinds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.labelled import labelled_sample
from ruleweave.llm.text import WHITE_SPACE, keep_where, map_arrow, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
#: Most labelled documents that the forest is fitted and calibrated on.
LABELLED = 6000
TREES = 100
SUBSAMPLE = 256
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MARKS = bytes(range(33, 48)) + b":;<=>?@[\\]^_`{|}~"
CAPITALS = bytes(range(65, 91))
RATIOS = 5


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The five counts of ``COUNTS``, and the ratios that the forest splits on:
    symbols, repeated words, characters and punctuation per word, and the share of capitals."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if n == 0:
        return [0] * len(COUNTS), [0.0] * RATIOS
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    chars = len(text) - without(WHITE_SPACE)
    symbols = without(SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated_lines = len(lines) - len(set(lines))
    hashes = word_hashes(words)
    covered = 0
    if n >= 3:
        runs = windows(hashes, 3)
        _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
        repeated = times[where] > 1
        cover = np.zeros(n, bool)
        for k in range(3):
            cover[k : n - 2 + k] |= repeated
        covered = int(cover.sum())
    ratios = [symbols / n, covered / n, chars / n, without(MARKS) / n, without(CAPITALS) / chars]
    return [n, chars, symbols, repeated_lines, covered], ratios


@dataclass
class IsolationForest:
    """Random binary trees in flat arrays; ``depth`` holds a leaf's path length."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    least_depth: float = 0.0

    @classmethod
    def grown(cls, rows: np.ndarray, trees: int = TREES, subsample: int = SUBSAMPLE, seed: int = 8) -> IsolationForest:
        """Each tree splits its own subsample at random values between the least
        and largest of a random feature. The range is widened by a fifth, so that
        values beyond all of the sample fall into empty, shallow leaves."""
        random = np.random.default_rng(seed)
        deepest = int(np.ceil(np.log2(max(2, min(subsample, len(rows))))))
        size = 2 ** (deepest + 1)
        grown = cls(np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size), int), np.zeros((trees, size)))
        for tree in range(trees):
            pending, used = [(0, random.permutation(len(rows))[:subsample], 0)], 1
            while pending:
                node, members, depth = pending.pop()
                sample = rows[members]
                spread = np.ptp(sample, axis=0) if len(members) > 1 else np.zeros(rows.shape[1])
                if depth == deepest or not spread.any():
                    grown.depth[tree, node] = depth + _expected_depth(len(members))
                    continue
                k = random.choice(np.flatnonzero(spread))
                low, high = sample[:, k].min() - spread[k] / 5, sample[:, k].max() + spread[k] / 5
                at = random.uniform(low, high)
                grown.feature[tree, node], grown.split[tree, node], grown.left[tree, node] = k, at, used
                below = sample[:, k] < at
                pending += [(used, members[below], depth + 1), (used + 1, members[~below], depth + 1)]
                used += 2
        return grown

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, left, depth in zip(self.feature, self.split, self.left, self.depth):
            node = np.zeros(len(rows), int)
            while (feature[node] >= 0).any():
                inner = feature[node] >= 0
                right = rows[every, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, left[node] + right, node)
            total += depth[node]
        return total / len(self.feature)

    def accepts(self, rows: np.ndarray) -> np.ndarray:
        return self.path_length(rows) >= self.least_depth


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` points, to stand for the splits not made."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(max(0, n - 1))


def base_failures(counts: np.ndarray, least_words: int = 50, most_repeated: int = 50) -> np.ndarray:
    return (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])


def fit_forest(documents: DataFrame, labels: DataFrame, limit: int = LABELLED) -> IsolationForest | None:
    """Fit and calibrate on at most ``limit`` labelled documents (``quality`` 1
    is good, 0 is bad) that pass the base rules. The threshold makes the fewest
    errors on them. None without both kinds of label."""
    def features(batch: pa.RecordBatch) -> dict:
        found = [text_statistics(t) for t in batch.column("text").to_pylist()]
        passing = ~base_failures(np.array([c for c, _ in found]).reshape(-1, len(COUNTS)))
        ratios = pa.array([r for _, r in found], pa.list_(pa.float64()))
        return {"ratios": ratios.filter(pa.array(passing)), "label": batch.column("label").filter(pa.array(passing))}

    sample = map_arrow(labelled_sample(documents, labels, "quality", limit), features, "ratios array<double>, label int").toPandas()
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    rows = np.array(sample["ratios"].tolist())
    order = np.lexsort((*rows.T, good))
    rows, good = rows[order], good[order]
    forest = IsolationForest.grown(rows[good])
    depth = forest.path_length(rows)
    steps = np.unique(depth)
    gain = np.searchsorted(np.sort(depth[~good]), steps) - np.searchsorted(np.sort(depth[good]), steps)
    best = int(np.argmax(gain))
    forest.least_depth = float((steps[best] + steps[max(0, best - 1)]) / 2)
    return forest


def judge(texts: list[str | None], forest: IsolationForest | None, least_words: int = 50, most_repeated: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, whether the base rules fail it, and whether it is kept."""
    found = [text_statistics(t) for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    failed = base_failures(counts, least_words, most_repeated)
    accepted = forest.accepts(np.array([r for _, r in found], float).reshape(-1, RATIOS)) if forest else True
    return counts, failed, accepted & ~failed


def keep_good(documents: DataFrame, forest: IsolationForest | None, text_column: str = "text") -> DataFrame:
    """The documents that ``quality`` keeps, with all their columns."""
    return keep_where(documents, text_column, lambda texts: judge(texts, forest)[2])


def quality(documents: DataFrame, forest: IsolationForest | None, *, id_column: str = "doc_id", text_column: str = "text",
            least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document: ``id_column``, the counts of ``COUNTS``,
    ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words, or
    with over ``most_repeated`` percent of its words in repeated three-word
    runs; NULL, empty and blank texts have no words and fail. It is kept if it
    passes them and the forest accepts it. Without a forest the base rules
    decide alone. Rows with a NULL id and repeated rows are judged like others.
    """
    def judged(batch: pa.RecordBatch) -> dict:
        counts, failed, kept = judge(batch.column("text").to_pylist(), forest, least_words, most_repeated)
        return {id_column: batch.column("id")} | dict(zip(COUNTS, counts.T)) | {"base_failed": failed, "kept": kept}

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return map_arrow(texts, judged, f"{id_column} long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
