"""Toxicity: a linear text classifier that must not react to identity terms.

Features are the distinct words of a text and their beginnings, weighted by
how strongly they lean to one label (log ratio of document shares). Training
swaps identity terms in the labelled texts for others of the same kind and
penalises the change in score, so that a group's mere mention moves nothing,
however often it stands in toxic examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.labelled import labelled_sample
from ruleweave.llm.text import keep_where, map_arrow, slices_by_size, word_hashes

#: Most labelled documents that the classifier learns from.
LABELLED = 6000
BITS = 18
BEGINNINGS = (4, 5)
NO_SLOT = 2**BITS
#: How much a squared change of score on a swapped term weighs against a labelled text.
SWAP_PENALTY = 10.0
#: Names of groups that can stand for one another in a sentence, in four languages.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "mothers", "fathers"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "migrants", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "athées"), ("frauen", "männer"),
    ("muslime", "christen", "juden", "atheisten"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "ateos"),
)


def bare(words: pa.Array) -> pa.Array:
    """Words without the punctuation around them."""
    trimmed = pc.ascii_trim(words, ".,;:!?\"'()[]-")
    return pc.if_else(pc.equal(trimmed, ""), words, trimmed)


def as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def word_features(words: pa.Array) -> np.ndarray:
    """A row for each word: its slot in a table of ``2 ** BITS``, then those of
    its beginnings, or ``NO_SLOT`` for beginnings longer than the word."""
    def slots(kind: str, parts: pa.Array) -> np.ndarray:
        coded = pc.binary_join_element_wise(kind, parts, "").dictionary_encode()  # many words begin alike: each beginning is hashed once
        return (word_hashes(as_bytes(coded.dictionary)) >> np.uint64(64 - BITS)).astype(np.int32)[coded.indices.to_numpy()]

    words = bare(words)
    lengths = pc.utf8_length(words).to_numpy()
    beginnings = [np.where(lengths >= k, slots("p", pc.utf8_slice_codeunits(words, 0, k)), np.int32(NO_SLOT)) for k in BEGINNINGS]
    return np.stack([slots("w", words), *beginnings], axis=1)


def found_features(words: pa.Array) -> np.ndarray:
    """All slots of ``words``, in their order."""
    slots = word_features(words).ravel()
    return slots[slots != NO_SLOT]


class Words:
    """The distinct lower-case words of ``texts``, and where they stand."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = split.flatten().dictionary_encode()
        self.texts, self.distinct = len(texts), coded.dictionary
        self.text_of, self.word_of = pc.list_parent_indices(split).to_numpy().astype(np.int64), coded.indices.to_numpy()

    def by_text(self, wanted: np.ndarray) -> list[np.ndarray]:
        """For each text the numbers of those of its words that are ``wanted``, each once."""
        found, size = wanted[self.word_of], max(1, len(wanted))
        places = np.unique(self.text_of[found] * size + self.word_of[found])
        return np.split(places % size, np.searchsorted(places, np.arange(1, self.texts) * size))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def word_weights(self, words: pa.Array) -> np.ndarray:
        """The sum of each word's weights; nothing for an empty word."""
        word, *beginnings = np.append(self.weights, np.float32(0))[word_features(words)].T
        return np.where(pc.equal(words, ""), np.float32(0), sum(beginnings, word))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty one has the bias alone."""
        parts = slices_by_size([pa.record_batch([texts], ["text"])], "text")
        totals = np.concatenate([np.empty(0), *(self.totals(part.column("text")) for part in parts)])
        return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))

    def totals(self, texts: pa.Array) -> np.ndarray:
        """The bias and the weights of each text's distinct words, added up. A
        word is weighed once, however many of ``texts`` have it."""
        words = Words(texts)
        weights = self.word_weights(words.distinct)
        return np.array([self.bias + math.fsum(weights[own].tolist()) for own in words.by_text(weights != 0)])

    def score(self, text: str | None) -> float:
        return float(self.scores(pa.array([text], pa.string()))[0])


def swaps(words: set[bytes], groups=IDENTITY_TERMS) -> list[tuple[bytes, bytes]]:
    """Each identity term among ``words`` with every other term of its group."""
    return [(a.encode(), b.encode()) for group in groups for a in group if a.encode() in words for b in group if b != a]


def described(texts: pa.Array, groups=IDENTITY_TERMS) -> list[tuple[np.ndarray, list[tuple[bytes, bytes]]]]:
    """For each text the slots of its distinct words, and the swaps that its identity terms allow."""
    words = Words(texts)
    slots, names = word_features(words.distinct), np.array(as_bytes(bare(words.distinct)), object)
    found = []
    for own in words.by_text(np.asarray(pc.not_equal(words.distinct, ""))):
        features = np.sort(slots[own], axis=None)
        found.append((features[features != NO_SLOT], swaps(set(names[own]), groups)))
    return found


def train(examples: list[tuple[np.ndarray, list[tuple[bytes, bytes]]]], toxic: np.ndarray, steps: int = 200) -> ToxicityModel:
    """Logistic regression on texts as ``described``, by gradient steps, with the swap penalty."""
    columns = np.concatenate([np.empty(0, np.int32), *(slots for slots, _ in examples)])
    rows = np.repeat(np.arange(len(examples)), [len(slots) for slots, _ in examples])
    size, toxic = 2**BITS, toxic.astype(float)

    first = np.append(True, (columns[1:] != columns[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]  # slots are sorted in each text
    share = [np.bincount(columns[first & (toxic[rows] == k)], minlength=size) for k in (0, 1)]
    lean = np.log((share[1] + 0.5) / (toxic.sum() + 1)) - np.log((share[0] + 0.5) / ((1 - toxic).sum() + 1))
    lean[(share[0] + share[1] < max(2, len(examples) // 1000)) | (np.abs(lean) < 1)] = 0
    used = lean[columns] != 0
    rows, columns = rows[used], columns[used]

    changes: dict[tuple[bytes, bytes], int] = {}
    for _, pairs_of_terms in examples:
        for pair in pairs_of_terms:
            changes[pair] = changes.get(pair, 0) + 1
    apart = [(found_features(pa.array([a], pa.string())), found_features(pa.array([b], pa.string())), n / len(examples)) for (a, b), n in changes.items()]

    weights, bias = np.zeros(size), float(np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1)))
    moment, second = np.zeros(size + 1), np.zeros(size + 1)
    values = lean[columns]
    for step in range(1, steps + 1):
        logit = np.bincount(rows, values * weights[columns], len(examples)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) / max(1, len(examples))
        gradient = np.append(np.bincount(columns, values * error[rows], size) + 1e-5 * weights, error.sum())
        for a, b, share_of_texts in apart:
            change = lean[a] @ weights[a] - lean[b] @ weights[b]
            np.add.at(gradient, a, 2 * SWAP_PENALTY * share_of_texts * change * lean[a])
            np.add.at(gradient, b, -2 * SWAP_PENALTY * share_of_texts * change * lean[b])
        moment = 0.9 * moment + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= float(move[-1])
    return ToxicityModel((weights * lean).astype(np.float32), bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = LABELLED, groups=IDENTITY_TERMS) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents (``toxic`` 1 or 0).
    Without any the model gives every text the score 0.5."""
    def features(batch: pa.RecordBatch) -> dict:
        found = [text for part in slices_by_size([batch], "text") for text in described(part.column("text"), groups)]
        return {"slots": pa.array([slots.tobytes() for slots, _ in found], pa.binary()), "label": batch.column("label"),
                "swaps": pa.array([[b" ".join(pair) for pair in own] for _, own in found], pa.list_(pa.binary()))}

    rows = map_arrow(labelled_sample(documents, labels, "toxic", limit), features, "slots binary, label int, swaps array<binary>").toPandas()
    rows = rows.sort_values(["label", "slots"])
    examples = [(np.frombuffer(slots, np.int32), [tuple(bytes(pair).split(b" ")) for pair in own]) for slots, own in zip(rows["slots"], rows["swaps"])]
    return train(examples, rows["label"].to_numpy())


def keep_harmless(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that ``toxicity`` does not predict as toxic, with all
    their columns. A model that has learned no word rejects nothing."""
    if not model.weights.any():
        return documents
    return keep_where(documents, text_column, lambda texts: model.scores(pa.array(texts, pa.string())) < 0.5)


def toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``score`` from 0 to 1, and
    ``predicted`` (1 from a score of 0.5). Only the text is scored; NULL and
    empty texts get the score of a text without words. Rows with a NULL id and
    repeated rows are scored like others."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def judge(batch: pa.RecordBatch) -> dict:
        scores = model.scores(batch.column("text"))
        return {id_column: batch.column("id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_arrow(texts, judge, f"{id_column} long, score double, predicted int")
