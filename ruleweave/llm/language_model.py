"""Language-model scores from a log-bilinear neural model over word classes.

The model predicts one unit after another: a frequent word is a unit of its
own, and the other words share units by their last letters. Vectors of the two
units before a word add up to a prediction, whose product with every unit's
vector gives, normalised, the unit's probability. A word's probability within
its unit comes from its count in all training documents.

Every task trains on its own training texts by noise-contrastive estimation,
which needs no normalisation, starting from the same vectors; the mean over the
tasks is the model. Counts of all words stay distributed: a bounded table of
the most frequent ones goes to every task, and a join finds the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ruleweave.llm.text import saved, slices_by_size
from ruleweave.session import ship_package

#: Units in all, those that are one frequent word, and the length of their vectors.
UNITS, WORDS, SIZE = 256, 128, 24
#: Noise units per batch, tokens per batch, and the step size.
NOISE, BATCH, STEP = 32, 1024, 0.5
#: Batches that a task with few tokens learns from at least, by going over them again.
LEAST_BATCHES = 600
#: Words whose counts every task gets; the counts of the others are joined.
FREQUENT = 100_000
SMOOTHING = 0.1
#: Stands for the end of a text; no word has a line end.
END = "\n"


def batch_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All tokens of some texts, an end after each, and which text each is in."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, parents = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(flat, "")
    flat, parents = flat.filter(filled), parents.filter(filled).to_numpy()
    tokens = pa.concat_arrays([flat, pa.array([END] * len(texts), flat.type)]).dictionary_encode()
    texts_of = np.append(parents, np.arange(len(texts)))
    order = np.argsort(texts_of, kind="stable")
    return tokens.take(pa.array(order)), texts_of[order]


def hashed(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)).view(np.int64)


def shared_units(words: list[str]) -> np.ndarray:
    """The unit of each word that has none of its own, by its last two letters."""
    return np.fromiter((WORDS + xxhash.xxh32_intdigest(w.rstrip(".,;:!?")[-2:]) % (UNITS - WORDS) for w in words), np.int64, len(words))


@dataclass
class Vocabulary:
    """The most frequent words (sorted hashes, counts), the units' own words, and
    per unit how many tokens and different words it has in the training texts."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    tokens: np.ndarray
    distinct: np.ndarray

    def units(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        units = shared_units(words)
        at = np.minimum(np.searchsorted(self.own, hashes), max(0, len(self.own) - 1))
        return np.where(self.own[at] == hashes, at, units) if len(self.own) else units

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, and -1 for the others."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[at], -1)


def word_counts(documents: DataFrame) -> DataFrame:
    """``(hash, unit, count)`` of every token in ``documents``; ``unit`` is the
    one it has if it is not frequent."""
    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(source, "text"):
            tokens, _ = batch_words(batch.column("text"))
            words = tokens.dictionary.to_pylist()
            yield pa.RecordBatch.from_pydict({"hash": hashed(words), "unit": shared_units(words).astype(np.int32),
                                              "count": np.bincount(tokens.indices.to_numpy(), minlength=len(words))})

    return documents.select("text").mapInArrow(counted, "hash long, unit int, count long").groupBy("hash", "unit").agg(F.sum("count").alias("count"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words are all those above a count that leaves at most
    ``FREQUENT`` of them; a histogram of counts on a log scale finds it."""
    step = F.floor(F.log2("count") * 16).cast("int")
    histogram = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    within = histogram["step"][histogram["count"].cumsum() <= FREQUENT]
    top = counts.where(step >= (int(within.min()) if len(within) else 1 << 20)).toPandas().sort_values(["count", "hash"], ascending=[False, True])
    own = top.head(WORDS)
    sums = counts.groupBy("unit").agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).toPandas()
    tokens, distinct = np.zeros(UNITS), np.zeros(UNITS)
    tokens[sums["unit"]], distinct[sums["unit"]] = sums["tokens"], sums["distinct"]
    np.subtract.at(tokens, own["unit"], own["count"])
    np.subtract.at(distinct, own["unit"], 1)
    own, top = own.sort_values("hash"), top.sort_values("hash")
    tokens[: len(own)], distinct[: len(own)] = own["count"], 1
    return Vocabulary(top["hash"].to_numpy(), top["count"].to_numpy(), own["hash"].to_numpy(), tokens, distinct)


def contexts(units: np.ndarray, texts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each token and the one before that; ends stand before a text."""
    before = np.append(end, units[:-1])
    further = np.append(end, before[:-1])
    starts = np.append(True, texts[1:] != texts[:-1])[: len(units)]
    before = np.where(starts, end, before)
    return before, np.where(starts | np.append(True, starts[:-1])[: len(units)], end, further)


def sums(units: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each unit."""
    return np.stack([np.bincount(units, column, UNITS) for column in np.ascontiguousarray(rows.T)], axis=1)


class LogBilinear:
    """``near`` and ``far`` hold the vectors of the two units before a token,
    ``out`` those of the predicted unit, whose last place is its bias."""

    def __init__(self, share: np.ndarray, weights: np.ndarray | None = None):
        random = np.random.default_rng(10)
        self.share = share
        if weights is None:
            weights = random.normal(0, 0.1, (3, UNITS, SIZE + 1))
            weights[:2, :, SIZE] = 0.5  # the two add up to a constant input for the bias
            weights[2, :, SIZE] = np.log(share)
        self.near, self.far, self.out = weights
        self.squares = np.full(weights.shape, 0.1)
        self.random = random

    @property
    def weights(self) -> np.ndarray:
        return np.stack([self.near, self.far, self.out])

    def learn(self, near: np.ndarray, far: np.ndarray, units: np.ndarray) -> None:
        """One batch: tell its units from noise drawn by frequency alone."""
        noise = self.random.choice(UNITS, NOISE, p=self.share)
        given = self.near[near] + self.far[far]
        odds = np.log(NOISE * self.share)
        true = (given * self.out[units]).sum(axis=1) - odds[units]
        false = given @ self.out[noise].T - odds[noise]
        miss = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        taken = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        to_given = miss[:, None] * self.out[units] + taken @ self.out[noise]
        change = [sums(near, to_given), sums(far, to_given), sums(units, miss[:, None] * given)]
        np.add.at(change[2], noise, taken.T @ given)
        change[0][:, SIZE] = change[1][:, SIZE] = 0
        for values, step, squares in zip((self.near, self.far, self.out), change, self.squares):
            step /= len(units)
            squares += step**2
            values += STEP * step / np.sqrt(squares)

    def log10_table(self) -> np.ndarray:
        """Normalised log10 probability of every unit after every two units."""
        table = np.empty((UNITS, UNITS, UNITS), np.float32)
        for unit in range(UNITS):
            scores = (self.near[unit] + self.far) @ self.out.T
            scores -= scores.max(axis=1, keepdims=True)
            table[unit] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
        return table


def learn_texts(source: Iterable[pa.Array], vocabulary: Vocabulary, share: np.ndarray) -> LogBilinear | None:
    """A model that has learned from every token of the texts; None without texts."""
    end = int(vocabulary.units([END], hashed([END]))[0])
    model, steps, kept = LogBilinear(share), 0, None
    for array in source:
        tokens, texts = batch_words(array)
        words = tokens.dictionary.to_pylist()
        units = vocabulary.units(words, hashed(words))[tokens.indices.to_numpy()]
        near, far = contexts(units, texts, end)
        for start in range(0, len(units), BATCH):
            part = slice(start, start + BATCH)
            model.learn(near[part], far[part], units[part])
            steps += 1
        kept = near, far, units
    if kept is None:
        return None
    for step in range(LEAST_BATCHES - steps):
        start = step * BATCH % len(kept[2])
        model.learn(*(values[start : start + BATCH] for values in kept))
    return model


def train(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The mean of the vectors that the tasks learn from their parts of ``documents``."""
    share = (vocabulary.tokens + 1) / (vocabulary.tokens + 1).sum()

    def learned(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learn_texts((batch.column("text") for batch in slices_by_size(source, "text")), vocabulary, share)
        if model:
            rows = model.weights.reshape(3 * UNITS, SIZE + 1)
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(rows)), pa.int32()), "vector": rows.tolist()})

    means = [F.avg(F.col("vector")[k]) for k in range(SIZE + 1)]
    rows = documents.select("text").mapInArrow(learned, "place int, vector array<double>").groupBy("place").agg(F.array(*means).alias("vector")).collect()
    weights = LogBilinear(share).weights.reshape(3 * UNITS, SIZE + 1)
    for row in rows:
        weights[row["place"]] = row["vector"]
    return weights.reshape(3, UNITS, SIZE + 1)


def score(documents: DataFrame, training: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all documents with a model of those where ``training`` holds.

    Returns ``id_column``, ``n_tokens`` (words and one end), ``n_known`` (those
    that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (by the model).
    A NULL, empty or blank text is its end alone. Repeated rows and rows with a
    NULL id are scored like others; a NULL ``training`` counts as false.
    """
    ship_package()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = saved(word_counts(texts.where("training")), "word_counts")
    vocabulary = build_vocabulary(counts)
    weights = train(texts.where("training"), vocabulary)
    total, distinct = int(vocabulary.tokens.sum()), int(vocabulary.distinct.sum())
    share = (vocabulary.tokens + 1) / (vocabulary.tokens + 1).sum()
    end = int(vocabulary.units([END], hashed([END]))[0])
    within = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))

    def scored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = LogBilinear(share, weights).log10_table()
        for batch in slices_by_size(source, "text"):
            tokens, of = batch_words(batch.column("text"))
            words, which = tokens.dictionary.to_pylist(), tokens.indices.to_numpy()
            hashes = hashed(words)
            unit_of, count = vocabulary.units(words, hashes), vocabulary.counts_of(hashes)
            alone = np.isin(hashes, vocabulary.own)
            units = unit_of[which]
            near, far = contexts(units, of, end)
            counted = np.where(count < 0, 0, np.log10(np.maximum(count, 0) + SMOOTHING))
            predicted = table[near, far, units] + np.where(alone, 0, counted - within[unit_of])[which]
            rare = (count < 0)[which]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(of[rare], minlength=len(batch)))), pa.int32()), pa.array(hashes[which[rare]]))
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("id"), pa.array(np.bincount(of, minlength=len(batch))),
                pa.array(np.bincount(of, (count >= 0)[which], len(batch)).astype(np.int64)),
                pa.array(np.bincount(of, counted[which], len(batch))), pa.array(np.bincount(of, predicted, len(batch))), lists,
            ], ["row", "id", "n_tokens", "n_frequent", "counted", "predicted", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    partly = saved(texts.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        scored, f"row long, id {kind}, n_tokens long, n_frequent long, counted double, predicted double, rare array<long>"), "partly_scored")
    rare = partly.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "count"), "hash", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_counted"), F.count("count").alias("n_rare"))
    more = F.coalesce("rare_counted", F.lit(0.0))
    return partly.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (F.col("predicted") + more).alias("score"))
