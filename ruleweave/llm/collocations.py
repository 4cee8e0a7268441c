"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, again and again.
Words are counted from the start. A longer phrase joins in at the first shard
after both of its shorter parts (without its last and without its first word)
have been seen often enough, and leaves when it has been counted in each shard
once. Phrases of all lengths are thus counted in the same scans, and none that
is frequent can be missed: its parts are at least as frequent.

Tasks learn which phrases were seen often enough from a table of fixed size,
where each phrase has a place by its hash. Two phrases in one place make a
phrase join in sooner than it had to, which changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from ruleweave.llm.text import saved, slices_by_size, word_hashes
from ruleweave.session import ship_package

LONGEST = 5
#: There are 2 to this power of places for phrases that were seen often enough, one byte each.
PLACE_BITS = 25
NEVER = 255
#: Ends of pieces become line ends, tabs become spaces.
GAPS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
COUNTS = "lang string, phrase string, until int, n long"
#: Rows of one language are ranked in this many parts first.
PARTS = 64


def words_and_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, with A-Z in lower case, and the number
    of the piece that each stands in. A text begins a new piece."""
    joined = b"\n".join(t or b"" for t in texts.cast(pa.binary()).to_pylist())
    raw = np.frombuffer(joined.lower().translate(GAPS), np.uint8)
    ends = raw == 10
    inside = ~(ends | (raw == 32))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    return words.dictionary_encode(), np.cumsum(ends, dtype=np.int32)[starts] if len(starts) else np.empty(0, np.int32)


def hashes_by_length(words: pa.DictionaryArray, lang: str) -> list[np.ndarray]:
    """For each length up to ``LONGEST`` - 1, the hash of the phrase that starts at each word."""
    single = word_hashes([w.encode() for w in words.dictionary.to_pylist()])[words.indices.to_numpy()]
    found = [single + word_hashes([b"lang " + lang.encode()])[0]]
    for k in range(1, LONGEST - 1):
        found.append(found[-1][: max(0, len(single) - k)] * np.uint64(0x9E3779B97F4A7C15) + single[k:])
    return found


def place(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def phrases_at(words: pa.DictionaryArray, positions: np.ndarray, length: int) -> pa.Array:
    ids = words.indices.to_numpy()
    return pc.binary_join_element_wise(*(words.dictionary.take(pa.array(ids[positions + k])) for k in range(length)), " ")


def counted(texts: pa.Array, lang: str, reached: np.ndarray, step: int, shards: int) -> Iterator[tuple[pa.Array, int, pa.Array]]:
    """Phrases that are being counted in this step, the step before which
    their count is complete, and how often they occur in ``texts``. The empty
    phrase stands for all words."""
    words, pieces = words_and_pieces(texts)
    if step < shards:
        yield pa.array([""]), NEVER, pa.array([len(words)])
        yield words.dictionary, shards, pa.array(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)))
    since = None
    for length, hashes in enumerate(hashes_by_length(words, lang), 2):
        if len(words) < length:
            return
        own = reached[place(hashes)]
        since = np.maximum(own[:-1], own[1:])
        active = (since <= step) & (step < since.astype(np.int16) + shards) & (pieces[: len(since)] == pieces[length - 1 :])
        for start in np.unique(since[active]).tolist():
            found = phrases_at(words, np.flatnonzero(active & (since == start)), length).value_counts()
            yield found.field("values"), start + shards, found.field("counts")


def count_step(texts: DataFrame, reached, step: int, shards: int) -> DataFrame:
    """Counts of one shard's phrases, by task. ``reached`` is a broadcast of the compressed table of places."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(reached.value), np.uint8)
        for batch in slices_by_size(source, "text"):
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for phrases, until, n in counted(own, lang, table, step, shards):
                    for at in range(0, len(phrases), 100_000):
                        part = phrases.slice(at, 100_000)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), part.cast(pa.string()), pa.array(np.full(len(part), until, np.int32)),
                                                          n.slice(at, 100_000).cast(pa.int64())], ["lang", "phrase", "until", "n"])

    return texts.mapInArrow(batches, COUNTS)


def places_of(phrases: DataFrame) -> np.ndarray:
    """The places of all ``phrases``, gathered as bit maps of 4 KB each."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lang in batch.column("lang").unique().to_pylist():
                words, pieces = words_and_pieces(batch.filter(pc.equal(batch.column("lang"), lang)).column("phrase"))
                starts = np.flatnonzero(np.diff(pieces, prepend=-1))
                lengths = np.diff(np.append(starts, len(words)))
                found = [place(h[starts[lengths == k]]) for k, h in enumerate(hashes_by_length(words, lang), 1)]
                yield pa.RecordBatch.from_pydict({"bit": np.concatenate(found) + 1})  # bit maps begin at 1

    bits = phrases.mapInArrow(batches, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = [np.empty(0, np.int64)]
    for row in bits.collect():
        found.append((row["bucket"] - 1) * 32768 + np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")))
    return np.concatenate(found)


def count_phrases(documents: DataFrame, least: int, shards: int, lang_column: str, text_column: str) -> DataFrame:
    """``(lang, phrase, n)`` of every phrase that occurs ``least`` times; the
    empty phrase has the number of all words."""
    ship_package()
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    dealt = saved(texts, "shards", "shard")
    reached, latest, step, totals = np.full(1 << PLACE_BITS, NEVER, np.uint8), 0, 0, None
    while step < latest + shards:
        sent = spark.sparkContext.broadcast(zlib.compress(reached, 1))
        found = count_step(dealt.where(F.col("shard") == step % shards).select("lang", "text"), sent, step, shards)
        if totals is not None:  # complete counts that stayed small are no longer needed
            found = found.unionByName(totals.where((F.col("until") > step) | (F.col("n") >= least)))
        totals = saved(found.groupBy("lang", "phrase", "until").agg(F.sum("n").alias("n")), "phrase_counts")
        step += 1
        shorter = totals.where((F.col("n") >= least) & (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < LONGEST))
        new = places_of(shorter.select("lang", "phrase"))
        sent.destroy()
        new = new[reached[new] == NEVER]
        if len(new):
            reached[new], latest = step, step
    return totals.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def collocations(documents: DataFrame, *, least: int = 100, best: int = 2000, shards: int = 4, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``best`` phrases of two to five words in each language: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words lie between spaces and tabs, with A-Z in lower case; phrases do not
    cross ``. , ; : ! ?``, line ends or texts. A phrase that occurs ``a`` times
    among ``n`` words is cut in two where the score ``1000 * a * n / (l * r)``,
    rounded down, is lowest (at the first such place); ``l`` and ``r`` are the
    counts of the two parts. Phrases that occur less than ``least`` times are
    left out, and so are those that occur only inside one longer phrase. Ties
    are ranked by count, then by the phrase's bytes.

    A NULL language is ``und``. NULL and empty texts have no words. Repeated
    rows count each time. Other columns are ignored.
    """
    counts = saved(count_phrases(documents, least, shards, lang_column, text_column), "frequent_phrases")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    parts = F.expr("transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS first, array_join(slice(words, k + 1, size(words)), ' ') AS rest))")
    cuts = phrases.select("lang", "phrase", "a", F.explode(parts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    score = F.expr("(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    shorter = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr("array(array_join(slice(words, 1, size(words) - 1), ' '), array_join(slice(words, 2, size(words)), ' '))")).alias("phrase"))
    inside = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    scored = scored.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
