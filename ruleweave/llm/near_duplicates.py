"""Near-duplicate documents: likely groups by MinHash, links by full comparison.

Every document gets a signature of ``TREES * DEPTH`` MinHash values. Each tree
sorts all documents by its own ``DEPTH`` values, so that documents with
``LEAST`` common values stand together. Sketches tell which of those may be
similar enough, and as many pairs as it takes to connect them form likely
groups. Two similar documents end up in different ones about once in 100,000
times.

Each likely group is then compared on its full shingle sets, where the links
are found. A document is compared with its whole group unless it is already in
the group's largest component, so a crowd of copies takes few comparisons and
no link that joins two components is missed. Groups too large for one task are cut into blocks, and
a task takes two blocks at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.components import components
from ruleweave.llm.text import map_arrow, saved, shingles
from ruleweave.session import ship_package

TREES = 16
DEPTH = 8
#: Values that two neighbours share at least; a pair at 0.8 misses all 16 orders once in 100,000 times.
LEAST = 3
#: Documents of one place in an order that are compared at a time, and how many of them are compared with the next ones too.
CROWD, CARRIED = 4096, 256
#: Shingles in one block of a large group; a task compares at most two blocks.
ROOM = 1_000_000
#: Slots of the filter that keeps texts without a candidate out of the shuffle; at most so many rows are broadcast.
SLOTS = 1 << 19

VALUES = TREES * DEPTH
MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


#: Each product holds two hashes, and a sketch keeps four bits of each: 256 places to estimate similarity by.
PLACES = 2 * VALUES


def signature(items: np.ndarray) -> tuple[bytes, bytes]:
    """The smallest 32-bit hash of the set under each of ``VALUES`` hash
    functions, and the sketch of the set."""
    least = np.full((VALUES, 2), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(items), 4096):
        hashed = (items[start : start + 4096, None] * MULTIPLIERS).view(np.uint32).reshape(-1, VALUES, 2)
        np.minimum(least, hashed.min(axis=0), out=least)
    sketch = (least[:, 1] & 15) << 4 | (least[:, 0] >> 14) & 15
    return least[:, 1].astype(">u4").tobytes(), sketch.astype(np.uint8).tobytes()


#: In how many of its two places a byte of two sketches agrees, by the exclusive or of the two.
AGREEING = np.array([(x & 0xF0 == 0) + (x & 0x0F == 0) for x in range(256)], np.uint8)


def agreeing(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """In how many places pairs of sketches agree."""
    return AGREEING[first ^ second].sum(axis=1)


def least_agreement(similarity: float) -> float:
    """Sets of this similarity agree in fewer places by chance once in three
    million times (five standard deviations). Others agree in one of 16."""
    share = similarity + (1 - similarity) / 16
    return PLACES * share - 5 * np.sqrt(PLACES * share * (1 - share))


def document_sets(documents: DataFrame, width: int) -> DataFrame:
    """``(id, n, digest, signature, sketch)`` per document: set size, digest of
    the whole set, MinHash signature and sketch. ``documents`` has ``id`` and
    ``text``."""
    def sets(batch: pa.RecordBatch) -> dict:
        found = [shingles(t, width) for t in batch.column("text").to_pylist()]
        signatures = [signature(s) for s in found]
        return {"id": batch.column("id"), "n": pa.array([len(s) for s in found], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                "signature": pa.array([s for s, _ in signatures], pa.binary()), "sketch": pa.array([s for _, s in signatures], pa.binary())}

    return map_arrow(documents.select("id", "text"), sets, "id long, n long, digest binary, signature binary, sketch binary")


def connecting(size: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs out of ``size`` items that connect all that similarity connects.
    ``similar(k)`` marks the items that are similar to item ``k``; it is called
    for every item outside the largest component, and few within it."""
    component, compared, pairs = np.arange(size), np.zeros(size, bool), []
    while True:
        left = np.flatnonzero((component != np.bincount(component).argmax()) & ~compared)
        if not len(left):
            return pairs
        item = left[0]
        compared[item] = True
        near = np.flatnonzero(similar(item) & (component != component[item]))
        if len(near):
            joined, first = np.unique(component[near], return_index=True)
            pairs += [(item, other) for other in near[first]]
            component[np.isin(component, joined)] = component[item]


def likely_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that connect the documents which share ``LEAST`` values
    of some tree and whose sketches allow the similarity."""
    ship_package()
    least = least_agreement(threshold)
    shared = 1 + 4 * LEAST

    def scan(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(source, [None]):
            if batch is not None:
                columns = [np.frombuffer(b"".join(batch.column("place").to_pylist()), f"V{shared}"),
                           np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES), batch.column("id").to_numpy()]
                rest = [np.concatenate(pair) for pair in zip(rest, columns)] if rest else [c.copy() for c in columns]
            if not rest:
                return
            place, sketches, ids = rest
            edges = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(ids)]])
            found = []
            for start, end in zip(edges[:-1], edges[1:]):
                last = end == len(ids) and batch is not None  # may go on in the next batch
                while end - start > (CROWD if last else 1):
                    stop = min(start + CROWD, end)
                    marks = sketches[start:stop]
                    found += [(ids[start + a], ids[start + b]) for a, b in connecting(len(marks), lambda k: agreeing(marks, marks[k]) >= least)]
                    if stop == end:
                        break
                    kept = np.arange(start, stop, CROWD // CARRIED)  # some of these meet the next ones
                    start = stop - len(kept)
                    ids[start:stop], sketches[start:stop] = ids[kept], sketches[kept]
            rest = [c[start:].copy() for c in (place, sketches, ids)]
            if found:
                pairs = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    trees = sets.select("id", "signature", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    values = F.expr(f"concat(unhex(lpad(hex(tree), 2, '0')), substring(signature, {4 * DEPTH} * tree + 1, {4 * DEPTH}))")
    placed = trees.select("id", "sketch", values.alias("values")).repartitionByRange("values", "id").sortWithinPartitions("values", "id")
    return placed.select("id", "sketch", F.substring("values", 1, shared).alias("place")).mapInArrow(scan, "a long, b long").distinct()


def links_within(groups: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the documents of each group whose full
    shingle sets have ``100 * common >= percent * all``. ``groups`` has ``id``,
    ``component`` and ``n``, ``documents`` has ``id`` and ``text``."""
    ship_package()
    large = groups.groupBy("component").agg(F.ceil(F.sum("n") / ROOM).cast("int").alias("blocks")).where("blocks > 1")
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    wanted = groups.select(slot.alias("slot")).distinct()
    texts = documents.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").select("id", "text")
    members = groups.join(F.broadcast(large), "component", "left").select(
        "id", "component", F.coalesce("blocks", F.lit(1)).alias("blocks")).withColumn("block", F.expr("CAST(pmod(xxhash64(id), blocks) AS int)"))
    others = F.explode(F.expr("IF(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), block))")).alias("other")
    tasks = texts.join(members, "id").select("id", "text", "component", "block", others).select(
        "id", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compared(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        known, items = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(known), np.int32)

        def similar(k: int) -> np.ndarray:
            own = items[starts[k] : starts[k + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[items], starts[:-1])
            marked[own] = 0
            return 100 * common >= percent * (sizes + sizes[k] - common)

        return [(ids[a], ids[b]) for a, b in connecting(len(ids), similar)]

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in source for row in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "id", "text"))))
        found = []
        for _, group in itertools.groupby(rows, lambda row: row[:3]):
            sets = {}
            for *_, key, text in group:
                items = shingles(text, width)
                if len(items):
                    sets[key, xxhash.xxh3_128_digest(items.tobytes())] = items
            if len(sets) > 1:
                found += compared([key for key, _ in sets], list(sets.values()))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    task = ["component", "low", "high"]
    return tasks.repartition(*task).sortWithinPartitions(*task).select(*task, "id", "text").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_column``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (true
    for that smallest id).

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. A text with fewer words is
    one shingle. NULL, empty and blank texts have no shingles and stay alone,
    as do rows with a NULL id, which are kept under a NULL component. Rows that
    repeat an id count as one document. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = saved(document_sets(texts, width), "document_sets")
    with_words = sets.where("n > 0 AND id IS NOT NULL")
    equal = saved(with_words.groupBy("digest").agg(F.min("id").alias("first"), F.max("n").alias("n")), "equal_sets")
    distinct_sets = with_words.join(equal.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    likely = components(saved(likely_pairs(distinct_sets, percent / 100), "likely_pairs"))
    likely = saved(likely.join(equal.select(F.col("first").alias("id"), "n"), "id"), "likely_groups")
    groups = components(links_within(likely, texts.where("id IS NOT NULL"), width, percent))

    of_set = equal.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    result = sets.select("id", "n", F.when(F.expr("n > 0 AND id IS NOT NULL"), F.col("digest")).alias("digest")).join(of_set, "digest", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
