"""Packing documents into token sequences of a fixed length, by best fit.

Each task packs its own items, largest first, each into the fullest sequence
that still has room. Nearly full sequences are done. The others become items
themselves, and fewer tasks pack those of several neighbours together, round
after round, until one task has seen what is left or a round saves nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.text import saved, slices
from ruleweave.llm.tokens import Encoder
from ruleweave.session import ship_package

#: A sequence with less room than this is done.
NEARLY_FULL = 8
#: Sequences that one task packs together.
AT_ONCE = 200_000
#: Rounds bring the sequences of so many tasks together.
MERGED = 8

ITEM = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
ITEM_SQL = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint>"
BINS_SQL = f"used int, items array<{ITEM_SQL}>"


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of the items in each bin. ``free`` has a bit for each amount
    of room that some open bin has, so that the tightest fit is its lowest bit
    from an item's size on."""
    bins: list[list[int]] = []
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                free &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > size:
            rooms[room - size].append(chosen)
            free |= 1 << (room - size)
    return bins


def pieces(documents: DataFrame, tokenizer: str, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """One bin for each piece of a document's ids: the ids of its text and a
    closing id 0, cut only where they exceed ``capacity``."""
    ship_package()

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(source):
            ids, starts = encoder.encode(batch.column("text"))
            ids = np.insert(ids.astype("<u4"), starts[1:], 0)
            starts = starts + np.arange(len(starts))
            counts = -(-np.diff(starts) // capacity)
            document = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = starts[document] + piece * capacity
            end = np.minimum(begin + capacity, starts[document + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
            items = pa.StructArray.from_arrays([batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                                                pa.array(end - begin), pa.array(crc, pa.int64())], fields=list(ITEM))
            one_each = pa.ListArray.from_arrays(pa.array(np.arange(len(items) + 1), pa.int32()), items)
            yield pa.RecordBatch.from_arrays([pa.array(end - begin, pa.int32()), one_each], ["used", "items"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, BINS_SQL)


def packed(bins: DataFrame, capacity: int) -> DataFrame:
    """The bins of each partition packed into fewer."""
    ship_package()

    def merge(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in source:
            waiting.append(batch)
            rows += len(batch)
            if rows >= AT_ONCE:
                yield from together(waiting)
                waiting, rows = [], 0
        if rows:
            yield from together(waiting)

    def together(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        used, lists = table.column("used").to_numpy().astype(np.int64), table.column("items").chunk(0)
        found = best_fit(used, capacity)
        order = lists.take(pa.array([i for own in found for i in own], pa.int64()))
        ends = np.append(0, np.cumsum([len(own) for own in found]))
        offsets = (order.offsets.to_numpy() - order.offsets[0].as_py())[ends]
        merged = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), order.flatten())
        total = np.array([used[own].sum() for own in found], np.int32)
        for start in range(0, len(merged), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(total[start : start + 10_000]), merged.slice(start, 10_000)], ["used", "items"])

    return bins.mapInArrow(merge, BINS_SQL)


def pack(documents: DataFrame, tokenizer: str, *, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` in the sequence.

    ``tokenizer`` is the path of a tokenizer's JSON file. A NULL or empty text
    is its closing id alone. Repeated rows and rows with a NULL id are packed
    like others. Sequences have no gaps but at their end.
    """
    bins = saved(packed(pieces(documents, tokenizer, capacity, id_column, text_column), capacity), "packed")
    done = []
    tasks, before = None, None
    while True:
        full = F.col("used") > capacity - NEARLY_FULL
        done.append(bins.where(full))
        still = bins.where(~full)
        count = still.count()
        if count == 0 or tasks == 1 or count == before:
            done.append(still)
            break
        tasks = max(1, -(-count // AT_ONCE), -(-min(tasks or 4096, count // 1000) // MERGED))
        before = count
        bins = saved(packed(still.repartition(tasks), capacity), "packed")
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.expr(
        "transform(items, (item, k) -> struct(item, aggregate(slice(items, 1, k), 0L, (sum, x) -> sum + x.length) AS offset))").alias("items"))
    return placed.select("sequence_id", F.inline("items")).select("item.*", "sequence_id", "offset")
