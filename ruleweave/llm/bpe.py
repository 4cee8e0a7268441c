"""Byte-pair encoding and decoding of whole texts, long ones in parallel.

A text longer than ``LONGEST`` is halved until its parts are short enough,
wherever the cuts fall, and the parts are encoded in separate tasks. To join
two parts, a window around the cut is encoded anew and widened until its outer
tokens on both sides are those that the parts already have there. From such a
place on, merges cannot differ, so the ids are those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.text import slices
from ruleweave.llm.tokens import Encoder
from ruleweave.session import ship_package

#: Code points that are encoded in one go.
LONGEST = 50_000
#: Tokens on either side of a cut in the first window, and those that must agree at each end.
WINDOW, AGREE = 24, 4


def halves(text: str, longest: int = LONGEST) -> list[str]:
    """The parts of a text after halving whatever is longer than ``longest``."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], longest) + halves(text[middle:], longest)


def join(encoder: Encoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of two adjoining texts taken together, from the ids of each."""
    reach = WINDOW
    while True:
        start, end = max(0, len(left) - reach), min(len(right), reach)
        outer, inner = left[start:], right[:end]
        raw = encoder.bytes_of(np.concatenate([outer, inner]))
        whole = start == 0 and end == len(right)
        try:
            new = np.array(encoder.ids(raw.decode("utf-8")), np.uint32)
        except UnicodeDecodeError:  # the window's edge is inside a character
            new = None
        if new is not None and (whole or (
                (start == 0 or np.array_equal(new[:AGREE], outer[:AGREE])) and (end == len(right) or np.array_equal(new[-AGREE:], inner[-AGREE:])))):
            return np.concatenate([left[:start], new, right[end:]])
        reach = 2 * reach + 1


def join_all(encoder: Encoder, parts: list[np.ndarray]) -> np.ndarray:
    """Join neighbours two by two, as the branches of a tree."""
    while len(parts) > 1:
        parts = [join(encoder, *parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0]


def encode(documents: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text", longest: int = LONGEST) -> DataFrame:
    """``(id_column, ids)`` per document: its token ids as little-endian
    unsigned 32-bit integers, without special tokens around the text.
    ``tokenizer`` is the path of a byte-level tokenizer's JSON file.

    NULL and empty texts have no ids (an empty binary). Repeated rows and rows
    with a NULL id are encoded like others. Other columns are ignored.
    """
    ship_package()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(source):
            ids, starts = encoder.encode(batch.column("text"))
            offsets = pa.array(starts * 4, pa.int64())
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "text"), values.cast(pa.binary())],
                                             [*(c for c in batch.schema.names if c != "text"), "ids"])

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                parts = halves(row["text"], longest)
                yield pa.RecordBatch.from_pydict({"row": [row["row"]] * len(parts), "id": pa.array([row["id"]] * len(parts), batch.schema.field("id").type),
                                                  "part": pa.array(range(len(parts)), pa.int32()), "text": parts})

    def joined(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in source:
            for row in batch.to_pylist():
                parts = [np.frombuffer(p["ids"], "<u4") for p in row["parts"]]
                yield pa.RecordBatch.from_pydict({"id": pa.array([row["id"]], batch.schema.field("id").type), "ids": [join_all(encoder, parts).astype("<u4").tobytes()]})

    kind = texts.schema["id"].dataType.simpleString()
    long = F.coalesce(F.length("text"), F.lit(0)) > longest
    parts = texts.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, f"row long, id {kind}, part int, text string")
    encoded_parts = parts.repartition("row", "part").mapInArrow(encoded, f"row long, id {kind}, part int, ids binary")
    gathered = encoded_parts.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    result = texts.where(~long).mapInArrow(encoded, f"id {kind}, ids binary").unionByName(
        gathered.select("id", "parts").mapInArrow(joined, f"id {kind}, ids binary"))
    return result.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer: str, *, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with ``text_column`` added: the text of its ids, special
    tokens included. Bytes that are no valid UTF-8 become replacement
    characters. NULL ids give a NULL text."""
    ship_package()

    def decoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(source):
            texts = [None if ids is None else encoder.bytes_of(np.frombuffer(ids, "<u4")).decode("utf-8", "replace") for ids in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decoded, f"{schema}, `{text_column}` string")
