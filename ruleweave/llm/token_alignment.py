"""Which tokens of two tokenizers stand for the same places in a text.

Tokenizer A is a byte-level one, tokenizer B a SentencePiece model. The tokens
of both are intervals of bytes. Sorted together by their starts, they fall into
groups: a new group begins where a token starts at or after the greatest end so
far. Inside a group the tokens overlap, and the last token of each side ends
where the group ends. These two are linked.

Since linked tokens end together, the shorter one is the end of the longer one.
So there are no more different links than the tokens of both vocabularies have
bytes in total, however large the corpus is, and all their counts fit in every
task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.text import saved, slices_by_size
from ruleweave.llm.tokens import Encoder
from ruleweave.session import ship_package

ALIGNED = "n_a long, n_b long, n_groups long, links binary, groups_sha256 string"
#: What stands before an id in a written group: within a side, before side B, and before the next group.
MARKS = (",", "|", ";")


class Aligner:
    """Aligns texts by the JSON file of tokenizer A and the model file of tokenizer B."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Encoder(path_a)
        self.a.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.a.special = {}
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = self.a.token_bytes
        self.bytes_b = [self._piece_bytes(self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.size_a = len(self.bytes_a)
        if max(self.size_a, len(self.bytes_b)) > 1 << 16:
            raise ValueError("links are written in 32 bits: vocabularies may have at most 65,536 tokens")
        self.lengths = np.array([len(t) for t in self.bytes_a + self.bytes_b])
        numbers = [*range(self.size_a), *range(len(self.bytes_b))]
        self.written = pa.array([mark + str(n) for mark in MARKS for n in numbers])

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of A and of B for each text; none where either does not give back the text after a space."""
        flat, starts = self.a.encode(pa.array([" " + t for t in texts], pa.string()))
        side_a = np.split(flat.astype(np.int64), starts[1:-1]) if texts else []
        side_b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)] if texts else []
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.bytes_a.__getitem__, side_a[k].tolist())) != whole or b"".join(map(self.bytes_b.__getitem__, side_b[k].tolist())) != whole:
                side_a[k] = side_b[k] = np.empty(0, np.int64)
        return side_a, side_b

    def align(self, texts: list[str]) -> dict:
        """The columns of ``ALIGNED`` for each text; a link is ``a * 2**16 + b`` in 32 bits."""
        side_a, side_b = self.tokens(texts)
        n_a, n_b = (np.array([len(t) for t in side], np.int64) for side in (side_a, side_b))
        ids = np.concatenate([*side_a, *(t + self.size_a for t in side_b), np.empty(0, np.int64)])
        from_b = ids >= self.size_a
        spans = self.lengths[ids]
        ends = np.concatenate([np.cumsum(spans[~from_b]), np.cumsum(spans[from_b])])
        order = np.lexsort((from_b, ends - spans))
        furthest = np.maximum.accumulate(ends[order])
        begins = np.ones(len(ids), bool)
        begins[1:] = (ends - spans)[order][1:] >= furthest[:-1]
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(begins) - 1

        # Within each group, all of A comes before all of B.
        order = np.lexsort((ends, from_b, group))
        ids, from_b, group = ids[order], from_b[order], group[order]
        turns = np.flatnonzero(np.diff(group, append=-1))  # the last token of B in each group
        middles = np.flatnonzero(from_b & ~np.roll(from_b, 1)) - 1  # and the last of A
        links = (ids[middles] << 16) + ids[turns] - self.size_a
        marks = np.zeros(len(ids), np.int64)
        marks[middles + 1], marks[turns[:-1] + 1] = 1, 2
        written = self.written.take(pa.array(marks * len(self.lengths) + ids))
        stops = np.frombuffer(written.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
        content = memoryview(written.buffers()[2] or b"")
        tokens_at = np.append(0, np.cumsum(n_a + n_b))
        links_at = np.searchsorted(turns, tokens_at)
        packed, digests = links.astype("<u4").tobytes(), []
        for start, end in zip(stops[tokens_at[:-1]].tolist(), stops[tokens_at[1:]].tolist()):
            digests.append(hashlib.sha256(content[start + 1 : end]).hexdigest() if end > start else "")
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(links_at), "groups_sha256": digests,
                "links": [packed[4 * s : 4 * e] for s, e in zip(links_at.tolist(), links_at[1:].tolist())]}


def align_tokens(documents: DataFrame, path_a: str, path_b: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the columns of ``ALIGNED`` for each document.

    NULL and empty texts, and those that either tokenizer does not give back
    byte by byte, have no tokens: zeros, no links and an empty digest. Very
    long texts are aligned whole, each in one task. Repeated rows and rows with
    a NULL id are aligned like others. Other columns are ignored.
    """
    ship_package()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in slices_by_size(source, "text", 2_000_000):
            aligner = aligner or Aligner(path_a, path_b)
            found = {"id": batch.column("id"), **aligner.align(batch.column("text").to_pylist())}
            yield pa.RecordBatch.from_pydict({"id": found["id"], **{name.split()[0]: found[name.split()[0]] for name in ALIGNED.split(", ")}})

    return texts.mapInArrow(batches, f"id {texts.schema['id'].dataType.simpleString()}, {ALIGNED}").withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in ``aligned``: ``link`` and ``n``."""
    ship_package()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(source, "links", 16_000_000):
            links, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_pydict({"link": links.astype(np.int64), "n": n})

    return aligned.select("links").mapInArrow(batches, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links that are the most frequent ones
    of their token of B in all of ``aligned`` (ties included), and
    ``count_sum``, the sum of all its links' counts; ``links`` is left out."""
    spark = aligned.sparkSession
    table = link_counts(aligned).toPandas().sort_values("link")
    links, n = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, links & 0xFFFF, n)
    sent = spark.sparkContext.broadcast((links, n, n == most[links & 0xFFFF]))
    kept = [c for c in aligned.columns if c != "links"]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = sent.value
        for batch in slices_by_size(source, "links", 16_000_000):
            at = np.searchsorted(links, np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"))
            ends = np.append(0, np.cumsum(pc.binary_length(batch.column("links")).to_numpy() // 4))
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    return aligned.mapInArrow(batches, f"{schema}, n_best long, count_sum long")


def aligned_documents(documents: DataFrame, path_a: str, path_b: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align all documents once, then weigh their links by the whole corpus."""
    return weigh_links(saved(align_tokens(documents, path_a, path_b, id_column=id_column, text_column=text_column), "aligned_tokens"))
