"""Small helpers that the text operators share: words, shingle sets, text
maps over Arrow batches, and tables saved between steps of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ruleweave.session import run_dir, ship_package

WHITE_SPACE = b" \t\n\r\x0b\x0c"


def lower_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z lower-cased and every
    other character left alone. None has no words."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` words; a shorter text is one run."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    step = np.uint64(0x9E3779B97F4A7C15)
    total = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        total = total * step + hashes[k : len(hashes) - width + 1 + k]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted set of a text's shingles of ``width`` words, as hashes."""
    return np.unique(windows(word_hashes(lower_words(text)), width))


def slices(source: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that what is made from texts stays small in memory."""
    for batch in source:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def slices_by_size(source: Iterator[pa.RecordBatch], column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Batches whose texts in ``column`` hold about ``size`` bytes; a longer text is a batch of its own."""
    for batch in source:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        which = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(which)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it returns the columns of ``schema``."""
    ship_package()
    names = [field.strip().split()[0] for field in schema.split(",")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in names)], names)

    return df.mapInArrow(batches, schema)


def keep_where(df: DataFrame, text_column: str, accepts: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``df``, all columns as they are, whose texts ``accepts`` marks true."""
    ship_package()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            yield batch.filter(pa.array(accepts(batch.column(text_column).to_pylist()), pa.bool_()))

    return df.mapInArrow(batches, df.schema)


def saved(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive
    a lost executor without running the earlier ones again. ``parts`` are
    columns whose values get folders of their own."""
    path = run_dir(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
