"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes of text in each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each string; 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All strings as one byte array, and the offsets of each (a null is an empty string)."""
    raw = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = raw.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def add_columns(docs: DataFrame, keep: list[str], added: StructType, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``work`` makes from slices of all its columns, ``text`` among them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in keep), *work(part)], [*keep, *added.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[x] for x in keep), *added.fields]))
