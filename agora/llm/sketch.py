"""A count-min sketch of 64-bit hashes that many tasks build together.

The sketch has two rows of ``2^bits`` cells. Only whether a cell counted less
than ``least`` hashes is ever asked, so cells count no further than that and the
merged sketch is two bitmaps of fixed size, however large the corpus. Different
hashes may share a cell, so it can say "often" for a rare hash (more so the more
hashes there are per cell), never "rare" for a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 2
_SLICE_BITS = 17
_HELD = 1 << 22


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes >> np.uint64(32 * row)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _slices(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """One task's sketch: per slice of cells, those that are not 0 with their counts."""
    numbers, contents = [], []
    for row in range(ROWS):
        cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
        packed = ((cells & ((1 << _SLICE_BITS) - 1)) << 8 | np.minimum(counts, 255)).astype("<u4")
        slices, starts = np.unique(cells >> _SLICE_BITS, return_index=True)
        for number, part in zip(slices, np.split(packed, starts[1:])):
            numbers.append(int(number) + (row << (bits - _SLICE_BITS)))
            contents.append(part.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(contents, pa.binary())], ["slice", "cells"])


def _merge(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up slices that arrive sorted by number; keep a bit for each cell that reaches ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            bits = np.packbits(counts >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits])], ["slice", "cells"])

        current, counts = None, np.zeros(1 << _SLICE_BITS, dtype=np.int32)
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield closed()
                    current = number
                    counts[:] = 0
                packed = np.frombuffer(part.as_buffer(), "<u4")
                cells = packed >> 8
                counts[cells] = np.minimum(counts[cells] + (packed & 255).astype(np.int32), least)
        if current is not None:
            yield closed()

    return run


def build_sketch(
    texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], bits: int, least: int
) -> np.ndarray:
    """Bitmaps of the cells that counted at least ``least`` of the hashes of all ``text`` values.

    Each task counts its own share, sends only cells that are not 0, and each
    slice of cells is added up in one place with constant memory. The driver gets
    ``2^bits / 4`` bytes.
    """
    if bits < _SLICE_BITS:
        raise ValueError(f"bits must be at least {_SLICE_BITS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in hashes(batch.column(0)):
                held.append(part)
                count += len(part)
                if count >= _HELD:
                    yield _slices(np.concatenate(held), bits)
                    held, count = [], 0
        if count:
            yield _slices(np.concatenate(held), bits)

    parts = texts.select("text").mapInArrow(run, "slice int, cells binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge(least), "slice int, cells binary")
    sketch = np.zeros((ROWS << (bits - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), dtype=np.uint8)
    for batch in merged.toArrow().to_batches():
        for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sketch[number] = np.frombuffer(part.as_buffer(), np.uint8)
    return sketch.reshape(ROWS, -1)


def reached(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it may have been counted often enough."""
    bits = int(sketch.shape[1]).bit_length() + 2
    found = np.ones(len(hashes), dtype=bool)
    for row in range(ROWS):
        cells = _cells(hashes, row, bits)
        found &= (sketch[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return found
