"""Arrow helpers for work on whole texts inside tasks.

A word is a run of characters other than space and the ASCII controls tab to carriage
return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of every text."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about `limit` bytes of `column`, or one longer row."""
    for batch in batches:
        ends = np.cumsum(text_bytes(batch.column(column)))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and where each text's words start (one more entry than texts)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    filled = pc.not_equal(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return flat.filter(filled), before[offsets - offsets[0]]


def row_of_each(starts: np.ndarray) -> np.ndarray:
    """Row number of every element, from the rows' start positions."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def sums_by_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive starts; 0 for an empty row."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def gather_lists(flat: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists numbered `picks` (list i is flat[starts[i]:starts[i + 1]]).

    Returns the joined elements and the start of each picked list in them.
    """
    sizes = (starts[1:] - starts[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(starts[:-1][picks] - ends[:-1], sizes)
    return flat[at], ends


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialise rows to compressed Arrow stream bytes, small enough to shuffle cheaply."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    """Rows written by `pack`."""
    return pa.ipc.open_stream(data).read_all()
