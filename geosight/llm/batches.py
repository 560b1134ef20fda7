"""Bounded slices of text for the Arrow stages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task; a longer single text is a slice of its own.
SLICE_BYTES = 4 << 20

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list]]:
    """(slice of a batch, its texts as UTF-8 bytes); a NULL text is empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
            part = texts.slice(start, end - start)
            kind = pa.large_binary() if pa.types.is_large_string(part.type) else pa.binary()
            yield batch.slice(start, end - start), [t or b"" for t in part.cast(kind).to_pylist()]
            start = end
