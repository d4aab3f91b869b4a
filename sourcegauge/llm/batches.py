"""Arrow batches cut by the size of their texts, so a task's memory does not depend on how long they are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sourcegauge.functions.shipping import ship_by_value

ship_by_value(__name__)

BYTES_AT_ONCE = 8 << 20


def in_parts(batches: Iterable[pa.RecordBatch], column: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose texts hold about ``size`` bytes, a longer text alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
