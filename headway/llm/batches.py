"""Cutting Arrow batches so that a task's memory does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The batch in order, in slices of about ``most`` bytes; a longer text is a slice of its own.

    An empty batch gives one empty slice. After the last slice, memory that is no longer used goes back
    to the system, as idle workers stay alive beside the ones of later stages.
    """
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + most, side="right")))
        yield texts.slice(start, end - start)
        start = end
    if not len(texts):
        yield texts
    pa.default_memory_pool().release_unused()
