"""Cut Arrow batches of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` in order, of about ``most`` bytes each; a longer text is a slice with few others.

    Work that takes memory for every word of a batch then needs a fixed amount,
    however many rows the session puts in one."""
    end = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(np.diff(end // most, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, stop - start)
