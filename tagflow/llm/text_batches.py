"""Batch texts by byte size, since Spark limits batches mainly by row count."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each. Texts must be non-null and are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)]))
