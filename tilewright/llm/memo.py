"""A bounded per-task cache for an expensive function of strings that repeat across batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.llm.arrays import batch_slices_by_size

_MAX_CACHED_KEY_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 14


class StringCache:
    """Caches results for the first strings seen, which tend to include the frequent ones. Never changes a result."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._keys = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def apply(
        self, function: Callable[[pa.Array], pa.Array], distinct_keys: pa.Array
    ) -> pa.Array:
        """Return the result for each distinct key, calling ``function`` on the cache misses in small batches."""
        distinct_keys = distinct_keys.cast(pa.large_string())
        hit_indexes = pc.index_in(self._keys, distinct_keys)
        result_indexes = np.full(len(distinct_keys), -1)
        result_indexes[hit_indexes.drop_null().to_numpy()] = np.flatnonzero(
            hit_indexes.is_valid().to_numpy(zero_copy_only=False)
        )
        miss_indexes = np.flatnonzero(result_indexes < 0)
        result_indexes[miss_indexes] = len(self._keys) + np.arange(len(miss_indexes))
        new_keys = distinct_keys.take(miss_indexes)
        batch_slices = batch_slices_by_size(
            pc.binary_length(new_keys).to_numpy(), _BYTES_PER_CALL
        )
        results = pa.concat_arrays(
            [
                self._results,
                *(function(new_keys[batch_slice]) for batch_slice in batch_slices),
            ]
        )
        if self._keys.nbytes + new_keys.nbytes <= _MAX_CACHED_KEY_BYTES:
            self._keys, self._results = (
                pa.concat_arrays([self._keys, new_keys]),
                results,
            )
        return results.take(result_indexes)
