"""Range-partition sorted hashes and serialize them and their associated values for a shuffle."""

import numpy as np
import pyarrow as pa

from podium.llm.words import to_binary_array, to_bytes_and_offsets


def assign_hash_ranges(hashes: np.ndarray, range_count: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `range_count` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(range_count) >> 32).view(np.int64)


def serialize_payloads(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the values between each pair of consecutive offsets as one binary payload."""
    return to_binary_array(values, offsets * values.itemsize).cast(pa.binary())


def deserialize_payloads(
    payloads: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all payloads and each payload's offset into them."""
    data, offsets = to_bytes_and_offsets(
        payloads.cast(pa.large_binary()).combine_chunks()
    )
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize
