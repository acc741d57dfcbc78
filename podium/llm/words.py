"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from podium.llm.arrays import lengths_to_offsets, slice_by_size

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """A tokenized batch. Text `i` has the words from `offsets[i]` to `offsets[i + 1]`."""

    spaced: pa.LargeBinaryArray
    """Each word with one trailing space, so consecutive words form a contiguous byte range."""
    offsets: np.ndarray
    starts: np.ndarray
    """The byte offset of each word in the output of `concat_texts`."""


def slice_text_batch(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts of about `target_bytes`, to bound memory use."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def to_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_texts(texts: pa.Array, terminator: bytes = b" ") -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by `terminator`, and their offsets."""
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", terminator))
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(binary_texts, empty, suffix)
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Split on the ASCII `separators`, which must include the space. `lower` affects only A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower else b""
    byte_map = bytes.maketrans(
        uppercase + separators, uppercase.lower() + b" " * len(separators)
    )
    data, text_offsets = concat_texts(texts)
    normalized = np.frombuffer(data.translate(byte_map), np.uint8)
    keep_mask = normalized != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    keep_mask[ends] = True
    spaced = to_binary_array(
        normalized[keep_mask], lengths_to_offsets(ends - starts + 1)
    )
    return TokenizedTexts(spaced, np.searchsorted(starts, text_offsets), starts)


def build_hashed_vocabulary(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each distinct word and the vocabulary index of every word."""
    encoded = words.spaced.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes, encoded.indices.to_numpy()


def extend_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each context hash with the next word's hash, using the SplitMix64 constants."""
    mixed = contexts * np.uint64(0x9E3779B97F4A7C15) + words
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
