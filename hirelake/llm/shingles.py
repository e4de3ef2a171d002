"""Word shingle sets, represented as sorted 64-bit hashes."""

import numpy as np

from hirelake.llm.buffers import (
    HASH_BASE,
    RangeHasher,
    splitmix64_finalize,
    run_start_mask,
)

# Hashing uses about 30 bytes of memory per input byte, so very long texts are hashed in batches.
_WORD_BATCH_SIZE = 1 << 14


def build_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    """Hash each text's distinct word shingles, lowercasing A-Z. Fewer than `shingle_size` words form one shingle."""
    data = data | ((data - np.uint8(ord("A")) < 26) * np.uint8(32))
    starts, ends = _word_ranges(data, offsets)
    word_hashes = np.zeros(len(starts) + shingle_size, np.uint64)
    for first in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(first, min(first + _WORD_BATCH_SIZE, len(starts)))
        base = starts[first]
        word_hashes[batch] = RangeHasher(data[base : ends[batch][-1]]).between(
            starts[batch] - base, ends[batch] - base
        )

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    remaining_words = np.repeat(word_offsets[1:], word_counts) - np.arange(len(starts))
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        shingles = shingles * np.uint64(HASH_BASE) + word_hashes[
            i : i + len(starts)
        ] * (remaining_words > i)
    shingles = splitmix64_finalize(shingles).view(np.int64)

    sizes = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[first : first + size])
        for first, size in zip(word_offsets[:-1], sizes, strict=True)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def fingerprint(hashes: np.ndarray) -> int:
    """Return a 64-bit fingerprint of a set of well-mixed hashes."""
    return int(hashes.sum())


def _word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )
