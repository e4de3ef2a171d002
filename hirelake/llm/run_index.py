"""A run-length Burrows-Wheeler transform (BWT) index over one bounded shard of text.

Suffix-array samples are stored only at BWT run boundaries, as in Gagie, Navarro and Prezza,
"Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), so more repetitive text gives a smaller index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hirelake.llm.buffers import lengths_to_offsets, run_start_mask

# The index alphabet: an end-of-text sentinel, a string separator, then the 256 byte values.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunLengthIndex:
    """The symbol, length, and first and last suffix-array samples of each BWT run.

    `common` holds the longest common prefix (LCP) length of the two suffixes at each run boundary.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "RunLengthIndex":
        """Build the index from a symbol array returned by `concat_strings`."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        boundaries = np.r_[np.flatnonzero(run_start_mask(bwt)), len(text)]
        first = suffix_array[boundaries[:-1]]
        last = suffix_array[boundaries[1:] - 1]
        return cls(
            bwt[boundaries[:-1]],
            np.diff(boundaries),
            first,
            last,
            _common_prefix_lengths(text, last[:-1], first[1:]),
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        A suffix's longest match is with one of its two suffix-array neighbours. Within a run both are
        preceded by the same symbol, so the match continues one from the previous position. New matches
        therefore start only at sampled positions, and a running maximum propagates their end offsets.
        """
        positions = np.arange(self.lengths.sum())
        match_ends = positions.copy()
        for samples in (self.first_suffixes[1:], self.last_suffixes[:-1]):
            match_ends[samples] = np.maximum(match_ends[samples], samples + self.common)
        return np.maximum.accumulate(match_ends) - positions


def concat_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one symbol array, plus their start offsets. The last offset points to `END`."""
    offsets = lengths_to_offsets(np.array([len(string) + 1 for string in strings]))
    text = np.frombuffer(b"\0".join([*strings, b"\0"]), np.uint8) + np.uint16(
        FIRST_BYTE
    )
    text[offsets[1:] - 1] = SEPARATOR
    text[-1] = END
    return text, offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    index_bits = len(text).bit_length()
    padded = np.r_[text, np.zeros(3, np.int64)]
    prefix_length = 4
    keys = sum(
        padded[i : i + size] << _SYMBOL_BITS * (prefix_length - 1 - i)
        for i in range(prefix_length)
    )
    suffix_array, ranks, tied_indices, tied_suffixes = (
        np.arange(size) for _ in range(4)
    )
    while True:
        order = _argsort(keys, index_bits)
        suffix_array[tied_indices] = tied_suffixes = tied_suffixes[order]
        is_group_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied_indices * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.r_[is_group_start[1:], True]))
        if not len(still_tied):
            return suffix_array
        tied_indices = tied_indices[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] << index_bits | ranks[tied_suffixes + prefix_length]
        prefix_length *= 2


def _argsort(keys: np.ndarray, index_bits: int) -> np.ndarray:
    if 3 * index_bits > 63:
        return np.argsort(keys)
    # Packing the index into each key's low bits and sorting is several times faster than `argsort`.
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing four symbols at a time, then one."""
    padded = np.r_[text, np.zeros(3, np.uint16)]
    four_grams = np.ndarray(
        len(text), np.uint64, padded, strides=padded.itemsize
    ).copy()
    lcp = np.zeros(len(left), np.int64)
    for step, ngrams in ((4, four_grams), (1, text)):
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            offsets = lcp[active_pairs]
            active_pairs = active_pairs[
                ngrams[left[active_pairs] + offsets]
                == ngrams[right[active_pairs] + offsets]
            ]
            lcp[active_pairs] += step
    return lcp
