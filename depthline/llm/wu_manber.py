"""Wu-Manber search for multiple equal-length patterns in an array of integer symbols."""

from typing import NamedTuple

import numpy as np

from depthline.llm.batches import expand_ranges

# Symbols per lane. Each lane has its own cursor, and one vectorized step advances all cursors.
LANE = 256

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_SLOTS = 2**32


class Tables(NamedTuple):
    """Distinct patterns sorted by `keys`, and the shift table indexed by block hash."""

    patterns: np.ndarray
    block: int
    shift: np.ndarray
    keys: np.ndarray


def build_tables(patterns: np.ndarray) -> tuple[Tables, np.ndarray]:
    """Build the search tables and return them with the pattern id of each row of `patterns`."""
    distinct, pattern_ids = np.unique(patterns, axis=0, return_inverse=True)
    length = distinct.shape[1]
    block_size = min(3, (length + 1) // 2)
    n_slots = 1 << max(12, (8 * len(distinct)).bit_length())

    shift = np.full(n_slots, length - block_size + 1, np.min_scalar_type(length))
    row_starts = np.arange(len(distinct)) * length
    for end in range(block_size, length + 1):
        slots = _block_slots(distinct.ravel(), row_starts + end, block_size, n_slots)
        shift[slots] = length - end

    keys = _bucket_keys(distinct.ravel(), row_starts, length - block_size, slots)
    order = np.argsort(keys, kind="stable")
    return (
        Tables(distinct[order], block_size, shift, keys[order]),
        np.argsort(order)[pattern_ids.ravel()],
    )


def search(tables: Tables, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern id of every match, including overlapping matches."""
    length = tables.patterns.shape[1]
    ends = np.arange(length, len(symbols) + 1, LANE)
    limits = np.minimum(ends + LANE, len(symbols) + 1)
    matches = [np.empty((2, 0), np.int64)]
    while len(ends):
        slots = _block_slots(symbols, ends, tables.block, len(tables.shift))
        shifts = tables.shift[slots]
        if (is_candidate := shifts == 0).any():
            matches.append(
                _verify_matches(
                    tables, symbols, ends[is_candidate] - length, slots[is_candidate]
                )
            )
        ends = ends + np.maximum(shifts, 1)
        ends, limits = ends[ends < limits], limits[ends < limits]
    starts, pattern_ids = np.concatenate(matches, axis=1)
    return starts, pattern_ids


def _verify_matches(
    tables: Tables, symbols: np.ndarray, starts: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Compare each candidate window, symbol by symbol, with the patterns sharing its bucket key."""
    length = tables.patterns.shape[1]
    keys = _bucket_keys(symbols, starts, length - tables.block, slots)
    bucket_starts = np.searchsorted(tables.keys, keys)
    bucket_sizes = np.searchsorted(tables.keys, keys, "right") - bucket_starts
    starts = np.repeat(starts, bucket_sizes)
    pattern_ids = expand_ranges(bucket_starts, bucket_sizes)
    for offset in range(length):
        is_match = symbols[starts + offset] == tables.patterns[pattern_ids, offset]
        starts = starts[is_match]
        pattern_ids = pattern_ids[is_match]
    return np.stack([starts, pattern_ids])


def _bucket_keys(
    symbols: np.ndarray, starts: np.ndarray, prefix_len: int, slots: np.ndarray
) -> np.ndarray:
    """Combine each window's suffix slot with a hash of its first `prefix_len` symbols.

    Thousands of patterns may share a suffix; the prefix hash avoids comparing against all of them.
    """
    return slots * _PREFIX_SLOTS + _block_slots(
        symbols, starts + prefix_len, prefix_len, _PREFIX_SLOTS
    )


def _block_slots(
    symbols: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    """Hash the `block_size` symbols before each offset in `ends` to a table slot."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _MULTIPLIER
    return (hashes >> np.uint64(65 - n_slots.bit_length())).astype(np.int64)
