"""Vectorized multi-pattern search over byte strings.

Implements the Wu-Manber algorithm ("A fast algorithm for multi-pattern searching", 1994). A window
the length of the shortest pattern slides over the text. Its last block determines how far it can
shift without skipping a match. When the shift is zero, the window's suffix and prefix hashes select
a bucket of candidate patterns to verify against the text. The text is split into lanes with one
window each, so a single array operation advances all windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfsight.llm import arrays

# The shortest pattern limits the maximum shift, so each length class gets its own table.
_LENGTH_CLASSES = (8, 20)
# Long shifts require a sparse table, so the table size scales with the number of patterns.
_SLOTS_PER_PATTERN, _MAX_TABLE_BITS = 128, 25
_MAX_WINDOW = 255
_LANE_BYTES = 512


class PatternSet:
    """A set of non-empty byte patterns indexed for searching."""

    def __init__(self, patterns: pa.Array) -> None:
        data, self._offsets = arrays.flatten(patterns)
        self._bytes = data.tobytes()
        self.lengths = np.diff(self._offsets)
        length_classes = np.digitize(self.lengths, _LENGTH_CLASSES)
        words = arrays.read_sliding_integers(data, "<u8")
        self._tables = [
            ShiftTable(
                words, self._offsets, np.flatnonzero(length_classes == length_class)
            )
            for length_class in np.unique(length_classes)
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        text = data.tobytes()
        words = arrays.read_sliding_integers(data, "<u8")
        matches = [np.zeros((2, 0), np.int64)]
        for table in self._tables:
            for starts, pattern_ids in table.candidates(words):
                expected = arrays.copy_slices(
                    self._bytes, *self._offsets[[pattern_ids, pattern_ids + 1]]
                )
                is_match = np.fromiter(
                    map(text.startswith, expected, starts.tolist()), bool
                )
                matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
        return tuple(np.concatenate(matches, axis=1))


class ShiftTable:
    """Wu-Manber shift table and hash buckets for a subset of the patterns."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, pattern_ids: np.ndarray
    ) -> None:
        starts = offsets[pattern_ids]
        self._window = min(int((offsets[pattern_ids + 1] - starts).min()), _MAX_WINDOW)
        block_size = min(8, (self._window + 1) // 2)
        self._block_mask = np.uint64((1 << 8 * block_size) - 1)
        self._last_block = self._window - block_size

        self._bits = min(
            (len(pattern_ids) * _SLOTS_PER_PATTERN).bit_length(), _MAX_TABLE_BITS
        )
        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        for position in range(self._last_block + 1):
            self._shifts[self._hash(words[starts + position])] = (
                self._last_block - position
            )
        buckets = self._bucket(words, starts)
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._numbers = pattern_ids[order]

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, where the shift is zero."""
        n_windows = len(words) - self._window + 1
        starts = np.arange(0, n_windows, _LANE_BYTES)
        lane_ends = np.minimum(starts + _LANE_BYTES, n_windows)
        candidate_starts = [starts[:0]]
        while len(starts):
            shifts = self._shifts[self._hash(words[starts + self._last_block])]
            candidate_starts.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            in_lane = starts < lane_ends
            starts = starts[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_starts)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and pattern indices to verify, one pattern per bucket at a time."""
        starts = self.stops(words)
        buckets = self._bucket(words, starts)
        slots, ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        while (has_next := slots < ends).any():
            starts = starts[has_next]
            slots = slots[has_next]
            ends = ends[has_next]
            yield starts, self._numbers[slots]
            slots += 1

    def _hash(self, words: np.ndarray) -> np.ndarray:
        hashes = (words & self._block_mask) * arrays.GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = self._hash(words[starts + self._last_block])
        prefix = self._hash(words[starts])
        return suffix << self._bits | prefix
