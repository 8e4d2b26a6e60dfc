"""Vectorized helpers for processing the texts in an Arrow batch."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_ROWS_PER_BATCH = 2048


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Copy the given byte ranges, which may overlap."""
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first is always flagged."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def read_sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` bytes."""
    count = max(len(data) - length + 1, 0)
    words = read_sliding_integers(data, "<u8") & np.uint64(
        (1 << 8 * min(length, 8)) - 1
    )
    hashes = np.full(count, GOLDEN_RATIO_64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= words[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def build_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_set(*ranges: tuple[int, int]) -> bytes:
    """Return all byte values in the given inclusive ranges."""
    return b"".join(bytes(range(low, high + 1)) for low, high in ranges)


WHITESPACE = byte_set((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class TokenizedTexts:
    """A batch of texts split into words, ASCII-lowercased and stored in one byte buffer.

    ``joined`` has one space before each word and after the last. Word ``i`` follows the space at
    ``bounds[i]``, and the words of text ``t`` are those from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        padded = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b" ", b"")
        data, self._offsets = flatten(padded)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = self._data != _SPACE
        self._starts, self._ends = find_true_runs(keep_mask)
        keep_mask[self._ends] = keep_mask[:1] = True
        self.joined = self._data[keep_mask]
        self.bounds = lengths_to_offsets(self._ends - self._starts + 1)
        self.first = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first)

    def terms(self) -> pa.Array:
        """Return all words in order."""
        return pc.ascii_ltrim(
            split_at_offsets(self.joined, self.bounds).view(pa.large_string()), " "
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, and start and end in ``joined``, of each ``length``-word window.

        A text with at least one word but fewer than ``length`` yields a single window.
        """
        n_windows = np.maximum(self.counts - length + 1, self.counts > 0)
        row_indices = np.repeat(np.arange(len(self.counts)), n_windows)
        start_words = concat_ranges(self.first[:-1], n_windows)
        end_words = np.minimum(start_words + length, self.first[row_indices + 1])
        return row_indices, self.bounds[start_words] + 1, self.bounds[end_words]

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to start and end code-point offsets within their text."""
        continuations = np.flatnonzero(self._data >> 6 == 2)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_starts = to_char_offsets(
            self._offsets[find_segment_indices(self.first, first)] + 1
        )
        return (
            to_char_offsets(self._starts[first]) - text_starts,
            to_char_offsets(self._ends[last]) - text_starts,
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: float = np.inf
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by an integer key into small batches of complete groups.

    Groups larger than ``max_rows`` may be split. Each batch is yielded with a mask of the rows that
    belong to split groups.
    """
    buffered, split_keys = None, []
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[start : start + _ROWS_PER_BATCH]
            rows = pa.concat_batches([buffered, chunk]) if buffered else chunk
            keys = rows[key].to_numpy()
            n_ready = int(np.searchsorted(keys, keys[-1]))
            if len(rows) - n_ready > max_rows:
                n_ready = len(rows)
                split_keys = [*split_keys[-1:], keys[-1]]
            if n_ready:
                yield rows[:n_ready], np.isin(keys[:n_ready], split_keys)
            buffered = rows[n_ready:]
    if buffered:
        yield buffered, np.isin(buffered[key].to_numpy(), split_keys)
