"""Tokenize text with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word.

Byte-pair encoding never merges across pre-tokenizer boundaries. Texts are therefore split into
pieces at positions where the pre-tokenizer is guaranteed to split too, and each piece's ids are
cached. The result is identical to encoding whole texts, which is the fallback for other tokenizers.
"""

import json
import os
import string
import zlib
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from shelfsight.llm import arrays

# Use larger blocks than usual, because each block's lookup scans the entire cache.
BLOCK_BYTES = 2 << 20
_MEMORY_BYTES = 36 << 20
_PIECES_PER_CALL = 512
# Cannot occur within a piece, because the text would have been split before the space.
_SEPARATOR = "^ ~"

# Pre-tokenizer configs for byte-level and word-level BPE, as serialized in vocabulary files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDWISE_PRE_TOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]
_WORDWISE_NORMALIZERS = [
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an :class:`Encoder` to all executors. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )


class Encoder:
    """Encodes texts without special tokens, and appends ``end_id`` to each."""

    def __init__(
        self, definition: str, end_id: int, memory_bytes: int = _MEMORY_BYTES
    ) -> None:
        self._definition = definition
        self._end_id = end_id
        self._memory_bytes = memory_bytes
        self._cut_marks = _cut_marks(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets: each text's start, then the final end."""
        data, text_offsets = arrays.flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut_marks is not None:
            is_boundary[_find_word_ends(data, self._cut_marks)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.split_at_offsets(data, boundaries).dictionary_encode()
        slots = self._remember(pieces.dictionary.cast(pa.binary()))
        starts = self._offsets[slots]
        piece_indices = pieces.indices.to_numpy()
        lengths = (self._offsets[slots + 1] - starts)[piece_indices]
        ids = self._ids[arrays.concat_ranges(starts[piece_indices], lengths)].astype(
            np.int32
        )
        offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        if self._cut_marks is not None:
            tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    def _forget(self) -> None:
        self._pieces = pa.chunked_array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint8), np.zeros(1, np.int32)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._memory_bytes
        ):
            self._forget()
        match_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        misses = pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
        if len(misses):
            self._learn(misses)
        return slots

    def _learn(self, new_pieces: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(new_pieces), _PIECES_PER_CALL):
            batch = (
                new_pieces[start : start + _PIECES_PER_CALL]
                .cast(pa.string())
                .to_pylist()
            )
            batch_ids, ends = self._encode_pieces(batch)
            ids.append(batch_ids.astype(np.min_scalar_type(batch_ids.max(initial=0))))
            offsets.append(offsets[-1][-1] + ends)
        self._pieces = pa.chunked_array([*self._pieces.chunks, new_pieces])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(
            offsets, dtype=np.int32
        )
        pa.default_memory_pool().release_unused()

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the end offset of each piece.

        Pieces are concatenated where possible, as one long input is cheaper than many short ones.
        """
        if self._cut_marks is None:
            encodings = self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
            ids = chain.from_iterable(encoding.ids for encoding in encodings)
            return np.fromiter(ids, np.int32), np.cumsum(list(map(len, encodings)))
        joined = _SEPARATOR.join([*pieces, ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(pieces))


def _cut_marks(definition: dict) -> bytes | None:
    """Return the punctuation that is safe to split on, or None if texts must be encoded whole."""

    def get_steps(component: str, key: str) -> list:
        return (definition.get(component) or {}).get(key, [definition.get(component)])

    added_tokens = definition.get("added_tokens", [])
    reserved = set("".join(token["content"] for token in added_tokens))
    can_split = (
        get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_PRE_TOKENIZERS
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not (definition.get("truncation") or definition.get("padding"))
        and not definition["model"].get("dropout")
        and not reserved & set(string.whitespace)
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
    )
    return (
        "".join(sorted(set(string.punctuation) - reserved)).encode()
        if can_split
        else None
    )


def _find_word_ends(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return the byte offsets at which words end.

    A word ends where a space or line feed follows a visible character, or where ``punctuation``
    follows an ASCII letter.
    """

    def is_in(values: np.ndarray, members: bytes) -> np.ndarray:
        table = bytes(byte in members for byte in range(256))
        return np.frombuffer(values.tobytes().translate(table), bool)

    spaces = np.flatnonzero(is_in(data, b" \n"))
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # No whitespace character has one of these UTF-8 leading bytes.
    after_visible = (
        is_in(last, arrays.byte_set((0x21, 0x7E)))
        | is_in(second_last, arrays.byte_set((0xC3, 0xDF)))
        | is_in(third_last, arrays.byte_set((0xE0, 0xE0), (0xE4, 0xEE)))
    )
    punctuation_offsets = np.flatnonzero(is_in(data[1:], punctuation)) + 1
    after_letter = is_in(data[punctuation_offsets - 1], string.ascii_letters.encode())
    return np.concatenate([spaces[after_visible], punctuation_offsets[after_letter]])


def checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each id sequence, encoded as little-endian 32-bit integers."""
    buffer, offsets = memoryview(ids.astype("<u4")), offsets.tolist()
    return [zlib.crc32(buffer[start:end]) for start, end in zip(offsets, offsets[1:])]


def ids_crc32(ids: Column | str) -> Column:
    """Apply :func:`checksums` to a column of token id arrays."""

    def checksum_batch(rows: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(pc.list_value_length(rows).to_numpy())
        return pa.array(checksums(rows.flatten().to_numpy(), offsets), pa.int64())

    return arrow_udf(checksum_batch, "long")(ids)
