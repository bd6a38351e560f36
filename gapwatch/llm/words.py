"""Vectorized tokenization and word hashing, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapwatch.llm.arrays import (
    lengths_to_offsets,
    strings_to_bytes,
    make_list_array,
    concat_ranges,
    bytes_to_strings,
)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_SPACE = pa.scalar(" ", pa.large_string())
_EMPTY_STRING = pa.scalar("", pa.large_string())

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text `i` spans the word indices `bounds[i]:bounds[i + 1]`.

    `edges` holds the interleaved start and end byte offsets of each word in `data`.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, leaving the words unchanged."""
        return cls._runs(texts, _IS_WORD_BYTE)

    @classmethod
    def terms(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercased sequences of letters, marks and digits."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        return cls._runs(normalised, _IS_TERM_BYTE)

    @classmethod
    def _runs(cls, texts: pa.Array, is_token_byte: bytes) -> TokenizedTexts:
        data, text_bounds = strings_to_bytes(prepend_space(texts))
        # Padding terminates the last word and keeps 8-byte reads in bounds.
        padded = data.tobytes() + b" " * 8
        token_mask = np.frombuffer(padded.translate(is_token_byte), dtype=bool)
        edges = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        return cls(
            np.frombuffer(padded, np.uint8),
            edges,
            edges.searchsorted(text_bounds + 1) // 2,
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        return bytes_to_strings(self.data, np.append(self.edges, len(self.data))).take(
            2 * indices
        )

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return one space-separated string for each sequence of word indices."""
        return pc.binary_join(make_list_array(self.strings(indices), bounds), _SPACE)

    def shortened(self, max_chars: int) -> TokenizedTexts:
        """Return the words truncated to at most `max_chars` characters."""
        ends = starts = self.edges[::2]
        for _ in range(max_chars):
            ends = np.minimum(
                ends + _UTF8_CHAR_LENGTHS.take(self.data.take(ends)), self.edges[1::2]
            )
        return TokenizedTexts(
            self.data, np.column_stack([starts, ends]).ravel(), self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[offsets]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN)

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _SPACE, texts.cast(pa.large_string()), _EMPTY_STRING
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-sensitive hash."""
    return mix64(left * _GOLDEN + right)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
