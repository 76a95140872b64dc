"""Vectorized word tokenization of text batches into flat arrays, so executor code avoids per-word loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group `values` into `n_lists` lists. The values must already be sorted by `parent_indices`."""
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists)), values
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null `texts` and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 `data` delimited by `offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_point_offsets(data: bytes) -> np.ndarray:
    """Map each byte offset in UTF-8 `data` to the number of code points that start before it."""
    return sizes_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Word `i` is `vocabulary[ids[i]]` and spans bytes `starts[i]` to `ends[i]` of text `owners[i]`.
    Text `t` contains words `bounds[t]` to `bounds[t + 1]`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][self.owners] - np.arange(len(self.ids))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each `width`-word window within a text.

        A text with at least one but fewer than `width` words counts as a single window.
        """
        is_start = self.remaining() >= width
        is_start[self.bounds[:-1][self.counts() > 0]] = True
        return np.flatnonzero(is_start)

    def window_hashes(self, width: int) -> list[np.ndarray]:
        """For each n up to `width`, hash the n-gram starting at each word, truncated at the end of its text."""
        padded_hashes = np.append(
            hash_strings(self.vocabulary)[self.ids], np.zeros(width, np.uint64)
        )
        remaining = self.remaining()
        state = np.zeros(len(self.ids), np.uint64)
        hashes = []
        for offset in range(width):
            state = (state ^ (state >> 29)) * _HASH_MULTIPLIER + padded_hashes[
                offset : offset + len(state)
            ] * (remaining > offset)
            hashes.append(state.view(np.int64))
        return hashes


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split non-null texts on runs of the ASCII `separators`. `lower` lowercases only A-Z."""
    data, offsets = concat_utf8(texts)
    data = data.lower() if lower else data
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    encoded = strings_from_offsets(
        data.translate(None, separators), sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    word_to_text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    text_starts = offsets[word_to_text]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_to_text,
        starts - text_starts,
        ends - text_starts,
        bounds,
    )
