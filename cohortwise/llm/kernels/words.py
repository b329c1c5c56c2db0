"""Tokenize a batch of texts into hashed words without allocating a Python object per word."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortwise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    slices_by_size,
)

BATCH_BYTES = 1 << 20
SPACE, LETTER, DIGIT, SYMBOL = range(4)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


def batch_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` each to bound kernel memory usage."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def pack_texts(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into one UTF-8 buffer with ``gap`` spaces around each.

    Returns the buffer and the start offset of each text, plus a final offset where the next text would start.
    """
    separator = b" " * gap
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = np.frombuffer(
        separator.join([b"", *encoded.to_pylist(), b" " * 8]), np.uint8
    )
    return data, lengths_to_offsets(pc.binary_length(encoded).to_numpy() + gap) + gap


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not UTF-8 continuation bytes."""
    return data & 0xC0 != 0x80


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span in a ``pack_texts`` buffer, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]]) for span in pending
    ]
    return hashes


def hash_windows(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` symbols. Ignore the last ``size - 1`` hashes, whose windows are partial."""
    hashes = symbols.astype(np.uint64)
    for shift in range(1, size):
        hashes = mix64(hashes)
        hashes[:-shift] += symbols[shift:]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        return pa.LargeStringArray.from_buffers(
            len(indices), pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    data, offsets = pack_texts(texts)
    return _split_by_char_class(data, offsets, ~is_space(data))


def extract_normalized_words(texts: pa.Array, with_digits: bool) -> Words:
    """Extract lowercased alphabetic tokens, or alphanumeric tokens if ``with_digits`` is set."""
    data, offsets = pack_texts(pc.utf8_lower(texts))
    classes = _classify_bytes(data)
    return _split_by_char_class(
        data,
        offsets,
        (classes == LETTER) | (classes == DIGIT) if with_digits else classes == LETTER,
    )


def extract_words_and_symbols(texts: pa.Array) -> Words:
    """Tokenize texts into separate runs of letters, digits and other non-whitespace characters, preserving case."""
    data, offsets = pack_texts(texts)
    return _split_by_char_class(data, offsets, _classify_bytes(data))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values. Return the index of one occurrence per distinct value, and each value's code."""
    codes, uniques = pd.factorize(values)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return unique_idx, codes


def _split_by_char_class(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    if classes.dtype == bool:
        starts, ends = boundaries[::2], boundaries[1::2]
    else:
        start_idx = np.flatnonzero(classes[boundaries] != SPACE)
        starts = boundaries[start_idx]
        ends = boundaries[start_idx + 1]
    return Words(
        data,
        starts,
        ends,
        hash_spans(data, starts, ends),
        np.searchsorted(starts, offsets),
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    ascii_table = bytes(_classify_char(chr(byte)) for byte in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, code_points = pd.factorize(decode_code_points(data[non_ascii]))
    non_ascii_classes = np.array(
        [_classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )[codes]
    classes[non_ascii] = non_ascii_classes[
        np.cumsum(is_char_start(data[non_ascii])) - 1
    ]
    return classes


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )
