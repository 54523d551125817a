"""Vectorized extraction of words, lines and n-grams, using NumPy arrays over UTF-8 bytes.

Words and n-grams are compared by 64-bit hashes, which are deterministic across machines and runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per slice, sized so that the intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that flags each byte value matching the single-byte regex ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


def iter_row_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string column into row slices of about ``target_bytes`` bytes. Individual texts are never split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    bounds = [
        *run_starts(np.cumsum(sizes, dtype=np.int64) // target_bytes).tolist(),
        len(column),
    ]
    return map(slice, bounds, bounds[1:])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the lengths of consecutive lists."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - offsets(lengths)[list_idx]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash every span of ``raw``, eight bytes at a time."""
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    long_span_idx, block_idx = ragged_indices(tail_counts)
    span_idx = long_spans[long_span_idx]
    byte_offsets = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
        offsets(tail_counts)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of words or lines, with each span's text index (``owner``) and the span count per text."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.ends)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected spans in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first span index of every n-gram that lies within a single text."""
        hashes = self.hashes
        n_windows = max(len(hashes) - n + 1, 0)
        ngram_hashes = hashes[:n_windows].copy()
        for offset in range(1, n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += hashes[offset : offset + n_windows]
        start_idx = np.flatnonzero(
            self.owner[:n_windows] == self.owner[n - 1 : n - 1 + n_windows]
        )
        return mix64(ngram_hashes[start_idx]), start_idx


@dataclass(frozen=True)
class TextBatch:
    """Newline-terminated texts concatenated into one buffer. Nulls are treated as empty strings."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*texts, b""]),
            offsets(np.fromiter(map(len, texts), np.int64) + 1),
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.raw.lower(), self.bounds)

    def folded(self) -> TextBatch:
        """Return a copy with Latin-1 letters lowercased and typographic punctuation replaced by spaces."""
        data = np.frombuffer(self.raw.lower() + bytes(2), np.uint8).copy()
        lead_idx = np.flatnonzero(data >= 0xC2)
        lead_byte = data[lead_idx]
        second_byte = data[lead_idx + 1]
        data[
            lead_idx[
                (lead_byte == 0xC3) & (second_byte >= 0x80) & (second_byte <= 0x9E)
            ]
            + 1
        ] += 0x20
        for n_bytes, is_punctuation in (
            (2, lead_byte == 0xC2),
            (3, (lead_byte == 0xE2) & (second_byte == 0x80)),
        ):
            data[lead_idx[is_punctuation, None] + np.arange(n_bytes)] = ord(" ")
        return TextBatch(data[:-2].tobytes(), self.bounds)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given byte class."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.bounds[:-1], dtype=np.int32
        ).astype(np.int64)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return self.total(self.mask(class_table))

    def runs(self, class_table: bytes) -> Spans:
        """Return the maximal runs of bytes in the given byte class, which must exclude the newline."""
        edges = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(
            self.raw, starts, ends, np.repeat(np.arange(len(counts)), counts), counts
        )
