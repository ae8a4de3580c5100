"""Compact sorted sequences (Elias-Fano), searched with whole arrays at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A value's low bits are read from one unaligned 64-bit word.
_MOST_LOW_BITS = 56


# Position of the n-th set bit of each byte, at 8 * byte + n.
_IN_BYTE = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable").ravel()
_EVERY_BYTE = np.uint64(0x0101010101010101)


def _nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the n-th set bit (from 0) of each 64-bit word.

    Each byte of ``up_to`` counts the set bits up to that byte's end; the bytes
    whose count isn't above n come before the one that is looked for.
    """
    words = np.ascontiguousarray(words, "<u8")
    up_to = np.bitwise_count(words.view(np.uint8)).view("<u8") * _EVERY_BYTE
    n, top = n.astype(np.uint64), _EVERY_BYTE << np.uint64(7)
    shift = np.bitwise_count(((n * _EVERY_BYTE | top) - up_to) & top).astype(np.uint64) << np.uint64(3)
    last = np.uint64(255)
    rest = n - (up_to << np.uint64(8) >> shift & last)
    return shift.astype(np.int64) + _IN_BYTE[((words >> shift & last) << np.uint64(3) | rest).astype(np.int64)]


@dataclass
class EliasFano:
    """``size`` non-decreasing 64-bit values: packed low bits and a bitmap of the high parts.

    Value i with high part h sets bit h + i, so zeros close the runs of equal
    high parts.  ``ones_before`` counts the set bits before each word.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = min(_MOST_LOW_BITS, max(0, (top // max(1, size)).bit_length() - 1))
        packed = []
        for first in range(0, size, 1 << 18):  # a multiple of 8, so parts end on whole bytes
            part = values[first : first + (1 << 18)]
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            packed.append(np.packbits(bits[:, :low_bits].ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        marks = np.zeros((size + (top >> low_bits)) // 64 * 64 + 128, np.uint8)
        marks[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = 1
        high = np.packbits(marks, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return cls(size, low_bits, low, high, ones)

    def _lows(self, places: np.ndarray) -> np.ndarray:
        bits = places * self.low_bits
        window = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))
        return window[bits >> 3] >> (bits & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def get(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        word = np.searchsorted(self.ones_before, places, "right") - 1
        at = word * 64 + _nth_set_bit(self.high[word], places - self.ones_before[word])
        return (at - places).astype(np.uint64) << np.uint64(self.low_bits) | self._lows(places)

    def _first_with_high(self, high: np.ndarray) -> np.ndarray:
        """Number of values whose high part is smaller than ``high``."""
        zeros_before = np.arange(len(self.ones_before)) * 64 - self.ones_before
        high = np.minimum(high, zeros_before[-1])
        nth = np.maximum(high - 1, 0)
        word = np.searchsorted(zeros_before, nth, "right") - 1
        at = word * 64 + _nth_set_bit(~self.high[word], nth - zeros_before[word])
        return np.where(high > 0, at - nth, 0)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Place of the first value not below each wanted one (``size`` if there is none)."""
        wanted = wanted.astype(np.uint64)
        high = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(1 << 62)).astype(np.int64)
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        first, last = self._first_with_high(high), self._first_with_high(high + 1)
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            smaller = self._lows(middle) < low[open_]
            first[open_[smaller]] = middle[smaller] + 1
            last[open_[~smaller]] = middle[~smaller]
        return first

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted value, or -1."""
        if not self.size:
            return np.full(len(wanted), -1)
        place = self.successor(wanted)
        inside = np.minimum(place, self.size - 1)
        return np.where((place < self.size) & (self.get(inside) == wanted), place, -1)
