"""Elias-Fano coding of non-decreasing numbers, with select.

Each number is split: its low bits are packed as they are, and its high part is written
in unary into one bit string. That takes about 2 + log2(largest / count) bits a number.
The position of every 64th number in the bit string is kept, so any number is found by
reading a few bytes after the nearest kept position.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqbq")
_EVERY = 64


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing integers from 0 up."""
    values = np.asarray(values, np.int64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(width)) & 1
    ones = (values >> width) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    packed = np.packbits(low.astype(np.uint8), bitorder="little").tobytes()
    kept = ones[::_EVERY].astype("<i8").tobytes()
    return _HEAD.pack(n, top, width, len(packed)) + packed + kept + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads coded numbers without decoding the others."""

    def __init__(self, data: bytes):
        self.size, self.top, self._width, low = _HEAD.unpack_from(data)
        kept = _HEAD.size + low
        high = kept + 8 * -(-self.size // _EVERY)
        self._low = np.frombuffer(data, np.uint8, low, _HEAD.size)
        self._kept = np.frombuffer(data, "<i8", (high - kept) // 8, kept)
        self._high = np.frombuffer(data, np.uint8, len(data) - high, high)

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self._kept[i // _EVERY]), i % _EVERY
        byte, skip = divmod(at, 8)
        width = 32
        while True:  # on average the numbers between two kept positions span few bytes
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + width], bitorder="little")[skip:])
            if len(ones) > left:
                break
            width *= 4
        bits = i * self._width + np.arange(self._width)
        low = (self._low[bits >> 3] >> (bits & 7)) & 1
        return (at + int(ones[left]) - i << self._width) + int((low.astype(np.int64) << np.arange(self._width)).sum())

    def all(self) -> np.ndarray:
        """Every number in order."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.size] - np.arange(self.size)
        bits = np.unpackbits(self._low, bitorder="little")[: self.size * self._width].reshape(self.size, self._width)
        return (high << self._width) + (bits.astype(np.int64) << np.arange(self._width)).sum(axis=1)
