"""Elias-Fano coding of non-decreasing integers.

Each value's low bits are packed side by side.  Its high part is written in
unary into a bit vector: the k-th value sets bit ``high + k``.  That takes
about ``2 + log2(largest / count)`` bits a value.  The positions of every
64th set bit are kept, so that one value is found by a short scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 64


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(bits), pack(high), ones[::SAMPLE].astype("<i8" if n and ones[-1] >> 31 else "<i4").tobytes())

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.count)) << self.low_bits) + low

    def select(self, k: int) -> int:
        """The k-th value, from 0, without decoding the others."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        width = len(self.samples) // -(-self.count // SAMPLE)
        at = int(np.frombuffer(self.samples, f"<i{width}")[k // SAMPLE])
        left, byte = k % SAMPLE, at // 8
        word = self.high[byte] & (0xFF << at % 8)
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        first = k * self.low_bits
        low = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little") >> first % 8
        return ((one - k) << self.low_bits) + (low & ((1 << self.low_bits) - 1))
