"""A wavelet matrix over token ids: bit planes with rank and select.

The token sequence is stored as one bit plane per bit of the vocabulary, from the highest
bit down. After each plane the sequence is dealt anew, zeros first and ones after them,
both in their old order. A directory holds the number of ones before each block of 512
bits, so access, counting and occurrence lookup read a few words per plane.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
DEALT_AT_ONCE = 1 << 16
_HEAD = "<4sIQ"
_MAGIC = b"WMX1"


class WaveletMatrix:
    def __init__(self, length: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.length, self.planes = length, planes  # (zeros in the plane, ones before each block, packed bits)

    @classmethod
    def of(cls, tokens: np.ndarray, width: int) -> WaveletMatrix:
        """``tokens`` are unsigned integers below ``2 ** width``."""
        planes = []
        for bit in range(width - 1, -1, -1):
            ones = (tokens & tokens.dtype.type(1 << bit)) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (BLOCK // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            before = np.concatenate(([0], np.cumsum(counts))).astype(np.uint64)
            zeros = len(tokens) - int(before[-1])
            planes.append((zeros, before, packed))
            dealt, at_zero, at_one = np.empty_like(tokens), 0, zeros
            for start in range(0, len(tokens), DEALT_AT_ONCE):  # places of all tokens at once would outweigh the tokens
                some, is_one = tokens[start:start + DEALT_AT_ONCE], ones[start:start + DEALT_AT_ONCE]
                low, high = some.take(np.flatnonzero(~is_one)), some.take(np.flatnonzero(is_one))
                dealt[at_zero:at_zero + len(low)], dealt[at_one:at_one + len(high)] = low, high
                at_zero, at_one = at_zero + len(low), at_one + len(high)
            tokens = dealt
        return cls(len(tokens), planes)

    def to_bytes(self) -> bytes:
        parts = [struct.pack(_HEAD, _MAGIC, len(self.planes), self.length)]
        for zeros, before, packed in self.planes:
            parts += [struct.pack("<Q", zeros), before.tobytes(), packed.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, length = struct.unpack_from(_HEAD, data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at, planes = -(-length // BLOCK), struct.calcsize(_HEAD), []
        for _ in range(width):
            zeros, = struct.unpack_from("<Q", data, at)
            before = np.frombuffer(data, "<u8", blocks + 1, at + 8)
            packed = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8 + before.nbytes)
            at += 8 + before.nbytes + packed.nbytes
            planes.append((zeros, before, packed))
        return cls(length, planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        found = np.zeros(self.length, kind)
        for bit, (zeros, _, packed) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            dealt = np.empty(self.length, kind)
            dealt[np.flatnonzero(~ones)] = found[:zeros]
            dealt[np.flatnonzero(ones)] = found[zeros:] | kind(1 << bit)
            found = dealt
        return found

    @staticmethod
    def _ones(plane: tuple[int, np.ndarray, np.ndarray], end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        _, before, packed = plane
        block, rest = divmod(end, BLOCK)
        first = block * BLOCK // 8
        bits = int.from_bytes(packed[first:first + BLOCK // 8].tobytes(), "little")
        return int(before[block]) + (bits & ((1 << rest) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for plane in self.planes:
            bit, ones = (int(plane[2][at >> 3]) >> (at & 7)) & 1, self._ones(plane, at)
            token, at = token * 2 + bit, plane[0] + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        start = 0
        for level, plane in enumerate(self.planes):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = plane[0] + a, plane[0] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` among the first ``end`` tokens."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """Position of the occurrence number ``nth`` (from 0) of ``token``."""
        if not 0 <= nth < self.rank(token, self.length):
            raise IndexError(nth)
        at = self._range(token, self.length)[0] + nth
        for level, plane in enumerate(reversed(self.planes)):
            at = self._select_bit(plane, at - plane[0] if token >> level & 1 else at, token >> level & 1)
        return at

    def _select_bit(self, plane: tuple[int, np.ndarray, np.ndarray], nth: int, bit: int) -> int:
        """Position of the one (or zero) number ``nth`` of a plane."""
        _, before, packed = plane
        starts = before if bit else np.arange(len(before), dtype=np.int64) * BLOCK - before.astype(np.int64)
        block = int(np.searchsorted(starts, nth, side="right")) - 1
        bits = np.unpackbits(packed[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(starts[block])])
