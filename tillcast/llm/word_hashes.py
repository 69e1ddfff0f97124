"""64-bit hashes of all words of a text, computed on whole arrays of bytes."""

from __future__ import annotations

import functools

import numpy as np

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x + _ODD[seed]) * _ODD[1]
    x ^= x >> np.uint64(32)
    x *= _ODD[3]
    return x ^ (x >> np.uint64(29))


#: Lower-cases A to Z and turns each kind of white space into a space.
_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
#: Bytes hashed at a time, so that long texts need no long tables.
BLOCK = 1 << 16


@functools.lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = int(_ODD[0])
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def _block_hashes(data: bytes) -> np.ndarray:
    """A polynomial hash of each word, from running sums over the bytes."""
    chars = np.frombuffer(b" " + data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(chars == 32))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(len(chars).bit_length())
    sums = np.cumsum(_BYTE_CODES[chars] * powers[:len(chars)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of all words of a text in order, cut into blocks at white space."""
    data = text.encode("utf-8", "replace").translate(_FOLD)
    parts, at = [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)
