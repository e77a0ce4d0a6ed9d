"""Word shingles of texts and their MinHash signatures, computed for whole batches at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 500_000
#: 64-bit parts of a parity sketch.
SKETCH_LONGS = 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Each byte, letters A-Z in lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; words are runs without space, tab and line breaks."""
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)))
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    hashes = (sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts]
    return starts, _mix(hashes)


def _blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode().translate(LOWER)
        if held and size + len(raw) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Letters A-Z count as lower case. A text with fewer words has their whole sequence as its only
    shingle; a text without words has none.
    """
    for block in _blocks(texts):
        data = np.frombuffer(b"\n".join([*block, b""]), np.uint8)
        ends = np.cumsum([len(raw) + 1 for raw in block])
        starts, hashes = _word_hashes(data)
        last = np.searchsorted(starts, ends)
        first = 0
        for stop in last.tolist():
            own = hashes[first:stop]
            run = min(words, len(own))
            joined = own[: len(own) - run + 1].copy() if run else own
            for k in range(1, run):
                joined = joined * np.uint64(BASE) + own[k : len(own) - run + 1 + k]
            yield np.unique(_mix(joined + np.uint64(run)))
            first = stop


def digest(shingles: np.ndarray) -> bytes:
    """A 128-bit digest of a set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minhash(shingles: np.ndarray, wide: int, narrow: int) -> bytes:
    """A signature: each coordinate is the least of the set under its own hash.

    The first ``wide`` coordinates have 32 bits and the ``narrow`` ones after them 8.
    """
    factors = _mix(np.arange(1, wide + narrow + 1, dtype=np.uint64)) | np.uint64(1)
    least = ((shingles * factors[:, None]) >> np.uint64(32)).min(1).astype(np.uint32)
    return least[:wide].tobytes() + least[wide:].astype(np.uint8).tobytes()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the set: each bit is the parity of how many shingles hash to it.

    An element that only one of two sets has turns one bit, so their bitmaps differ in at most
    as many bits as the sets in elements.
    """
    bits = 64 * SKETCH_LONGS
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
