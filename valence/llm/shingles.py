"""Convert text to sets of hashed word shingles."""

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of ``width``-word shingles, ignoring ASCII case.

    Text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
