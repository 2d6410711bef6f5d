"""Hashed word shingles of whole texts and their min-hash signatures.

Words are runs of characters other than ASCII white space, A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (wrapping arithmetic)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, in order."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashed = map(xxhash.xxh3_64_intdigest, words)
    return np.fromiter(hashed, dtype=np.uint64, count=len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle, a text without words none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = mixed(total + words[k : k + count] + np.uint64(k + 1))
    return np.unique(total)


def probe_table(bins: int, tries: int) -> np.ndarray:
    """For each try and bin, the bin that an empty bin copies if that one is filled."""
    grid = np.arange(tries * bins, dtype=np.uint64).reshape(tries, bins)
    return (mixed(grid + np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bins)).astype(np.int64)


def one_permutation_signature(shingles: np.ndarray, bins: int, probes: np.ndarray) -> np.ndarray:
    """The least hash in each of ``bins`` equal ranges of hashes, one hash per shingle.

    Empty ranges copy a filled one by optimal densification: each tries ranges in an
    order of its own, the same for every document, until one is filled. A range still
    empty after all of ``probes`` takes the least hash of all.
    """
    place = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    least = np.full(bins, EMPTY)
    least[place[first]] = shingles[first]
    filled = least != EMPTY
    signature = least.copy()
    empty = np.flatnonzero(~filled)
    for step in probes:
        if not len(empty):
            return signature
        source = step[empty]
        found = filled[source]
        signature[empty[found]] = least[source[found]]
        empty = empty[~found]
    signature[empty] = shingles[0]
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One bucket key for every ``rows`` consecutive values of a signature."""
    bands = signature.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key that equal shingle sets share."""
    import xxhash

    return xxhash.xxh3_128_digest(shingles.tobytes())
