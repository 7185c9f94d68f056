"""Word shingles of texts as sets of hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from runlens.llm.arrays import mix, text_bytes, word_hashes

WORDS = 5
PLACES = np.random.default_rng(5).integers(1, 2**63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of WORDS words.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words, firsts = word_hashes(*text_bytes(text))
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for place in range(WORDS):
        runs += words[place : place + len(runs)] * PLACES[place]
    runs = mix(runs)
    sets = []
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - start >= WORDS:
            sets.append(np.unique(runs[start : end - WORDS + 1]))
        else:
            few = (words[start:end] * PLACES[: end - start]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(few + PLACES[WORDS:])[: int(end > start)])
    return sets


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell a set from any other."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles + PLACES[0]).sum(dtype=np.uint64)]).tobytes()


class MinHash:
    """Signatures: for each of ``size`` hash functions the smallest value in a set."""

    def __init__(self, size: int) -> None:
        factors = np.random.default_rng(17).integers(0, 2**32, (2, size), dtype=np.uint32)
        self.factors, self.shifts = factors[0] | np.uint32(1), factors[1]

    def of(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row per set; that of an empty set is all ones."""
        found = np.full((len(sets), len(self.factors)), 2**32 - 1, np.uint32)
        filled = np.flatnonzero([len(x) for x in sets])
        if len(filled):
            values = np.concatenate([sets[i] for i in filled]).astype(np.uint32)
            firsts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
            hashed = np.empty_like(values)
            for place, (factor, shift) in enumerate(zip(self.factors, self.shifts)):
                np.multiply(values, factor, out=hashed)
                np.bitwise_xor(hashed, shift, out=hashed)
                found[filled, place] = np.minimum.reduceat(hashed, firsts)
        return found
