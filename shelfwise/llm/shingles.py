"""Shingle sets and SuperMinHash signatures, in numpy batches.

A SuperMinHash signature (Ertl, 2017) takes its values from one random
permutation of the signature's places per element: an element's j-th draw is
worth j plus a fraction, so no place gets two early draws from one element.
That makes estimates less noisy than independent hashes, and an element needs
no further draws once every place holds a smaller value than the next draw
could bring.  Here all elements of a batch take their j-th draw together.
"""

from __future__ import annotations

import numpy as np
import xxhash

BANDS, ROWS = 50, 6
PLACES = BANDS * ROWS
#: Elements that draw together; bounds the memory for their permutations.
TOGETHER = 8192

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finisher: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``length`` words; a shorter text is one shingle, one without words none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    count = len(words) - length + 1
    rolled = np.full(count, length, np.uint64)
    for i in range(length):
        rolled = mix(rolled * _ODD + hashes[i : i + count])
    return np.unique(rolled)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` values for each non-empty set."""
    best = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    first = 0
    while first < len(sets):
        last, total = first + 1, len(sets[first])
        while last < len(sets) and total + len(sets[last]) <= TOGETHER:
            total += len(sets[last])
            last += 1
        _draw(best[first:last], sets[first:last])
        first = last
    return best


def _draw(best: np.ndarray, sets: list[np.ndarray]) -> None:
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat, places = best.reshape(-1), None
    for j in range(PLACES):
        bits = mix(elements + np.uint64(j + 1) * _ODD)
        drawn = j + (((bits & _LOW) * np.uint64(PLACES - j)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(elements))
        spot = drawn if places is None else places[rows, drawn]
        np.minimum.at(flat, owner * PLACES + spot, (np.uint64(j) << np.uint64(32)) | (bits >> np.uint64(32)))
        unsettled = best.max(axis=1) >= np.uint64(j + 1) << np.uint64(32)
        going = unsettled[owner]
        if not going.any():
            return
        # the j-th step of a Fisher-Yates shuffle: the place at j moves to where the drawn one was
        if places is None:
            places = np.tile(np.arange(PLACES, dtype=np.int16), (int(going.sum()), 1))
            places[np.arange(len(places)), drawn[going]] = 0
        else:
            places[rows, drawn] = places[rows, j]
            places = places if going.all() else places[going]
        if not going.all():
            elements, owner = elements[going], owner[going]


def bands(signature: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each band of each signature; the band's number is part of it."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    rolled = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        rolled = mix(rolled * _ODD + rows[:, :, i])
    return rolled
