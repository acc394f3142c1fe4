"""Simple-8b: integers packed into 64-bit words, coded and decoded in numpy.

The top four bits of a word are its selector. Selector ``s`` from 1 to 15
holds ``COUNTS[s]`` values of ``60 // COUNTS[s]`` bits, lowest bits first.
Selector 0 is an escape: the value needs over 60 bits and stands unpacked in
a list of its own. Values are grouped in blocks of ``BLOCK``; a block starts
a new word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = 60 // COUNTS


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; just below a power of two over 2^53, one more."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(bits: np.ndarray, width: int) -> np.ndarray:
    """For each position of each block, the selector that packs most values from there on."""
    out = np.zeros((len(bits), width), np.uint8)
    widest = bits[:, :width].copy()
    reach = 1
    for selector in range(14, 0, -1):
        while reach < COUNTS[selector]:
            np.maximum(widest, bits[:, reach:reach + width], out=widest)
            reach += 1
        fits = widest <= BITS[selector]
        if not fits.any():  # then no wider run does
            break
        out[fits] = selector
    return out


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack consecutive lists of values; list ``i`` has ``lengths[i]`` of them.

    Returns the words of all blocks, the number of words of each block and
    the escaped values. A list of n values has ceil(n / BLOCK) blocks.
    """
    values = values.astype(np.uint64)
    blocks = -(-lengths // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK)
    last = np.cumsum(blocks)[blocks > 0] - 1
    sizes[last] = (lengths - (blocks - 1) * BLOCK)[blocks > 0]
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = BLOCK + 60  # the widest word that starts in a block ends within this
    places = np.arange(len(values)) + np.repeat(np.arange(len(sizes)) * width - (np.cumsum(sizes) - sizes), sizes)
    grid, bits = np.zeros(len(sizes) * width, np.uint64), np.full(len(sizes) * width, 64, np.uint8)
    grid[places], bits[places] = values, _bit_lengths(values)
    selectors = _selectors(bits.reshape(-1, width), BLOCK)
    rows, at, found = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), []
    while len(rows):
        chosen = selectors[rows, at]
        found.append((rows, at, chosen))
        at = at + COUNTS[chosen]
        more = at < sizes[rows]
        rows, at = rows[more], at[more]
    rows, at, chosen = map(np.concatenate, zip(*found))
    order = np.argsort(rows, kind="stable")
    rows, at, chosen = rows[order], at[order], chosen[order]
    words, places = chosen.astype(np.uint64) << np.uint64(60), rows * width + at
    for selector in np.unique(chosen[chosen > 0]):
        own = np.flatnonzero(chosen == selector)
        packed = words[own]
        for k in range(COUNTS[selector]):
            packed |= grid[places[own] + k] << np.uint64(k * BITS[selector])
        words[own] = packed
    return words, np.bincount(rows, minlength=len(sizes)), grid[places[chosen == 0]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of any number of whole blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[starts[own]] = escapes
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[starts[own] + k] = (words[own] >> np.uint64(k * BITS[selector])) & mask
    return out
