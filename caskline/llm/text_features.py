"""Hashed word and character n-gram features of whole texts, computed with numpy.

A text becomes an array of feature numbers below ``2 ** bits``, one for each
n-gram occurrence.  Linear models over such features reduce to one table lookup
per occurrence when scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
# Weights of a character by its place in a word; longer words use them again.
PLACES = np.cumprod(np.full(64, 0x100000001B3, np.uint64)) | np.uint64(1)
SAME_WORD_TWICE = np.uint64(12345)


def _bucket(hashes: np.ndarray, kind: int, bits: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * MIX
    return (((mixed ^ (mixed >> np.uint64(29))) * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def ngram_features(text: str, bits: int, char_sizes: Sequence[int], words: bool = True) -> np.ndarray:
    """Feature numbers of all character n-grams and, with ``words``, all words and word pairs.

    A word followed by itself is one common feature whatever the word.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found = []
    for size in char_sizes:
        if len(codes) >= size:
            gram = codes[:len(codes) - size + 1].copy()
            for k in range(1, size):
                gram = gram * PLACES[0] + codes[k:len(codes) - size + 1 + k]
            found.append(_bucket(gram, size, bits))
    if words and len(codes):
        inside = (codes != 32) & ((codes < 9) | (codes > 13))
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(starts):
            codes, inside, starts = codes[starts[0]:], inside[starts[0]:], starts - starts[0]
            place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
            word = np.add.reduceat(np.where(inside, codes * PLACES[place & 63], np.uint64(0)), starts)
            pair = np.where(word[1:] == word[:-1], SAME_WORD_TWICE, word[:-1] * PLACES[1] + word[1:])
            found += [_bucket(word, 101, bits), _bucket(pair, 102, bits)]
    return np.concatenate(found) if found else np.empty(0, np.int64)
