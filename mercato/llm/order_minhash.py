"""Fingerprints that follow the edit distance between texts (order MinHash).

Every character k-mer gets the number of its occurrence in the text, so repeats
count.  Their hashes are dealt into slots; each slot keeps its smallest few and
hashes them together in the order in which they stand in the text.  Two texts
agree in a slot only where the same k-mers stand in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

K = 8
SLOTS = 64
#: k-mers that are hashed together in a slot.
TUPLE = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _kmers(text: str) -> np.ndarray:
    """Hash of every run of K characters; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    if len(codes) < K:
        codes = np.concatenate([codes, np.zeros(K - len(codes), np.uint64)])
    span = 1
    while span < K:
        codes = codes[:-span] * (_STEP + np.uint64(2 * span)) + codes[span:]
        span *= 2
    return _mixed(codes)


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that include the number of the occurrence, and their places in the text."""
    bits = np.uint64(len(hashes).bit_length())
    index = np.arange(len(hashes), dtype=np.uint64)
    places = (np.sort((hashes >> bits << bits) | index) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    kmers = hashes[places]
    index[1:][kmers[1:] == kmers[:-1]] = 0
    occurrence = np.arange(len(hashes), dtype=np.uint64) - np.maximum.accumulate(index)
    return _mixed(kmers + _STEP * (occurrence + np.uint64(1))), places


#: The top bits of a hash are its slot.
_SLOT_STARTS = np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOTS.bit_length() + 1)


def signature(text: str | None) -> np.ndarray:
    """One 16-bit number per slot; 0 marks a slot without k-mers."""
    if not text:
        return np.zeros(SLOTS, dtype=np.uint16)
    hashes, places = _numbered(_kmers(text))
    chosen = None
    if len(hashes) > 16 * SLOTS * TUPLE:
        # the smallest of each slot are nearly always among the smallest of all
        ranks = hashes << np.uint64(SLOTS.bit_length() - 1)
        near = np.flatnonzero(ranks < np.uint64((1 << 64) // len(hashes) * 8 * SLOTS * TUPLE))
        chosen = _smallest(hashes[near], places[near])
    if chosen is None or not chosen[2].all():
        chosen = _smallest(hashes, places)
    ranks, places, filled = chosen
    ranks = np.take_along_axis(ranks, np.argsort(places, axis=1, kind="stable"), axis=1)
    joined = np.zeros(SLOTS, dtype=np.uint64)
    for column in ranks.T:
        joined = _mixed(joined * _STEP + column)
    return np.where(filled[:, 0], joined % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def _smallest(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest hashes of every slot, their places, and which of them exist."""
    order = np.argsort(hashes)
    starts = np.searchsorted(hashes[order], _SLOT_STARTS)
    ends = np.append(starts[1:], len(order))
    index = starts[:, None] + np.arange(TUPLE)
    exists = index < ends[:, None]
    picked = order[np.minimum(index, len(order) - 1)]
    return np.where(exists, hashes[picked], 0), np.where(exists, places[picked], -1), exists


def text_fingerprint(text: str | None) -> str:
    """The signature of a text as hex digits."""
    return signature(text).astype(">u2").tobytes().hex()


def order_fingerprint(text: Column) -> Column:
    """Order MinHash fingerprint of a text column, as hex digits.

    NULL and empty texts share the fingerprint of zeros; equal texts have equal
    fingerprints.
    """

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return fingerprint(text)


def shared_slots(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Share of equal slots among those that either fingerprint of a row fills; 1 for two empty texts."""
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), dtype=">u2").reshape(-1, SLOTS) for s in (a, b))
    filled = ((x > 0) | (y > 0)).sum(1)
    return np.where(filled > 0, ((x == y) & (x > 0)).sum(1) / np.maximum(filled, 1), 1.0)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two columns of fingerprints, from 0 to 1 (see ``shared_slots``)."""

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(shared_slots(a, b))

    return share(left, right)
