"""Order MinHash: document fingerprints whose likeness follows the edit distance.

A text's k-mers are numbered by occurrence, so that a repeated k-mer counts as
often as it stands there. Each of ``SIZE`` hash functions selects the ``KEPT``
numbered k-mers with the smallest values; their hash in text order is one
element of the fingerprint. Two texts therefore agree in an element only if
they share the selected k-mers *and* their order.

A k-mer is ``K`` characters; a shorter text is one k-mer. A fingerprint is
the elements' hexadecimal digits. Null and empty texts share the fingerprint
of the empty text; equal texts always have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import add_columns, strings

K = 8
KEPT = 2
SIZE = 64
DIGITS = 4
#: k-mers whose values are compared at a time, so that they stay in the processor's cache.
BLOCK = 2048

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(2019).integers(1, 1 << 32, (2, SIZE, 1), dtype=np.uint32) | np.uint32(1)
_LARGEST = np.uint32(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def numbered_kmers(text: str) -> np.ndarray:
    """A hash of each k-mer and how often it stood there before, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if len(codes) < K:
        codes = np.pad(codes, (0, K - len(codes)))
    span = 1
    while span < K:
        codes = _mixed(codes[:-span] * _MIX + codes[span:])
        span *= 2
    # positions in the low bits keep equal k-mers in text order
    bits = np.uint64(len(codes).bit_length())
    order = np.sort((codes >> bits << bits) | np.arange(len(codes), dtype=np.uint64))
    at = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = order[1:] >> bits != order[:-1] >> bits
    begin = np.flatnonzero(fresh)
    number = np.empty(len(codes), dtype=np.uint64)
    number[at] = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return _mixed(codes + number * np.uint64(0xD6E8FEB86659FD93))


def fingerprint(text: str) -> str:
    kmers = numbered_kmers(text)
    values, places = [], []
    rows, short = np.arange(SIZE), (kmers >> np.uint64(32)).astype(np.uint32)
    room = np.empty((SIZE, min(BLOCK, len(kmers))), dtype=np.uint32)
    for start in range(0, len(kmers), BLOCK):
        part = short[None, start : start + BLOCK]
        block = np.bitwise_xor(part, _SEEDS[0], out=room[:, : part.shape[1]])
        np.multiply(block, _SEEDS[1], out=block)
        for _ in range(min(KEPT, block.shape[1])):
            at = block.argmin(axis=1)
            values.append(block[rows, at])
            places.append(at + start)
            block[rows, at] = _LARGEST
    values, places = np.array(values), np.array(places)
    if len(values) > KEPT:
        best = np.argsort(values, axis=0, kind="stable")[:KEPT]
        places = np.take_along_axis(places, best, axis=0)
    places.sort(axis=0)
    element = np.zeros(SIZE, dtype=np.uint64)
    for selected in places:
        element = _mixed(element * _MIX + kmers[selected])
    return (element >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """Add a fingerprint column for each ``name=text column``."""
    for name, text in texts.items():

        def start(text=text):
            return lambda piece: [[fingerprint(t) for t in strings(piece, text)]]

        docs = add_columns(docs, text, f"{name} string", start)
    return docs


def likeness(a: str, b: str) -> Column:
    """The share of elements, from 0 to 1, in which two fingerprint columns agree."""
    element = lambda column, k: F.substring(column, k * DIGITS + 1, DIGITS)
    same = [F.when(element(a, k) == element(b, k), 1).otherwise(0) for k in range(SIZE)]
    return sum(same[1:], same[0]) / F.lit(float(SIZE))
