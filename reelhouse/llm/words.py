"""Words of many texts at once, as Arrow and numpy columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: For each byte, what it reads as within a word, or 0 where no word may hold it.
Letters = np.ndarray


def letters(outside: bytes, lower: bool = False) -> Letters:
    """A table of all bytes but those of ``outside``, A-Z in lower case if asked for.

    ``outside`` holds ASCII characters only, so no character of several bytes is split.
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[np.frombuffer(outside, np.uint8)] = 0
    return table


def words(texts: pa.Array, table: Letters) -> tuple[np.ndarray, pa.StringArray]:
    """All longest runs of letters in text order, and the row that each one stands in."""
    none, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or ends[0] == ends[-1]:
        return np.empty(0, np.int64), pa.array([], pa.string())
    # nulls may cover bytes of their own; these belong to no text
    size = np.diff(ends)
    read = table[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    ends -= ends[0]
    if texts.null_count:
        read[np.repeat(~texts.is_valid().to_numpy(zero_copy_only=False), size)] = 0
    kept = read != 0
    start = kept.copy()
    start[1:] &= ~kept[:-1]
    first = ends[:-1][size > 0]
    start[first] = kept[first]
    at = np.flatnonzero(start)
    letters_before = np.concatenate([[0], np.cumsum(kept)])
    places = np.append(letters_before[at], letters_before[-1]).astype(np.int32)
    found = pa.StringArray.from_buffers(len(at), pa.py_buffer(places), pa.py_buffer(read[kept]))
    return np.searchsorted(ends, at, side="right") - 1, found
