"""Words of many texts at once, found on their UTF-8 bytes.

A word is a run of ASCII letters, ASCII digits and characters beyond ASCII; only A-Z are
lower-cased. Bytes beyond ASCII always belong to words, so no text needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def folded_bytes() -> np.ndarray:
    """What each byte becomes: A-Z lower case, other word bytes themselves, all else a space."""
    out = np.full(256, 32, np.uint8)
    for low, high, shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
        out[low: high + 1] = np.arange(low, high + 1) + shift
    return out


FOLDED = folded_bytes()


@dataclass
class Words:
    """Folded texts joined to one buffer, with one space between the words of a text."""

    data: np.ndarray    # bytes, eight spare ones at the end
    starts: np.ndarray  # of each word in ``data``
    ends: np.ndarray
    row: np.ndarray     # index of the text that each word belongs to
    rows: int

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.row, minlength=self.rows)


def find_words(texts: pa.Array) -> Words:
    """The words of an array of texts; NULL has none."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset: joined.offset + len(joined) + 1]
    if not len(joined) or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.full(8, 32, np.uint8), none, none, none, len(texts))
    data = FOLDED[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]]
    inside = data != 32
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # of the bytes between two words, the first stays as their space
    place = np.cumsum(kept)
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # each text ends with a space, so edges pair up
    first, last = edges[::2], edges[1::2]
    row = np.searchsorted(offsets[1:] - offsets[0], first, side="right")
    packed = np.concatenate([data[kept], np.full(8, 32, np.uint8)])
    return Words(packed, place[first] - 1, place[last] - 1, row, len(texts))


def text_parts(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with about ``limit`` bytes of text each, a longer text by itself."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
