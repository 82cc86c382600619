"""Texts as flat byte arrays: slices of Arrow columns, words and word hashes.

The operators work on the UTF-8 bytes of many texts at once, so that numpy does
the work per character. A slice holds whole texts up to ``SLICE_BYTES``; a
longer text stands alone. Memory per task therefore follows the slice size and
the longest single text, not the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between white space: everything but space, tab, LF, VT, FF and CR.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

# Words of lower-case letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def text_slices(column, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) over a string column; a null is an empty text.

    ``offsets`` has one entry more than the slice has rows; row ``i`` of the
    slice is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Starts and ends of all words, and the index of each row's first word.

    A word is a longest run of bytes marked in ``word_bytes``; words never span
    rows. The third array has one entry more than there are rows.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    inside = word_bytes[data]
    edge[:-1] = inside
    edge[1:-1] ^= inside[:-1]
    if len(data):
        edge[-1] = inside[-1]
    # A row border between two word bytes ends one word and starts the next.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]] if len(cuts) else cuts
    borders = np.flatnonzero(edge)
    if len(cuts):
        borders = np.sort(np.concatenate([borders, cuts, cuts]))
    starts, ends = borders[0::2], borders[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``; equal spans hash alike everywhere."""
    size = SLICE_BYTES + 1
    while size < len(data) + 1:
        size *= 2
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def output_schema(docs, *columns: str) -> str:
    """DDL of ``doc_id`` as ``docs`` has it, followed by the given columns."""
    return ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *columns])
