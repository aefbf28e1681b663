"""Word shingle sets and MinHash signatures, computed on the UTF-8 bytes of a batch of texts.

Words are runs of non-blank bytes (blank: space and the control characters tab to carriage
return) with A-Z lower-cased.  Everything is a handful of array operations over the whole
batch, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 4096
HASH_BITS = 52

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return blank, mix((lowered + 1).astype(np.uint64) * _BASE)


_BLANK, _BYTE_CODE = _byte_tables()


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = _powers(_BASE, count), _powers(_INVERSE, count)
        return self.up, self.down


_POWERS = _PowerTable()


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text (one entry more than texts).

    ``data`` holds the texts' bytes end to end; text i is ``data[bounds[i]:bounds[i + 1]]``.
    """
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    blank = _BLANK[data]
    opens = np.append(True, blank)
    opens[bounds] = True
    closes = np.append(blank[1:], True)
    closes[bounds[bounds > 0] - 1] = True
    starts, ends = np.flatnonzero(~blank & opens[:-1]), np.flatnonzero(~blank & closes)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.cumsum(_BYTE_CODE[data] * up[:len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (52 bits) of each text in ascending order, and where each set begins.

    A text of fewer than ``width`` words has its whole word sequence as its one shingle; a text
    without words has an empty set.
    """
    words, first = word_hashes(data, bounds)
    counts = np.diff(first)
    shingles = np.maximum(counts - width + 1, counts > 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    length = np.minimum(counts, width)[text]
    joined = length.astype(np.uint64)
    for place in range(width):
        inside = place < length
        word = words[np.where(inside, begin + place, begin)]
        joined = np.where(inside, mix(joined * _BASE + word), joined)
    keyed = np.sort((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (joined >> np.uint64(64 - HASH_BITS)))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
    owners = (keyed >> np.uint64(HASH_BITS)).astype(np.int64)
    return keyed & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(owners, np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """MinHash signatures (one row of ``count`` 32-bit values per text); empty sets give the largest value."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    out = np.full((len(first) - 1, count), np.iinfo(np.uint32).max, dtype=np.uint32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        scattered = mix(hashes)
        for i in range(count):
            out[filled, i] = np.minimum.reduceat((scattered * factors[i] + shifts[i]) >> np.uint64(32), first[filled])
    return out


def text_chunks(column: pa.Array, texts: int = CHUNK_TEXTS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column as ``(first row, bytes, bounds)``, each of about a megabyte or one text,
    and at most ``texts`` texts.

    Null texts count as empty.
    """
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        upto = min(max(upto, row + 1), row + texts, len(column))
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto
