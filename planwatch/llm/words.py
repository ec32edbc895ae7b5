"""Words and word shingles of whole text columns, as numpy arrays over Arrow buffers.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D); A-Z count as
a-z. UTF-8 never uses those bytes inside a character, so byte runs and character runs agree.
Texts are handled in slices of a few megabytes, each with its whole texts, so memory depends on
the slice and the longest single text, never on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
# Word marks: everything in ASCII but letters and digits.
IS_MARK = np.zeros(256, dtype=bool)
IS_MARK[:128] = [not chr(c).isalnum() for c in range(128)]
_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS = _CODES[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a batch into runs of whole rows with about ``limit`` bytes of text.

    Yields the rows, their UTF-8 bytes end to end, and the offset of each text in them
    (one more entry than rows). A null text has no bytes.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield batch.slice(row, stop - row), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, n)
    if size not in _powers:
        def table(base: np.uint64) -> np.ndarray:
            out = np.full(size, base, dtype=np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)
        if size > SLICE_BYTES:                      # tables for one very long text are not kept
            return table(_BASE), table(_INVERSE)
        _powers[size] = table(_BASE), table(_INVERSE)
    return _powers[size]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the number of words before it.

    ``between`` says of each byte whether it parts words.
    """
    return run_spans(~between[data], offsets)


def run_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every run of true bytes within a text; the runs before each text."""
    inside = np.zeros(len(mask) + 2, dtype=bool)
    inside[1:-1] = mask
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]        # a new text begins a new word
    starts[first] |= inside[first + 1]
    first = first[first > 0]
    ends[first - 1] |= inside[first]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes, alike wherever the word stands."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * power[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text; a shorter text is one shingle."""
    n = len(hashes)
    rolled = np.zeros(max(n, 1), dtype=np.uint64)
    if n >= width:
        rolled = hashes[:n - width + 1] * _BASE
        for k in range(1, width):
            rolled = mix64(rolled + hashes[k:n - width + 1 + k] * np.uint64(2 * k + 3))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(rolled[a:b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            whole = b - a
            for h in hashes[a:b].tolist():
                whole = (whole * int(_BASE) + h) % (1 << 64)
            yield mix64(np.array([whole], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
