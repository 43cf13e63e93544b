"""Hashes of words and of runs of words, for whole batches of texts at once.

Words end at ASCII white space; A-Z counts as a-z. A run of words has a hash that
follows from two running sums, so any run costs the same, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**21
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MODULUS = 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts: which text and line each is in, and its hash."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        """``data``: UTF-8 bytes of all texts; ``bounds``: where each starts, and the end."""
        letters = mix(np.arange(1, 257, dtype=np.uint64))
        letters[65:91] = letters[97:123]
        space = (data == 32) | ((data >= 9) & (data <= 13))
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        starts = np.flatnonzero(~space & (first[:-1] | np.concatenate([[True], space[:-1]])))
        self.text = np.searchsorted(bounds, starts, "right") - 1
        # Lines are numbered through; line_of_text gives the number of each text's first.
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        self.line = breaks[starts] + self.text
        self.line_of_text = breaks[bounds[:-1]] + np.arange(len(bounds) - 1)
        if len(starts):
            place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
            values = np.where(space, np.uint64(0), letters[data])[starts[0] :]
            hashes = mix(np.add.reduceat(values * _powers(_BYTE_BASE, int(place.max()) + 1)[place], starts - starts[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        self.hash = hashes
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_WORD_BASE, len(hashes)), dtype=np.uint64)])
        self._back = _powers(pow(_WORD_BASE, -1, _MODULUS), len(hashes) + 2)

    def raw(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sum over the words a to b - 1, as if the first stood at place 0."""
        return (self._sums[b] - self._sums[a]) * self._back[a]

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words a to b - 1."""
        return mix(self.raw(a, b) + (b - a).astype(np.uint64))

    def without_one(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run and each of its words: number of the run, place of the word, hash of the run without it."""
        size = b - a
        owner = np.repeat(np.arange(len(a)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        start, stop = a[owner], b[owner]
        after = (self._sums[stop] - self._sums[start + place + 1]) * self._back[start + 1]
        return owner, place, mix(self.raw(start, start + place) + after + (size[owner] - 1).astype(np.uint64))


def chunks(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """The words of a batch of texts, in parts of about CHUNK_BYTES; a null text has none."""
    texts = pa.concat_arrays([texts.fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1)
        yield slice(begin, end), Words(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
        begin = end
