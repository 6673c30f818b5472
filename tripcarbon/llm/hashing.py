"""Hashes of all words in a batch of texts, computed on the Arrow buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWERED = (_BYTES + 32 * _UPPER).astype(np.uint64) + np.uint64(1)
_IN_WORD = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
#: Bytes of words between white space: everything but blanks, tabs and line ends.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text per numpy pass, which needs about fifty times as much memory; longer texts are taken whole.
PIECE = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts: ``hashes``, byte ``starts`` and ``ends``, and the texts' ranges in ``first``.

    Words are runs of digits, ASCII letters (case ignored) and all non-ASCII
    characters, or of the bytes that ``in_word`` allows. Text ``i`` has the
    words from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD):
        self.data, begin = data, offsets - offsets[0]
        word = in_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[begin] = True
        before = np.concatenate([[False], word[:-1]]) & ~edge[:-1]
        after = np.concatenate([word[1:], [False]]) & ~edge[1:]
        self.starts = np.flatnonzero(word & ~before)
        self.ends = np.flatnonzero(word & ~after) + 1
        self.first = np.searchsorted(self.starts, begin)
        lengths = self.ends - self.starts
        powers = np.multiply.accumulate(np.full(lengths.max(initial=0) + 1, _STEP))
        at = np.flatnonzero(word)
        place = at - np.repeat(self.starts, lengths)
        heads = np.cumsum(lengths) - lengths
        values = _LOWERED[data[at]] * powers[place]
        self.hashes = mix(np.add.reduceat(values, heads)) if len(heads) else np.zeros(0, np.uint64)

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; runs that would leave their text are left in place, see ``whole``."""
        h, out = self.hashes, np.zeros(len(self.hashes), np.uint64)
        for k in range(min(size, len(h))):
            out[: len(h) - k] = mix(out[: len(h) - k] + h[k:] * np.uint64(2 * k + 3))
        return out

    def whole(self, size: int) -> np.ndarray:
        """Whether the run of ``size`` words from each word on stays in its text."""
        limit = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.hashes)) + size <= limit

    def text(self, start: int, end: int) -> str:
        """Words ``start`` to ``end``, lower-cased in ASCII and joined by blanks."""
        raw = [self.data[self.starts[i] : self.ends[i]].tobytes().lower() for i in range(start, end)]
        return b" ".join(raw).decode()


def pieces(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> Iterator[tuple[int, int, Words]]:
    """The texts in pieces of about ``PIECE`` bytes: first and last row, and their words. NULL is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, Words(data[offsets[row] : offsets[end]], offsets[row : end + 1], in_word)
        row = end
