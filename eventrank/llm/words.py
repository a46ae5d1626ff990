"""Word hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers. A word is a
maximal run of word bytes; every non-ASCII byte belongs to a word, so the
split never cuts a character. Work proceeds in pieces of a few megabytes that
end between words, which bounds memory however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


def _byte_class(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words between spaces and the five ASCII control characters tab to carriage return.
SPACED = _byte_class(b" \t\n\x0b\x0c\r")
# Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  # uint64, one for each word
    rows: np.ndarray  # int32, index of the text that holds the word
    starts: np.ndarray  # first word of each text, with one closing entry
    prefixes: np.ndarray | None = None  # uint64 hash of each word's first bytes
    begins: np.ndarray | None = None  # byte range of each word in the column's data
    ends: np.ndarray | None = None


_POWERS: list[np.ndarray] = []


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse; longer ones only for a word beyond a piece."""
    if not _POWERS or len(_POWERS[0]) <= length:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            out = np.full(max(length, PIECE_BYTES) + 1, base, dtype=np.uint64)
            out[0] = 1
            tables.append(np.multiply.accumulate(out))
        _POWERS[:] = tables
    return _POWERS


def _piece_end(data: np.ndarray, kind: np.ndarray, borders: np.ndarray, at: int, stop: int) -> int:
    """The last place between two words within a piece, or else the first one beyond it."""
    end = min(at + PIECE_BYTES, stop)
    if end == stop:
        return stop
    low = at
    while True:
        gaps = np.flatnonzero(~kind[data[low:end]])
        near = borders[np.searchsorted(borders, low, "right") : np.searchsorted(borders, end, "right")]
        cut = max(low + int(gaps[-1]) + 1 if len(gaps) else 0, int(near[-1]) if len(near) else 0)
        if cut > at or end == stop:
            return cut if cut > at else stop
        low, end = end, min(end + PIECE_BYTES, stop)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def split_words(texts: pa.Array, kind: np.ndarray, *, lower: bool = False, prefix: int = 0) -> Words:
    """Hash every word of every text; ``prefix`` also hashes each word's first bytes.

    Null and empty texts have no words. ``lower`` folds A-Z only.
    """
    if len(texts) == 0:
        none = np.zeros(0, np.uint64)
        return Words(none, none.astype(np.int32), np.zeros(1, np.int64), none, none.astype(np.int64), none.astype(np.int64))
    data, offsets = text_bytes(texts)
    begins, ends, hashes, heads = [], [], [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    borders = np.unique(offsets[1:-1])
    while at < stop:
        end = _piece_end(data, kind, borders, at, stop)
        power, inverse = _powers(end - at)
        is_word = kind[data[at:end]]
        inner = borders[np.searchsorted(borders, at, "right") : np.searchsorted(borders, end)] - at
        edge = np.empty(len(is_word) + 1, dtype=bool)
        edge[0], edge[-1] = is_word[0], is_word[-1]
        np.not_equal(is_word[1:], is_word[:-1], out=edge[1:-1])
        both = inner[is_word[inner] & is_word[inner - 1]]  # a word may end one text and another begin the next
        points = np.flatnonzero(edge)
        if len(both):
            points = np.sort(np.concatenate([points, both, both]))
        first, last = points[0::2], points[1::2]
        piece = data[at:end]
        if lower:
            piece = _LOWER[piece]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        if prefix:
            short = np.minimum(last, first + prefix)
            heads.append(mix((sums[short] - sums[first]) * inverse[first] + np.uint64(prefix)))
        begins.append(first + at)
        ends.append(last + at)
        at = end
    joined = lambda parts, kind_: np.concatenate(parts) if parts else np.zeros(0, kind_)
    begin = joined(begins, np.int64)
    starts = np.searchsorted(begin, offsets)
    return Words(
        joined(hashes, np.uint64),
        np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(starts)),
        starts,
        joined(heads, np.uint64) if prefix else None,
        begin,
        joined(ends, np.int64),
    )


def in_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Apply a function of a text column, and others beside it, to slices of bounded size.

    An Arrow batch can hold many long texts; the numpy arrays made from them are
    several times as large, and this keeps them small however large the batch is.
    """

    @wraps(function)
    def run(*columns: pa.Array) -> pa.Array:
        sizes = np.diff(text_bytes(columns[0])[1])
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]])
        return pa.concat_arrays([function(*(c.slice(a, b - a) for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])])

    return run


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, texts not regarded."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def content_hashes(words: Words) -> np.ndarray:
    """A hash of each text's whole word sequence."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - words.starts[words.rows].astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place)))])
    return (sums[words.starts[1:]] - sums[words.starts[:-1]]).view(np.int64)
