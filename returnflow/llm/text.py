"""Words, shingles and Arrow plumbing shared by the text operations.

A *word* is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return; only the letters A-Z are lower-cased.
Python's ``bytes.split`` and ``bytes.lower`` have exactly these meanings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def words(text: str | bytes | None) -> list[bytes]:
    """Lower-cased words of a text; none for a null."""
    if text is None:
        return []
    return (text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text).lower().split()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


# A word's hash is the sum of a random number per letter times a power of BASE.
_BASE = 0x5851F42D4C957F2D
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTERS[_BLANK] = 0
_CHUNK = 1 << 20


class _Powers:
    """Powers of the base and of its inverse, as many as the longest piece of text needed so far."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down[:n]


def _hash_piece(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a text that ends with a space."""
    data = np.frombuffer(text, np.uint8)
    up, down = _Powers.of(len(data))
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_LETTERS[data] * up, dtype=np.uint64)      # blanks add nothing
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts]), starts


def hash_words(texts: list[bytes | None]) -> list[np.ndarray]:
    """64-bit hashes of the lower-cased words of each text, in order; none for a null."""
    out, held, size = [], [], 0

    def flush():
        nonlocal size
        if held:
            hashes, starts = _hash_piece(b" ".join([*held, b""]))
            ends = np.cumsum([len(t) + 1 for t in held])
            out.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
        held.clear()
        size = 0

    for text in texts:
        text = text or b""
        if len(text) > _CHUNK:
            flush()
            pieces, at = [], 0
            while at < len(text):
                cut = at + _CHUNK
                while cut < len(text) and not _BLANK[text[cut]]:
                    cut += 1
                pieces.append(_hash_piece(text[at:cut] + b" ")[0])
                at = cut
            out.append(np.concatenate(pieces))
            continue
        held.append(text)
        size += len(text)
        if size > _CHUNK:
            flush()
    flush()
    return out


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; a shorter text is one run."""
    width = min(width, len(hashes))
    if width == 0:
        return hashes
    last = len(hashes) - width + 1
    out = np.full(last, width, np.uint64)
    for k in range(width):
        out = mix(out * _STEP + hashes[k:k + last])
    return out


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words."""
    return np.unique(runs(hashes, width))


def binary(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """The values of a text column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def by_batch(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]):
    """A ``mapInArrow`` function; ``make`` runs once per task and returns the work on a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield work(batch)
    return run
