"""Words of many texts at once, as NumPy arrays over one byte buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SPACE = b" "
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64


def byte_class(*, digits: bool) -> np.ndarray:
    """Which bytes of UTF-8 belong to words: a-z, all non-ASCII and, if asked for, 0-9."""
    inside = np.zeros(256, bool)
    inside[ord("a") : ord("z") + 1] = True
    inside[128:] = True
    if digits:
        inside[ord("0") : ord("9") + 1] = True
    return inside


def buffers(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Lower-cased texts in buffers of about ``size`` bytes: (buffer, starts, rows).

    ``starts`` has where each piece of a text begins and ``rows`` the text it
    comes from.  A long text is cut at blanks, so memory doesn't grow with it.
    """
    parts: list[bytes] = []
    rows: list[int] = []
    held = 0

    def packed() -> tuple[bytes, np.ndarray, np.ndarray]:
        ends = np.cumsum([len(p) + 1 for p in parts])
        return SPACE + SPACE.join(parts) + SPACE, np.concatenate([[0], ends[:-1]]), np.array(rows)

    for row, text in enumerate(texts):
        data = (text or "").lower().encode()
        at = 0
        while at < len(data):
            cut = len(data) if len(data) - at <= size else data.find(SPACE, at + size)
            cut = len(data) if cut < 0 else cut
            parts.append(data[at:cut])
            rows.append(row)
            held += cut - at
            at = cut
            if held >= size:
                yield packed()
                parts, rows, held = [], [], 0
    if parts:
        yield packed()


def spans(buffer: bytes, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends) of the words in a buffer that begins and ends with a blank."""
    data = np.frombuffer(buffer, np.uint8)
    member = inside[data]
    edges = np.flatnonzero(member[1:] != member[:-1]) + 1
    return data, edges[::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, x, np.uint64), dtype=np.uint64) for x in (MULTIPLIER, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a difference of running sums, moved to position 0."""
    size = 1 << max(21, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
