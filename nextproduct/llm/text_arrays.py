"""Many texts as one byte array, so that numpy can measure them together."""

from __future__ import annotations

import numpy as np

from nextproduct.llm.common import WORD_BYTES, process_cache

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Text measured at once, and the powers that a worker keeps for it. Measuring
#: takes several 64-bit numbers for each of its bytes, in every worker.
SLICE_CHARS = 1 << 18
KEPT_POWERS = 1 << 21


def slices(lengths: np.ndarray, limit: int = SLICE_CHARS) -> list[slice]:
    """Neighbouring texts of together about ``limit`` characters; a longer one is alone or last."""
    if not len(lengths):
        return []
    ends = np.cumsum(np.asarray(lengths, np.int64) + 64)
    cuts = np.flatnonzero(np.diff((ends - lengths) // limit)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lengths)])]


def _powers(n: int, base: np.uint64) -> np.ndarray:
    """At least ``n`` powers of ``base``, kept for the next call unless they are many."""
    cache = process_cache()
    held = cache.get(("powers", int(base)))
    if held is None or len(held) < n:
        size = 1 << max(16, n.bit_length())
        with np.errstate(over="ignore"):
            held = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, np.uint64))])
        if size <= KEPT_POWERS:
            cache["powers", int(base)] = held
    return held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of ``data``; equal bytes hash alike anywhere."""
    n = len(data)
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(n, _BASE)[:n])])
        return mix((total[ends] - total[starts]) * _powers(n, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes above 32."""
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of every text's lower-cased words, in order."""
    parts = [(t or "").encode("utf-8", "replace").translate(WORD_BYTES) for t in texts]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    starts, ends = word_spans(data)
    hashes = span_hashes(data, starts, ends)
    limits = np.cumsum([len(p) + 1 for p in parts])
    return np.split(hashes, np.searchsorted(starts, limits)[:-1])
