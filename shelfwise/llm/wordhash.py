"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The texts of an Arrow batch are laid end to end and split by a table of word
bytes, so there is no Python work per word.  A word's hash is a polynomial in
its bytes, read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Texts are handled in groups of about this many bytes; a longer text is a
# group of its own.
GROUP_BYTES = 2 << 20
# Bytes whose hashes are worked out at a time.
STEP = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_table(is_word) -> np.ndarray:
    """Which of the 256 byte values belong to words."""
    return np.array([bool(is_word(b)) for b in range(256)])


# Lower-case letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def text_of(self, i: int) -> str:
        """The words of text ``i``, joined by single spaces."""
        lo, hi = self.first[i], self.first[i + 1]
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[lo:hi], self.ends[lo:hi])
                         ).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_stretches(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``raw[start:end]`` for stretches in order that do not overlap.

    The running sum covers STEP bytes at a time, whatever the length of ``raw``.
    """
    up, down = powers(STEP)
    hashes, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):
        base = int(starts[done])
        until = int(np.searchsorted(ends, base + STEP, side="right"))
        if until == done:  # longer than a step: add up its parts
            whole = 0
            for at in range(base, int(ends[done]), STEP):
                own = raw[at:min(at + STEP, int(ends[done]))].astype(np.uint64) + np.uint64(1)
                whole += int((own * up[:len(own)]).sum()) * pow(_BASE, at - base, 1 << 64)
            hashes[done] = whole & _MASK
            done += 1
            continue
        own = raw[base:int(ends[until - 1])].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(own * up[:len(own)], out=total[1:])
        first, last = starts[done:until] - base, ends[done:until] - base
        hashes[done:until] = (total[last] - total[first]) * down[first]
        done = until
    return mix(hashes)


def hash_words(texts: list[bytes | None], table: np.ndarray = ALPHANUMERIC, gap: bytes = b"\0") -> Words:
    """Split lower-cased UTF-8 ``texts`` (None counts as empty) into words.

    ``gap`` is put between texts; it must be a byte outside words.
    """
    parts = [t or b"" for t in texts]
    data = gap.join(parts).lower() + gap
    raw = np.frombuffer(data, np.uint8)
    change = np.flatnonzero(np.diff(table[raw], prepend=False, append=False))
    starts, ends = change[::2], change[1::2]
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    return Words(hash_stretches(raw, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (shorter by n - 1)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * np.uint64(_BASE) + hashes[j:j + count]
    return mix(out)


def groups(sizes: list[int], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``limit`` bytes together."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))
