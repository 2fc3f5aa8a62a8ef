"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of letters and digits of any script. Its hash ignores case and depends on
nothing but its characters, so it is the same in every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Characters worked on together; a longer text is worked on alone.
CHUNK_CHARS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it belongs to words, and its lower case."""
    in_word, lower = np.zeros(0x110000, bool), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (character := chr(code)).isalnum():
            in_word[code] = True
            if len(small := character.lower()) == 1:
                lower[code] = ord(small)
    return in_word, lower


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE), np.full(size, np.uint64(pow(int(BASE), -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """Words of ``texts[first:last]``: hashes, and the bounds of each text's words among them."""

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    joined: str
    starts: np.ndarray
    ends: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word the number of its text, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def _words(texts: list[str], first: int, last: int) -> Words:
    joined = "\n".join(texts[first:last])
    in_word, lower = _characters()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = in_word[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((lower[codes] + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[first:last])])
    return Words(first, last, hashes, np.searchsorted(starts, text_starts), joined, starts, ends)


def words_of(texts: list[str]) -> Iterator[Words]:
    """The words of all texts, some texts at a time."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > CHUNK_CHARS:
            yield _words(texts, first, i)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield _words(texts, first, len(texts))


def word_hash(word: str) -> int:
    """The hash of one word."""
    return int(next(words_of([word])).hashes[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the number of each one's text.

    A text with fewer words has a single run of all its words; one without words has none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs - words.bounds[:-1], runs)
    end = words.bounds[1:][text]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(text), np.uint64)
    for k in range(size):
        hashes = mix(hashes * BASE + np.where(at + k < end, padded[at + k], np.uint64(k)))
    return text, hashes
