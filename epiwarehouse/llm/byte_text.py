"""Vectorised measurements of words and lines over an Arrow column of texts.

A text column arrives as one buffer of UTF-8 bytes. The functions here work on that buffer with
NumPy, a few hundred kilobytes at a time, so memory stays small whatever the batch size and a
very long text is still taken whole. Separators are ASCII, and no byte of a longer UTF-8
character is, so cutting at bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table over the 256 byte values that is true for ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


SPACE = byte_set(b" \t\n\x0b\x0c\r")


class Block(NamedTuple):
    """Whole texts side by side: their bytes, and where each begins (one more bound than texts)."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string array into blocks of about ``max_bytes``; a missing text counts as empty.

    A text longer than ``max_bytes`` makes a block of its own.
    """
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    width = np.int64 if large else np.int32
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one text into the next."""
    size = len(inside)
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    here, before = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
    here[:size] = inside
    before[1:] = inside
    return np.flatnonzero(here & (~before | edge)), np.flatnonzero(before & (~here | edge))


def per_text(counted: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, how many positions within its bounds are true in ``counted``."""
    if len(bounds) == 2:
        # A very long text comes alone, and needs no running totals.
        return np.array([np.count_nonzero(counted)])
    total = np.zeros(len(counted) + 1, dtype=np.int64)
    np.cumsum(counted, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted runs: the bounds of each text's runs, and the text each run belongs to."""
    run_bounds = np.searchsorted(starts, bounds)
    return run_bounds, np.repeat(np.arange(len(bounds) - 1), np.diff(run_bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any bits of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for every place in a slice."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes that does not depend on where the run stands.

    Runs are given in order and do not overlap. Running sums are kept for one slice of the bytes at a
    time, so a very long text takes no more memory than its runs do.
    """
    up, down = _power_tables()
    hashes = np.zeros(len(starts), dtype=np.uint64)
    shift = np.ones(len(starts), dtype=np.uint64)
    # What a slice's powers lack because the slice begins later in the data.
    grown, shrunk = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
    total = np.zeros(1, dtype=np.uint64)
    for first in range(0, len(data), BLOCK_BYTES):
        part = data[first : first + BLOCK_BYTES]
        last = first + len(part)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        sums = sums * grown + total
        begun = slice(*np.searchsorted(starts, [first, last]))
        ended = slice(*np.searchsorted(ends, [first, last], side="right"))
        hashes[begun] -= sums[starts[begun] - first]
        shift[begun] = down[starts[begun] - first] * shrunk
        hashes[ended] += sums[ends[ended] - first]
        total = sums[-1:]
        grown, shrunk = grown * up[BLOCK_BYTES], shrunk * down[BLOCK_BYTES]
    return mix(hashes * shift)


def beginning_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hashes that runs of ``size`` bytes from ``starts`` have; for a few bytes at any places."""
    up, _ = _power_tables()
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for place in range(size):
        hashes += (data[starts + place].astype(np.uint64) + np.uint64(1)) * up[place]
    return mix(hashes)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(first * _STEP + second)


def occurrences(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs again within its own text, and whether this is its first place."""
    keys = joined(hashes, owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys) + 1, dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
    leading, repeated = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    leading[order] = new[:-1]
    repeated[order] = ~(new[:-1] & new[1:])
    return repeated, leading


class WordLine(NamedTuple):
    """Counts of one block, one value per text."""

    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    duplicate_lines: np.ndarray
    repeated_words: np.ndarray
    lines: np.ndarray
    distinct_words: np.ndarray


SYMBOLS = byte_set(b"#*$%&|<>")


def word_line_counts(block: Block) -> WordLine:
    """Word and line counts of each text in a block.

    ``repeated_words`` counts the words lying in a window of three words that occurs at least
    twice in its text, the first occurrence included; ``duplicate_lines`` the lines holding a
    word that equal an earlier line; ``lines`` the lines holding a word.
    """
    data, bounds = block
    filled = ~SPACE[data]
    starts, ends = runs(filled, bounds)
    word_bounds, owner = owners(starts, bounds)
    hashes = run_hashes(data, starts, ends)

    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) >= 3:
        windows = joined(joined(hashes[:-2], hashes[1:-1]), hashes[2:])
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        repeated, _ = occurrences(windows[whole], owner[whole])
        again = whole[repeated]
        del windows, whole
        for shift in range(3):
            covered[again + shift] = True

    line_starts, line_ends = runs(data != 10, bounds)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_bounds, line_owner = owners(line_starts, bounds)
    _, leading = occurrences(run_hashes(data, line_starts, line_ends), line_owner)
    _, new_word = occurrences(hashes, owner)

    return WordLine(
        words=np.diff(word_bounds),
        word_chars=per_text(filled & ((data & 0xC0) != 0x80), bounds),
        symbols=per_text(SYMBOLS[data], bounds),
        duplicate_lines=per_text(~leading, line_bounds),
        repeated_words=per_text(covered, word_bounds),
        lines=np.diff(line_bounds),
        distinct_words=per_text(new_word, word_bounds),
    )
