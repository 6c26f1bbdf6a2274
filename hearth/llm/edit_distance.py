"""Telling whether two strings lie within a few edits, many pairs at once.

Each column of the table of distances is held as bits: whether a cell is one more or one less than the cell above.
Only a band around the diagonal is kept, which moves down by one cell with each character; the distance at its
lowest cell is counted along.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64
#: Up to so many edits the band fits into one machine word.
WORD_EDITS = WORD // 2 - 1
#: Characters of the pairs compared at once, which bounds the memory they take.
BLOCK_CHARS = 1 << 20
#: After so many characters, pairs that are already too far apart are left out.
STEPS = 8


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") + 1


def _near_block(texts: list[str], patterns: list[str], edits: np.ndarray) -> np.ndarray:
    """Whether each pair lies within its `edits` (at most WORD_EDITS); `texts` come longest first."""
    sizes, lengths = (np.fromiter(map(len, side), np.int64, len(side)) for side in (texts, patterns))
    codes, other = [_codes(t) for t in texts], [_codes(p) for p in patterns]
    top = max((int(c.max()) for c in codes + other if len(c)), default=0)
    kind = np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32
    across = np.zeros((len(texts), int(sizes[0])), kind)
    band = np.zeros((len(texts), int(sizes[0]) + WORD), kind)  # a pattern starts where its first cell enters the band
    for row, (text, pattern, most) in enumerate(zip(codes, other, edits.tolist())):
        across[row, : len(text)] = text
        band[row, WORD - 1 - most : WORD - 1 - most + len(pattern)] = pattern
    near, rows, one = np.zeros(len(texts), bool), np.arange(len(texts)), np.uint64(1)
    up = ~np.uint64(0) << (WORD - 1 - edits).astype(np.uint64)
    down, lowest = np.zeros(len(texts), np.uint64), edits.copy()
    spare = sizes + edits - lengths  # cells of the last column below the pattern's end
    for at in range(int(sizes[0]) + 1):
        done = int(np.searchsorted(-sizes, -at, side="left"))
        if done < len(rows):  # these texts end here: walk up from the lowest cell to the pattern's end
            below = ((one << spare[done:].astype(np.uint64)) - one) << (WORD - 1 - spare[done:]).astype(np.uint64)
            rise = np.bitwise_count(up[done:] & below).astype(np.int64) - np.bitwise_count(down[done:] & below)
            near[rows[done:]] = lowest[done:] - rise <= edits[done:]
        keep = np.arange(done)
        if at % STEPS == 0:
            keep = np.flatnonzero(lowest[:done] - spare[:done] <= edits[:done])
        if len(keep) < len(rows):
            pick = slice(done) if len(keep) > 0.7 * done else keep
            across, band, rows, up, down = across[pick], band[pick], rows[pick], up[pick], down[pick]
            lowest, edits, sizes, spare = lowest[pick], edits[pick], sizes[pick], spare[pick]
        if not len(rows):
            break
        equal = np.packbits(band[:, at : at + WORD] == across[:, at : at + 1], axis=1, bitorder="little").view("<u8")[:, 0]
        level = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(level | up), level & up
        lowest = lowest + (level >> np.uint64(WORD - 1) == 0)
        up, down = left | ~((level >> one) | right), (level >> one) & right
    return near


def _same_start(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _near_wide(text: str, pattern: str, edits: int) -> bool:
    """The same for one pair and any number of edits, on integers as wide as the band."""
    start = _same_start(text, pattern)
    text, pattern = text[start:][::-1], pattern[start:][::-1]
    start = _same_start(text, pattern)
    text, pattern = text[start:], pattern[start:]
    places: dict[str, list[int]] = {}
    for at, char in enumerate(pattern):
        places.setdefault(char, []).append(at)
    masks = {}
    for char, found in places.items():
        bits = np.zeros(len(pattern) + 1, np.uint8)
        bits[found] = 1
        masks[char] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    width, spare = 2 * edits + 2, len(text) + edits - len(pattern)
    full = (1 << width) - 1
    up, down, lowest = full ^ ((1 << (width - 1 - edits)) - 1), 0, edits
    for at, char in enumerate(text):
        shift = at + 1 + edits - width
        found = masks.get(char, 0)
        equal = (found >> shift if shift >= 0 else found << -shift) & full
        level = ((((equal & up) + up) ^ up) | equal | down) & full
        right, left = down | (full ^ (level | up)), level & up
        lowest += 1 - (level >> (width - 1))
        if lowest - spare > edits:
            return False
        up, down = left | (full ^ ((level >> 1) | right)), (level >> 1) & right
    below = ((1 << spare) - 1) << (width - 1 - spare)
    return lowest - (up & below).bit_count() + (down & below).bit_count() <= edits


def near_pairs(a: list[str], b: list[str], edits: np.ndarray) -> np.ndarray:
    """Whether each string of `a` lies within so many `edits` of its partner in `b`."""
    sizes, others = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
    near = np.zeros(len(a), bool)
    possible = np.abs(sizes - others) <= edits
    for k in np.flatnonzero(possible & (edits > WORD_EDITS)).tolist():
        near[k] = _near_wide(a[k], b[k], int(edits[k]))
    order = np.flatnonzero(possible & (edits <= WORD_EDITS))
    order = order[np.argsort(-sizes[order], kind="stable")]
    while len(order):
        count = max(1, BLOCK_CHARS // (int(sizes[order[0]]) + WORD))
        block, order = order[:count], order[count:]
        near[block] = _near_block([a[k] for k in block], [b[k] for k in block], edits[block])
    return near


def within_edits(a: Column, b: Column, edits: int | Column) -> Column:
    """Whether two strings lie within `edits` insertions, deletions or replacements of one character; neither is null."""

    def compared(a: pd.Series, b: pd.Series, edits: pd.Series) -> pd.Series:
        return pd.Series(near_pairs(a.tolist(), b.tolist(), edits.to_numpy(np.int64)))

    return F.pandas_udf(compared, "boolean")(a, b, F.lit(edits) if isinstance(edits, int) else edits)
