"""Balanced shards from groups of documents that must stay together."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.numbering import numbered
from hearth.session import make_importable, stored

SHARDS = 16
#: Sizes are planned to so many leading bits: exact below 8,192, else within 1 part in 4,096.
SIZE_BITS = 13
#: The shard capacity is found to within this part of it.
PRECISION = 1e-5
#: More than the groups of one size.
SPAN = 1 << 44


class OpenBins:
    """Bins by remaining capacity, in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, remaining: int, number: int) -> None:
        left, right = self._split(self.root, (remaining, number))
        self.root = self._merge(self._merge(left, [(remaining, number), self.random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds `size`."""
        node, found = self.root, None
        while node:
            if node[0] >= (size, -1):
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found:
            left, rest = self._split(self.root, found)
            _, right = self._split(rest, (found[0], found[1] + 1))
            self.root = self._merge(left, right)
        return found


def best_fit(sizes: list[tuple[int, int]], capacity: int) -> tuple[int, list[tuple[int, int, int]]]:
    """Number of bins, and (position in `sizes`, bin, items) runs, for (size, items) pairs sorted by falling size.

    Items enter the tightest bin that holds them, so equal items fill one bin before the next; an item
    larger than `capacity` gets a bin of its own.
    """
    bins, runs, opened = OpenBins(), [], 0
    for at, (size, items) in enumerate(sizes):
        while items:
            remaining, number = bins.take_tightest(size) or (max(capacity, size), opened)
            opened += number == opened
            n = min(items, remaining // size)
            runs.append((at, number, n))
            items -= n
            if remaining > n * size:
                bins.add(remaining - n * size, number)
    return opened, runs


def balanced(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best-fit runs into at most `shards` bins of the smallest capacity found.

    A group larger than its fair share of what is left takes a shard alone; the rest is shared equally.
    """
    total, runs, used, start = sum(s * n for s, n in sizes), [], 0, 0
    sizes = list(sizes)
    while start < len(sizes) and shards - used > 1 and sizes[start][0] * (shards - used) >= total:
        size, items = sizes[start]
        runs.append((start, used, 1))
        used, total = used + 1, total - size
        sizes[start] = (size, items - 1)
        start += items == 1
    rest = sizes[start:]
    if rest and total:
        low, high = -(-total // (shards - used)), -(-total // (shards - used)) + rest[0][0]
        while high - low > PRECISION * low:
            middle = (low + high) // 2
            low, high = (low, middle) if best_fit(rest, middle)[0] <= shards - used else (middle + 1, high)
        runs += [(at + start, number + used, n) for at, number, n in best_fit(rest, high)[1]]
    return runs


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; equal texts share a shard, shard sizes are near equal.

    `size` is the text's UTF-8 bytes plus one; null counts as empty.  Groups of equal texts are packed by
    best fit, largest first.  Only a histogram of group sizes is planned on the driver: sizes are kept to
    13 leading bits, so it has under 4,096 entries for each doubling of the size, however many groups there
    are.  Groups of one size are then numbered across the cluster and take their shard by number.  `slot`
    counts the rows of a shard from 0 without gaps.  Repeated rows are placed each; an empty table gives an
    empty result.
    """
    make_importable(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ))
    total = F.sum("size")
    drop = F.greatest(F.length(F.bin(total)) - SIZE_BITS, F.lit(0))
    scale = F.pow(F.lit(2.0), drop).cast("long")
    groups = stored(rows.groupBy("digest").agg(total.alias("bytes"), (F.floor(total / scale) * scale).alias("about")))
    histogram = groups.groupBy("about").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).collect()
    histogram.sort(key=lambda r: -r["about"])
    runs = balanced([(-(-r["bytes"] // r["n"]), r["n"]) for r in histogram], shards)
    table = pd.DataFrame([(histogram[at]["about"], number, n) for at, number, n in runs], columns=["about", "shard", "n"], dtype="int64")
    table = table.sort_values("about", kind="stable")
    sizes, which = np.unique(table["about"].to_numpy(np.int64), return_inverse=True)
    first = table.groupby("about")["n"].cumsum() - table["n"]
    keys, bins = which * SPAN + first.to_numpy(np.int64), table["shard"].to_numpy(np.int32)

    def placed(about: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(bins[np.searchsorted(keys, np.searchsorted(sizes, about) * SPAN + number, side="right") - 1])

    chosen = numbered(groups, "about", ["digest"], "number").select(
        F.col("digest").alias("of"), F.pandas_udf(placed, "int")("about", "number").alias("shard")
    )
    sharded = stored(rows.join(chosen, F.col("digest") == F.col("of")).select("doc_id", "size", "text_crc32", "shard"))
    return numbered(sharded, "shard", ["doc_id", "text_crc32"], "slot")
