"""Packing documents into training sequences of a fixed token length."""

from __future__ import annotations

import bisect
import json
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm.numbering import numbered
from hearth.session import make_importable, stored

SEQUENCE = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Lengths are rounded up to so many steps per sequence while patterns are fitted.
STEPS = 128
#: Documents in a pattern.
PATTERN_SIZE = 3
#: Pieces shorter than this part of a sequence are left to fill the gaps.
FILLER = 1 / 4
#: Stripped from the ends of words before they are looked up.
PUNCTUATION = string.punctuation
#: Words remembered in each Python worker before it starts anew.
REMEMBERED = 1 << 20

#: Bytes of text encoded at once.
SLICE_CHARS = 4 << 20
PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and split words from punctuation.

    Such a tokenizer gives a text the ids of its words one after the other.  So each different word of a
    batch is looked up once, closing punctuation apart, and only words not met before are encoded.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, text: str) -> np.ndarray:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words; those of letters only are encoded together."""
        plain = [w for w in words if w.isalpha()]
        ids = self.encode(" ".join(plain))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == len(plain):
            together, at = ids.tobytes(), 0
            for word, end in zip(plain, (4 * ends).tolist()):
                self.ids[word] = together[at:end]
                at = end
        for word in words:
            if word not in self.ids:
                self.ids[word] = self.encode(word).tobytes()

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        stems = [w if (s := w.rstrip(PUNCTUATION)) == w or not s[-1:].isalnum() else s for w in words]
        ends = [w[len(s) :] for s, w in zip(stems, words)]
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        self.learn([w for w in {*stems, *ends} if w not in self.ids])
        ids = self.ids
        return [ids[s] + ids[e] if e else ids[s] for s, e in zip(stems, ends)]

    def texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; none for null."""
        texts = pc.fill_null(texts, "")
        marked = pc.match_substring(texts, "<|").to_pylist()  # may hold a special token's name: encoded at once
        words = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        known = self.words(coded.dictionary.to_pylist())
        which, ends = coded.indices.to_numpy(zero_copy_only=False), words.offsets.to_numpy()
        for k, (first, last) in enumerate(zip(ends[:-1] - ends[0], ends[1:] - ends[0])):
            if marked[k]:
                yield self.encode(texts[k].as_py()).tobytes()
            else:
                yield b"".join([known[i] for i in which[first:last].tolist()])


def slices(batch: pa.RecordBatch, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about `chars` bytes of text, so that memory follows the longest text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + chars, side="right")))
        yield batch.slice(at, end - at)
        at = end


def pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every document's ids, closed by id 0 and cut into pieces of at most `sequence` ids."""
    make_importable(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.texts(part["text"])):
                    ids += bytes(4)
                    for k, at in enumerate(range(0, len(ids), 4 * sequence)):
                        piece = ids[at : at + 4 * sequence]
                        rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], names=PIECE_NAMES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def patterns(steps: int, most: int) -> np.ndarray:
    """All ways to fill `steps` exactly with 1 to `most` lengths, as rows of descending lengths padded with 0."""
    rows = np.arange(steps, 0, -1)[:, None]
    full = [rows[:1]]
    for size in range(2, most + 1):
        left = steps - rows.sum(1)
        longest = np.minimum(rows[:, -1], left)
        rows = np.repeat(rows, longest, axis=0)
        added = np.arange(len(rows)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
        rows = np.column_stack([rows, added])
        full.append(rows[rows.sum(1) == steps])
        rows = rows[rows.sum(1) < steps]
    return np.concatenate([np.pad(r, ((0, 0), (0, most - r.shape[1]))) for r in full])


def nonnegative_fit(rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pattern numbers and repeat counts >= 0 whose total of each length is closest to `wanted`.

    Least squares by active sets: the pattern that lowers the error most enters, and patterns whose count
    would fall below zero leave, so no more patterns are used than there are lengths.  `wanted[i]` is the
    number of pieces of i steps; entry 0 is not used.
    """
    def totals(chosen: list[int]) -> np.ndarray:
        out = np.zeros((len(wanted), len(chosen)))
        for k, row in enumerate(rows[chosen]):
            np.add.at(out[:, k], row[row > 0], 1.0)
        return out

    lengths = np.sqrt((((rows[:, :, None] == rows[:, None, :]) & (rows[:, None, :] > 0)).sum((1, 2))).clip(1))
    chosen: list[int] = []
    counts = np.zeros(0)
    error = wanted.astype(float)
    error[0] = 0
    for _ in range(3 * len(wanted)):
        gain = error[rows].sum(1) / lengths
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, wanted.sum()):
            break
        chosen.append(best)
        counts = np.append(counts, 0.0)
        while True:
            matrix = totals(chosen)
            target = np.linalg.lstsq(matrix[1:], wanted[1:].astype(float), rcond=None)[0]
            if (target > 1e-9).all():
                counts = target
                break
            down = target <= 1e-9
            step = (counts[down] / np.maximum(counts[down] - target[down], 1e-12)).min()
            counts = counts + step * (target - counts)
            stay = counts > 1e-9
            if stay.all():
                stay[np.flatnonzero(down)[0]] = False
            chosen, counts = [c for c, s in zip(chosen, stay) if s], counts[stay]
        error = wanted - totals(chosen) @ counts
        error[0] = 0
    return np.array(chosen, int), counts


def plan(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """How to fill sequences: (((length, number of them), ...), sequences filled so) over all pieces.

    Repeat counts of few-piece patterns are fitted to the histogram of lengths and rounded down; what is
    left, and the short pieces kept back for it, goes longest first into the tightest gap that holds it.
    The work depends on the number of different lengths (`sequence` at most), not on the number of pieces.
    """
    left = {length: n for length, n in histogram.items() if n}
    lengths = sorted(left)
    made: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}  # by tokens free
    width = -(-sequence // STEPS)
    steps = sequence // width
    wanted = np.zeros(steps + 1)
    for length, n in left.items():
        if sequence * FILLER <= length <= steps * width:
            wanted[-(-length // width)] += n
    rows = patterns(steps, PATTERN_SIZE)
    for pattern, count in zip(*nonnegative_fit(rows, wanted)):
        parts, repeats = rows[pattern][rows[pattern] > 0].tolist(), int(count + 1e-6)
        while repeats:
            taken: dict[int, int] = {}
            free = sequence
            for k, step in enumerate(parts, 1):  # the longest piece of that step; the last fills the gap
                at = bisect.bisect_right(lengths, free if k == len(parts) else min(free, step * width)) - 1
                while at >= 0 and left[lengths[at]] <= taken.get(lengths[at], 0):
                    at -= 1
                if at < 0 or lengths[at] <= (step - 1) * width:
                    break
                taken[lengths[at]] = taken.get(lengths[at], 0) + 1
                free -= lengths[at]
            else:
                n = min(repeats, *(left[x] // k for x, k in taken.items()))
                for x, k in taken.items():
                    left[x] -= n * k
                    if not left[x]:
                        lengths.remove(x)
                made.setdefault(free, []).append((tuple(taken.items()), n))
                repeats -= n
                continue
            break
    gaps = sorted(made)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):  # no gap holds it: open new sequences
                gap, items, free = sequence, (), max(1, n // (sequence // length))
            else:
                gap = gaps[at]
                items, free = made[gap].pop()
                if not made[gap]:
                    del made[gap], gaps[at]
            each = min(gap // length, n)
            used = min(free, n // each)
            if used < free and gap < sequence:
                if gap not in made:
                    bisect.insort(gaps, gap)
                made.setdefault(gap, []).append((items, free - used))
            n -= used * each
            rest = gap - each * length
            if rest not in made:
                bisect.insort(gaps, rest)
            made.setdefault(rest, []).append(((*items, (length, each)), used))
    return [group for groups in made.values() for group in groups]


def seats(groups: list[tuple[tuple[tuple[int, int], ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: from number `first` on, `each` side by side in every sequence."""
    rows, taken, sequence = [], {}, 0
    for items, repeats in groups:
        offset = 0
        for length, each in items:
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * repeats
            offset += length * each
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64").sort_values(["length", "first"])


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of every document, with its sequence and its place there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  `tokenizer` is the JSON
    definition of a tokenizer that drops white space.  Only documents longer than a sequence are cut.  The
    histogram of lengths, which has `sequence` rows at most, is planned on the driver; pieces of equal length
    are then numbered across the cluster and each takes its seat by its number.  Null and empty texts
    are one piece that holds id 0 alone; repeated rows are packed each; an empty table gives an empty result.
    """
    cut = stored(pieces(docs, tokenizer, sequence))
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = seats(plan(histogram, sequence))
    span = np.int64(1) << 48  # more than the pieces of one length
    keys, each, first = (table["length"] * span + table["first"]).to_numpy(), table["each"].to_numpy(), table["first"].to_numpy()
    base, offset = table["sequence"].to_numpy(), table["offset"].to_numpy()

    def seated(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * span + number.to_numpy(), side="right") - 1
        place = number.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": base[at] + place // each[at], "offset": offset[at] + place % each[at] * length.to_numpy()})

    seat = F.pandas_udf(seated, "sequence_id long, offset long")
    ranked = numbered(cut, "length", ["doc_id", "piece"], "number")
    return ranked.withColumn("seat", seat("length", "number")).select(*cut.columns, "seat.*")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON definition from `folder` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
