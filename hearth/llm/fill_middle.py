"""Fill-in-the-middle training texts: a document's middle moved behind what surrounds it."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.session import make_importable

#: What stands before the prefix, the suffix and the middle in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many are rearranged, and of 100 of those so many with the suffix first.
RATE, SUFFIX_FIRST, SEED = 50, 80, 42
#: Words of eight bytes marked at once: bounds the memory that a very long text takes.
BLOCK = 1 << 17

_ONES = np.uint64(0x0101010101010101)
_HIGH = _ONES << np.uint64(7)
_LOW = ~_HIGH


def _space_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space, tab, line feed, vertical tab, form feed or return.

    The seven low bits of all eight bytes are added to and compared at once: no sum reaches the next byte.
    """
    low = words & _LOW
    other = (low ^ (_ONES * np.uint64(0x20))) + _LOW  # high bit: not a space
    from_tab, past_return = low + _ONES * np.uint64(0x80 - 0x09), low + _ONES * np.uint64(0x80 - 0x0E)
    return (~other | (from_tab & ~past_return)) & ~words & _HIGH


class Units:
    """Where the units of a text end: each is a run of non-space characters with the space before it.

    Space at the end of a text is a unit of its own.
    """

    def __init__(self, encoded: bytes):
        self.size = len(encoded)
        self.words = np.frombuffer(encoded + b" " * (8 - self.size % 8), "<u8")  # one space at least follows
        counts = [np.bitwise_count(self.ends(at, at + BLOCK)) for at in range(0, len(self.words), BLOCK)]
        self.before = np.concatenate(([0], np.cumsum(np.concatenate(counts), dtype=np.int64)))
        self.count = int(self.before[-1])

    def ends(self, start: int, stop: int) -> np.ndarray:
        """The high bit of every byte of these words that ends a unit."""
        space = _space_marks(self.words[start : stop + 1])
        following = np.append(space[1:], _HIGH)[: stop - start] << np.uint64(56)
        space = space[: stop - start]
        marks = ~space & _HIGH & (space >> np.uint64(8) | following)
        last = self.size - 1
        if self.size and start <= last // 8 < stop:
            marks[last // 8 - start] |= np.uint64(0x80 << last % 8 * 8)
        return marks

    def offset(self, units: int) -> int:
        """Bytes in the first `units` units."""
        if not units:
            return 0
        word = int(np.searchsorted(self.before, units)) - 1
        rank = np.uint64(units - self.before[word])
        up_to = (self.ends(word, word + 1) >> np.uint64(7)) * _ONES  # in each byte, the ends up to there
        reached = (up_to | _HIGH) - _ONES * rank & _HIGH
        return word * 8 + 9 - int(np.bitwise_count(reached)[0])


def cut(text: str | None, one: int, other: int) -> tuple[int, int, int]:
    """Units of `text`, and the bytes before its two cuts: each number modulo one more than the units."""
    units = Units((text or "").encode("utf-8"))
    first, second = sorted((one % (units.count + 1), other % (units.count + 1)))
    return units.count, units.offset(first), units.offset(second)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that the seed and the document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of `docs`.

    A text of `n` units is cut at two places between units that the seed and its doc_id decide, so a rerun
    gives the same.  `form` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: the text
    as it is, with null lengths.  Empty texts and texts that hold one of the marks stay plain.  A null text
    counts as empty and a null doc_id as an empty one, repeated rows get equal outputs, other columns are
    left out, and an empty table gives an empty result.
    """
    make_importable(docs.sparkSession)

    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = [cut(t, a, b) for t, a, b in zip(texts, one.tolist(), other.tolist())]
        return pd.DataFrame(found, columns=["n", "first", "second"], dtype="int64")

    one, other, chosen, order = _draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    found = F.pandas_udf(cuts, "n long, first long, second long")(F.col("text"), one, other)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (chosen % 100 >= rate)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cut_up = docs.select("doc_id", text.alias("text"), form.alias("form"), found.alias("at"))

    def part(start: Column, stop: Column | None = None) -> Column:
        encoded = F.col("text").cast("binary")
        size = F.octet_length("text") if stop is None else stop - start
        return F.substring(encoded, (start + 1).cast("int"), size.cast("int")).cast("string")

    first, second = F.col("at.first"), F.col("at.second")
    parts = cut_up.select(
        "doc_id", "text", "form", F.col("at.n").alias("n"),
        part(F.lit(0), first).alias("prefix"), part(first, second).alias("middle"), part(second).alias("suffix"),
    )
    head, tail = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    moved = F.when(F.col("form") == "psm", F.concat(head, tail)).otherwise(F.concat(tail, head))
    plain = F.col("form") == "plain"
    return parts.select(
        "doc_id", "n", "form",
        F.when(~plain, F.length("prefix")).cast("long").alias("prefix_chars"),
        F.when(~plain, F.length("middle")).cast("long").alias("middle_chars"),
        F.when(plain, F.col("text")).otherwise(F.concat(moved, F.lit(MIDDLE), "middle")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an output of this form was made from."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    first, second, middle = (F.get(parts, F.lit(at)) for at in (1, 2, 3))
    joined = F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    return F.when(form == "plain", output).otherwise(joined)


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """`fill_in_middle` with SHA-256 digests of each output and of the text restored from it."""
    made = fill_in_middle(docs)
    return made.select(
        *[c for c in made.columns if c != "output"], F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
