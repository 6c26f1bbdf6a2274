"""Quality rules: how much of a text lies in repeated word sequences and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import WORD, fresh
from hearth.session import make_importable

SYMBOLS = "#*$%&|<>"
#: Largest share of a text's word characters that may lie in repeated sequences of so many words.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20
#: Largest number of symbols for each word.
MAX_SYMBOLS_PER_WORD = 0.1
MIN_WORDS = 10
BASE_WINDOW, BASE_PERCENT = 5, 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, dup_line_share double"
)


def repeated_words(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each window size (ascending), which words lie in a window that occurs more than once.

    One rolling polynomial hash serves all sizes: a window of n + 1 words extends that of n words.
    """
    rolled, width = hashes, 1
    inside = np.ones(len(hashes), bool)
    for size in sizes:
        if len(hashes) >= size and inside.any():
            while width < size:
                rolled = rolled[:-1] * _BASE + hashes[width:]
                width += 1
            order = np.argsort(rolled, kind="stable")
            same = rolled[order[1:]] == rolled[order[:-1]]
            twice = np.zeros(len(rolled), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            steps = np.zeros(len(hashes) + 1, np.int64)
            steps[:-size][twice] += 1
            steps[size:][twice] -= 1
            inside = np.cumsum(steps[:-1]) > 0
        else:  # a longer window repeats only where a shorter one does
            inside = np.zeros(len(hashes), bool)
        yield size, inside


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of MEASURES."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    chars = int(sizes.sum())
    symbols = sum(map(text.count, SYMBOLS))
    seen, again, again_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
            again_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)  # compared within this text only
    repeats, worst, passed = 0, 0.0, True
    for size, inside in repeated_words(hashes, sorted(MAX_NGRAM_SHARE)):
        share = float(sizes[inside].sum()) / max(chars, 1)
        worst, passed = max(worst, share), passed and share <= MAX_NGRAM_SHARE[size]
        if size == BASE_WINDOW:
            repeats = int(inside.sum())
    failed = n < MIN_WORDS or 100 * repeats > BASE_PERCENT * n
    lines = again_chars / max(chars, 1)
    kept = not failed and passed and lines <= MAX_LINE_SHARE and symbols <= MAX_SYMBOLS_PER_WORD * n
    return n, chars, symbols, again, repeats, failed, kept, worst, lines


def quality(text: Column) -> Column:
    """A struct of MEASURES for each text, computed on whole texts in Arrow batches."""
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return F.pandas_udf(measured, MEASURES)(text)


def text_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, measures): repetition and symbol measures of every document, and whether it is kept.

    A text is kept if it has at least ten words, few of its word characters lie in repeated windows of 5
    to 10 words or in repeated lines, and it has few symbols.  Null and empty texts have no words and are
    not kept.  Repeated rows are judged each for itself; an empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text passes the rules, with their columns as they were."""
    make_importable(docs.sparkSession)
    flag = fresh(docs.columns, "kept")
    return docs.withColumn(flag, quality(F.col("text"))["kept"]).where(F.col(flag)).drop(flag)
