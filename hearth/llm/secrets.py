"""Secrets in texts: known forms, and strings that are too random to be words or names."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.session import make_importable, stored

#: Kinds of spans in their order: three known forms, and random strings.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12

#: Strings tested for randomness: runs of so many characters of one encoding at least.
MIN_RUN = 20
_RUN = re.compile(rf"(?<![A-Za-z0-9])(?:[A-Za-z0-9+/]{{{MIN_RUN},}}|[A-Za-z0-9_-]{{{MIN_RUN},}})")
#: Encodings from the narrowest alphabet to the widest, each with how often two characters of ordinary text in it
#: are equal (numbers in hexadecimal, else words and names).
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (
    ("HEX", _DIGITS + "ABCDEF", 0.10),
    ("base32", _UPPER + "234567", 0.06),
    ("base36", _DIGITS + _LOWER, 0.06),
    ("BASE36", _DIGITS + _UPPER, 0.06),
    ("base64", _UPPER + _LOWER + _DIGITS + "+/", 0.06),
    ("base64url", _UPPER + _LOWER + _DIGITS + "-_", 0.06),
)
#: How unevenly ordinary text spreads that figure over characters: variance of a character's own frequency.
TEXT_SPREAD = 0.001
#: A string is not random if one of the tests gives a truly random one so small a chance, divided by their number.
NOT_RANDOM = 0.001
#: Largest expected share of ordinary strings among those reported.
FALSE_SHARE = 0.05
#: Steps in which chances are counted: so many for each factor of ten.
STEPS = 10


def _tail(z: float) -> float:
    """The chance that a normal value exceeds z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def battery(codes: np.ndarray, letters: int) -> tuple[float, float, float]:
    """The chances that random characters look as little random as these, by three tests.

    Chi-squared: characters are as evenly spread.  Runs: changes between the lower and the upper half of the
    alphabet are neither too few nor too many.  Serial correlation: neighbours are as unrelated.
    """
    n = len(codes)
    counts = np.bincount(codes, minlength=letters).astype(float)
    chi = letters / n * float(counts @ counts) - n
    even = _tail((chi - (letters - 1)) / math.sqrt(2 * (letters - 1) * (n - 1) / n))
    upper = codes >= letters // 2
    above = int(upper.sum())
    twice = 2 * above * (n - above)
    if twice <= n:  # nearly all in one half
        changes = 2.0 ** (above + 1 - n) if above <= n - above else 2.0 ** (1 - above)
    else:
        runs = 1 + int(np.count_nonzero(upper[1:] != upper[:-1]))
        spread = math.sqrt(twice * (twice - n) / (n * n * (n - 1)))
        changes = 2 * _tail(abs(runs - twice / n - 1) / spread)
    apart = codes - codes.mean()
    square = float(apart @ apart)
    related = 2 * _tail(abs(float(apart[1:] @ apart[:-1]) / square + 1 / n) * math.sqrt(n)) if square else 0.0
    return even, changes, related


def text_chance(codes: np.ndarray, letters: int, coincidence: float) -> float:
    """The chance that ordinary text of this length has as few equal characters: the longer, the smaller it can be."""
    n = len(codes)
    counts = np.bincount(codes, minlength=letters).astype(float)
    equal = float(counts @ (counts - 1)) / (n * (n - 1))
    return _tail((coincidence - equal) / math.sqrt(4 * TEXT_SPREAD / n + 2 * coincidence / n**2))


_CODES = []
for _, _alphabet, _coincidence in ENCODINGS:
    _table = np.full(128, -1, np.int64)
    _table[np.frombuffer(_alphabet.encode(), np.uint8)] = np.arange(len(_alphabet))
    _CODES.append((_table, len(_alphabet), _coincidence))


def chance_level(run: str) -> int:
    """How unlikely the string is to be ordinary text, in STEPS for each factor of ten; 0 if it is not random.

    The encoding is the narrowest whose alphabet has all characters.  Digits alone are numbers, never secrets.
    """
    if run.isdigit():
        return 0
    raw = np.frombuffer(run.encode("ascii"), np.uint8)
    for table, letters, coincidence in _CODES:
        codes = table[raw]
        if codes.min() >= 0:
            if min(battery(codes, letters)) * 3 < NOT_RANDOM:
                return 0
            return int(-math.log10(max(text_chance(codes, letters, coincidence), 1e-300)) * STEPS)
    return 0


def length_class(size: int) -> int:
    """Strings are compared with others of about their length: each class goes up to 1.41 times its shortest."""
    return int(2 * math.log2(size))


def scan(text: str | None) -> tuple[list[dict], list[dict]]:
    """Spans of known forms in a text, and the other strings tested, with their length class and level."""
    text = text or ""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known.sort()
    tested, at, reach = [], 0, 0
    for m in _RUN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][2]), at + 1
        if reach <= m.start():
            tested.append({"start": m.start(), "end": m.end(), "class": length_class(m.end() - m.start()), "level": chance_level(m.group())})
    return [dict(zip(("start", "kind", "end"), span)) for span in known], tested


def lowest_levels(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each length class, the level from which strings are reported.

    It is the lowest at which ordinary text would give at most `false_share` of the strings that reach it
    (Benjamini and Hochberg's rule), counted over all strings of the class in the corpus.  Short strings can't
    be very unlikely, so they are reported only where most strings of their length look random.
    """
    counts: dict[int, dict[int, int]] = {}
    for size, level, n in tested.groupBy("class", "level").count().collect():  # under 70 classes of 3,001 levels
        counts.setdefault(size, {})[level] = n
    lowest = {}
    for size, levels in counts.items():
        total, reached = sum(levels.values()), 0
        for level in sorted(levels, reverse=True):
            reached += levels[level]
            if level and 10 ** (-level / STEPS) * total <= false_share * reached:
                lowest[size] = level
    return lowest


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, spans) of every row of `docs`: an array of (start, kind, end) in order, over its whole text.

    `kind` counts from 0 in KINDS; places are characters, `end` is the first one after the span.  Known forms are
    values assigned to a password, token or key, access key ids, and hexadecimal strings.  Other strings are
    reported as random if tests of their characters find nothing regular and ordinary text is unlikely to look
    like that (see `lowest_levels`).  A null text has no spans, repeated rows get equal ones, other columns are
    left out, and an empty table gives an empty result.
    """
    make_importable(docs.sparkSession)

    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=["known", "tested"])

    shape = "known array<struct<start int, kind int, end int>>, tested array<struct<start int, end int, class int, level int>>"
    found = stored(docs.select("doc_id", F.pandas_udf(scanned, shape)("text").alias("found")).select("doc_id", "found.*"))
    lowest = lowest_levels(found.select(F.inline("tested")), false_share)
    if not lowest:
        return found.select("doc_id", F.col("known").alias("spans"))
    bounds = F.create_map(*[F.lit(v) for pair in lowest.items() for v in pair])
    chosen = F.filter("tested", lambda t: t["level"] >= F.try_element_at(bounds, t["class"]))
    kind = F.lit(KINDS.index("random"))
    random = F.transform(chosen, lambda t: F.struct(t["start"].alias("start"), kind.alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", F.sort_array(F.concat("known", random)).alias("spans"))


def _joined(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many spans of each known form it has, a digest of these, and all spans as text."""
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return find_secrets(docs).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
