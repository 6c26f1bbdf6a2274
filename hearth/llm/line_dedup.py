"""Removing lines that an earlier line of the corpus repeats, exactly or but for a few edits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.edit_distance import within_edits
from hearth.llm.text import fresh
from hearth.session import make_importable, stored, work_dir

#: Lines are the same if so few characters inserted, deleted or replaced turn one into the other, or, for long
#: lines, so few for each character of the longer one (a changed word costs about 3 to 10).
MAX_EDITS, EDIT_SHARE = 2, 0.05
#: Shorter lines are the same only if equal: a few edits can make another statement of them.
MIN_CHARS = 40
#: Lines shorter still (list marks, brackets, one-word answers) recur in unrelated texts and are left alone.
MIN_COPY_CHARS = 10
#: Lengths that share one set of segment positions.
LENGTH_STEP = 4
#: Longer lines are also filed under runs of so many characters: for each of so many orders, the run that comes first.
RUN, ORDERS = 12, 10
#: Places of lines to read again are sent to all tasks only up to this number; a row takes under 50 bytes.
BROADCAST_ROWS = 1_000_000
#: Characters whose keys are worked out at once: bounds the memory that long texts take.
BLOCK_CHARS = 1 << 19
#: Characters are counted in so many classes, a byte each.
CLASSES = 8
_BITS = 62
_SEED = 42  # that of Spark's xxhash64
#: The low bits of a key tell where in the line its run starts (up to about a million characters in).
PLACE_BITS = 20
_PLACE = np.uint64((1 << PLACE_BITS) - 1)
_ODD = np.random.default_rng(7).integers(1 << 62, 1 << 63, ORDERS + 4).astype(np.uint64) | np.uint64(1)


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    """One hash of several numbers."""
    total = np.uint64(0)
    for part, odd in zip(parts, _ODD[ORDERS:]):
        total = (total ^ np.asarray(part).astype(np.uint64)) * odd
        total = total ^ (total >> np.uint64(31))
    return total


def _segment_keys(eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the segments of lines, such that lines within `edits` edits share at least one.

    A line is cut into edits + 1 separate segments, of which as many edits leave one whole.  The first is
    counted from the line's start, the last from its end, and those between are also read a little to
    either side, as edits before them move them.  Segment lengths follow the line's length in steps; a line
    just above a step is filed under the one below too.  A key is made of a segment's first and last eight
    characters, its number and the step.
    """
    step, below = sizes // LENGTH_STEP, np.maximum(sizes - edits, 0) // LENGTH_STEP
    lines, keys = [], []
    for lower in range(edits // LENGTH_STEP + 2):
        own = np.flatnonzero(step - lower >= below)
        base = step[own] - lower
        size = np.maximum(base * LENGTH_STEP // (edits + 1), 1)
        mask = ~np.uint64(0) >> (64 - 8 * np.minimum(size, 8)).astype(np.uint64)
        moves = [(0, 0)] + [(i, s) for i in range(1, edits) for s in range(1 - edits, edits)] + [(edits, 0)]
        for slot, move in moves:
            at = starts[own] + (sizes[own] - size if slot == edits else np.maximum(size * slot + move, 0))
            lines.append(own)
            keys.append(_mixed(eights[at] & mask, eights[at + np.maximum(size - 8, 0)] & mask, base * (edits + 1) + slot))
    return np.concatenate(lines), np.concatenate(keys)


def _block_keys(pieces: list[str], begins: list[int], edits: int, sure: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """For each piece of a line its first run in each order, and (piece, key) of the segments of those under `sure` characters.

    `begins` tells where in its line each piece begins.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.concatenate([codes ^ codes >> 8, np.zeros(RUN + 8, np.uint32)]).astype(np.uint8)
    eights = np.lib.stride_tricks.sliding_window_view(chars, 8).copy().view("<u8")[:, 0]
    runs = _mixed(eights[: len(codes) + 1], eights[RUN - 8 : len(codes) + RUN - 7]) & ~_PLACE
    place = np.zeros(len(runs), np.uint64)  # multiples of runs leave the low bits free for it
    place[:-1] = np.minimum(np.arange(len(codes)) + np.repeat(np.array(begins) - starts, sizes), int(_PLACE))
    bounds = np.stack([starts, starts + np.maximum(sizes - RUN + 1, 0)], axis=1).ravel()
    firsts = np.stack([np.minimum.reduceat(runs * odd + place, bounds)[::2] for odd in _ODD[:ORDERS]], axis=1)
    short = np.flatnonzero(sizes < sure)
    lines, keys = _segment_keys(eights, starts[short], sizes[short], edits)
    return firsts, (short[lines], keys & ~_PLACE)


def line_keys(lines: list[str], edits: int = MAX_EDITS) -> tuple[np.ndarray, np.ndarray]:
    """(line number, key), by line, of all hashes under which lines are filed.

    Lines in which `edits` edits could touch most runs are filed under segments, one of which such edits leave whole.
    Those long enough to be allowed more edits, or too long for segments, are filed under the runs of characters that
    come first in several orders: the more runs two lines share, the surer they meet.  Even an edit at every 20th
    character leaves two lines a chance of over nine in ten.  The low PLACE_BITS of a key tell where the run starts:
    edits move it by no more places than there are edits.  Segments have their place in the key itself, and 0 there.
    """
    sure = 5 * edits * RUN
    pieces, begins, owner = [], [], []
    for k, line in enumerate(lines):
        for at in range(0, max(len(line) - RUN + 1, 1), BLOCK_CHARS):
            pieces.append(line[at : at + BLOCK_CHARS + RUN - 1] if len(line) > BLOCK_CHARS else line)
            begins.append(at)
            owner.append(k)
    firsts, of, keys, at = [], [], [], 0
    while at < len(pieces):
        end, chars = at, 0
        while end < len(pieces) and (end == at or chars + len(pieces[end]) <= BLOCK_CHARS):
            chars, end = chars + len(pieces[end]), end + 1
        least, (piece, key) = _block_keys(pieces[at:end], begins[at:end], edits, sure)
        firsts.append(least)
        of.append(piece + at)
        keys.append(key)
        at = end
    if not lines:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.array(owner)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    least = np.minimum.reduceat(np.concatenate(firsts), np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)
    piece, key = np.concatenate(of), np.concatenate(keys)
    whole = sizes[owner[piece]] < sure  # not the last piece of a longer line
    many = np.flatnonzero((sizes * EDIT_SHARE >= edits + 1) | (sizes >= sure))
    of = np.concatenate([owner[piece[whole]], np.repeat(many, ORDERS)])
    key = np.concatenate([key[whole], least[many].ravel()])
    order = np.argsort(of, kind="stable")
    return of[order], key[order]


def letter_counts(lines: list[str]) -> np.ndarray:
    """How many characters of each of CLASSES classes a line has, modulo 256, as one number per line."""
    text, ends = "".join(lines), np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))
    counts = np.zeros(len(lines) * CLASSES, np.int64)
    for at in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[at : at + BLOCK_CHARS].encode("utf-32-le", "surrogatepass"), "<u4")
        owner = np.repeat(np.arange(len(lines)), np.diff(np.clip(ends, at, at + len(codes)), prepend=at))
        counts += np.bincount(owner * CLASSES + codes % CLASSES, minlength=len(counts))
    return counts.astype(np.uint8).view("<i8")


def allowed_edits(length: Column, edits: int = MAX_EDITS) -> Column:
    """Edits by which a line of `length` characters may differ from one no longer."""
    return F.greatest(F.lit(edits), F.floor(length * EDIT_SHARE).cast("int"))


def _filed(docs: DataFrame, edits: int, min_chars: int, shortest: int) -> DataFrame:
    """(doc, pos, hash, tail, size, letters, keys) of all lines of `shortest` characters or more.

    `hash` and `tail` together tell different lines apart; lines under `min_chars` characters get no keys or letter counts.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(docs: pa.Array, rows: list[int], places: list[int], lines: list[str]) -> pa.RecordBatch:
            encoded = [line.encode("utf-8", "surrogatepass") for line in lines]
            hashes = np.array([xxhash.xxh64_intdigest(e, _SEED) for e in encoded], np.uint64).view(np.int64)
            tails = np.array([xxhash.xxh3_64_intdigest(e) for e in encoded], np.uint64).view(np.int64)
            sizes = np.fromiter(map(len, lines), np.int32, len(lines))
            long = np.flatnonzero(sizes >= min_chars)
            letters = np.zeros(len(lines), np.int64)
            letters[long] = letter_counts([lines[k] for k in long])
            of, keys = line_keys([lines[k] for k in long], edits)
            counts = np.zeros(len(lines), np.int64)
            counts[long] = np.bincount(of, minlength=len(long))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            keys = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))
            columns = [docs.take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), *map(pa.array, (hashes, tails, sizes, letters)), keys]
            return pa.RecordBatch.from_arrays(columns, ["doc", "pos", "hash", "tail", "size", "letters", "keys"])

        for batch in batches:
            rows, places, lines, chars = [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) < shortest:
                        continue
                    rows.append(row)
                    places.append(place)
                    lines.append(line)
                    chars += len(line)
                    if chars >= BLOCK_CHARS:
                        yield block(batch.column(0), rows, places, lines)
                        rows, places, lines, chars = [], [], [], 0
            if lines:
                yield block(batch.column(0), rows, places, lines)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(filed, f"doc {kind}, pos int, hash long, tail long, size int, letters long, keys array<long>")


def _written(df: DataFrame) -> DataFrame:
    """`df` as a table in the shared working folder: compressed, and read by column."""
    path = work_dir(df.sparkSession, "lines")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _places(docs: DataFrame) -> DataFrame:
    """(doc, pos, line) of all lines."""
    return docs.select(F.col("doc_id").alias("doc"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))


def _texts(docs: DataFrame, wanted: DataFrame, min_chars: int) -> DataFrame:
    """(n, line) of the lines at the places `wanted` (n, doc, pos, hash), stored."""
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    places = wanted.toDF("n", "of_doc", "of_pos", "of_hash")
    here = (F.col("pos") == F.col("of_pos")) & (F.xxhash64("line") == F.col("of_hash")) & F.col("doc").eqNullSafe(F.col("of_doc"))
    found = _places(docs).where(F.length("line") >= min_chars).join(places, here)
    return _written(found.select("n", "line"))


def _alike(a: Callable[[str], Column], b: Callable[[str], Column], edits: int) -> Column:
    """Whether sizes, places of what two lines share, and letter counts differ by no more than the edits allowed can explain.

    An edit changes the length and the letter counts, taken together, by two at most.
    """
    limit, longer = allowed_edits(F.greatest(a("size"), b("size")), edits), F.abs(a("size") - b("size"))
    changed = longer
    for bits in range(0, 8 * CLASSES, 8):
        x, y = (F.shiftright(side("letters"), bits).bitwiseAND(F.lit(255).cast("long")) for side in (a, b))
        changed = changed + F.least(F.abs(x - y), 256 - F.abs(x - y))
    return (longer <= limit) & (F.abs(a("place") - b("place")) <= limit) & (changed <= 2 * limit)


def _near(docs: DataFrame, distinct: DataFrame, pairs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Those of the pairs (a, b) whose lines lie within the edits allowed, stored."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("n")).distinct()
    texts = _texts(docs, distinct.join(wanted, "n", "left_semi").select("n", "at.*"), min_chars)
    x, y = (texts.toDF(side, f"{side}_line") for side in ("a", "b"))
    limit = allowed_edits(F.greatest(F.length("a_line"), F.length("b_line")), edits)
    return stored(pairs.join(x, "a").join(y, "b").where(within_edits(F.col("a_line"), F.col("b_line"), limit)).select("a", "b"))


def _similar(docs: DataFrame, distinct: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Links (a, b) that connect the different lines within the edits allowed for the longer one.

    Only lines that share a key with one of about their length, at about the same place, are read again.  Under each
    key, all are compared with the first line, or the one before them if the first is of another length, place or
    wording; what that connects needs no more links, so only lines of different groups are compared then.  The first
    line is one with many copies: versions of a text are closest to the original.  Texts follow for the pairs that sizes,
    places and letter counts leave.
    """
    key, line = F.col("key"), F.struct("n", "size", "place", "letters")
    filed = distinct.select("n", "size", "letters", F.explode("keys").alias("key")).select(
        "n", "size", "letters", F.shiftright(key, PLACE_BITS).alias("key"), key.bitwiseAND(F.lit(int(_PLACE))).cast("int").alias("place")
    )
    same = Window.partitionBy("key")
    reach = F.greatest(F.lit(edits), F.ceil(F.col("size") * (EDIT_SHARE / (1 - EDIT_SHARE))))  # edits allowed with any longer line
    for by in ("place", "size"):
        order = same.orderBy(by)
        filed = filed.withColumn("below", F.lag(by).over(order)).withColumn("above", F.lead(by).over(order))
        filed = filed.where((F.col(by) - F.col("below") <= reach) | (F.col("above") - F.col(by) <= reach)).drop("below", "above")
    placed = filed.withColumn("first", F.min(line).over(same)).withColumn("before", F.lag(line).over(same.orderBy("place", "size")))
    partner = F.when(_alike(F.col, lambda c: F.col(f"first.{c}"), edits), F.col("first.n"))
    partner = partner.when(_alike(F.col, lambda c: F.col(f"before.{c}"), edits), F.col("before.n"))
    met = _written(placed.select("n", "size", "letters", "key", "place", partner.alias("partner")))
    partners = stored(met.where("n != partner").select(F.greatest("n", "partner").alias("a"), F.least("n", "partner").alias("b")).distinct())
    to_partner = _near(docs, distinct, partners, edits, min_chars)
    groups = components(to_partner).withColumnRenamed("node", "n")
    others = met.drop("partner").join(groups, "n", "left").withColumn("group", F.coalesce("component", "n"))
    a, b = others.alias("a"), others.alias("b")
    apart = F.col("a.group") != F.col("b.group")
    alike = _alike(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"b.{c}"), edits)
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.n") > F.col("b.n")) & apart & alike)
    rest = rest.select(F.col("a.n").alias("a"), F.col("b.n").alias("b")).distinct()
    rest = stored(rest.join(partners, ["a", "b"], "left_anti"))
    return to_partner.unionByName(_near(docs, distinct, rest, edits, min_chars))


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, copy_chars: int = MIN_COPY_CHARS) -> DataFrame:
    """The rows of `docs` with repeated lines taken out of `text`, and how many lines each had and lost.

    Lines (parted by line feeds) of `min_chars` characters or more are linked if at most `edits` edits, or 5% of
    the longer line's length, apart; shorter ones of `copy_chars` or more only if equal.  Of all lines so
    connected, the one that comes first by doc_id and position stays.  New columns
    `n_lines` and `n_removed` follow those of `docs` (their names are lengthened if taken).  A null text
    stays null with no lines; rows that share a doc_id count as one document; an empty table gives an empty
    result.
    """
    shortest = min(min_chars, copy_chars)
    make_importable(docs.sparkSession)
    filed = _filed(docs, edits, min_chars, shortest)
    place = F.min(F.struct("doc", "pos", "hash")).alias("at")
    distinct = filed.groupBy("hash", "tail").agg(place, F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("size", "letters", "keys")))
    few = F.greatest(31 - F.floor(F.log2("copies")), F.lit(0))  # lines with many copies get the low numbers
    number = F.monotonically_increasing_id() + F.shiftleft(few.cast("long"), 58)
    distinct = _written(distinct.withColumn("n", number).drop("hash", "tail", "copies"))
    groups = components(_similar(docs, distinct, edits, min_chars))
    places = groups.join(distinct.select("n", "at"), F.col("node") == F.col("n"))
    first = places.groupBy("component").agg(F.min("at").alias("first"))
    later = places.join(first, "component").where("at != first")
    kept = distinct.select("n", "at.*").join(later.select("n"), "n", "left_anti")
    blocks = kept.groupBy("doc", F.floor(F.col("pos") / _BITS).cast("int").alias("block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {_BITS})")).alias("bits")
    )
    own, found = fresh(docs.columns, "kept_doc"), fresh(docs.columns, "kept_lines")
    marks = blocks.groupBy(F.col("doc").alias(own)).agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias(found))
    lines = F.split("text", "\n")

    def stays(line: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at(F.col(found), F.floor(at / _BITS).cast("int")), F.lit(0).cast("long"))
        return (F.length(line) < shortest) | (F.call_function("shiftright", bits, at % _BITS).bitwiseAND(F.lit(1).cast("long")) == 1)

    n_lines, n_removed, left = (fresh(docs.columns, n) for n in ("n_lines", "n_removed", "left_lines"))
    joined = docs.join(marks, F.col("doc_id").eqNullSafe(F.col(own)), "left").withColumn(left, F.filter(lines, stays))
    counted = joined.withColumn(n_lines, F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"))
    counted = counted.withColumn(n_removed, F.col(n_lines) - F.when(F.col("text").isNull(), 0).otherwise(F.size(left)))
    return counted.withColumn("text", F.array_join(left, "\n")).select(*docs.columns, n_lines, n_removed)


def keep_new_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, copy_chars: int = MIN_COPY_CHARS) -> DataFrame:
    """`docs` with repeated lines removed; documents that lose all their words go, `n_chars` is counted anew."""
    lost = fresh(docs.columns, "n_removed")
    cleaned = dedup_lines(docs, edits, min_chars, copy_chars).where((F.col(lost) == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(lost) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(*docs.columns)
