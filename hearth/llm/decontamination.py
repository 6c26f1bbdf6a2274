"""Finding documents that hold benchmark items, copied or reworded."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import fresh
from hearth.session import make_importable, stored, work_dir

#: Passages are windows of two neighbouring chunks of so many words.
CHUNK = 16
#: Leading directions of the latent space, those added while they are sought, and how often they are refined.
RANK, OVERSAMPLE, PASSES = 32, 8, 2
#: Random directions that stand for all that the leading ones leave out.
REST = 64
#: Words in over a third of the documents weigh less than this.  They are left out of the vectors, but for
#: items that have fewer than so many weightier words.
COMMON_IDF, TELLING_WORDS = 1.0, 4
LEAST_IDF = 0.1
#: Passages at least this close to a part of an item are compared with it word by word.
MIN_COSINE = 0.45
#: An item is copied if so much of it appears in order, reworded if so much does and its answer is there.
COPIED, REWORDED, ANSWERED = 0.8, 0.6, 0.8
#: Items with fewer words can't be told from chance.
MIN_ITEM_WORDS = 8
#: Items searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
#: Words of documents scored at once, and the parts of items they are scored against.
SLICE_WORDS, PARTS_AT_ONCE = 1 << 16, 1 << 12
_TO_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8").translate(_TO_SPACES).split()


def common_subsequence(places: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence of an item and `words`.

    `places` has, for each word of the item, a bit for each of its positions; `size` is the item's length.
    """
    open_ = full = (1 << size) - 1
    for word in words:
        hit = open_ & places.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return size - open_.bit_count()


def word_places(words: list[bytes]) -> dict[bytes, int]:
    places: dict[bytes, int] = {}
    for k, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << k
    return places


@dataclass
class Item:
    """A benchmark item: its words, and those of its last sentence, which holds the answer."""

    item_id: int
    text: str
    words: list[bytes] = field(init=False)
    answer: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.words = plain_words(self.text)
        sentences = [s for s in self.text.replace("?", ".").replace("\n", ".").split(".") if plain_words(s)]
        self.answer = plain_words(sentences[-1]) if sentences else []
        self.places, self.answer_places = word_places(self.words), word_places(self.answer)

    def check(self, words: list[bytes]) -> tuple[float, bool]:
        """Share of the item that appears in `words` in order, and whether its answer does."""
        share = common_subsequence(self.places, len(self.words), words) / len(self.words)
        answer = common_subsequence(self.answer_places, len(self.answer), words) >= ANSWERED * len(self.answer)
        return share, answer


def in_chunks(words: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(row, chunk) of each word that has a row, the first chunk of each text, and how many chunks there are.

    `words` are the numbers of the words of texts of these `sizes`; an empty chunk follows each text.
    """
    counts = -(-sizes // CHUNK) + 1
    firsts, row = np.cumsum(counts) - counts, rows[words]
    known = np.flatnonzero(row >= 0)
    text = np.repeat(np.arange(len(sizes)), sizes)[known]
    return row[known], firsts[text] + (known - (np.cumsum(sizes) - sizes)[text]) // CHUNK, firsts, int(counts.sum())


def chunk_sums(space: np.ndarray, row: np.ndarray, chunk: np.ndarray, n: int) -> np.ndarray:
    """For each of `n` chunks the sum of the rows of `space` for its words."""
    vectors = np.zeros((n, space.shape[1]), np.float32)
    if len(row):
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        vectors[chunk[starts]] = np.add.reduceat(space[row], starts, axis=0)
    return vectors


class Passages:
    """Vectors of passages: sums of the rows of `space` for their words; `rows` has each word's row, or -1."""

    def __init__(self, rows: np.ndarray, space: np.ndarray):
        self.rows, self.space = rows, space

    def windows(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of all passages (each chunk with the next), and the first of each text."""
        row, chunk, firsts, n = in_chunks(words, sizes, self.rows)
        vectors = chunk_sums(self.space, row, chunk, n)
        vectors[:-1] += vectors[1:]
        return vectors, firsts


def slices(texts: Iterator[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Runs of texts as words, each of about SLICE_WORDS words, with the number of the first text."""
    first, run, size = 0, [], 0
    for k, text in enumerate(texts):
        run.append(plain_words(text))
        size += len(run[-1])
        if size >= SLICE_WORDS:
            yield first, run
            first, run, size = k + 1, [], 0
    if run:
        yield first, run


def known_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, words): for each text the numbers of its words, -1 for those that have none; stored."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text").to_pylist()):
                ends = np.cumsum([0, *map(len, texts)])
                known = np.fromiter(map(numbers.get, chain.from_iterable(texts), repeat(-1)), np.int32, int(ends[-1]))
                words = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(known))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), words], ["doc_id", "words"])

    path, schema = work_dir(docs.sparkSession, "known_words"), "doc_id long, words array<int>"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], rows: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of `known_words` in runs of about SLICE_WORDS words, with all their words and each text's number of words.

    With `rows`, only words that have a row there count towards the length of a run.
    """
    for batch in batches:
        sizes = pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        if rows is not None:
            ends = np.cumsum(np.append(0, rows[batch.column("words").flatten().to_numpy()] >= 0))[ends]
        bounds = np.flatnonzero(np.diff(ends // SLICE_WORDS)) + 1
        for first, end in zip([0, *bounds.tolist()], [*bounds.tolist(), len(sizes)]):
            if first < end:
                part = batch.slice(first, end - first)
                yield part, part.column("words").flatten().to_numpy(), sizes[first:end]


def word_weights(known: DataFrame, n_words: int) -> np.ndarray:
    """Inverse document frequency, over all texts, of each of the numbered words; 0 if there is no text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(n_words + 1, np.int64), 0
        for _, words, sizes in runs(batches):
            pairs = np.sort(np.repeat(np.arange(len(sizes)) * (n_words + 1), sizes) + words + 1)
            found += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % (n_words + 1), minlength=n_words + 1)
            n += len(sizes)
        found[0] = n
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used - 1), pa.array(found[used])], ["word", "n"])

    counts = known.select("words").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seen = np.zeros(n_words + 1, np.int64)
    for r in counts.collect():
        seen[r["word"]] = r["n"]  # -1, the last, stands for all texts
    return np.maximum(LEAST_IDF, np.log((seen[-1] + 1) / (seen[:-1] + 1))) if seen[-1] else np.zeros(n_words)


def telling(weights: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
    """The weights, 0 for common words, except those of items (as numbers of words) that have little else."""
    kept = weights >= COMMON_IDF
    poor = [words for words in items if np.count_nonzero(kept[np.unique(words)]) < TELLING_WORDS]
    kept[np.concatenate([np.zeros(0, np.int64), *poor])] = True
    return np.where(kept, weights, 0)


def latent_space(known: DataFrame, weights: np.ndarray, rank: int = RANK) -> Passages:
    """Fit the latent space of the TF-IDF passages of all texts by a distributed randomised SVD.

    Starting from random directions, each pass multiplies them by the passage matrix and its transpose: every
    task sums its own passages' part, and Spark adds up the parts by word.  The leading directions bring words
    together that occur together.  Words too rare for them are what sets most texts apart, so the rest of each
    passage is kept as well, projected on random directions.  Words of weight 0 are left out.
    """
    used = np.flatnonzero(weights)
    rows = np.full(len(weights) + 1, -1)  # the last is for words without a number
    rows[used] = np.arange(len(used))
    idf = weights[used].astype(np.float32)[:, None]
    width = min(rank + OVERSAMPLE, len(used))
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(used), width)))[0]

    def multiplied(basis: np.ndarray) -> np.ndarray:
        space = (idf * basis).astype(np.float32)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(space), width))
            for _, words, sizes in runs(batches, rows):
                row, chunk, _, n = in_chunks(words, sizes, rows)
                if not len(row):
                    continue
                vectors = chunk_sums(space, row, chunk, n)
                vectors[:-1] += vectors[1:]
                back = vectors.copy()  # a word counts in the passage that starts with its chunk and the one before
                back[1:] += vectors[:-1]
                order = np.argsort(row.astype(np.min_scalar_type(len(space))), kind="stable")  # short numbers sort much faster
                starts = np.flatnonzero(np.diff(row[order], prepend=-1))
                total[row[order][starts]] += np.add.reduceat(back[chunk[order]], starts, axis=0)
            own = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(total[own, k]) for k in range(width))], ["word", *columns])

        columns = [f"c{k}" for k in range(width)]
        parts = known.select("words").mapInArrow(part, "word long, " + ", ".join(f"{c} double" for c in columns))
        sums = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        out = np.zeros((len(space), width))
        out[sums["word"].to_numpy(np.int64)] = sums[columns].to_numpy()
        return idf * out

    for _ in range(PASSES):
        basis = np.linalg.qr(multiplied(basis))[0]
    turn = np.linalg.eigh(basis.T @ multiplied(basis))[1]
    leading = basis @ turn[:, ::-1][:, :rank]
    rest = np.random.default_rng(1).normal(size=(len(used), REST)) / math.sqrt(REST)
    rest -= leading @ (leading.T @ rest)
    return Passages(rows, (idf * np.hstack([leading, rest])).astype(np.float32))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Search:
    """Looks for items in texts; both come as numbers of words, of which `vocabulary` has the words."""

    def __init__(self, passages: Passages, items: list[Item], vocabulary: list[bytes], numbered: list[np.ndarray]):
        self.passages, self.items, self.vocabulary = passages, items, vocabulary
        sizes = np.array([len(words) for words in numbered])
        parts, firsts = passages.windows(np.concatenate(numbered), sizes)
        owner = np.repeat(np.arange(len(items)), np.diff(firsts, append=len(parts)))
        start = (np.arange(len(parts)) - firsts[owner]) * CHUNK
        whole = (start + CHUNK < sizes[owner]) | (start == 0)  # not the last half alone
        self.parts, self.owner, self.start = unit(parts[whole]), owner[whole], start[whole]

    def close(self, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, part of an item, cosine) of all that are close."""
        vectors = unit(vectors)
        for at in range(0, len(self.parts), PARTS_AT_ONCE):
            cosines = vectors @ self.parts[at : at + PARTS_AT_ONCE].T
            found = np.flatnonzero(cosines >= MIN_COSINE)
            windows, parts = np.divmod(found, cosines.shape[1])
            yield from zip(windows.tolist(), (parts + at).tolist(), cosines.ravel()[found].tolist())

    def find(self, words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, float, float, bool]]:
        """(text's place, item_id, cosine, share, answered) for each item that a text holds."""
        vectors, begins = self.passages.windows(words, sizes)
        ends = np.cumsum(sizes)
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for window, part, cosine in self.close(vectors):
            text = int(np.searchsorted(begins, window, side="right")) - 1
            item, first, end = self.items[self.owner[part]], int(ends[text] - sizes[text]), int(ends[text])
            at = first + (window - int(begins[text])) * CHUNK - int(self.start[part])
            around = words[max(first, at - CHUNK) : max(first, min(end, at + len(item.words) + CHUNK))]
            share, answered = item.check([self.vocabulary[word] for word in around.tolist() if word >= 0])
            if share >= COPIED or share >= REWORDED and answered:
                found, key = (share, cosine, answered), (text, int(self.owner[part]))
                best[key] = max(best.get(key, found), found)
        for (text, item), (share, cosine, answered) in best.items():
            yield text, self.items[item].item_id, cosine, share, answered


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, share, answered) for every benchmark item that a document holds.

    Documents and items are cut into overlapping passages of 32 words.  Passages close to a part of an item in
    a latent space are compared with the item by their longest common subsequence of words: the item is there
    if at least 80% of it appears in order, or 60% and its last sentence (the answer).  Word weights and
    the latent space come from all documents, and all are searched whole.  Items
    are held in memory ITEMS_PER_PASS at a time.  Null texts hold nothing; items of under 8 words are left out;
    repeated rows give repeated results; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    make_importable(spark)
    schema = "doc_id long, item_id long, cosine double, share double, answered boolean"
    result, names = spark.createDataFrame([], schema), ["doc_id", "item_id", "cosine", "share", "answered"]
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text").collect()
        items = [i for i in (Item(r["item_id"], r["text"] or "") for r in rows) if len(i.words) >= MIN_ITEM_WORDS]
        vocabulary = sorted({word for item in items for word in item.words})
        if not vocabulary:
            continue
        numbers = {word: k for k, word in enumerate(vocabulary)}
        numbered = [np.array([numbers[word] for word in item.words]) for item in items]
        known = known_words(docs, numbers)
        weights = telling(word_weights(known, len(vocabulary)), numbered)
        if not weights.any():
            continue
        sent = spark.sparkContext.broadcast(Search(latent_space(known, weights), items, vocabulary, numbered))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for texts, words, sizes in runs(batches):
                found = list(sent.value.find(words, sizes))
                if found:
                    text, *columns = zip(*found)
                    kinds = [pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays([texts.column("doc_id").take(pa.array(text)), *map(pa.array, columns, kinds)], names)

        result = result.unionByName(known.mapInArrow(search, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    key = fresh(docs.columns, "found_doc")
    found = stored(contaminated(docs, benchmark).select(F.col("doc_id").alias(key)).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(key)), "left_anti")
