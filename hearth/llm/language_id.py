"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.session import make_importable

#: Bytes in a window; texts are read window by window to their end.
WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: At most about so many texts of each language are learned from, one window of each.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS, BATCH, RATE, SEED = 12, 64, 0.01, 7
UNKNOWN = "und"
#: Windows scored at once: what they need stays in the processor's cache.
CHUNK = 128


@dataclass
class Network:
    """Filters as one table per byte of their width, then a linear layer over their largest responses."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    weights: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response in each window, and where it was."""
        best, places = [], []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            response = sum(table[k][windows[:, k : k + n]] for k in range(len(table)))
            places.append(response.argmax(1))
            best.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), places

    def paired(self) -> list[list[np.ndarray]]:
        """The filter tables by pairs of bytes, which halves the look-ups."""
        out = []
        for table in self.filters:
            pairs = [(a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(table[::2], table[1::2])]
            out.append(pairs + [table[-1]] * (len(table) % 2))
        return out

    def log_probabilities(self, windows: np.ndarray, paired: list[list[np.ndarray]]) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), CHUNK):
            part = windows[at : at + CHUNK]
            pairs = part[:, :-1].astype(np.int32) << 8 | part[:, 1:]
            best = []
            for tables, width in zip(paired, WIDTHS):
                n = WINDOW - width + 1
                response = tables[0][pairs[:, :n]]
                for k, table in enumerate(tables[1:], 1):
                    response += table[pairs[:, 2 * k : 2 * k + n] if len(table) > 256 else part[:, 2 * k : 2 * k + n]]
                best.append(response.max(1))
            out[at : at + CHUNK] = log_softmax(np.maximum(np.concatenate(best, 1), 0) @ self.weights + self.bias)
        return out


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def as_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of bytes (the last one filled up with zeros), and the windows of each."""
    coded = [t.encode("utf-8") for t in texts]
    counts = np.array([max(1, -(-len(c) // WINDOW)) for c in coded], np.int64)
    padded = b"".join([c.ljust(n * WINDOW, b"\0") for c, n in zip(coded, counts.tolist())])
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def train(texts: list[str], labels: list[str]) -> Network:
    """Fit a network to one window of each text by Adam; the same rows in any order give the same network."""
    rows = sorted(zip(texts, labels))
    windows = as_windows([t.encode("utf-8")[:WINDOW].decode("utf-8", "ignore") for t, _ in rows])[0]
    languages = sorted({label for _, label in rows})
    wanted = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for _, label in rows]]
    draw = np.random.default_rng(SEED)
    normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    net = Network(languages, [normal(w, 256, FILTERS) for w in WIDTHS], normal(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            x, y = windows[order[at : at + BATCH]], wanted[order[at : at + BATCH]]
            pooled, places = net.pooled(x)
            error = (np.exp(log_softmax(pooled @ net.weights + net.bias)) - y) / len(x)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for i, (table, place) in enumerate(zip(net.filters, places)):
                slope, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table)):  # only the winning place of each filter learns
                    np.add.at(slope[k], (np.take_along_axis(x, place + k, 1), np.arange(FILTERS)), own)
                slopes.append(slope)
            step += 1
            for v, g, m, s in zip(values, [*slopes, pooled.T @ error, error.sum(0)], means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """Train on a bounded sample of `labelled` (doc_id, text, lang): one window from each text drawn.

    Returns None if there is nothing to learn from.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = drawn.select(F.substring("text", start, F.lit(WINDOW)).alias("text"), "lang").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def predicted(text: Column, network: Network | None) -> Column:
    """A struct (lang_pred, score) for each text: the likeliest language over all its windows."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        paired = network and network.paired()
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            readable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            if network and readable:
                windows, counts = as_windows([texts.iloc[i] for i in readable])
                chances = network.log_probabilities(windows, paired)
                mean = np.add.reduceat(chances, np.cumsum(counts) - counts, axis=0) / counts[:, None]
                shares = np.exp(log_softmax(mean))
                out.loc[readable, "lang_pred"] = [network.languages[k] for k in shares.argmax(1)]
                out.loc[readable, "score"] = shares.max(1).astype(float)
            yield out

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row, from its whole text alone.

    The network is trained on labelled rows for which `held_out` is false.  A null text or one without a
    letter gets `und` and score 0, as does every text if no row is labelled.  Repeated rows are judged each;
    an empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    network = learn(docs.where(~held_out).select("doc_id", "text", "lang"))
    judged = docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), network).alias("p"))
    return judged.select("doc_id", "held_out", "p.*")
