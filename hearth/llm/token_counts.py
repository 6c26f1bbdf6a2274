"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import make_importable

#: Marks the start of a word in the vocabulary; a space in the text.
WORD_START = "▁"
#: How far below the vocabulary's lowest score a character without a piece of its own lies.
UNKNOWN_PENALTY = 10.0
#: Counts remembered in each Python worker, and the longest word that is.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 64


def zipf_scores(pieces: list[str]) -> list[tuple[str, float]]:
    """Log-probabilities for pieces listed from common to rare: probability falls as one over the rank."""
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return [(piece, -math.log(rank * total)) for rank, piece in enumerate(pieces, 1)]


def sentencepiece_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model in their order, scored by rank (see `zipf_scores`).

    Control and unknown pieces are left out: text that spells them is ordinary text.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scored = zipf_scores([model.id_to_piece(i) for i in range(model.get_piece_size())])
    return [pair for i, pair in enumerate(scored) if not (model.is_control(i) or model.is_unknown(i))]


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text.

    The text is cut before each word start.  Within a word, an Aho-Corasick automaton lists all pieces that
    end at each character, and one pass keeps, per character, the best score up to there and its number of
    pieces.  Of equal scores the one whose last piece is longest wins.  A character that no one-character
    piece covers may also stand alone, `UNKNOWN_PENALTY` below the lowest score: it counts as its UTF-8
    bytes if the vocabulary has a piece for each byte (<0x00> to <0xFF>), which then match no text; else a
    run of such characters counts as one.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        pieces, of_bytes = {piece for piece, _ in vocabulary}, {f"<0x{b:02X}>" for b in range(256)}
        self.by_bytes = of_bytes <= pieces
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and not (self.by_bytes and piece in of_bytes):
                self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.remembered = functools.lru_cache(REMEMBERED)(self.count_word)

    def count_word(self, word: str) -> int:
        """Pieces of one word, which is segmented by itself."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.found.iter(word):
            ending[end].append(piece)  # longest first
        best, pieces, open_run = [0.0], [0], [False]
        for at, char in enumerate(word):
            top, count, run = None, 0, False
            for length, score in ending[at]:
                start = at + 1 - length
                if top is None or best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
            if char not in self.single and (top is None or best[at] + self.unknown > top):
                top, run = best[at] + self.unknown, True
                count = pieces[at] + (len(char.encode("utf-8")) if self.by_bytes else not open_run[at])
            best.append(top)
            pieces.append(count)
            open_run.append(run)
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; null and empty texts have none."""
        if not text:
            return 0
        marked = text.replace(" ", WORD_START)
        words = marked.split(WORD_START)[marked.startswith(WORD_START) :]
        remembered, count_word = self.remembered, self.count_word
        return sum(
            remembered(WORD_START + w) if len(w) < REMEMBERED_CHARS else count_word(WORD_START + w) for w in words
        )


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) of every row of `docs`, each over its whole text.

    The vocabulary (a tokenizer's, so of bounded size) is sent to the workers once.  Null and empty texts
    have 0 tokens; repeated rows are counted each; an empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(sent.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(counted, "long")("text").alias("n_tokens"))
