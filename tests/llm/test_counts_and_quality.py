import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from hearth.llm.repetition import measure
from hearth.llm.token_counts import UnigramCounter, sentencepiece_vocabulary, zipf_scores

SAMPLES = ["", " ", "a", " a  b ", "Hello, world", "tab\tand\nline", "▁▁x", "ünï 漢字 🙂🙂", "<s> </s>", "x" * 200, "aaaa aaab"]


def library_count(vocabulary, text, by_bytes):
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, by_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_match_the_tokenizer_library():
    vocabulary = sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = UnigramCounter(vocabulary)
    for text in SAMPLES:
        assert counter.count(text) == library_count(vocabulary, text, True), text


def test_ties_and_unknown_runs_match_the_tokenizer_library():
    draw = random.Random(3)
    vocabulary = [("<unk>", 0.0)] + [(p, -float(draw.randint(1, 3))) for p in ["▁", "a", "b", "ab", "ba", "aa", "▁a", "aab", "bab", "▁ba"]]
    counter = UnigramCounter(vocabulary)
    for _ in range(300):
        text = "".join(draw.choice("aab cd") for _ in range(draw.randint(0, 20)))
        assert counter.count(text) == library_count(vocabulary, text, False), text


def test_null_has_no_tokens():
    assert UnigramCounter(zipf_scores(["a"])).count(None) == 0


def brute(text):
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        text = "".join(draw.choice(["a", "bé", "#c", " ", " ", " ", "\n"]) for _ in range(draw.randint(0, 120)))
        assert measure(text)[:5] == brute(text)


@pytest.mark.parametrize(
    ("text", "kept"),
    [
        (" ".join(f"word{i}" for i in range(50)), True),
        ("too few words", False),
        ("the same five words again " * 20, False),
        (" ".join(f"word{i}###" for i in range(50)), False),
        ("\n".join(["one repeated line"] * 5 + [f"w{i} x{i}" for i in range(10)]), False),
    ],
)
def test_verdict(text, kept):
    assert measure(text)[6] is kept


def test_text_that_spells_special_pieces_is_ordinary():
    letters = ["▁", *"<0x41>s/"]
    counter = UnigramCounter(zipf_scores([f"<0x{b:02X}>" for b in range(256)] + letters))
    assert counter.count("<0x41>") == 1 + len("<0x41>")
    pieces = {piece for piece, _ in sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))}
    assert not pieces & {"<s>", "</s>", "<unk>"} and "▁the" in pieces
