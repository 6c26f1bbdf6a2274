import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearth.llm.packing import pack, plan, read_tokenizer, slices
from hearth.llm.sharding import balanced, best_fit, shard_documents


@pytest.mark.parametrize("sequence", [8, 100, 2048])
def test_plan_places_every_piece_tightly(sequence):
    draw = random.Random(sequence)
    histogram = Counter(min(sequence, 1 + int(draw.expovariate(3 / sequence))) for _ in range(5000))
    groups = plan(dict(histogram), sequence)
    placed = Counter()
    for items, repeats in groups:
        assert sum(length * n for length, n in items) <= sequence
        for length, n in items:
            placed[length] += n * repeats
    assert placed == histogram
    least = -(-sum(length * n for length, n in histogram.items()) // sequence)
    assert sum(repeats for _, repeats in groups) <= 1.01 * least + 1


def test_packed_pieces_read_back(spark):
    definition = read_tokenizer(os.environ["TOKENIZER_DIR"])
    draw = random.Random(2)
    words = ["Thing", "l'eau", "x.", "3.5,", "É…", "<|endoftext|>", "don't", " ", "漢字", "İx", "a\tb", "\n", "iner***", "?!", "Áb"]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([0, 3, 40, 900, 2500])))) for i in range(40)] + [(99, None)]
    tokenizer = Tokenizer.from_str(definition)
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in rows}
    got, seats = pack(spark.createDataFrame(rows, "doc_id long, text string"), definition).collect(), defaultdict(list)
    for r in got:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 2048 * r["piece"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        seats[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in got) == sum(map(len, ids.values()))
    for places in seats.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_best_fit_matches_a_plain_search():
    draw = random.Random(4)
    for _ in range(50):
        sizes = sorted((draw.randint(1, 60) for _ in range(40)), reverse=True)
        bins = []
        for size in sizes:
            fits = [b for b in bins if b >= size]
            if fits:
                bins.remove(min(fits))
            bins.append((min(fits) if fits else 100) - size)
        opened, runs = best_fit(sorted(Counter(sizes).items(), reverse=True), 100)
        assert opened == len(bins) and sum(n for *_, n in runs) == len(sizes)


def test_groups_larger_than_a_share_stand_alone():
    runs = balanced([(1000, 1), (10, 40), (1, 50)], 5)
    filled = Counter()
    for at, shard, n in runs:
        filled[shard] += n * (1000, 10, 1)[at]
    assert sorted(filled.values())[3:] == [113, 1000] and sum(filled.values()) == 1450


def test_shards_are_even_and_keep_groups_whole(spark):
    draw = random.Random(6)
    rows = [(i, "é" * draw.randint(0, 90) + str(draw.randint(0, 1500))) for i in range(3000)] + [(i, "copy") for i in range(4000, 4100)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    texts, homes, sizes, slots = dict(rows), defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 1 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode())
        homes[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) and all(len(h) == 1 for h in homes.values())
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 0.001 * max(sizes.values()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_megabytes_of_text_are_encoded_at_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a" * (3 << 20)] * 3})
    assert [part.num_rows for part in slices(batch)] == [1, 1, 1]
