import hashlib
import random
from importlib.resources import files

import numpy as np
from pyspark.sql import functions as F

from hearth.llm import decontamination
from hearth.llm.chat import chat_digests, format_chats
from hearth.llm.decontamination import Item, common_subsequence, contaminated, plain_words, word_places
from hearth.llm.language_id import identify_languages
from hearth.llm.licenses import TEXTS, scan_licenses


def test_held_out_accuracy(spark):
    draw = random.Random(1)  # made-up languages: each with syllables of its own and some shared
    syllables = {"aa": "ka ro mi tel su an", "bb": "ik or um tel sa an", "cc": "ße schu ger tel ei an"}
    rows = []
    for i in range(900):
        lang = draw.choice(list(syllables))
        words = ["".join(draw.choices(syllables[lang].split(), k=3)) for _ in range(draw.randint(5, 200))]
        rows.append((i, " ".join(words), lang))
    rows += [(1000, None, "aa"), (1001, "12 !", "aa")]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 == 0).collect()
    truth = {i: lang for i, _, lang in rows}
    judged = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in judged]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] >= 1000} == {("und", 0.0)}


def test_licences_in_other_spellings(spark):
    mit = "The text\n".join(["", ""]) + "Copyright (c) 2020 Someone\n" + TEXTS["MIT"].upper().replace(",", " ,").replace("SUBLICENSE", "sub-licence")
    rows = [(1, mit.replace("The text\n", "")), (2, TEXTS["MIT"] + " More."), (3, "Words.\nReleased under the MIT Licence!\nlicensed under CC-BY-NC 4.0"), (4, None)]
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, [])}


def test_whole_licence_files_with_titles(spark):
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License"}
    rows = [(name, f"{title}\n\nCopyright (c) 2021, Someone\nAll rights reserved.\n{TEXTS[name]}\n") for name, title in titles.items()]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in got} == {name: name for name in titles}


def test_long_licences_are_known_whole(spark):
    texts = {p.name.removesuffix(".txt"): p.read_text(encoding="utf-8") for p in (files("hearth.llm") / "license_texts").iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"} <= set(texts)
    rows = list(texts.items()) + [("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Someone"))]
    rows += [("GPL-3.0", texts["GPL-3.0"].partition("How to Apply")[0]), ("BSD-3-Clause", "BSD 3-Clause License\n" + TEXTS["BSD-3-Clause"])]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in got if r["doc_id"] != r["license"]] == []


def test_chats_read_back(spark):
    draw = random.Random(3)  # made-up turns full of what the marks are made of
    bits = ["\\", "<|", "end|>", "\n", "<|end|>", "\n<|next|>\n", "<|start|>user\n", "é", " ", "x", "%3C"]
    chats = {c: [(t, draw.choice(["user", "assistant", "a%<b\nc"]), "".join(draw.choices(bits, k=draw.randint(0, 9)))) for t in range(draw.randint(1, 9))] for c in range(200)}
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat_digests(turns).collect():
        chat = chats[r["conv_id"]]
        loss = "".join(text for _, role, text in chat if role == "assistant")
        assert r["n_turns"] == len(chat)
        assert r["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for _, role, text in chat))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss))
    first = format_chats(turns.where("conv_id = 0")).first()
    assert first["formatted"] == "".join(p["text"] for p in first["parts"])
    assert first["formatted"].count("<|start|>") - first["formatted"].count("\\<|start|>") == sum(
        k == 0 or chats[0][k - 1][1] != turn[1] for k, turn in enumerate(chats[0])
    )


def test_common_subsequence_matches_brute_force():
    draw = random.Random(4)
    for _ in range(200):
        a, b = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(word_places(a), len(a), b) == table[-1, -1]


def test_copied_and_reworded_items_are_found(spark):
    draw = random.Random(5)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(5000)]
    text = lambda n: " ".join(draw.choice(common) if draw.random() < 0.6 else draw.choice(rare) for _ in range(n))
    items = [(i, text(draw.randint(12, 90)) + ". Answer " + text(4)) for i in range(60)]
    docs, planted = [], set()
    for d in range(900):
        body = text(draw.randint(0, 400)).split(" ")
        if d % 10 == 0:
            item, words = draw.randrange(60), None
            words = items[item][1].split(" ")
            if d % 20 == 0:  # every ninth word replaced, but not the answer
                words = [draw.choice(rare) if k % 9 == 4 and k < len(words) - 5 else w for k, w in enumerate(words)]
            at = draw.randint(0, len(body))
            body[at:at] = [w.upper() + "," for w in words]
            planted.add((d, item))
        docs.append((d, " ".join(body)))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(got & planted) >= 0.97 * len(planted)
    assert not got - planted


def test_items_know_their_answer():
    assert Item(1, "What is it? It is a cat.").answer == plain_words("it is a cat")


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    fitted, fit = [], decontamination.latent_space

    def counted(docs, weights):
        fitted.append(docs.count())
        return fit(docs, weights)

    monkeypatch.setattr(decontamination, "latent_space", counted)
    item = "which river runs through the old town and under the seven stone bridges. the amber river"
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, f"so {item} it is").otherwise(F.concat(F.lit("old stone "), "id")).alias("text"))
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(7, 1)]
    assert fitted == [20_000]


def test_each_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        reads.add(1)
        return text

    item = "which river runs through the old town and under the seven stone bridges. the amber river"
    docs = spark.createDataFrame([(k, item if k == 3 else f"old stone {k}") for k in range(50)], "doc_id long, text string")
    found = contaminated(docs.withColumn("text", seen("text")), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(3, 1)]
    assert reads.value == 50
