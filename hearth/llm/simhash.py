"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.text import byte_words, fresh
from hearth.session import make_importable, stored

SHINGLE, MAX_BITS, SEED = 3, 2, 42
#: Shingles whose bits are counted at once: bounds the memory that a very long text takes.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased.  A text of fewer words than a shingle has is one shingle.
    """
    words = byte_words(text, lower=True)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        part = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint as a long (its 64 bits, two's complement)."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(hashed, "long")(text)


def links_within(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints in column `fp` lying `max_bits` or fewer bits apart.

    Every fingerprint is filed under each value in the small Hamming ball around it, half as wide as the
    distance sought: two fingerprints within the distance meet under a value between them, and all that
    meet there are within the distance.  A value's table entry can hold no more fingerprints than its ball
    has members (65 for two bits), so each is linked to the entry's smallest, not to all others: a group of
    thousands of near copies gives links in proportion to its size.  Each link's full distance is verified.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    near = F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("fp").bitwiseXOR(m))
    met = prints.select("fp", F.explode(near).alias("entry"))
    least = F.min("fp").over(Window.partitionBy("entry"))
    found = met.withColumn("least", least).where("fp != least").select(F.col("fp").alias("a"), F.col("least").alias("b"))
    return found.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: components of documents linked within `max_bits`.

    component_id is the smallest doc_id reachable over links, the document's own included.  Documents with
    equal fingerprints are one node, so groups of copies are never expanded into pairs.  Null and empty
    texts share fingerprint zero.  Rows with a null doc_id take part, but name no component unless it has
    no other document; repeated rows stay.  An empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = components(links_within(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = firsts.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    heads = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.select("fp", "component").join(heads, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs` that head their component: one document of every group of near copies."""
    heads = near_duplicates(docs, shingle, max_bits).select("component_id").distinct()
    key = fresh(docs.columns, "component_id")
    heads = heads.withColumnRenamed("component_id", key)
    return docs.join(heads, F.col("doc_id").eqNullSafe(F.col(key)), "left_semi")
