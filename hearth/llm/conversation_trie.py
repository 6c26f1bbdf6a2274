"""The tree of turns that conversations begin with: who shares which beginning, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import make_importable, stored

#: Turns that one shard's tree holds, about: bounds a Python worker's memory.
SHARD_TURNS = 400_000
#: Rows sent back to Spark at once.
OUTPUT_ROWS = 50_000
#: Conversation ids written into one text at a time: 2 to this power.
ID_BITS = 16

NODE = "depth int, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns) of every conversation, stored: its turns in order, each as an id and its text's UTF-8 bytes.

    Equal turns (role and text) have equal ids.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    keyed = turns.select("conv_id", "turn", key.alias("key"), F.octet_length(text).alias("size"))
    known = stored(keyed.select("key").distinct().withColumn("id", F.monotonically_increasing_id()))
    row = F.struct("turn", "key", "id", "size")
    gathered = keyed.join(known, "key").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    sequences = gathered.select("conv_id", F.transform("rows", lambda r: F.struct(r["id"].alias("id"), r["size"].alias("size"))).alias("turns"))
    if conv_ids is not None:
        every = conv_ids.select(F.col("conv_id").alias("every_id")).distinct()
        joined = every.join(sequences, F.col("every_id").eqNullSafe(F.col("conv_id")), "left")
        sequences = joined.select(F.col("every_id").alias("conv_id"), F.coalesce("turns", F.expr("array()")).alias("turns"))
    return stored(sequences)


def _least(a, b):
    """The smaller of two ids; null only if both are."""
    return b if a is None else a if b is None else min(a, b)


class TurnTree:
    """A ternary search tree over turn ids.

    A node's `inner` link leads to the turns that follow it, themselves a binary search tree over `lower` and
    `higher`; 0 (the root, which has no turn) means no link.  A node is always made after the one it follows.
    """

    def __init__(self):
        self.turn, self.size, self.above, self.depth = [-1], [0], [0], [0]
        self.lower, self.higher, self.inner = [0], [0], [0]
        self.members, self.first, self.first_end = [0], [None], [None]

    def _follow(self, node: int, turn: int, size: int) -> int:
        holder, links = node, self.inner
        while at := links[holder]:
            if self.turn[at] == turn:
                return at
            holder, links = at, self.lower if turn < self.turn[at] else self.higher
        links[holder] = at = len(self.turn)
        for column, value in (
            (self.turn, turn), (self.size, size), (self.above, node), (self.depth, self.depth[node] + 1), (self.lower, 0),
            (self.higher, 0), (self.inner, 0), (self.members, 0), (self.first, None), (self.first_end, None),
        ):
            column.append(value)
        return at

    def insert(self, turns: list[int], sizes: list[int], members: int, first) -> int:
        """Add a sequence that so many conversations have, the smallest of them `first`; returns its last node."""
        node = 0
        for turn, size in zip(turns, sizes):
            node = self._follow(node, turn, size)
        self.members[node] += members
        self.first[node] = self.first_end[node] = _least(self.first_end[node], first)
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root down to `node`."""
        nodes = [node]
        while node:
            node = self.above[node]
            nodes.append(node)
        return nodes[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that each number comes before those on either side of it: keeps search trees balanced."""
    spans = [(0, n)]
    while spans:
        start, stop = spans.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(middle + 1, stop), (start, middle)]


def shard_nodes(turns: list[list[int]], sizes: list[list[int]], members: list[int], firsts: list) -> Iterator[tuple]:
    """The tree nodes of one range of sorted sequences.

    The first and the last sequence's nodes may go on in the neighbouring ranges.  They come with their `place`
    among these and count only what lies under their other descendants.
    """
    tree, ends = TurnTree(), {}
    for at in medians_first(len(turns)):
        ends[at] = tree.insert(turns[at], sizes[at], members[at], firsts[at])
    shared = {node: place for place, node in enumerate(dict.fromkeys(tree.path(ends[0]) + tree.path(ends[len(turns) - 1])))}
    children, leaves, saved = ([0] * len(tree.turn) for _ in range(3))
    for node in range(len(tree.turn) - 1, 0, -1):  # each node after all that follow it
        above = tree.above[node]
        tree.members[above] += tree.members[node]
        tree.first[above] = _least(tree.first[above], tree.first[node])
        if node not in shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for node in [*shared, *(n for n in range(len(tree.turn)) if n not in shared)]:
        above = tree.above[node] if node else None
        yield (
            shared.get(node), shared.get(above), tree.first[node], None if above in shared or above is None else tree.first[above],
            tree.first_end[node], tree.turn[node], tree.size[node], tree.depth[node], tree.members[node], children[node], leaves[node], saved[node],
        )


class SharedNode:
    """A node that several ranges have a part of."""

    def __init__(self, row: dict):
        self.turn, self.size, self.depth, self.parts = row["turn"], row["size"], row["depth"], []
        self.first = self.first_end = None
        self.members = self.children = self.leaves = self.saved = 0

    def add(self, row: dict) -> None:
        self.parts.append((row["shard"], row["place"], row["parent_place"]))
        self.first, self.first_end = _least(self.first, row["conv_id"]), _least(self.first_end, row["end_id"])
        self.members += row["n_convs"]
        self.children += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]

    def close(self, above: SharedNode | None) -> Iterator[tuple]:
        """Hand the totals on to the node above; one row per part, the first of them for the whole node."""
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * self.size
        if above:
            above.children += 1
            above.leaves += self.leaves
            above.saved += self.saved
        for n, (shard, place, parent_place) in enumerate(self.parts):
            yield (
                shard, place, parent_place, n == 0, self.first, self.first_end,
                self.depth, self.members, self.children, self.leaves, self.saved,
            )


def merged_nodes(rows: Iterator[dict]) -> Iterator[tuple]:
    """The ranges' shared nodes put together.  Rows come by range and place, so only one path is open at a time."""
    path: list[SharedNode] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            yield from node.close(path[-1] if path else None)

    for row in rows:
        depth = row["depth"]
        if len(path) <= depth or path[depth].turn != row["turn"]:
            yield from close(depth)
            path.append(SharedNode(row))
        path[depth].add(row)
    yield from close(0)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """`rows` in batches of bounded size."""
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _fields(names: str, id_type: pa.DataType) -> pa.Schema:
    """An Arrow schema of longs, but for ids and those said to be otherwise."""
    kinds = {"id": id_type, "int": pa.int32(), "bool": pa.bool_()}
    return pa.schema([(name, kinds.get(kind, pa.int64())) for name, _, kind in (n.partition(":") for n in names.split())])


def sequence_tree(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of `conversation_tree`, from the result of `turn_sequences`.

    Equal sequences are counted first, then dealt by ranges, so that conversations with one beginning spread
    over tasks.  Each range becomes a tree of its own.  What ranges share is at most two paths each; these are
    put together in order, with one path in memory.
    """
    spark = sequences.sparkSession
    make_importable(spark)
    distinct = stored(sequences.groupBy("turns").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first")))
    held = distinct.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // shard_turns))
    id_type = sequences.schema["conv_id"].dataType.simpleString()

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, sizes, members, firsts, shard, schema = [], [], [], [], None, None
        for batch in filter(len, batches):
            column = batch.column("turns")
            inner, ends = column.flatten(), column.value_lengths().to_numpy(zero_copy_only=False).cumsum().tolist()
            ids, bytes_ = inner.field("id").to_pylist(), inner.field("size").to_pylist()
            for start, stop in zip([0, *ends], ends):
                turns.append(ids[start:stop])
                sizes.append(bytes_[start:stop])
            members += batch.column("members").to_pylist()
            firsts += batch.column("first").to_pylist()
            shard = batch.column("shard")[0].as_py()
            schema = _fields(
                "shard:int place:int parent_place:int conv_id:id parent_id:id end_id:id turn size:int depth:int "
                "n_convs n_children n_leaves saved_tokens", batch.column("first").type,
            )
        if turns:
            yield from _batches(((shard, *node) for node in shard_nodes(turns, sizes, members, firsts)), schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in filter(len, batches):
            rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
            schema = _fields(
                "shard:int place:int parent_place:int head:bool conv_id:id end_id:id depth:int n_convs n_children n_leaves saved_tokens",
                first.column("conv_id").type,
            )
            yield from _batches(merged_nodes(rows), schema)

    ranged = distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns").withColumn("shard", F.spark_partition_id())
    parts = stored(ranged.mapInArrow(
        built, f"shard int, place int, parent_place int, conv_id {id_type}, parent_id {id_type}, end_id {id_type}, turn long, size int, {NODE}"
    ))
    open_paths = parts.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
    joined = stored(open_paths.mapInArrow(
        merged, f"shard int, place int, parent_place int, head boolean, conv_id {id_type}, end_id {id_type}, {NODE}"
    ))
    columns = ["shard", "parent_place", "conv_id", "parent_id", "end_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    heads = joined.where("head").withColumn("parent_id", F.lit(None).cast(id_type))
    nodes = parts.where("place is null").select(columns).unionByName(heads.select(columns))
    names = joined.select(F.col("shard").alias("of_shard"), F.col("place").alias("of_place"), F.col("conv_id").alias("named"))
    named = nodes.join(names, (F.col("shard") == F.col("of_shard")) & (F.col("parent_place") == F.col("of_place")), "left")
    return named.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("named", "parent_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id",
    )


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    A beginning of `depth` turns is named by the smallest conv_id that has it, as is the one it extends by a turn
    (`parent_conv_id`, null for the beginning without turns).  `n_convs` conversations have it, `n_children`
    beginnings extend it by a turn, `n_leaves` at or under it aren't extended.  `saved_tokens` is what keeping
    each turn once saves at or under it, in bytes of text.  `end_id` is the smallest conv_id that ends there.

    Turns are sorted by number, nulls first, and ties in a fixed order.  Null roles and texts count as empty,
    repeated rows are turns each, and rows with a null conv_id are one conversation that names nothing.
    `conv_ids` adds conversations that may have no turns.  Without conversations the result is empty.  A
    conversation's turns have to fit into one row, at 16 bytes each.
    """
    return sequence_tree(turn_sequences(turns, conv_ids))


def ending_digests(sequences: DataFrame) -> DataFrame:
    """(first_id, ends_sha256) of every distinct sequence: a digest of the ids of all conversations that have it.

    Ids are integers, written in ascending order with commas between.  They are put into texts of bounded size
    by many tasks; a digest can only be made in order, so one task reads a sequence's texts, one after the other.
    """
    make_importable(sequences.sparkSession)
    key = F.md5(F.to_json("turns"))
    block = F.call_function("shiftright", F.col("conv_id").cast("long"), F.lit(ID_BITS))
    texts = sequences.where("conv_id is not null").groupBy(key.alias("key"), block.alias("block")).agg(
        F.min("conv_id").cast("long").alias("first_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            key = first = digest = None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["key"] != key:
                        if digest:
                            yield first, digest.hexdigest()
                        key, first, digest = row["key"], row["first_id"], hashlib.sha256(row["ids"].encode())
                    else:
                        digest.update(b"," + row["ids"].encode())
            if digest:
                yield first, digest.hexdigest()

        yield from _batches(digests(), pa.schema([("first_id", pa.int64()), ("ends_sha256", pa.string())]))

    return texts.repartition("key").sortWithinPartitions("key", "block").mapInArrow(digested, "first_id long, ends_sha256 string")


def conversation_tree_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """`conversation_tree` with a digest of the ids that end at each node instead of the smallest of them."""
    sequences = turn_sequences(turns, conv_ids)
    nodes, ends = sequence_tree(sequences), ending_digests(sequences)
    joined = nodes.join(ends, F.col("end_id") == F.col("first_id"), "left")
    return joined.select(*[c for c in nodes.columns if c != "end_id"], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
