"""Trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with. Turns and paths are told
apart by 128-bit hashes, so texts are read once and never shuffled whole.

Nodes that very many conversations pass are counted by Spark, with partial sums before the
shuffle; there are few of them, however often an opening was copied. What hangs below them
is dealt out in shards. A shard numbers its turns densely and packs its conversations into a
double-array trie: the child of node n by turn t is at BASE[n] + t if CHECK there names n. Walking
the arrays gives the shard's nodes with the sums of their subtrees. The sums of the shards'
topmost nodes are then merged into the shared upper nodes above them.

Turns are ordered by number (null first), then role, then text. A null role or text counts as
empty, rows that repeat are turns of their own, and rows without a conversation take no part.
A conversation is read by one task as a stream; below a shared opening it has to fit a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import read_table

#: Nodes that more conversations pass are shared upper nodes.
SHARED_ABOVE = 1000
#: Turns that a shard holds, about.
SHARD_TURNS = 20_000
#: Neighbouring conversations, in groups of so many, borrow up to so many opening turns of the group's first.
GROUP, MOST_BORROWED = 5, 8
#: Ties between turns are settled by the beginning of their texts, then by the whole text's hash.
_TIE_CHARACTERS = 64
_NODE = "path binary, parent binary, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, at (from 1), key (hash of role and text) and size (bytes of the text) of every turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, _TIE_CHARACTERS).alias("begin"), key.alias("key"), F.octet_length(text).cast("bigint").alias("size")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "begin", "key")
    return turns.select("conv_id", F.row_number().over(order).cast("bigint").alias("at"), "key", "size")


def with_starts(turns: DataFrame) -> DataFrame:
    """The turns, and a row 0 for each conversation: its start, without a turn."""
    start = turns.where("at = 1").select("conv_id", F.lit(0).cast("bigint").alias("at"), F.lit(None).cast("binary").alias("key"), F.lit(0).cast("bigint").alias("size"))
    return turns.unionByName(start)


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Each conversation with its first turns, up to eight by a hash of its id, taken from the first conversation of its
    group. Borrowed turns are also given to ids that don't exist; those have no row 0."""
    borrowed = lambda conv: F.crc32(conv.cast("string")) % (MOST_BORROWED + 1)
    own = turns.where(F.col("at") > borrowed(F.col("conv_id"))).withColumn("at", F.col("at") + MOST_BORROWED)
    start = with_starts(turns).where("at = 0")
    opening = turns.where((F.pmod("conv_id", F.lit(GROUP)) == 0) & (F.col("at") <= MOST_BORROWED))
    opening = opening.select(F.explode(F.array(*[F.col("conv_id") + i for i in range(GROUP)])).alias("conv_id"), "at", "key", "size")
    return own.unionByName(start).unionByName(opening.where(F.col("at") <= borrowed(F.col("conv_id"))))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to: conv_id, depth, path, parent (its path), key, size, and whether the conversation ends there."""
    names = ["conv_id", "depth", "path", "parent", "key", "size", "last"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None  # ``held``: the latest turn, until it is known whether another one follows
        for batch in batches:
            out = []
            for conv, at, key, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at == 0:
                    if held:
                        out.append((*held, True))
                    current, held = conv, (conv, 0, b"", None, None, 0)
                elif conv == current:
                    out.append((*held, False))
                    path = hashlib.blake2b(held[2] + key, digest_size=16).digest()
                    held = (conv, held[1] + 1, path, held[2], key, size)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*held, True), types, strict=True)], names)

    in_order = turns.select("conv_id", "at", "key", "size").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return in_order.mapInArrow(walk, "conv_id bigint, depth int, path binary, parent binary, key binary, size bigint, last boolean")


class DoubleArray:
    """A trie in two arrays; node 0 is the root, and turn ids are at least 1."""

    def __init__(self) -> None:
        self.base, self.check, self._next = [0], [0], [1]

    def _free(self, at: int) -> int:
        """The first free place from ``at`` on."""
        while len(self._next) <= at:
            self.base.append(0)
            self.check.append(-1)
            self._next.append(len(self._next))
        path = []
        while self._next[at] != at:
            path.append(at)
            at = self._next[at]
            if at == len(self._next):
                self.base.append(0)
                self.check.append(-1)
                self._next.append(at)
        for p in path:
            self._next[p] = at
        return at

    def add_children(self, node: int, turns: list[int]) -> None:
        """Give ``node`` a base at which all its children (ascending turn ids) find a free place."""
        at = self._free(turns[0] + 1)
        while any(self._free(at - turns[0] + t) != at - turns[0] + t for t in turns[1:]):
            at = self._free(at + 1)
        self.base[node] = at - turns[0]
        for t in turns:
            place = self.base[node] + t
            self.check[place], self._next[place] = node, place + 1


def shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes of a shard's conversations, from their turns: conv_id, depth, turn, path, parent, size."""
    table = table.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    conv, depth = table["conv_id"].to_numpy(), table["depth"].to_numpy()
    turn = pc.dictionary_encode(table["turn"].combine_chunks()).indices.to_numpy() + 1
    new = np.concatenate([[True], conv[1:] != conv[:-1]])
    first = np.flatnonzero(new)
    level = np.arange(len(conv)) - first[np.cumsum(new) - 1]
    trie, node = DoubleArray(), np.zeros(len(conv), np.int64)
    levels = np.split(np.argsort(level, kind="stable"), np.cumsum(np.bincount(level))[:-1])
    for rows in levels:
        above = np.where(new[rows], 0, node[rows - 1])
        pairs = np.unique(np.column_stack([above, turn[rows]]), axis=0)
        cuts = np.flatnonzero(np.diff(pairs[:, 0])) + 1
        for children in np.split(pairs, cuts):
            trie.add_children(int(children[0, 0]), children[:, 1].tolist())
        node[rows] = np.array([trie.base[a] for a in above.tolist()]) + turn[rows]
    check = np.array(trie.check)
    size, nodes = len(check), np.flatnonzero(check >= 0)[1:]
    row = np.zeros(size, np.int64)
    row[node[::-1]] = np.arange(len(node))[::-1]  # of the smallest conversation
    passing, children = np.bincount(node, minlength=size), np.bincount(check[nodes], minlength=size)
    leaves = np.where(children == 0, 1, 0)
    saved = (passing - 1) * table["size"].to_numpy()[row]
    for rows in reversed(levels[1:]):
        here = np.unique(node[rows])
        np.add.at(leaves, check[here], leaves[here])
        np.add.at(saved, check[here], saved[here])
    own = table.take(pa.array(row[nodes]))
    top = check[nodes] == 0
    return pa.table({
        "path": own["path"], "parent": own["parent"], "depth": own["depth"], "conv_id": own["conv_id"],
        "parent_conv_id": pa.array(conv[row[check[nodes]]], mask=top),
        **{n: pa.array(v[nodes].astype(np.int64)) for n, v in {"n_convs": passing, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}.items()},
    })


def ends(paths: DataFrame) -> DataFrame:
    """path and ends_sha256: the hash of the ids, in order and joined by commas, of the conversations that end at a node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, running = None, None
        for batch in batches:
            done = []
            for conv, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at == path:
                    running.update(b",%d" % conv)
                    continue
                if running:
                    done.append((path, running.hexdigest()))
                path, running = at, hashlib.sha256(b"%d" % conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([running.hexdigest()])], ["path", "ends_sha256"])

    last = paths.where("last").select("conv_id", "path").repartition("path").sortWithinPartitions("path", "conv_id")
    return last.mapInArrow(digest, "path binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, shared_above: int = SHARED_ABOVE, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node. ``turns``: conv_id, at, key, size, with a row 0 for each conversation (``with_starts``)."""
    ship_library(turns.sparkSession)
    paths = checkpoint(conversation_paths(turns))
    counts = paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("parent", "depth", "size")])
    upper = checkpoint(counts.where((F.col("n_convs") > shared_above) | (F.col("depth") == 0)))
    lower = checkpoint(_shard_tries(paths.join(upper.select("path"), "path", "left_anti"), shard_turns))
    convs = upper.select(F.col("path").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    lower = lower.join(convs, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    nodes = lower.drop("upper_conv_id").unionByName(_merged_upper(upper, lower.where("upper_conv_id is not null"), paths, convs))
    none = F.lit(hashlib.sha256().hexdigest())
    named = nodes.join(ends(paths), "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
    return named.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _shard_tries(rows: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes below the shared ones. Conversations that meet there are in one shard, by the first node they reach."""
    top = F.min(F.struct("depth", "path")).over(Window.partitionBy("conv_id"))
    rows = checkpoint(rows.withColumn("top", top))
    shards = max(1, -(-rows.count() // shard_turns))
    # Topmost nodes differ by their paths: the same turn may follow several openings.
    turn = F.when(F.col("depth") == F.col("top.depth"), F.col("path")).otherwise(F.col("key"))
    dealt = rows.select(F.pmod(F.xxhash64("top.path"), F.lit(shards)).alias("shard"), "conv_id", "depth", turn.alias("turn"), "path", "parent", "size")
    return dealt.groupBy("shard").applyInArrow(shard_nodes, _NODE)


def _merged_upper(upper: DataFrame, tops: DataFrame, paths: DataFrame, convs: DataFrame) -> DataFrame:
    """The shared upper nodes, with the sums of all that hangs below them."""
    below = tops.groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("tops"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    children = upper.where("depth > 0").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("uppers"))
    own = upper.join(below, "path", "left").join(children, "path", "left").na.fill(0, ["tops", "leaves", "saved", "uppers"])
    own = own.withColumn("n_children", F.col("tops") + F.col("uppers")).join(convs.withColumnRenamed("upper_conv_id", "parent_conv_id"), "parent", "left")
    own = checkpoint(own)
    # A node's ancestors are those of its smallest conversation.
    above = paths.select(F.col("conv_id").alias("member"), F.col("depth").alias("above"), F.col("path").alias("ancestor"))
    each = own.select("conv_id", "depth", (F.col("leaves") + (F.col("n_children") == 0).cast("bigint")).alias("leaves"), (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    sums = above.join(each, (F.col("member") == F.col("conv_id")) & (F.col("above") <= F.col("depth")))
    sums = sums.groupBy(F.col("ancestor").alias("path")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return own.join(sums, "path").select("path", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Prefixes of the conversations in table ``conversations``, each opened by its group's first conversation."""
    return prefix_nodes(with_shared_openings(numbered_turns(read_table(spark, base, "conversations"))))
