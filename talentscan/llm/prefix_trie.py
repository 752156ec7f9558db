"""A trie of conversations, whose nodes are the beginnings that conversations share.

Texts that conversations share from their start need to be processed only once,
so the trie tells how much a cache of prefixes would save. Conversations are
sorted and cut into shards, so almost every node lies in one shard. A shard
numbers its nodes by a minimal perfect hash of their digests and keeps their
figures in flat arrays, in which totals rise from the deepest nodes to the root.
The few nodes on the borders of shards are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscan.session import work_dir

#: Equal conversations are gathered in blocks of this many consecutive ids.
BLOCK_IDS = 4096
_ROOT = bytes(16)
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "node binary, parent binary, border boolean, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash: gives ``n`` distinct 128-bit digests the slots 0 to ``n`` - 1.

    Digests that fall on a place of their own get a slot there; the others go on
    to a next, smaller level. Every look-up is checked against the slot's digest.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.digests = np.empty_like(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        filled = 0
        while len(digests):
            places = self._places(digests, len(self._levels), 2 * len(digests))
            taken = np.bincount(places, minlength=2 * len(digests)) == 1
            slots = filled + np.cumsum(taken) - taken
            self._levels.append((taken, slots))
            alone = taken[places]
            self.digests[slots[places[alone]]] = digests[alone]
            filled += int(alone.sum())
            digests = digests[~alone]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] >> np.uint64(level % 32))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for digests that the table was not made for."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (taken, slots) in enumerate(self._levels):
            places = self._places(digests[left], level, len(taken))
            here = taken[places]
            found[left[here]] = slots[places[here]]
            left = left[~here]
        wrong = (found >= 0) & (self.digests[found] != digests).any(axis=1) if len(self.digests) else found >= 0
        return np.where(wrong, -1, found)


def _raise_totals(nodes: dict[str, np.ndarray], parent: np.ndarray, whole: np.ndarray) -> None:
    """Completes the figures of all ``whole`` nodes and adds them to their parents', deepest nodes first."""
    order = np.argsort(-nodes["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(nodes["depth"][order])) + 1):
        level = level[whole[level]]
        nodes["n_leaves"][level] += nodes["n_children"][level] == 0
        nodes["saved_tokens"][level] += (nodes["n_convs"][level] - 1) * nodes["size"][level]
        level = level[parent[level] >= 0]
        np.add.at(nodes["n_children"], parent[level], 1)
        for figure in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[figure], parent[level], nodes[figure][level])


def _distinct_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], list[int], int, int, str]]:
    """Turn keys, text lengths, number, smallest id and digest of all ids of equal conversations, which follow each other."""
    last = None
    for batch in batches:
        for keys, sizes, ids, copies, smallest in zip(*[batch[c] for c in ("keys", "sizes", "ids", "copies", "smallest")]):
            keys = list(keys)
            if last and last[0] == keys:
                last[2] += copies
                last[3] = min(last[3], smallest)
                last[4].update(b"," + ids.encode())
                continue
            if last:
                yield *last[:4], last[4].hexdigest()
            last = [keys, list(sizes), copies, smallest, hashlib.sha256(ids.encode())]
    if last:
        yield *last[:4], last[4].hexdigest()


def _as_rows(digests: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in digests]


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of a range of sorted conversations; those on its borders hold only what whole nodes below them add."""
    prefixes, sizes, lengths, copies, smallest, ends = bytearray(), [], [], [], [], []
    for keys, texts, count, first, digest in _distinct_conversations(batches):
        prefix = _ROOT
        prefixes += prefix
        for key in keys:
            prefix = hashlib.sha256(prefix + key).digest()[:16]
            prefixes += prefix
        sizes += [0, *texts]
        for values, value in ((lengths, len(keys) + 1), (copies, count), (smallest, first), (ends, digest)):
            values.append(value)
    if not lengths:
        return
    prefixes = np.frombuffer(prefixes, np.uint64).reshape(-1, 2)
    table = SlotTable(pd.DataFrame(prefixes).drop_duplicates().to_numpy())
    slots, total = table.slots(prefixes), len(table.digests)
    conversation = np.repeat(np.arange(len(lengths)), lengths)
    last = np.cumsum(lengths) - 1
    depth = np.arange(len(slots)) - (last - np.array(lengths) + 1)[conversation]

    nodes = {name: np.zeros(total, np.int64) for name in ("depth", "size", *_FIGURES)}
    nodes["depth"][slots], nodes["size"][slots] = depth, sizes
    np.add.at(nodes["n_convs"], slots, np.array(copies)[conversation])
    nodes["conv_id"] = np.full(total, np.iinfo(np.int64).max)
    np.minimum.at(nodes["conv_id"], slots, np.array(smallest)[conversation])
    parent, below = np.full(total, -1), np.flatnonzero(depth)
    parent[slots[below]] = slots[below - 1]
    border = np.zeros(total, bool)
    border[slots[(conversation == 0) | (conversation == len(lengths) - 1)]] = True
    _raise_totals(nodes, parent, ~border)

    found = pd.DataFrame(nodes).assign(node=_as_rows(table.digests), border=border, ends_sha256=None)
    found["parent"] = _as_rows(table.digests[parent])
    found.loc[parent < 0, "parent"] = None
    found["parent_conv_id"] = pd.array(nodes["conv_id"][parent], "Int64")
    found.loc[(parent < 0) | border[parent], "parent_conv_id"] = pd.NA
    found.loc[slots[last], "ends_sha256"] = ends
    yield found[[column.split()[0] for column in NODES.split(", ")]]


def _border_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole figures of the nodes on the borders of shards, which form a small trie of their own."""
    batches = list(batches)
    if not batches:
        return
    found = pd.concat(batches, ignore_index=True)
    digests = np.frombuffer(b"".join(found["node"]), np.uint64).reshape(-1, 2)
    table = SlotTable(digests)
    found = found.iloc[np.argsort(table.slots(digests))].reset_index(drop=True)
    above = np.frombuffer(b"".join(p or b"\xff" * 16 for p in found["parent"]), np.uint64).reshape(-1, 2)
    parent = np.where(found["depth"] > 0, table.slots(above), -1)
    nodes = {name: found[name].to_numpy(np.int64, copy=True) for name in ("depth", "size", *_FIGURES)}
    _raise_totals(nodes, parent, np.ones(len(found), bool))
    found = found.assign(**nodes, parent_conv_id=pd.array(found["conv_id"].to_numpy()[parent], "Int64"))
    found.loc[parent < 0, "parent_conv_id"] = pd.NA
    yield found


def in_turn_order(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of ``role`` and ``text``.

    Turns without a number come first; turns of one number are ordered by role,
    then by text. A missing role or text is empty. Repeated rows are turns of their own.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))  # nulls inside a struct sort first
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _turn_key(turn: Column) -> Column:
    """Half of a SHA-256 of role and text; the role's length keeps the two apart."""
    spelled = F.concat(F.char_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
    return F.substring(F.unhex(F.sha2(spelled.cast("binary"), 256)), 1, 16)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one (the root) included.

    Takes one row per conversation: ``conv_id``, which is never null, and
    ``turns``, an array of ``role`` and ``text`` without nulls. Other columns are
    ignored. Conversations that begin with a node's turns are its members. Returns

    * ``depth``, the number of turns, and ``conv_id``, the smallest member, which tell nodes apart;
    * ``parent_conv_id``, the ``conv_id`` of the node one turn shorter; null for the root;
    * ``n_convs`` members, ``n_children`` nodes one turn longer, ``n_leaves`` nodes that nothing continues at or below the node;
    * ``saved_tokens``: over all nodes from this one down, the length of the last text times the members beyond the first;
    * ``ends_sha256``: the SHA-256 of the ids, in order and joined by commas, of members that end here.

    A table without conversations has no nodes. One conversation must fit into a
    task, and so must the nodes of one of ``spark.sql.shuffle.partitions`` shards.
    Equal conversations are merged before they are sorted, so a much-repeated one
    makes no shard larger.
    """
    spark = conversations.sparkSession
    folder = work_dir(spark, "prefix_trie")
    keyed = conversations.select(
        "conv_id",
        F.transform("turns", _turn_key).alias("keys"),
        F.transform("turns", lambda turn: F.char_length(turn["text"])).alias("sizes"),
        F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"),
    )
    equal = keyed.groupBy("keys", "sizes", "block").agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
        F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("smallest"),
    )
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = equal.repartitionByRange(shards, "keys").sortWithinPartitions("keys", "block")
    sharded.mapInPandas(_shard_nodes, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    same = [F.first(c).alias(c) for c in ("parent", "border", "depth", "size")]
    merged = nodes.filter("border").groupBy("node").agg(
        *same, F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in _FIGURES], F.max("ends_sha256").alias("ends_sha256"),
    )
    # At most two conversations for each shard have their nodes here, so one task can take them all.
    merged.repartition(1).mapInPandas(_border_nodes, merged.schema).write.parquet(f"{folder}/border")
    border = spark.read.parquet(f"{folder}/border")
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_conv_id"))
    whole = nodes.filter("not border").join(F.broadcast(above), "parent", "left")
    whole = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return whole.select(columns).union(border.select(columns))
